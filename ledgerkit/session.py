"""Session settings and the shared working folder.

Jobs that cut lineage or write intermediate tables do it under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
(``local[...]`` master, one machine) may fall back to a fresh folder of its own
when the setting is missing; on a cluster a missing setting is an error, since
a machine-local folder is invisible to the other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings every job here relies on: adaptive execution (runtime broadcast of
# small sides, partition coalescing, skew-join splitting) and UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    app: str = "ledgerkit",
    shuffle_partitions: int = 8,
    driver_memory: str = "8g",
    **conf: str,
) -> SparkSession:
    """A session with the recommended settings and the web UI off."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables."""
    root = _conf(spark, CHECKPOINT_KEY)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ledgerkit-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root, e.g. ``shared_dir(spark, "warehouse")``."""
    return os.path.join(shared_root(spark), *parts)


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, uniquely named folder for one run of a job."""
    return shared_dir(spark, kind, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at the shared root and return it."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared root and read it back.

    Used at the boundaries of multi-step jobs -- the per-file gate, the voucher
    verdicts, the numbering -- whose results feed many later steps.  Unlike an
    RDD checkpoint, which computes the data twice unless it is also cached, the
    write computes it once; the files live in shared storage, so a lost
    executor does not force a recompute, and the lineage is cut.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
