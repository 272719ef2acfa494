"""Gate invoice files continuously as their records land.

Records of the voucher feed land as Parquet parts; the rows of one file may
arrive over several parts and micro-batches.  The uploader marks a file as
fully landed by writing a manifest row ``(source_file, records)``.  Each
micro-batch of the stream:

1. stages its rows together with those of the batch before it whose files are
   not judged yet, under a folder named by the batch id, so a replayed batch
   overwrites its own rows instead of adding them twice;
2. finds the files that have a manifest and whose staged rows reach the
   manifest's count;
3. judges those files with the batch file gate over their staged rows and
   writes the verdicts under the batch's own folder of the gate table.

The stream's checkpoint records which parts were consumed, and every write is
keyed by batch id, so a restart neither skips nor repeats a file.  A batch reads
only what waits, however much was judged before, and the gate is the same operator the batch
import uses, so the streamed verdicts equal the batch ones.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ledgerkit.operators import feed as feedops
from ledgerkit.schemas import SCHEMAS

MANIFEST_SCHEMA = "source_file string, records bigint"
GATE_SCHEMA = (
    "source_file string, records bigint, headers bigint, valid boolean, failed_rules array<string>, warnings bigint"
)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty before its first rows; one that cannot be read is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def judge_batch(
    batch: DataFrame,
    batch_id: int,
    staging: str,
    manifests: str,
    gate: str,
    ap_accounts: Sequence[str] = feedops.DEFAULT_AP_ACCOUNTS,
) -> None:
    """The body of one micro-batch (see the module notes)."""
    spark = batch.sparkSession
    feed_schema = SCHEMAS["voucher_feed"]
    rows = batch.where("line_no is not null").select(feed_schema.fieldNames())  # manifests have no line
    if batch_id:
        rows = rows.unionByName(spark.read.schema(feed_schema).parquet(os.path.join(staging, f"batch={batch_id - 1}")))
    landed = _read_or_empty(spark, manifests, MANIFEST_SCHEMA)
    judged = _read_or_empty(spark, gate, GATE_SCHEMA + ", batch long").filter(F.col("batch") != F.lit(batch_id))
    waiting = os.path.join(staging, f"batch={batch_id}")
    rows.join(judged.select("source_file"), "source_file", "left_anti").write.mode("overwrite").parquet(waiting)
    staged = spark.read.schema(feed_schema).parquet(waiting)
    counts = staged.groupBy("source_file").agg(F.count(F.lit(1)).alias("__staged"))
    complete = landed.join(counts, "source_file").filter(F.col("__staged") >= F.col("records")).select("source_file")
    # The rows of the files to judge are written once and read back, so the
    # gate's many branches scan a plain table instead of replanning the above.
    judging = os.path.join(staging, "_judging", f"batch={batch_id}")
    staged.join(complete, "source_file", "left_semi").write.mode("overwrite").parquet(judging)
    rows = spark.read.schema(feed_schema).parquet(judging)
    verdicts = feedops.file_gate(rows, ap_accounts)
    verdicts.write.mode("overwrite").parquet(os.path.join(gate, f"batch={batch_id}"))


def start_gate_stream(
    spark: SparkSession,
    landing: str,
    manifests: str,
    staging: str,
    gate: str,
    checkpoint: str,
    files_per_batch: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the gate stream over the Parquet parts landing in ``landing``."""
    rows = (
        spark.readStream.schema(SCHEMAS["voucher_feed"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    # A manifest may land after the last rows of its file, so manifests are part of the stream: each wakes the gate.
    landed = spark.readStream.schema(MANIFEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(manifests)
    rows = rows.unionByName(landed.select("source_file"), allowMissingColumns=True)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: judge_batch(df, batch_id, staging, manifests, gate)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_gate(spark: SparkSession, gate: str) -> DataFrame:
    """The gate table: one row per judged file."""
    return _read_or_empty(spark, gate, GATE_SCHEMA + ", batch long").drop("batch")
