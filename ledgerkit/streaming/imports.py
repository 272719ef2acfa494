"""Import invoice files continuously as they land.

Files land as rows (source_file, content) of Parquet parts.  Each micro-batch is
one run of the import job, named after the batch.  The job publishes all tables
of a run at once and claims its numbers under the run's name, so a batch that is
run again after a stop gets its old numbers, and one that was published before
the stream could note it is left as it is.  Numbers run on from batch to batch,
and with other imports into the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerkit.operators.verdicts import MasterData
from ledgerkit.plans.import_job import import_files
from ledgerkit.schemas import SCHEMAS
from ledgerkit.sources.sinks import published_rows

_FILES = "source_file string, batch_nbr bigint, vouchers bigint, first_voucher_nbr bigint, last_voucher_nbr bigint"


def start_import_stream(
    spark: SparkSession,
    landing: str,
    masters: MasterData,
    firm_setting: DataFrame,
    out_root: str,
    checkpoint: str,
    name: str = "stream",
    parts_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start importing the files that land in ``landing`` into ``out_root``.

    ``name``, without hyphens, tells the streams into one folder apart; a stream keeps it, and its
    ``checkpoint``, over restarts.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        import_files(batch.sparkSession, batch, masters, firm_setting, out_root, run=f"{name}_{batch_id}")

    files = spark.readStream.schema(SCHEMAS["voucher_csv"]).option("maxFilesPerTrigger", parts_per_batch).parquet(landing)
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def imported_files(spark: SparkSession, out_root: str) -> DataFrame:
    """Per imported file its batch number, and how many vouchers it gave, with the first and last of their numbers."""
    vouchers = published_rows(spark, out_root, "voucher_source")
    if vouchers is None:
        return spark.createDataFrame([], _FILES)
    return vouchers.groupBy("source_file", "batch_nbr").agg(
        F.count("*").alias("vouchers"),
        F.min("voucher_nbr").alias("first_voucher_nbr"),
        F.max("voucher_nbr").alias("last_voucher_nbr"),
    )
