"""Reflag time entries continuously as they are recorded.

Entries land as Parquet files in a folder and are read as a stream, in whatever
order they arrive.  Each micro-batch joins the static matter table and flags
in-scope entries ``N`` exactly as the batch repair does.

An entry may land again, months later.  Its copies are identical and so share
``entered_at``; the output is kept by batch and by month of ``entered_at``, and
a batch leaves out the entries that its months already hold.  No entry is ever
too late.  A batch that is run again replaces its own rows, so a restart neither
loses nor repeats an entry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ledgerkit.operators.repair import reflag_time_entries
from ledgerkit.operators.scope import DEFAULT_AGREEMENTS, DEFAULT_SOURCE
from ledgerkit.schemas import SCHEMAS

MONTH = "entered_month"


def append_new_entries(
    batch: DataFrame, batch_id: int, matter: DataFrame, output: str, source: str, agreements: Sequence[str]
) -> None:
    """The body of one micro-batch: reflag its entries and write those the output lacks."""
    month = F.date_format("entered_at", "yyyy-MM")
    earlier = _written(batch.sparkSession, output)
    if earlier is not None:
        # Looking up the months costs one more pass over the batch; the first batch has none to look up.
        months = [row[0] for row in batch.select(month).distinct().collect()]
        held = earlier.where((F.col("batch") != batch_id) & F.col(MONTH).isin(months)).select("entry_id")
        batch = batch.join(held, "entry_id", "left_anti")
    flagged = reflag_time_entries(batch, matter, source, agreements)
    flagged.withColumn(MONTH, month).write.mode("overwrite").partitionBy(MONTH).parquet(f"{output}/batch={batch_id}")


def _written(spark: SparkSession, output: str) -> DataFrame | None:
    """All rows of the output with their batch and month, or None before the first."""
    schema = T.StructType([*SCHEMAS["time_entry"].fields, T.StructField("batch", T.LongType()), T.StructField(MONTH, T.StringType())])
    try:
        return spark.read.schema(schema).option("basePath", output).parquet(f"{output}/batch=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_reflagged(spark: SparkSession, output: str) -> DataFrame:
    """The stream's output table: each landed entry once."""
    written = _written(spark, output)
    columns = SCHEMAS["time_entry"].fieldNames()
    return spark.createDataFrame([], SCHEMAS["time_entry"]) if written is None else written.select(columns)


def start_reflag_stream(
    spark: SparkSession,
    landing: str,
    matter: DataFrame,
    output: str,
    checkpoint: str,
    source: str = DEFAULT_SOURCE,
    files_per_batch: int = 1000,
    available_now: bool = True,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
) -> StreamingQuery:
    """Start the stream from ``landing`` into the table at ``output``, which :func:`read_reflagged` reads.

    With ``available_now`` the query processes what has landed, in batches of
    ``files_per_batch`` files, and stops; otherwise it keeps running.
    """
    entries = (
        spark.readStream.schema(SCHEMAS["time_entry"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    writer = entries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: append_new_entries(df, batch_id, matter, output, source, agreements)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
