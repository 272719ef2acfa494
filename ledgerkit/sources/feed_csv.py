"""Reading invoice CSV files into the voucher feed.

Each file has a header line and records of 24 text fields, bound by position so
that leading zeros in codes survive.  The feed keeps the file each record came
from and its line: the first record is line 2, and line numbers count records.

Spark splits a large file into several tasks, and CSV metadata carries the
split's start offset but no row index.  The reader captures a monotonically
increasing id at the scan (increasing within a split), stages the scan in the
shared checkpoint folder so the ids never change, and ranks records within
their file by (split start, id) with the bucketed rank, so no file is ever held
by a single task.  Quoted line breaks need ``multi_line=True``, which reads each
file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.operators.ordering import row_rank
from ledgerkit.schemas import FEED_FIELDS, FEED_HEADER_NAMES, SCHEMAS
from ledgerkit.session import ensure_checkpoint_dir

FIRST_RECORD_LINE = 2


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read any headed CSV; with no schema the column types are inferred."""
    reader = spark.read.option("header", True).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_voucher_feed(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The voucher feed of all CSV files under ``path``, in the feed's schema."""
    ensure_checkpoint_dir(spark)
    text = T.StructType([T.StructField(name, T.StringType(), True) for name in FEED_FIELDS])
    raw = (
        spark.read.schema(text)
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .csv(path)
        .select(
            *FEED_FIELDS,
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("__split"),
            F.monotonically_increasing_id().alias("__id"),
        )
        .checkpoint(eager=True)
    )
    ranked = row_rank(raw, ["source_file"], ["__split", "__id"], "__pos")
    feed = ranked.withColumn("line_no", (F.col("__pos") + F.lit(FIRST_RECORD_LINE - 1)).cast("bigint"))
    return feed.select([F.col(f.name).cast(f.dataType) for f in SCHEMAS["voucher_feed"].fields])


def header_check(spark: SparkSession, path: str) -> DataFrame:
    """Per file: whether its header line names all 24 fields, in any letter case (V1).

    ``missing`` lists the expected names not found.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("__split"),
        F.monotonically_increasing_id().alias("__id"),
    )
    first = (
        lines.filter(F.col("__split") == 0)
        .groupBy("source_file")
        .agg(F.min_by("value", "__id").alias("header_line"))
    )
    names = F.transform(
        F.split(F.col("header_line"), ","), lambda n: F.upper(F.trim(F.regexp_replace(n, '"', "")))
    )
    expected = F.array(*[F.lit(n.upper()) for n in FEED_HEADER_NAMES])
    missing = F.array_except(expected, names)
    return first.select("source_file", (F.size(missing) == 0).alias("header_ok"), missing.alias("missing"))
