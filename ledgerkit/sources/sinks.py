"""Writing results: report exports, versioned table snapshots and logs.

Parquet files cannot be updated in place, so a job that "updates" tables writes
each rewritten table into a new version folder and then publishes a small
manifest naming that version.  Readers take the newest published manifest, so
the tables of one run appear together or not at all, and a run stopped before
publishing leaves the published state untouched.  A path being read is never
overwritten.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerkit.schemas import FEED_FIELDS, FEED_HEADER_NAMES

MANIFESTS = "_manifests"
VERSIONS = "versions"


def export_report_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Export a report as CSV: header row, every cell quoted, quotes doubled,
    null written as an empty quoted cell, CRLF line ends.

    Each task writes its own file.  ``single_file`` merges them into one for a
    reviewer, in a single task, so it is for short reports only.
    """
    out = df.select([F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("lineSep", "\r\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )


def write_feed_files(feed: DataFrame, path: str) -> None:
    """Write feed records as invoice CSV files again, exactly one per source file, with its header line.

    The files lie in folders ``source_file=<name>`` under ``path``.  Source files
    are written in parallel, and each is streamed in line order by one task.
    """

    def quoted(name: str) -> Column:
        return F.when(F.col(name).isNull(), "").otherwise(F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"')))

    lines = feed.select("source_file", "line_no", F.concat_ws(",", *map(quoted, FEED_FIELDS)).alias("value"))
    header = F.lit(",".join(FEED_HEADER_NAMES))
    headers = feed.select("source_file").distinct().select("source_file", F.lit(1).cast("bigint").alias("line_no"), header.alias("value"))
    ordered = headers.unionByName(lines).repartition("source_file").sortWithinPartitions("source_file", "line_no")
    ordered.select("source_file", "value").write.partitionBy("source_file").option("lineSep", "\r\n").text(path)


def write_observed(df: DataFrame, path: str, name: str, mode: str = "errorifexists") -> int:
    """Write ``df`` as Parquet and return the rows written, counted in the same pass."""
    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])


def write_table(df: DataFrame, location: str, name: str, mode: str = "errorifexists") -> int:
    """Write table ``name`` under ``location`` and return the rows written."""
    return write_observed(df, os.path.join(location, f"{name}.parquet"), name, mode)


def _manifests(spark: SparkSession, root: str) -> DataFrame | None:
    """Tables of all published versions, or None before the first; an unreadable manifest is an error."""
    reader = spark.read.schema("version string, table_name string, path string").option("mode", "FAILFAST")
    try:
        return reader.json(os.path.join(root, MANIFESTS, "*"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def next_version_id(spark: SparkSession, root: str, run: str | None = None) -> str:
    """An id that sorts after every published version, whatever time its run is given; it ends with the run's name."""
    known = _manifests(spark, root)
    last = known.agg(F.max("version")).first()[0] if known else None
    return f"{int(last.split('-')[0]) + 1 if last else 1:012d}-{run or uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str, table: str) -> str:
    return os.path.join(root, VERSIONS, version, table)


def publish_version(spark: SparkSession, root: str, version: str, tables: Mapping[str, str | Sequence[str]]) -> None:
    """Publish a written version by writing its manifest last.

    A table is a folder, or a list of files and folders that may belong to earlier versions.
    """
    rows = [
        (version, name, path)
        for name, paths in sorted(tables.items())
        for path in ([paths] if isinstance(paths, str) else paths)
    ]
    manifest = spark.createDataFrame(rows, "version string, table_name string, path string")
    manifest.coalesce(1).write.mode("errorifexists").json(os.path.join(root, MANIFESTS, version))


def published_tables(spark: SparkSession, root: str, run: str | None = None) -> dict[str, list[str]] | None:
    """Paths of each table of the newest published version, or of the one a run wrote; None if there is none."""
    entries = _manifests(spark, root)
    if entries is None:
        return None
    if run is not None:
        entries = entries.where(F.substring_index("version", "-", -1) == run)
    latest = entries.agg(F.max("version").alias("v"))
    tables: dict[str, list[str]] = {}
    for row in entries.join(latest, entries["version"] == latest["v"]).orderBy("path").collect():
        tables.setdefault(row["table_name"], []).append(row["path"])
    return tables or None


def published_rows(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The rows that all published versions together hold of a table, such as a log; None before the first."""
    entries = _manifests(spark, root)
    paths = [r["path"] for r in entries.where(F.col("table_name") == table).collect()] if entries else []
    return spark.read.parquet(*sorted(paths)) if paths else None
