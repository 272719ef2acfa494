"""The billable-time repair as a job that rewrites only the files it must.

Tables are sets of Parquet files.  For each of the five tables the job first
finds the files that hold a row to change, reading only the few columns that
tell; then it rewrites those files into one new version folder of the warehouse.
The version's manifest lists, per table, the new files and the untouched old
ones.  With one audit-log row per table, everything is published at once.
Only taking back bills writes billed time.

Tables that an earlier run published are read from there, so a run after a
completed one changes nothing and writes no table file, and a run stopped before
publishing leaves no trace in the published state.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.operators.repair import (
    DEFAULT_MIN_YEAR,
    ITD_KEYS,
    MEASURE_NAMES,
    PERIOD_KEYS,
    adjust_summary,
    audit_rows,
    flag_entries,
    hit_batch_details,
    hit_details,
    itd_fee_totals,
    merge_itd_summary,
    merge_period_summary,
    period_fee_totals,
    reflag_by_detail,
    summary_adjustments,
)
from ledgerkit.operators.reports import unpost_bills
from ledgerkit.operators.scope import DEFAULT_AGREEMENTS, DEFAULT_SOURCE
from ledgerkit.schemas import SCHEMAS
from ledgerkit.session import stage
from ledgerkit.sources.sinks import (
    next_version_id,
    publish_version,
    published_tables,
    version_path,
)
from ledgerkit.sources.tables import Tables

REWRITTEN = ("time_entry", "batch_detail", "unbilled_time", "fee_period_summary", "fee_itd_summary")
AUDIT_LOG = "audit_log"
DEFAULT_ACTOR = "ledgerkit repair"


def _path(uri: str) -> str:
    """A file's path from the encoded URI that Spark gives; local ones have one slash in some places and three in others."""
    return re.sub(r"^file:/+", "/", unquote(uri))


@dataclass
class _Files:
    """A table as files of one schema; ``rows`` adds each row's file, as ``__file``, and its place in it, as ``__row``."""

    spark: SparkSession
    name: str
    paths: list[str]

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        paths = self.paths if paths is None else list(paths)
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS[self.name])
        return self.spark.read.schema(SCHEMAS[self.name]).parquet(*paths)

    def rows(self, paths: Sequence[str] | None = None) -> DataFrame:
        return self.read(paths).select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))


def current_files(spark: SparkSession, location: str, warehouse: str) -> dict[str, _Files]:
    """The files of the rewritten tables: those of the newest published version, else the firm's stored ones."""
    base, published = Tables(spark, location), published_tables(spark, warehouse) or {}

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(*published[name]) if name in published else base[name]

    return {name: _Files(spark, name, list(map(_path, stored(name).inputFiles()))) for name in REWRITTEN}


def current_billed_time(spark: SparkSession, location: str, warehouse: str) -> DataFrame:
    """Billed time as the newest published version has it, else as the firm stored it."""
    files = (published_tables(spark, warehouse) or {}).get("billed_time")
    return spark.read.schema(SCHEMAS["billed_time"]).parquet(*files) if files else Tables(spark, location).billed_time


class _NewVersion:
    """A version of the tables in which only files with changes are new."""

    def __init__(self, spark: SparkSession, location: str, warehouse: str):
        self.spark, self.warehouse = spark, warehouse
        self.files = current_files(spark, location, warehouse)
        self.billed_files = (published_tables(spark, warehouse) or {}).get("billed_time")
        self.billed_time = current_billed_time(spark, location, warehouse)
        self.version = next_version_id(spark, warehouse)
        self.changed = dict.fromkeys(self.files, 0)

    def rewrite(self, name: str, to_change: DataFrame, repaired: Callable[[DataFrame], DataFrame]) -> None:
        """Write the files that ``to_change`` names anew, as ``repaired`` makes them, and keep the others."""
        table = self.files[name]
        touched = sorted(_path(row[0]) for row in to_change.select("__file").distinct().collect())
        if not touched:
            return
        # Written as they come out of the scan or the last join; dealing whole rows out by file would be one more shuffle.
        new = repaired(table.rows(touched)).drop("__file", "__row")
        path, seen = version_path(self.warehouse, self.version, name), Observation(f"repair_{name}")
        new.observe(seen, F.count_if("__changed").alias("changed")).drop("__changed").write.parquet(path)
        self.changed[name] = int(seen.get["changed"])
        table.paths = sorted({*table.paths} - {*touched}) + list(map(_path, table.read([path]).inputFiles()))

    def publish(self, actor: str, run_ts: dt.datetime) -> DataFrame:
        """Publish the tables with an audit log; returns table_name, the rows each table has now, and the rows changed."""
        counts = [(name, table.read().count(), self.changed[name]) for name, table in self.files.items()]
        summary = self.spark.createDataFrame(counts, "table_name string, rows bigint, changed bigint")
        # The log belongs to the version: both appear together or not at all.
        log = version_path(self.warehouse, self.version, AUDIT_LOG)
        audit_rows(summary, actor, run_ts).write.mode("errorifexists").parquet(log)
        tables = {name: table.paths for name, table in self.files.items()}
        if self.billed_files:
            tables["billed_time"] = self.billed_files
        publish_version(self.spark, self.warehouse, self.version, tables | {AUDIT_LOG: log})
        return summary


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _surplus_copies(entries: DataFrame) -> DataFrame:
    """The places (__file, __row) of all rows but one of each repeated entry."""
    # Few entries are repeated; written first, their ids are sent to the rows, whose places need no shuffle.
    repeated = stage(entries.groupBy("entry_id").agg(F.count("*").alias("copies")).where("copies > 1").select("entry_id"))
    order = Window.partitionBy("entry_id").orderBy("__file", "__row")
    copies = entries.join(repeated, "entry_id").select("__file", "__row", F.row_number().over(order).alias("copy"))
    return copies.where("copy > 1").select("__file", "__row")


def run_repair(
    spark: SparkSession,
    location: str,
    warehouse: str,
    source: str = DEFAULT_SOURCE,
    min_year: int = DEFAULT_MIN_YEAR,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
    actor: str = DEFAULT_ACTOR,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Run one repair; returns table_name, the rows its new version has, and the rows changed, per table."""
    base, new = Tables(spark, location), _NewVersion(spark, location, warehouse)
    files = new.files
    linked = stage(hit_details(base.time_link, files["time_entry"].read(), base.matter, source, agreements))
    entries = files["time_entry"].rows()
    surplus = stage(_surplus_copies(entries))
    wrong = flag_entries(entries, base.matter, source, agreements, with_change=True).where("__changed")
    new.rewrite(
        "time_entry",
        wrong.select("__file").unionByName(surplus.select("__file")),
        lambda rows: flag_entries(
            rows.join(surplus, ["__file", "__row"], "left_anti"), base.matter, source, agreements, with_change=True
        ),
    )
    hits = {"batch_detail": stage(hit_batch_details(files["batch_detail"].read(), linked)), "unbilled_time": linked}
    for name, hit in hits.items():
        wrong = files[name].rows().join(hit, "detail_id", "left_semi").where("not (billable_flag <=> 'N')")
        new.rewrite(name, wrong, lambda rows, hit=hit: reflag_by_detail(rows, hit, with_change=True))

    # The summaries are refreshed from the repaired unbilled time.
    ledgers = files["unbilled_time"].read(), new.billed_time, base.matter
    period = stage(period_fee_totals(*ledgers, min_year, agreements))
    to_date = stage(itd_fee_totals(*ledgers, agreements))
    for name, merge, totals in (
        ("fee_period_summary", merge_period_summary, period),
        ("fee_itd_summary", merge_itd_summary, to_date),
    ):
        refreshed = partial(merge, totals=totals, with_change=True)
        new.rewrite(name, refreshed(files[name].rows()).where("__changed"), refreshed)
    return new.publish(actor, run_ts or _now())


def unpost_affected_bills(
    spark: SparkSession,
    location: str,
    warehouse: str,
    source: str = DEFAULT_SOURCE,
    bill_flags: DataFrame | None = None,
    bill_marks: DataFrame | None = None,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
) -> DataFrame:
    """Take back the bills that hold in-scope time, so that a repair reaches it; returns both ledgers' rows.

    Both ledgers are published together, next to the other tables of the newest
    version.  A second run finds no bill to take back.
    """
    base, files = Tables(spark, location), current_files(spark, location, warehouse)
    billed = current_billed_time(spark, location, warehouse)
    entries, unbilled = files["time_entry"].read(), files["unbilled_time"].read()
    ledgers = stage(
        unpost_bills(billed, unbilled, base.time_link, entries, base.matter, source, bill_flags, bill_marks, agreements)
    )
    version = next_version_id(spark, warehouse)
    tables = dict(published_tables(spark, warehouse) or {})
    for name, ledger in (("unbilled_time", "U"), ("billed_time", "B")):
        tables[name] = version_path(warehouse, version, name)
        ledgers.where(F.col("ledger") == ledger).select(*SCHEMAS[name].names).write.parquet(tables[name])
    publish_version(spark, warehouse, version, tables)
    return ledgers


def adjust_fee_summaries(
    spark: SparkSession,
    location: str,
    warehouse: str,
    source: str = DEFAULT_SOURCE,
    min_year: int = DEFAULT_MIN_YEAR,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
    actor: str = DEFAULT_ACTOR,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Reflag unbilled time and carry only what that changes into the stored fee summaries.

    The ledgers are not added up again, so summaries that were stale stay so.
    Returns the summary rows that were adjusted, as they are now.  The reflagged
    unbilled time and both summaries are published together; a second run
    adjusts nothing.
    """
    base, new = Tables(spark, location), _NewVersion(spark, location, warehouse)
    files = new.files
    linked = stage(hit_details(base.time_link, files["time_entry"].read(), base.matter, source, agreements))
    period = stage(summary_adjustments(files["unbilled_time"].read(), linked, base.matter, agreements))
    wrong = files["unbilled_time"].rows().join(linked, "detail_id", "left_semi").where("not (billable_flag <=> 'N')")
    new.rewrite("unbilled_time", wrong, lambda rows: reflag_by_detail(rows, linked, with_change=True))
    adjusted = []
    for summary, name, keys, changes in (
        ("period", "fee_period_summary", PERIOD_KEYS, period.where(F.col("period_year") >= min_year)),
        ("itd", "fee_itd_summary", ITD_KEYS, period),
    ):
        adjust = partial(adjust_summary, adjustments=changes, keys=keys)
        rows = stage(adjust(files[name].rows()).where("__changed"))
        new.rewrite(name, rows, adjust)
        types = SCHEMAS["fee_period_summary"]
        shown = (F.col(k) if k in keys else F.lit(None).cast(types[k].dataType).alias(k) for k in PERIOD_KEYS)
        adjusted.append(rows.select(F.lit(summary).alias("summary"), *shown, *MEASURE_NAMES))
    new.publish(actor, run_ts or _now())
    return adjusted[0].unionByName(adjusted[1])
