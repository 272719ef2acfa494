"""Billable-time repair: reflag in-scope time and refresh the fee summaries.

Time recorded through one entry app on non-billable or pro-bono matters is
sometimes flagged billable.  The repair flags it ``N`` in three places -- the
time entries, the time-batch details linked to them and the unbilled time -- and
then recomputes the stored period and inception-to-date fee summaries from the
repaired unbilled time and the (never changed) billed time.  Every step returns
a new snapshot; nothing is updated in place.

The three measures of a fee summary:

* ``billable_hours``: hours to bill of rows flagged ``Y``, 0 for other rows;
* ``nonbillable_hours``: actual hours of rows flagged ``N``, 0 for other rows;
* ``fee_value``: the amount of every row.

Nulls are skipped and a sum over nulls only is null.  Flags compare ignoring
case and trailing blanks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.keys import ci_key
from ledgerkit.functions.text import moment
from ledgerkit.operators.scope import (
    DEFAULT_AGREEMENTS,
    DEFAULT_SOURCE,
    distinct_entries,
    distinct_links,
    in_scope_entries,
    in_scope_links,
    nonbillable_matters,
    source_matches,
)
from ledgerkit.schemas import HOURS, LEDGER_COLUMNS, MONEY

PERIOD_KEYS = ("matter_id", "period_year", "period_nbr", "timekeeper_id", "task_code", "activity_code")
ITD_KEYS = ("matter_id", "timekeeper_id")
MEASURE_NAMES = ("billable_hours", "nonbillable_hours", "fee_value")
DEFAULT_MIN_YEAR = 2019
LEDGER_NAMES = tuple(name for name, _ in LEDGER_COLUMNS)


def _flag_is(value: str) -> Column:
    return ci_key("billable_flag") == F.lit(value)


def _nb_marker(matter: DataFrame, agreements: Sequence[str]) -> DataFrame:
    return nonbillable_matters(matter, agreements).select("matter_id", F.lit(True).alias("__nb"))


def reflag_time_entries(
    time_entry: DataFrame,
    matter: DataFrame,
    source: str = DEFAULT_SOURCE,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
    with_change: bool = False,
) -> DataFrame:
    """Distinct time entries with in-scope entries flagged ``N``.

    Hours and amounts stay as they are.  With ``with_change`` a boolean
    ``__changed`` column tells whether the flag differs from the stored one.
    """
    return flag_entries(distinct_entries(time_entry), matter, source, agreements, with_change)


def flag_entries(
    entries: DataFrame,
    matter: DataFrame,
    source: str = DEFAULT_SOURCE,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
    with_change: bool = False,
) -> DataFrame:
    """:func:`reflag_time_entries` for entries of which none is repeated, without a shuffle of whole rows."""
    joined = entries.join(_nb_marker(matter, agreements), "matter_id", "left")
    hit = F.coalesce(F.col("__nb"), F.lit(False)) & source_matches(source)
    new_flag = F.when(hit, F.lit("N")).otherwise(F.col("billable_flag"))
    cols = [new_flag.alias(c) if c == "billable_flag" else F.col(c) for c in entries.columns]
    if with_change:
        cols.append((~new_flag.eqNullSafe(F.col("billable_flag"))).alias("__changed"))
    return joined.select(cols)


def hit_details(
    time_link: DataFrame,
    time_entry: DataFrame,
    matter: DataFrame,
    source: str = DEFAULT_SOURCE,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
) -> DataFrame:
    """Distinct detail ids linked to an in-scope entry."""
    return in_scope_links(time_link, time_entry, matter, source, agreements).select("detail_id").distinct()


def hit_batch_details(batch_detail: DataFrame, linked: DataFrame) -> DataFrame:
    """The hit detail ids that have a batch detail of record type 1 or 2."""
    typed = batch_detail.filter(F.col("record_type").isin(1, 2)).select("detail_id")
    return linked.join(typed, "detail_id", "left_semi")


def reflag_by_detail(table: DataFrame, hit_ids: DataFrame, with_change: bool = False) -> DataFrame:
    """``table`` with the rows of the hit detail ids flagged ``N``."""
    marked = hit_ids.select("detail_id").distinct().select("detail_id", F.lit(True).alias("__hit"))
    joined = table.join(marked, "detail_id", "left")
    new_flag = F.when(F.col("__hit"), F.lit("N")).otherwise(F.col("billable_flag"))
    cols = [new_flag.alias(c) if c == "billable_flag" else F.col(c) for c in table.columns]
    if with_change:
        cols.append((~new_flag.eqNullSafe(F.col("billable_flag"))).alias("__changed"))
    return joined.select(cols)


def reflag_batch_details(
    batch_detail: DataFrame,
    time_link: DataFrame,
    time_entry: DataFrame,
    matter: DataFrame,
    source: str = DEFAULT_SOURCE,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
    with_change: bool = False,
    linked: DataFrame | None = None,
) -> DataFrame:
    """Batch details flagged ``N`` on every row of a hit detail id.

    An id is hit when a link ties it to an in-scope entry and the id has a row
    of record type 1 or 2; then all its rows change, whatever their type.
    ``linked`` may pass in the :func:`hit_details` already computed.
    """
    if linked is None:
        linked = hit_details(time_link, time_entry, matter, source, agreements)
    return reflag_by_detail(batch_detail, hit_batch_details(batch_detail, linked), with_change)


def reflag_unbilled_time(
    unbilled_time: DataFrame,
    time_link: DataFrame,
    time_entry: DataFrame,
    matter: DataFrame,
    source: str = DEFAULT_SOURCE,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
    with_change: bool = False,
    linked: DataFrame | None = None,
) -> DataFrame:
    """Unbilled time flagged ``N`` where a link ties the row to an in-scope entry.

    Several links, or several entries on one detail, still give one row.
    ``linked`` may pass in the :func:`hit_details` already computed.
    """
    hit = linked if linked is not None else hit_details(time_link, time_entry, matter, source, agreements)
    return reflag_by_detail(unbilled_time, hit, with_change)


def time_ledger(unbilled_time: DataFrame, billed_time: DataFrame) -> DataFrame:
    """Unbilled (ledger ``U``) and billed (``B``) time stacked, repeats kept.

    Billed rows carry their working timekeeper; unbilled rows have no bill.
    """
    unbilled = unbilled_time.select(
        F.lit("U").alias("ledger"), *LEDGER_NAMES, F.lit(None).cast("bigint").alias("bill_nbr")
    )
    billed = billed_time.select(F.lit("B").alias("ledger"), *LEDGER_NAMES, "bill_nbr")
    return unbilled.unionByName(billed)


def _measures() -> list[Column]:
    zero = F.lit(0).cast(HOURS)
    return [
        F.sum(F.when(_flag_is("Y"), F.col("hours_to_bill")).otherwise(zero)).cast(HOURS).alias("billable_hours"),
        F.sum(F.when(_flag_is("N"), F.col("actual_hours")).otherwise(zero)).cast(HOURS).alias("nonbillable_hours"),
        F.sum("amount").cast(MONEY).alias("fee_value"),
    ]


def _nonbillable_ledger(
    unbilled_time: DataFrame, billed_time: DataFrame, matter: DataFrame, agreements: Sequence[str]
) -> DataFrame:
    ledger = time_ledger(unbilled_time, billed_time)
    return ledger.join(nonbillable_matters(matter, agreements).select("matter_id"), "matter_id", "left_semi")


def period_fee_totals(
    unbilled_time: DataFrame,
    billed_time: DataFrame,
    matter: DataFrame,
    min_year: int = DEFAULT_MIN_YEAR,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
) -> DataFrame:
    """The three measures per (matter, year, period, timekeeper, task, activity)
    over unbilled and billed time of non-billable matters from ``min_year`` on.

    A null task or activity is a group of its own.  The year filter and the
    semi join are pushed below the union into both ledger scans, and Spark
    aggregates each partition before the shuffle.
    """
    ledger = _nonbillable_ledger(unbilled_time, billed_time, matter, agreements)
    return ledger.filter(F.col("period_year") >= F.lit(min_year)).groupBy(*PERIOD_KEYS).agg(*_measures())


def itd_fee_totals(
    unbilled_time: DataFrame,
    billed_time: DataFrame,
    matter: DataFrame,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
) -> DataFrame:
    """The three measures per (matter, timekeeper) of any year."""
    ledger = _nonbillable_ledger(unbilled_time, billed_time, matter, agreements)
    return ledger.groupBy(*ITD_KEYS).agg(*_measures())


def wip_totals(unbilled_time: DataFrame) -> DataFrame:
    """Work in progress per (matter, timekeeper): hours to bill and amount, any flag."""
    return unbilled_time.groupBy(*ITD_KEYS).agg(
        F.sum("hours_to_bill").cast(HOURS).alias("wip_hours"),
        F.sum("amount").cast(MONEY).alias("wip_amount"),
    )


def _merge(
    summary: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    null_safe: bool,
    billable_as_nonbillable: bool,
    with_change: bool,
) -> DataFrame:
    t = totals.select(
        *[F.col(k).alias(f"__t_{k}") for k in keys],
        *[F.col(m).alias(f"__t_{m}") for m in MEASURE_NAMES],
        F.lit(True).alias("__hit"),
    )
    if null_safe:
        cond = [summary[k].eqNullSafe(t[f"__t_{k}"]) for k in keys]
    else:
        cond = [summary[k] == t[f"__t_{k}"] for k in keys]
    joined = summary.join(t, cond, "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    sources = {
        "billable_hours": "__t_billable_hours",
        "nonbillable_hours": "__t_billable_hours" if billable_as_nonbillable else "__t_nonbillable_hours",
        "fee_value": "__t_fee_value",
    }
    new = {m: F.when(hit, F.col(sources[m])).otherwise(F.col(m)) for m in MEASURE_NAMES}
    cols = [new[c].alias(c) if c in new else F.col(c) for c in summary.columns]
    if with_change:
        differs = F.lit(False)
        for m in MEASURE_NAMES:
            differs = differs | ~new[m].eqNullSafe(F.col(m))
        cols.append(differs.alias("__changed"))
    return joined.select(cols)


def merge_period_summary(
    summary: DataFrame, totals: DataFrame, literal: bool = False, with_change: bool = False
) -> DataFrame:
    """Stored period summaries with matched rows refreshed from ``totals``.

    A row matching a total on all six keys -- nulls equal -- takes the total's
    three measures, a null total included; other rows keep their values and no
    row is added.  ``literal=True`` gives the literal refresh:
    keys must be equal and non-null, and the billable total is stored in both
    hour columns.
    """
    return _merge(summary, totals, PERIOD_KEYS, not literal, literal, with_change)


def merge_itd_summary(
    summary: DataFrame, totals: DataFrame, literal: bool = False, with_change: bool = False
) -> DataFrame:
    """Stored inception-to-date summaries with matched rows refreshed.

    ``literal=True`` gives the literal refresh, which stores the billable
    total in both hour columns.
    """
    return _merge(summary, totals, ITD_KEYS, True, literal, with_change)


def summary_adjustments(
    unbilled_time: DataFrame, hit_ids: DataFrame, matter: DataFrame, agreements: Sequence[str] = DEFAULT_AGREEMENTS
) -> DataFrame:
    """What the reflagging of unbilled time changes in the fee summaries, per key of the period summary.

    Rows of hit detail ids on non-billable matters that are not flagged ``N`` yet
    lose their billable hours, if flagged ``Y``, and gain non-billable ones.
    """
    zero = F.lit(0).cast(HOURS)
    changed = (
        unbilled_time.where(~F.coalesce(_flag_is("N"), F.lit(False)))
        .join(hit_ids.select("detail_id").distinct(), "detail_id", "left_semi")
        .join(nonbillable_matters(matter, agreements).select("matter_id"), "matter_id", "left_semi")
    )
    return changed.groupBy(*PERIOD_KEYS).agg(
        F.sum(F.when(_flag_is("Y"), F.coalesce("hours_to_bill", zero)).otherwise(zero)).alias("fewer"),
        F.sum(F.coalesce("actual_hours", zero)).alias("more"),
    )


def adjust_summary(summary: DataFrame, adjustments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored summaries with the adjustments of their keys, nulls equal, and ``__changed``, whether there were any."""
    changes = adjustments.groupBy(*(F.col(k).alias(f"__a_{k}") for k in keys)).agg(
        F.sum("fewer").alias("__fewer"), F.sum("more").alias("__more")
    )
    joined = summary.join(changes, [summary[k].eqNullSafe(changes[f"__a_{k}"]) for k in keys], "left")
    met, zero = F.col("__more").isNotNull(), F.lit(0).cast(HOURS)
    new = {
        "billable_hours": (F.coalesce("billable_hours", zero) - F.col("__fewer")).cast(HOURS),
        "nonbillable_hours": (F.coalesce("nonbillable_hours", zero) + F.col("__more")).cast(HOURS),
    }
    columns = [F.when(met, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in summary.columns]
    return joined.select(*columns, met.alias("__changed"))


@dataclass
class RepairResult:
    """The five rewritten tables of one repair, each with a ``__changed`` column."""

    time_entry: DataFrame
    batch_detail: DataFrame
    unbilled_time: DataFrame
    fee_period_summary: DataFrame
    fee_itd_summary: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "time_entry": self.time_entry,
            "batch_detail": self.batch_detail,
            "unbilled_time": self.unbilled_time,
            "fee_period_summary": self.fee_period_summary,
            "fee_itd_summary": self.fee_itd_summary,
        }

    def outputs(self) -> dict[str, DataFrame]:
        """The tables to write, without the change marker."""
        return {name: df.drop("__changed") for name, df in self.tables().items()}

    def change_counts(self) -> DataFrame:
        """One row per rewritten table: table_name, rows written and rows changed."""
        parts = [
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("__changed")).alias("changed"),
            )
            for name, df in self.tables().items()
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def repair_billable_time(
    time_entry: DataFrame,
    matter: DataFrame,
    time_link: DataFrame,
    batch_detail: DataFrame,
    unbilled_time: DataFrame,
    billed_time: DataFrame,
    fee_period_summary: DataFrame,
    fee_itd_summary: DataFrame,
    source: str = DEFAULT_SOURCE,
    min_year: int = DEFAULT_MIN_YEAR,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
    linked: DataFrame | None = None,
    repaired_unbilled: DataFrame | None = None,
) -> RepairResult:
    """Plan the whole repair as five lazy snapshots.

    The summaries are recomputed from the *repaired* unbilled time and the
    unchanged billed time; billed time itself is never rewritten (its bills must
    be unposted first).  A second repair over the result changes nothing.  A job
    may pass the hit detail ids (``linked``) and the repaired unbilled time it has
    already materialized, so each is computed once.
    """
    if linked is None:
        linked = hit_details(time_link, time_entry, matter, source, agreements)
    entries = reflag_time_entries(time_entry, matter, source, agreements, with_change=True)
    details = reflag_batch_details(batch_detail, time_link, time_entry, matter, source, agreements, True, linked)
    unbilled = reflag_unbilled_time(unbilled_time, time_link, time_entry, matter, source, agreements, True, linked)
    if repaired_unbilled is None:
        repaired_unbilled = unbilled.drop("__changed")
    period = merge_period_summary(
        fee_period_summary,
        period_fee_totals(repaired_unbilled, billed_time, matter, min_year, agreements),
        with_change=True,
    )
    itd = merge_itd_summary(
        fee_itd_summary,
        itd_fee_totals(repaired_unbilled, billed_time, matter, agreements),
        with_change=True,
    )
    return RepairResult(entries, details, unbilled, period, itd)


def audit_rows(change_counts: DataFrame, actor: str, run_ts: dt.datetime) -> DataFrame:
    """Audit-log rows of one run: ``<table>: <n> rows changed`` per rewritten table."""
    return change_counts.select(
        moment(run_ts).alias("logged_at"),
        F.lit(actor).alias("actor"),
        F.concat(
            F.col("table_name"), F.lit(": "), F.col("changed").cast("string"), F.lit(" rows changed")
        ).alias("comment"),
    )


def _drift(
    stored: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    s = stored.select(
        *[F.col(k).alias(f"__s_{k}") for k in keys],
        *[F.col(m).alias(f"stored_{m}") for m in MEASURE_NAMES],
        F.lit(True).alias("__has_stored"),
    )
    t = totals.select(
        *[F.col(k).alias(f"__t_{k}") for k in keys],
        *[F.col(m).alias(f"total_{m}") for m in MEASURE_NAMES],
        F.lit(True).alias("__has_total"),
    )
    joined = s.join(t, [s[f"__s_{k}"].eqNullSafe(t[f"__t_{k}"]) for k in keys], "full")
    differs = F.lit(False)
    for m in MEASURE_NAMES:
        differs = differs | ~F.col(f"stored_{m}").eqNullSafe(F.col(f"total_{m}"))
    status = (
        F.when(F.col("__has_stored").isNull(), F.lit("missing_row"))
        .when(F.col("__has_total").isNull(), F.lit("no_time"))
        .when(differs, F.lit("differs"))
    )
    return (
        joined.select(
            *[F.coalesce(F.col(f"__s_{k}"), F.col(f"__t_{k}")).alias(k) for k in keys],
            status.alias("status"),
            *[F.col(f"stored_{m}") for m in MEASURE_NAMES],
            *[F.col(f"total_{m}") for m in MEASURE_NAMES],
        )
        .filter(F.col("status").isNotNull())
    )


def period_summary_drift(
    fee_period_summary: DataFrame,
    unbilled_time: DataFrame,
    billed_time: DataFrame,
    matter: DataFrame,
    min_year: int = DEFAULT_MIN_YEAR,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
) -> DataFrame:
    """Stored period summaries that disagree with totals recomputed from the ledgers.

    Status ``missing_row`` (a total with no stored row), ``no_time`` (a stored row
    with no total) or ``differs`` (a measure differs, null differing from a value).
    Only stored rows of non-billable matters from ``min_year`` on take part.
    """
    stored = fee_period_summary.filter(F.col("period_year") >= F.lit(min_year)).join(
        nonbillable_matters(matter, agreements).select("matter_id"), "matter_id", "left_semi"
    )
    totals = period_fee_totals(unbilled_time, billed_time, matter, min_year, agreements)
    return _drift(stored, totals, PERIOD_KEYS)


def itd_summary_drift(
    fee_itd_summary: DataFrame,
    unbilled_time: DataFrame,
    billed_time: DataFrame,
    matter: DataFrame,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
) -> DataFrame:
    """Stored inception-to-date summaries that disagree with recomputed totals."""
    stored = fee_itd_summary.join(
        nonbillable_matters(matter, agreements).select("matter_id"), "matter_id", "left_semi"
    )
    totals = itd_fee_totals(unbilled_time, billed_time, matter, agreements)
    return _drift(stored, totals, ITD_KEYS)


def repair_impact_preview(
    time_entry: DataFrame,
    matter: DataFrame,
    time_link: DataFrame,
    unbilled_time: DataFrame,
    source: str = DEFAULT_SOURCE,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
) -> DataFrame:
    """Per matter with in-scope time: entries in scope, entries and hours the
    repair would reflag, and unbilled rows it would reflag."""
    entries = in_scope_entries(time_entry, matter, source, agreements)
    to_reflag = ~F.coalesce(_flag_is("N"), F.lit(False))
    per_matter = entries.groupBy("matter_id").agg(
        F.count(F.lit(1)).alias("in_scope_entries"),
        F.count_if(to_reflag).alias("entries_to_reflag"),
        F.coalesce(
            F.sum(F.when(to_reflag, F.col("hours_to_bill"))), F.lit(0)
        ).cast(HOURS).alias("hours_reflagged"),
    )
    links = distinct_links(time_link).join(entries.select("entry_id", "matter_id"), "entry_id")
    unbilled_open = unbilled_time.filter(to_reflag).select("detail_id")
    unbilled_hits = (
        links.join(unbilled_open, "detail_id")
        .select("matter_id", "detail_id")
        .distinct()
        .groupBy("matter_id")
        .agg(F.count(F.lit(1)).alias("unbilled_to_reflag"))
    )
    return per_matter.join(unbilled_hits, "matter_id", "left").select(
        "matter_id",
        "in_scope_entries",
        "entries_to_reflag",
        "hours_reflagged",
        F.coalesce(F.col("unbilled_to_reflag"), F.lit(0)).cast("bigint").alias("unbilled_to_reflag"),
    )


def time_link_orphans(
    time_link: DataFrame,
    time_entry: DataFrame,
    batch_detail: DataFrame,
    unbilled_time: DataFrame,
    billed_time: DataFrame,
) -> DataFrame:
    """Distinct links whose entry or whose detail exists nowhere."""
    links = distinct_links(time_link)
    entries = time_entry.select("entry_id").distinct().withColumn("__entry", F.lit(True))
    details = (
        batch_detail.select("detail_id")
        .unionByName(unbilled_time.select("detail_id"))
        .unionByName(billed_time.select("detail_id"))
        .distinct()
        .withColumn("__detail", F.lit(True))
    )
    joined = links.join(entries, "entry_id", "left").join(details, "detail_id", "left")
    return (
        joined.select(
            "entry_id",
            "detail_id",
            F.col("__entry").isNull().alias("missing_entry"),
            F.col("__detail").isNull().alias("missing_detail"),
        )
        .filter(F.col("missing_entry") | F.col("missing_detail"))
    )


def billable_flag_conflicts(
    time_link: DataFrame,
    time_entry: DataFrame,
    batch_detail: DataFrame,
    unbilled_time: DataFrame,
    billed_time: DataFrame,
) -> DataFrame:
    """Links whose entry and detail row carry different flags, one row per detail row.

    A repair that stopped halfway leaves such pairs.  A missing flag equals a
    missing one and differs from every value.
    """
    flag = F.col("billable_flag").alias("detail_flag")
    none = F.lit(None).cast("int").alias("record_type")
    rows = batch_detail.select(F.lit("batch_detail").alias("table_name"), "detail_id", "record_type", flag)
    for name, ledger in (("unbilled_time", unbilled_time), ("billed_time", billed_time)):
        rows = rows.unionByName(ledger.select(F.lit(name).alias("table_name"), "detail_id", none, flag))
    entries = time_entry.select("entry_id", F.col("billable_flag").alias("entry_flag")).distinct()
    return (
        distinct_links(time_link)
        .join(entries, "entry_id")
        .join(rows, "detail_id")
        .where(~ci_key("entry_flag").eqNullSafe(ci_key("detail_flag")))
        .select("table_name", "entry_id", "detail_id", "record_type", "entry_flag", "detail_flag")
    )


def latest_matter_activity(
    matter: DataFrame, time_entry: DataFrame, as_of: dt.date = dt.date(2022, 8, 31)
) -> DataFrame:
    """Per matter, the latest entry date on or before ``as_of``, else its opening date."""
    last = (
        time_entry.filter(F.col("entry_date") <= F.lit(as_of))
        .groupBy("matter_id")
        .agg(F.max("entry_date").alias("__last"))
    )
    return matter.select("matter_id", "opened_on").join(last, "matter_id", "left").select(
        "matter_id",
        F.coalesce(F.col("__last"), F.col("opened_on")).alias("last_activity"),
        F.col("__last").isNull().alias("from_fallback"),
    )
