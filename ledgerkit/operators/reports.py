"""Review reports around a billable-time repair.

* the affected-bills report: bills holding in-scope time, for the reviewer to
  unpost before the repair;
* the time-entry listing, taken before and after a repair, and the multiset
  difference of the two;
* bill exclusion lists a reviewer can supply.

Codes display as the firm shows them: an all-digit code loses leading zeros
down to 4 characters for clients and 6 for matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.keys import ci_key, display_code
from ledgerkit.functions.text import listing_narrative, mmddyyyy
from ledgerkit.operators.scope import (
    DEFAULT_AGREEMENTS,
    DEFAULT_SOURCE,
    distinct_links,
    in_scope_entries,
    in_scope_links,
)

CLIENT_CODE_WIDTH = 4
MATTER_CODE_WIDTH = 6

LISTING_COLUMNS = (
    "client_code",
    "matter_code",
    "agreement",
    "entry_date",
    "timekeeper_id",
    "billable_flag",
    "actual_hours",
    "hours_to_bill",
    "amount",
    "bill_nbr",
    "narrative",
    "status_label",
    "source",
)


def exclude_bills(billed_time: DataFrame, bill_flags: DataFrame, bill_marks: DataFrame) -> DataFrame:
    """Billed time without bills flagged ``N`` in ``bill_flags`` *and* listed in ``bill_marks``.

    A bill flagged ``N`` but not marked, or marked but never flagged ``N``, stays.
    """
    flagged = bill_flags.filter(ci_key("billable_flag") == F.lit("N")).select("bill_nbr")
    dropped = flagged.join(bill_marks.select("bill_nbr"), "bill_nbr", "left_semi").distinct()
    return billed_time.join(dropped, "bill_nbr", "left_anti").select(*billed_time.columns)


def unpost_bills(
    billed_time: DataFrame,
    unbilled_time: DataFrame,
    time_link: DataFrame,
    time_entry: DataFrame,
    matter: DataFrame,
    source: str = DEFAULT_SOURCE,
    bill_flags: DataFrame | None = None,
    bill_marks: DataFrame | None = None,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
) -> DataFrame:
    """Both ledgers as they stand once every bill with in-scope time is taken back.

    All rows of such a bill become unbilled, whatever their own matter or entry;
    bills flagged ``N`` and marked are spared.  ``ledger`` is ``U`` or ``B``, and
    ``unposted_from`` the bill a row was taken from.  No row is lost or merged.
    """
    billed = billed_time
    if bill_flags is not None and bill_marks is not None:
        billed = exclude_bills(billed_time, bill_flags, bill_marks)
    links = in_scope_links(time_link, time_entry, matter, source, agreements).select("detail_id")
    bills = billed.join(links, "detail_id", "left_semi").select(F.col("bill_nbr").alias("unposted_from")).distinct()
    taken = F.col("unposted_from").isNotNull()
    rest = [c for c in unbilled_time.columns if c != "detail_id"]
    from_billed = billed_time.join(bills, F.col("bill_nbr") == F.col("unposted_from"), "left").select(
        F.when(taken, "U").otherwise("B").alias("ledger"),
        "detail_id",
        "unposted_from",
        *rest,
        *(F.when(~taken, F.col(c)).alias(c) for c in ("bill_nbr", "bill_date")),
    )
    stored = unbilled_time.select(F.lit("U").alias("ledger"), "detail_id", *rest)
    return from_billed.unionByName(stored, allowMissingColumns=True)


def _matter_codes(matter: DataFrame, client: DataFrame) -> DataFrame:
    return matter.select("matter_id", "client_id", "matter_code", "agreement").join(
        client.select("client_id", "client_code"), "client_id"
    )


def affected_bills(
    billed_time: DataFrame,
    time_link: DataFrame,
    time_entry: DataFrame,
    matter: DataFrame,
    client: DataFrame,
    source: str = DEFAULT_SOURCE,
    bill_flags: DataFrame | None = None,
    bill_marks: DataFrame | None = None,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
) -> DataFrame:
    """Bills holding in-scope time, with the number of joined in-scope rows per bill.

    Scope follows the *entry's* matter; the codes shown are those of the billed
    row's matter and its client.  ``total_entries`` counts joined rows, not
    distinct entries.  In-scope links are counted per detail first, so the
    shuffle to the billed rows carries one row per detail.
    """
    billed = billed_time
    if bill_flags is not None and bill_marks is not None:
        billed = exclude_bills(billed_time, bill_flags, bill_marks)
    per_detail = (
        in_scope_links(time_link, time_entry, matter, source, agreements)
        .groupBy("detail_id")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    rows = billed.select("detail_id", "matter_id", "bill_nbr", "bill_date").join(per_detail, "detail_id")
    coded = rows.join(_matter_codes(matter, client), "matter_id")
    return coded.groupBy(
        display_code("client_code", CLIENT_CODE_WIDTH).alias("client_code"),
        display_code("matter_code", MATTER_CODE_WIDTH).alias("matter_code"),
        F.col("bill_nbr"),
        mmddyyyy("bill_date").alias("bill_date"),
    ).agg(F.sum("__n").cast("bigint").alias("total_entries"))


def status_label(status: str = "status"):
    s = F.col(status)
    return (
        F.when(s < 7, F.lit("Draft"))
        .when(s == 7, F.lit("Posted"))
        .when(s == 8, F.lit("On Prebill"))
        .otherwise(F.lit("Billed"))
    )


def time_entry_listing(
    time_entry: DataFrame,
    time_link: DataFrame,
    billed_time: DataFrame,
    matter: DataFrame,
    client: DataFrame,
    source: str = DEFAULT_SOURCE,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
) -> DataFrame:
    """Row-level listing of in-scope entries, one row per (entry, link, billed row).

    Entries need a matter and a client; links and billed rows may be missing,
    and a missing billed row shows bill number ``''``.  Narratives are cut to
    1,500 characters with line feeds turned into spaces.
    """
    entries = in_scope_entries(time_entry, matter, source, agreements).join(
        _matter_codes(matter, client), "matter_id"
    )
    linked = entries.join(distinct_links(time_link), "entry_id", "left")
    billed = billed_time.select("detail_id", F.col("bill_nbr").alias("__bill"))
    listed = linked.join(billed, "detail_id", "left")
    return listed.select(
        display_code("client_code", CLIENT_CODE_WIDTH).alias("client_code"),
        display_code("matter_code", MATTER_CODE_WIDTH).alias("matter_code"),
        "agreement",
        mmddyyyy("entry_date").alias("entry_date"),
        "timekeeper_id",
        "billable_flag",
        "actual_hours",
        "hours_to_bill",
        "amount",
        F.coalesce(F.col("__bill").cast("string"), F.lit("")).alias("bill_nbr"),
        listing_narrative("narrative").alias("narrative"),
        status_label().alias("status_label"),
        "source",
    )


def audit_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows a change removed or added, compared as multisets on all columns.

    A row found k times before and j times after appears |k - j| times, tagged
    ``removed`` when k > j and ``added`` when j > k.  Both sides are stacked with
    weights +1 and -1 and summed per distinct row in one aggregation, which
    Spark combines map-side before the shuffle.
    """
    cols = before.columns
    stacked = before.select(*cols, F.lit(1).alias("__w")).unionByName(
        after.select(*cols, F.lit(-1).alias("__w"))
    )
    net = stacked.groupBy(*cols).agg(F.sum("__w").alias("__n")).filter(F.col("__n") != 0)
    change = F.when(F.col("__n") > 0, F.lit("removed")).otherwise(F.lit("added"))
    copies = F.explode(F.array_repeat(F.lit(1), F.abs(F.col("__n")).cast("int")))
    return net.select(change.alias("change"), *cols, copies.alias("__copy")).drop("__copy")
