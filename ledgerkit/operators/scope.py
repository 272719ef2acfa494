"""Which matters and time entries a billable-time repair touches.

A matter is non-billable when its billing agreement is one of ``agreements``
(by default ``N`` non-billable and ``B`` pro bono).  An entry is *in scope* when
its matter is non-billable and it was recorded through ``source``.  Both
comparisons ignore case and trailing blanks, leading blanks count and nulls
never match.  ``time_entry`` and ``time_link`` may hold identical repeated rows;
they count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.keys import ci_key

DEFAULT_AGREEMENTS = ("N", "B")
DEFAULT_SOURCE = "mobile"


def text_key(value: str) -> str:
    """The Python side of :func:`ci_key`: trailing spaces dropped, upper case."""
    return value.rstrip(" ").upper()


def agreement_is_nonbillable(agreements: Sequence[str] = DEFAULT_AGREEMENTS) -> Column:
    return F.coalesce(ci_key("agreement").isin([text_key(a) for a in agreements]), F.lit(False))


def source_matches(source: str = DEFAULT_SOURCE) -> Column:
    return F.coalesce(ci_key("source") == F.lit(text_key(source)), F.lit(False))


def nonbillable_matters(matter: DataFrame, agreements: Sequence[str] = DEFAULT_AGREEMENTS) -> DataFrame:
    """Matters whose billing agreement makes their time non-billable: (matter_id, agreement)."""
    return matter.filter(agreement_is_nonbillable(agreements)).select("matter_id", "agreement")


def distinct_entries(time_entry: DataFrame) -> DataFrame:
    """One row per entry id; repeated rows of an entry are identical copies."""
    return time_entry.dropDuplicates(["entry_id"])


def distinct_links(time_link: DataFrame) -> DataFrame:
    return time_link.select("entry_id", "detail_id").distinct()


def in_scope_entries(
    time_entry: DataFrame,
    matter: DataFrame,
    source: str = DEFAULT_SOURCE,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
) -> DataFrame:
    """Distinct in-scope entries with all their columns.

    The source filter and the semi join run before the de-duplication, so only
    in-scope rows are shuffled; copies are identical, so the order is safe.
    """
    scoped = time_entry.filter(source_matches(source)).join(
        nonbillable_matters(matter, agreements).select("matter_id"), "matter_id", "left_semi"
    )
    return distinct_entries(scoped)


def affected_entries(
    time_entry: DataFrame,
    matter: DataFrame,
    source: str = DEFAULT_SOURCE,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
) -> DataFrame:
    """Entries the repair would mark non-billable, of any date, status or flag."""
    return in_scope_entries(time_entry, matter, source, agreements).select(
        "entry_id", "matter_id", "status", "billable_flag"
    )


def in_scope_links(
    time_link: DataFrame,
    time_entry: DataFrame,
    matter: DataFrame,
    source: str = DEFAULT_SOURCE,
    agreements: Sequence[str] = DEFAULT_AGREEMENTS,
) -> DataFrame:
    """Distinct (entry_id, detail_id) links whose entry is in scope."""
    entries = in_scope_entries(time_entry, matter, source, agreements).select("entry_id")
    return distinct_links(time_link).join(entries, "entry_id", "left_semi")
