"""Text shaping for listings, imported records and narrative mining."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.keys import _col

LISTING_NARRATIVE_CHARS = 1500

# Fields the narrative miner pulls by default: output column -> pattern.
DEFAULT_NARRATIVE_PATTERNS = {
    "proceeding": "deposition|hearing|trial",
    "document": "motion|brief|memo",
}


def listing_narrative(c: Column | str, max_chars: int = LISTING_NARRATIVE_CHARS) -> Column:
    """A narrative as the time listing shows it.

    Cut to ``max_chars`` code points, then each line feed becomes one space.
    Carriage returns and tabs stay, as they do in the firm's listing.
    """
    return F.replace(F.substring(_col(c), 1, max_chars), F.lit("\n"), F.lit(" "))


def moment(run_ts: dt.datetime) -> Column:
    """A fixed point in time; one without a time zone is in UTC, wherever the job is started."""
    return F.lit(run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def strip_apostrophes(c: Column | str) -> Column:
    """Imported memos, notes and narratives are stored without apostrophes."""
    return F.replace(_col(c), F.lit("'"), F.lit(""))


def mmddyyyy(c: Column | str) -> Column:
    return F.date_format(_col(c), "MM/dd/yyyy")


def format_money(c: Column | str) -> Column:
    """Money as the firm's reports show it: ``$1.40``, ``$-1.40``, two decimals
    rounded half away from zero, from the decimal value (never from text)."""
    return F.concat(F.lit("$"), _col(c).cast("decimal(19,2)").cast("string"))


def format_report(
    df: DataFrame,
    codes: Mapping[str, int] | None = None,
    dates: Sequence[str] = (),
    money: Sequence[str] = (),
) -> DataFrame:
    """Render report columns: codes to their display width, dates as
    ``MM/dd/yyyy`` text, money as ``$`` amounts."""
    from ledgerkit.functions.keys import display_code

    cols = {}
    for name, width in (codes or {}).items():
        cols[name] = display_code(name, width)
    for name in dates:
        cols[name] = mmddyyyy(name)
    for name in money:
        cols[name] = format_money(name)
    return df.withColumns(cols) if cols else df


def extract_fields(
    df: DataFrame,
    column: str,
    patterns: Mapping[str, str] = DEFAULT_NARRATIVE_PATTERNS,
    which: str = "last",
) -> DataFrame:
    """Add one column per pattern holding its last (or first) match.

    Matches are case-insensitive, non-overlapping and scanned left to right;
    the value is the text as written.  No match, or a null input, gives null.
    """
    if which not in ("last", "first"):
        raise ValueError("which must be 'last' or 'first'")
    position = F.lit(-1) if which == "last" else F.lit(1)
    cols = {}
    for name, pattern in patterns.items():
        matches = F.regexp_extract_all(F.col(column), F.lit(f"(?i)(?:{pattern})"), F.lit(0))
        cols[name] = F.try_element_at(matches, position)
    return df.withColumns(cols)
