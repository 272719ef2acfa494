"""Typing the invoice feed's text fields.

The feed arrives as text.  A value *parses* as a number when it is an optional
sign, digits with at most one decimal point and an optional exponent, with outer
blanks allowed; thousands separators, currency signs and parentheses fail.  The
lenient rule used for profiling also accepts those three.  Parsed numbers are
``decimal(19,4)``; Spark's cast rounds half away from zero, and a decimal cast,
unlike a double cast, rejects ``NaN`` and ``1d``.

A value parses as a date in ``M/d/yyyy``, ``yyyy-MM-dd`` or ``M/d/yy`` (years
50-99 are 19yy, others 20yy) when it names a real day.  ANSI mode is on, so every
conversion goes through a ``try_`` form and a bad value becomes null instead of
failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.keys import _col, plain_name

MONEY = "decimal(19,4)"

_DIGITS = r"(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
STRICT_NUMBER = r"^\s*[+-]?" + _DIGITS + r"\s*$"
_GROUPED = r"(\d{1,3}(,\d{3})+(\.\d*)?|\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
LENIENT_NUMBER = (
    r"^\s*(\(\s*\$?" + _GROUPED + r"\s*\)|[+-]?\$?" + _GROUPED + r"|\$[+-]" + _GROUPED + r")\s*$"
)

_US = r"^\d{1,2}/\d{1,2}/(\d{2}|\d{4})$"
_ISO = r"^\d{4}-\d{2}-\d{2}$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _number_sql(name: str) -> str:
    return (
        f"CASE WHEN {name} RLIKE r'{STRICT_NUMBER}' "
        f"THEN try_cast(regexp_replace({name}, r'^\\s+|\\s+$', '') AS {MONEY}) END"
    )


def _date_sql(name: str) -> str:
    year4 = f"regexp_replace(regexp_replace({name}, r'/([5-9][0-9])$', '/19$1'), r'/([0-4][0-9])$', '/20$1')"
    return (
        f"CASE WHEN {name} RLIKE r'{_US}' THEN try_to_date({year4}, 'M/d/yyyy') "
        f"WHEN {name} RLIKE r'{_ISO}' THEN try_to_date({name}, 'yyyy-MM-dd') END"
    )


def parse_number(c: Column | str) -> Column:
    """The value as ``decimal(19,4)`` when it parses strictly, else null."""
    name = plain_name(c)
    if name:
        return F.expr(_number_sql(name))
    c = _col(c)
    return F.when(c.rlike(STRICT_NUMBER), _strip(c).try_cast(MONEY))


def number_ok(c: Column | str) -> Column:
    """True when the value parses strictly (never null)."""
    name = plain_name(c)
    if name:
        return F.expr(f"({_number_sql(name)}) IS NOT NULL")
    return F.coalesce(parse_number(c).isNotNull(), F.lit(False))


def parse_number_lenient(c: Column | str) -> Column:
    """Parse also ``$1,234.50`` and ``(12.00)`` (negative)."""
    c = _col(c)
    s = _strip(c)
    negative = s.startswith("(")
    body = F.regexp_replace(s, r"[()$,\s]", "")
    value = body.try_cast(MONEY)
    return F.when(c.rlike(LENIENT_NUMBER), F.when(negative, -value).otherwise(value))


def lenient_number_ok(c: Column | str) -> Column:
    return F.coalesce(parse_number_lenient(c).isNotNull(), F.lit(False))


def _four_digit_year(c: Column) -> Column:
    """``M/d/yy`` to ``M/d/yyyy``: years 50-99 are 19yy, others 20yy."""
    c = F.regexp_replace(c, r"/([5-9][0-9])$", "/19$1")
    return F.regexp_replace(c, r"/([0-4][0-9])$", "/20$1")


def parse_date(c: Column | str) -> Column:
    """The value as a date when it matches one of the three layouts and names a
    real day, else null.  The layout is checked first, so the lenient width of
    Spark's date patterns never admits other shapes."""
    name = plain_name(c)
    if name:
        return F.expr(_date_sql(name))
    c = _col(c)
    return F.when(c.rlike(_US), F.try_to_date(_four_digit_year(c), "M/d/yyyy")).when(
        c.rlike(_ISO), F.try_to_date(c, "yyyy-MM-dd")
    )


def date_ok(c: Column | str) -> Column:
    """True when the value parses as a date (never null)."""
    name = plain_name(c)
    if name:
        return F.expr(f"({_date_sql(name)}) IS NOT NULL")
    return F.coalesce(parse_date(c).isNotNull(), F.lit(False))


def coerce_columns(df: DataFrame, dates: Sequence[str] = (), numbers: Sequence[str] = (), lenient: bool = False) -> DataFrame:
    """Type text columns in place: ``dates`` to dates, ``numbers`` to
    ``decimal(19,4)``; values that do not parse become null.  ``lenient`` also
    accepts thousands separators, a leading ``$`` and parentheses for negatives."""
    cols = {c: parse_date(c) for c in dates}
    for c in numbers:
        cols[c] = parse_number_lenient(c) if lenient else parse_number(c)
    return df.withColumns(cols) if cols else df
