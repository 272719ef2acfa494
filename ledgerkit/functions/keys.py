"""Comparison keys for codes and flags.

The firm's database compares text ignoring letter case and trailing blanks, and
matches client, matter and vendor codes on twelve zero-padded characters.  Spark
compares strings exactly, so every such comparison goes through one of these
keys.  All are plain column expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_WIDTH = 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_name(c: Column | str) -> str | None:
    """The quoted column name when ``c`` names a top-level column, else None.

    Helpers over a plain column are written as one SQL expression: Spark builds
    it in a single call instead of one call per function, which keeps the plan
    construction of wide rule sets fast.  The expression is the same either way.
    """
    if isinstance(c, str) and _NAME.match(c):
        return f"`{c}`"
    return None


_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def ci_key(c: Column | str) -> Column:
    """Key that ignores letter case and trailing blanks; leading blanks count."""
    name = plain_name(c)
    if name:
        return F.expr(f"upper(rtrim({name}))")
    return F.upper(F.rtrim(_col(c)))


def is_blank(c: Column | str) -> Column:
    """True for null or the empty string (never null itself)."""
    name = plain_name(c)
    if name:
        return F.expr(f"({name} IS NULL OR {name} = '')")
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def not_blank(c: Column | str) -> Column:
    return ~is_blank(c)


def code_key(c: Column | str, width: int = CODE_WIDTH) -> Column:
    """Join key of a client, matter or vendor code.

    The last ``width`` characters of ``width`` zeros followed by the code without
    trailing blanks, upper-cased: ``7`` and ``007`` share a key, and a code longer
    than the width keeps its last characters.  Blank codes get a null key, so they
    never match a master row.
    """
    name = plain_name(c)
    if name:
        return F.expr(
            f"CASE WHEN {name} IS NULL OR {name} = '' THEN CAST(NULL AS STRING) "
            f"ELSE upper(substring(concat('{'0' * width}', rtrim({name})), -{width}, {width})) END"
        )
    c = _col(c)
    padded = F.concat(F.lit("0" * width), F.rtrim(c))
    key = F.upper(F.substring(padded, -width, width))
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(key)


def display_code(c: Column | str, width: int) -> Column:
    """Display form of a stored code.

    An all-digit code loses leading zeros down to ``width`` characters but never a
    significant digit; any other code is shown as stored.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, r"^0+", "")
    return (
        F.when(~c.rlike(r"^[0-9]+$") | (F.length(c) <= width), c)
        .when(F.length(stripped) >= width, stripped)
        .otherwise(F.substring(c, -width, width))
    )
