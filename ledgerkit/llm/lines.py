"""Column expressions for lines and words of whole texts, evaluated inside Spark's own engine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space as characters and as a pattern's class; words are what it parts.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it, also for each element of an array."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, other letters as they are; texts of ASCII alone take the faster function."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, letters, letters.lower()))


def split_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_keys(lines: Column) -> Column:
    """The lines without outer white space and A-Z lower-cased, so that copies in another case or indent are equal."""
    return F.transform(F.transform(lines, lambda x: F.btrim(x, F.lit(WHITE_SPACE))), ascii_lower)


def words_of(text: Column) -> Column:
    """The words of a text, parted by ASCII white space; null has none."""
    parts = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+")
    return F.filter(parts, lambda word: word != "")


def position_runs(positions: str) -> Column:
    """The runs (first, last) of neighbouring numbers in the column ``positions``, an ascending array."""
    return F.expr(
        "zip_with("
        f"filter({positions}, (x, i) -> i = 0 or {positions}[i - 1] <> x - 1),"
        f"filter({positions}, (x, i) -> i = size({positions}) - 1 or {positions}[i + 1] <> x + 1),"
        "(a, b) -> struct(a as first, b as last))"
    )


def lines_outside(lines: str, runs: str) -> Column:
    """The elements of the column ``lines`` that lie in no run (first, last) of ``runs``, joined by line feeds.

    What stays lies between the runs: one slice before each, one after the last.
    """
    return F.expr(
        f"array_join(flatten(transform(sequence(0, size({runs})), i -> slice({lines},"
        f" if(i = 0, 1, {runs}[i - 1].last + 2),"
        f" if(i = size({runs}), size({lines}), {runs}[i].first) - if(i = 0, 0, {runs}[i - 1].last + 1)))), '\\n')"
    )
