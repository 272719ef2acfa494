"""Reading invoice CSV files whose whole text is held in a table.

A row of ``voucher_csv`` is one delivered file (``source_file``, ``content``), a
few hundred kilobytes at most, so files are read side by side and each is split
where it lies, without a shuffle.  A field that begins with a quote may hold
commas, line breaks and doubled quotes up to the closing one; quotes further on
in a field are ordinary text.  The repeats in the patterns are possessive: they
never backtrack, so a long text costs one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.schemas import FEED_FIELDS, FEED_HEADER_NAMES

_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD = rf"(?:{_QUOTED})?+[^,\n]*+"
RECORD = rf"({_FIELD}(?:,{_FIELD})*+\n?)"
FIRST_RECORD = rf"\A(?:[ \t\x0B\f\r]*+\n)*+{RECORD}"
FIELD = f",({_FIELD})"


def _records(content: Column) -> Column:
    """The text of each record, header included; blank lines are no records."""
    found = F.regexp_extract_all(content, F.lit(RECORD), F.lit(1))
    lines = F.transform(found, lambda r: F.regexp_replace(r, r"\r?\n\z", ""))
    return F.coalesce(F.filter(lines, lambda r: ~r.rlike(r"\A\s*\z")), F.array().cast("array<string>"))


def _fields(record: Column) -> Column:
    """The values of a record, without the quotes around them; empty ones are ''."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1))
    quoted = rf"(?s)\A{_QUOTED}(.*)\z"

    def value(text: Column) -> Column:
        inside = F.replace(F.regexp_extract(text, quoted, 1), F.lit('""'), F.lit('"'))
        is_quoted = text.startswith('"') & text.rlike(quoted)  # few fields need the pattern
        return F.when(is_quoted, F.concat(inside, F.regexp_extract(text, quoted, 2))).otherwise(text)

    return F.transform(found, value)


def feed_of_texts(voucher_csv: DataFrame) -> DataFrame:
    """The voucher feed of all files: 24 text fields by position, whatever the header names.

    ``line_no`` counts records; the header is the first, so the feed starts at 2.
    Values stay as written, outer blanks and leading zeros included; empty and
    missing ones are null and fields past the 24th are dropped.
    """
    # Records are split before they become rows: otherwise every filter on a field splits them again.
    records = F.transform(_records(F.col("content")), _fields)
    rows = voucher_csv.select("source_file", F.posexplode(records).alias("at", "fields")).where("at > 0")
    values = (F.nullif(F.get("fields", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(FEED_FIELDS))
    return rows.select("source_file", (F.col("at") + 1).cast("bigint").alias("line_no"), *values)


def check_headers(voucher_csv: DataFrame) -> DataFrame:
    """Per file, whether its first record names all 24 fields, and the names it lacks in layout order.

    Letter case is ignored, blanks are not; a file without a record lacks them all.
    """
    first = F.regexp_extract("content", FIRST_RECORD, 1)
    header = F.coalesce(F.get(_records(first), F.lit(0)), F.lit(""))
    names = F.transform(_fields(header), F.upper)
    written = {name.upper(): name for name in FEED_HEADER_NAMES}
    as_written = F.create_map(*(F.lit(text) for pair in written.items() for text in pair))
    missing = F.transform(F.array_except(F.array(*map(F.lit, written)), names), lambda name: as_written[name])
    return voucher_csv.select("source_file", missing.alias("missing_fields")).select(
        "source_file", (F.size("missing_fields") == 0).alias("valid"), "missing_fields"
    )
