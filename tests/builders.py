"""Small tables built in tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.schemas import FEED_FIELDS, SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table of ``rows`` (dicts; missing columns are null) in its declared schema."""
    schema = SCHEMAS[name]
    tuples = [tuple(_coerce(row.get(f.name), f.dataType.simpleString()) for f in schema.fields) for row in rows]
    return spark.createDataFrame(tuples, schema)


def _coerce(value, type_name: str):
    if value is None:
        return None
    if type_name.startswith("decimal"):
        return Decimal(str(value))
    if type_name == "date" and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if type_name == "timestamp" and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if type_name.startswith("array") and value is not None:
        return [(b, None if bal is None else Decimal(str(bal))) for b, bal in value]
    return value


def feed(spark: SparkSession, rows: list[dict], source_file: str = "f1.csv") -> DataFrame:
    """Feed rows in file order; line numbers start at 2 unless given."""
    out = []
    for i, row in enumerate(rows):
        full = {"source_file": source_file, "line_no": i + 2}
        full.update(row)
        for f in FEED_FIELDS:
            full.setdefault(f, None)
        out.append(full)
    return table(spark, "voucher_feed", out)
