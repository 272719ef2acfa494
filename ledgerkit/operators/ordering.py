"""Order-dependent numbering that scales past one task per group.

A plain ``row_number().over(Window.partitionBy(key).orderBy(...))`` puts every
row of a key into one task.  One invoice file, one trust account or one group of
repeated headers may hold a large share of all rows, so the operators here split
each group into buckets of a bounded number of order positions, number rows
inside the bucket, and add the totals of the earlier buckets, which come from a
small table of per-bucket sums.  The result equals the plain window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of order positions one bucket spans.
BUCKET_SPAN = 1 << 16


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` with nulls equal, keeping one copy of each key column."""
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | None = None,
    output: str = "running_total",
    bucket_span: int = BUCKET_SPAN,
) -> DataFrame:
    """Add ``output``: the inclusive running sum of ``value`` within each ``keys``
    group, in ``order``; with no ``value`` it is the 1-based row number.

    ``order`` must be unique within a group and its last column integral, like a
    record's line number.  Groups compare with nulls equal.
    """
    keys, order = list(keys), list(order)
    last = order[-1]
    lead = order[:-1]
    v = F.lit(1).cast("long") if value is None else value
    staged = df.withColumn("__bucket", F.floor(F.col(last) / F.lit(bucket_span))).withColumn(
        "__v", v
    )
    part = keys + lead + ["__bucket"]
    inside = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    staged = staged.withColumn("__inside", F.sum("__v").over(inside))
    totals = staged.groupBy(*part).agg(F.sum("__v").alias("__bucket_total"))
    earlier = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in lead + ["__bucket"]]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.withColumn(
        "__before", F.coalesce(F.sum("__bucket_total").over(earlier), F.lit(0).cast(totals.schema["__bucket_total"].dataType))
    ).drop("__bucket_total")
    joined = _null_safe_join(staged, offsets, part, "inner")
    return joined.withColumn(output, F.col("__before") + F.col("__inside")).drop(
        "__bucket", "__v", "__inside", "__before"
    )


def row_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output: str = "rank",
    bucket_span: int = BUCKET_SPAN,
) -> DataFrame:
    """1-based, gap-free position of each row within its ``keys`` group."""
    return running_total(df, keys, order, None, output, bucket_span)
