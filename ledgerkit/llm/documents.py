"""Reading corpus tables and telling their rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_digest(text: Column) -> Column:
    """A 64-bit digest that tells texts apart together with the document's id."""
    return F.xxhash64(text)


def join_per_document(left: DataFrame, right: DataFrame, keys: tuple[str, ...] = ("doc_id", "digest")) -> DataFrame:
    """Left join on the key columns, null matching null; ``right`` has each key once and gives its other columns."""
    renamed = right.select(*(F.col(k).alias(f"__{k}") for k in keys), *(c for c in right.columns if c not in keys))
    condition = [left[k].eqNullSafe(renamed[f"__{k}"]) for k in keys]
    return left.join(renamed, condition, "left").drop(*(f"__{k}" for k in keys))
