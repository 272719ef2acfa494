"""Reading the firm's tables.

Each table is one Parquet dataset under a firm's location, read with its
declared schema so that a drifted file fails loudly instead of changing types
downstream.  Reads are lazy: a query that needs three columns of ``time_entry``
scans three columns, and its filters reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.schemas import SCHEMAS


def table_path(location: str, name: str) -> str:
    return os.path.join(location, f"{name}.parquet")


CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, location: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` of the firm stored at ``location``.

    ``location`` is a folder of Parquet datasets, or ``catalog:<database>`` for
    tables registered in the session catalog; either way the columns are cast to
    the declared schema.
    """
    if location.startswith(CATALOG_PREFIX):
        df = spark.table(f"{location[len(CATALOG_PREFIX):]}.{name}")
        schema = SCHEMAS.get(name)
        if not declared or schema is None:
            return df
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(location, name))


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table from the firm's database in parallel slices of a numeric key,
    then cast it to the declared schema."""
    df = spark.read.jdbc(
        url,
        name,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    lowered = {c.lower(): c for c in df.columns}
    return df.select(
        [df[lowered[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields]
    )


class Tables:
    """Lazy accessor for the tables of one firm location: ``Tables(spark, path).matter``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
