"""Columns that numpy computes from a text column, added batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerkit.llm.textbytes import slices


def add_columns(
    df: DataFrame, source: str, added: str, compute: Callable[[pa.Array], list[pa.Array]], max_bytes: int = 2 << 20
) -> DataFrame:
    """``df`` with the columns of the schema ``added``, which ``compute`` makes from the column ``source``.

    ``compute`` sees about ``max_bytes`` of text at a time, a longer text by
    itself.  Older columns of the added names are replaced.
    """
    new = StructType.fromDDL(added)
    rest = df.drop(*(name for name in new.names if name != source))
    schema = StructType([*rest.schema.fields, *new.fields])
    at = rest.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(at), max_bytes):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part.column(at))], names=schema.names)

    return rest.mapInArrow(run, schema)
