"""Find benchmark passages in documents by winnowed fingerprints.

Of every window of consecutive k-grams only the smallest hash is kept, so two
texts that share a passage of ``span`` words keep at least one common
fingerprint at the same place in it.  Documents and benchmark items are joined
on these fingerprints, and each match is extended by comparing the passages of
``span`` words around it on both sides.  The guarantee makes the result exact:
every shared passage of ``span`` words is found, and nothing else.

An item of fewer than ``span`` words is sought as a whole: all runs of its
length are fingerprints then.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.documents import join_per_document, text_digest
from ledgerkit.llm.textbytes import ALPHANUMERIC, as_bytes, gram_hashes, hash_words, slices
from ledgerkit.session import stage

SPAN = 10
GRAM = 5
FILTER_BITS = 1 << 24

_MARK = "array<struct<at:int,length:int,print:bigint,around:array<bigint>>>"
_ARROW_MARK = pa.list_(
    pa.struct([("at", pa.int32()), ("length", pa.int32()), ("print", pa.int64()), ("around", pa.list_(pa.int64()))])
)


def _smallest(prints: np.ndarray, window: int) -> np.ndarray:
    """For each window of consecutive fingerprints, where its smallest is; the last one of equals."""
    count = max(0, len(prints) - window + 1)
    best, at = prints[:count].copy(), np.arange(count)
    for i in range(1, window):
        lower = prints[i : i + count] <= best
        best[lower] = prints[i : i + count][lower]
        at[lower] = np.flatnonzero(lower) + i
    return at


def _marks(column: pa.Array, span: int, gram: int, lengths: tuple[int, ...] | None, seen: np.ndarray | None):
    """Word counts and fingerprints of the texts; ``lengths``: whole runs to take too, None for the text's own."""
    words = hash_words(*as_bytes(column), ALPHANUMERIC)
    counts = np.diff(words.first)
    row = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(words.first[1:], counts) - np.arange(len(row))  # words from here to the text's end
    window = span - gram + 1
    wholes = gram_hashes(words.hashes, span)
    fits = left[: len(wholes)] >= span
    wholes = np.where(fits, wholes, np.uint64(0)).view(np.int64)
    picked = np.unique(_smallest(gram_hashes(words.hashes, gram), window)[: len(fits)][fits])
    parts = [(picked, np.full(len(picked), span), gram_hashes(words.hashes, gram)[picked].view(np.int64))]
    for length in range(1, span) if lengths is None else lengths:
        prints = gram_hashes(words.hashes, length).view(np.int64)
        whole = left[: len(prints)] >= length
        if lengths is None:
            whole &= counts[row[: len(prints)]] == length
        at = np.flatnonzero(whole)
        parts.append((at, np.full(len(at), length), prints[at]))
    at, length, prints = (np.concatenate(x) for x in zip(*parts, strict=True))
    if seen is not None:
        bit = prints.view(np.uint64) % np.uint64(len(seen) * 8)
        keep = (seen[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
        at, length, prints = at[keep], length[keep], prints[keep]
    order = np.argsort(at, kind="stable")
    at, length, prints = at[order], length[order], prints[order]
    # The passages of `span` words that hold the k-gram; 0 where the text has no such passage.
    begin = at[:, None] + np.arange(1 - window, 1)
    inside = (begin >= words.first[row[at]][:, None]) & (begin < len(wholes)) & (length == span)[:, None]
    around = np.zeros(begin.shape, np.int64)
    around[inside] = wholes[begin[inside]]
    local = at - words.first[row[at]]
    marks = pa.StructArray.from_arrays(
        [
            pa.array(local.astype(np.int32)),
            pa.array(length.astype(np.int32)),
            pa.array(prints),
            pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * window), pa.array(around.ravel())),
        ],
        fields=list(_ARROW_MARK.value_type),
    )
    ends = np.searchsorted(at, words.first).astype(np.int32)
    return pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), marks).cast(_ARROW_MARK)


def _marker(*settings) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace each batch's last column, the text, by its number of words and its fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(batch.num_columns - 1)):
                part = batch.slice(start, stop - start)
                columns = [*part.columns[:-1], *_marks(part.columns[-1], *settings)]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names[:-1], "n_words", "marks"])

    return run


def _filter_of(prints: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of the fingerprints' last bits: ``bits`` / 8 bytes reach the driver at most, however many there are.

    ``bits`` is a power of two.
    """
    words = prints.select(F.expr(f"pmod(print, {bits})").alias("bit")).groupBy(F.expr("shiftright(bit, 5)").alias("word"))
    out = np.zeros(bits // 32, np.uint32)
    for word, value in words.agg(F.expr("bit_or(shiftleft(1L, cast(bit % 32 as int)))")).toLocalIterator():
        out[word] = value
    return out.view(np.uint8)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, span: int = SPAN, gram: int = GRAM, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """Per document, the benchmark items it holds passages of and the words these passages cover.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored.  Returns one row per row of ``docs``: doc_id, digest (of the
    text), n_words, n_hit (words inside a shared passage) and item_ids, sorted
    as strings.  A text that is null or has no words holds no passage; neither
    does an item without words.  Items without an id cover words but are not
    listed; items with one id count as one.  Equal rows of ``docs`` get equal
    results.
    """
    items = stage(
        benchmark.select("item_id", "text")
        .mapInArrow(_marker(span, gram, None, None), f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, n_words bigint, marks {_MARK}")
        .select(F.col("item_id").cast("string").alias("item_id"), F.explode("marks").alias("i"))
        .select("item_id", "i.length", "i.print", F.col("i.around").alias("theirs"))
        .distinct()
    )
    short = tuple(sorted(x[0] for x in items.where(F.col("length") < span).select("length").distinct().collect()))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    marked = stage(
        docs.select("doc_id", text_digest(F.col("text")).alias("digest"), "text").mapInArrow(
            _marker(span, gram, short, _filter_of(items, filter_bits)),
            f"doc_id {id_type}, digest bigint, n_words bigint, marks {_MARK}",
        )
    )
    hits = (
        marked.where(F.size("marks") > 0)
        .distinct()
        .select("doc_id", "digest", F.explode("marks").alias("d"))
        .select("doc_id", "digest", "d.at", "d.length", "d.print", F.col("d.around").alias("ours"))
        .join(items, ["length", "print"])
        .withColumn(
            "begins",
            F.when(F.col("length") < span, F.array("at")).otherwise(
                F.expr(
                    "filter(transform(ours, (x, i) -> if(x != 0 and x = theirs[i], at + i - size(ours) + 1, null)),"
                    " x -> x is not null)"
                )
            ),
        )
        .where(F.size("begins") > 0)
        .groupBy("doc_id", "digest")
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.array_sort(
                F.array_distinct(
                    F.flatten(F.collect_set(F.expr("transform(begins, x -> struct(x as begin, x + length as end))")))
                )
            ).alias("passages"),
        )
        .select(
            "doc_id",
            "digest",
            "item_ids",
            # Passages by their start: each adds the words beyond the furthest end so far.
            F.expr(
                "aggregate(passages, struct(0L as words, 0 as upto), (a, x) -> struct("
                "a.words + greatest(0, x.end - greatest(x.begin, a.upto)) as words, greatest(a.upto, x.end) as upto),"
                " a -> a.words)"
            ).alias("n_hit"),
        )
    )
    return join_per_document(marked.drop("marks"), hits).select(
        "doc_id",
        "digest",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs``, all columns kept, that hold no passage of the benchmark."""
    held = find_passages(docs, benchmark, **settings).where("n_hit > 0").select("doc_id", "digest").distinct()
    held = held.withColumn("contaminated", F.lit(True))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", text_digest(F.col("text")).alias("digest"))
    return join_per_document(keyed, held).where("contaminated is null").select("row.*")
