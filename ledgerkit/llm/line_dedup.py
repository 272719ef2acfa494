"""Remove lines that many documents share.

The work is done on 64-bit hashes of the lines.  They are range-partitioned by
hash, document and position and sorted within each partition, so the first
occurrence of a line in a document streams by before its repeats, and a line
that occurs everywhere spreads over as many partitions as it needs.  The result
is not text but, per document, which lines to keep: a bitmap compressed to its
runs of dropped lines.  The texts are touched once, when the runs are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.documents import join_per_document, text_digest
from ledgerkit.llm.lines import line_keys, lines_outside, position_runs, split_lines
from ledgerkit.session import stage

MIN_DOCUMENTS = 10


def shared_line_runs(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Which lines of each document to drop, as runs.

    A line is dropped, in all documents and each time it occurs, if its key (no
    outer white space, A-Z lower-cased) has at least ``min_chars`` characters
    and occurs in at least ``min_documents`` documents.  ``docs`` has doc_id and
    text.  Returns doc_id, digest (of the text) and ``runs``, an array of
    (first, last) positions from 0, for documents that lose lines.  Equal rows
    count as one document; rows that share an id but not the text, or have no
    id, count separately.  With ``keep_first`` the document with the smallest id
    of those that have a line keeps it, so that no line is lost altogether.
    """
    hashes = F.transform(
        line_keys(split_lines(F.col("text"))), lambda key: F.when(F.char_length(key) >= min_chars, F.xxhash64(key))
    )
    hashed = stage(docs.select("doc_id", text_digest(F.col("text")).alias("digest"), hashes.alias("keys")))
    lines = hashed.select("doc_id", "digest", F.posexplode("keys").alias("at", "key")).where("key is not null")
    ordered = lines.repartitionByRange("key", "doc_id", "digest").sortWithinPartitions("key", "doc_id", "digest", "at")
    occurrence = F.row_number().over(Window.partitionBy("key", "doc_id", "digest").orderBy("at"))
    # Documents without an id come last.
    document = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "digest")
    first = [F.min(document).alias("first")] if keep_first else []
    # Written first: the join with the lines then starts from plain exchanges, in which a very common line can be split.
    shared = stage(
        ordered.withColumn("occurrence", occurrence)
        .where("occurrence = 1")
        .groupBy("key")
        .agg(F.count("*").alias("documents"), *first)
        .where(F.col("documents") >= min_documents)
    )
    if keep_first:
        repeats = lines.join(shared, "key").where(~document.eqNullSafe(F.col("first")))
    else:
        repeats = lines.join(shared, "key", "left_semi")
    dropped = repeats.groupBy("doc_id", "digest")
    positions = dropped.agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    return positions.select("doc_id", "digest", position_runs("dropped").alias("runs"))


def without_shared_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """``docs`` with the text of the lines that stay, joined by line feeds, and ``n_lines`` and ``n_dropped``.

    Other columns are kept, except older ones named n_lines or n_dropped.  A text that loses no line stays as it is, null
    included; one that loses all is empty.  ``keep_first`` leaves each line in the first document that has it.
    """
    runs = shared_line_runs(docs, min_documents, min_chars, keep_first)
    rest = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    keyed = docs.select(F.struct(*rest).alias("row"), "doc_id", text_digest(F.col("text")).alias("digest"))
    found = join_per_document(keyed, runs).select("row", "runs", split_lines(F.col("row.text")).alias("lines"))
    counted = F.expr("aggregate(runs, 0L, (n, x) -> n + x.last - x.first + 1)")
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(lines_outside("lines", "runs"))
    return found.select(
        *(text.alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in rest),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(counted, F.lit(0).cast("bigint")).alias("n_dropped"),
    )
