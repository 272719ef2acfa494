"""Accept or reject documents by their own repetition and by lines their host repeats.

Some rules look at one text: too few words, or too many words in phrases that
it repeats.  Another finds boilerplate, such as menus, notices and footers: a
line that occurs in many different texts of one host is taken out of all but the
first of them, and a document of which little is left is rejected.  Since the
first text keeps its lines, a host's copies of one document never all go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.documents import join_per_document, text_digest
from ledgerkit.llm.lines import WORD, line_keys, lines_outside, position_runs, split_lines, words_of
from ledgerkit.session import stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_TEXTS_PER_LINE = 25
MIN_LEFT_PERCENT = 30


def _text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, host, digest, the words' measures and, per line, the hash of its key and its number of words.

    Repeated phrases are found by sorting: the hash of each run of three words is
    shifted to make room for its position, so that equal runs become neighbours
    that still tell where they are.
    """
    text = F.coalesce("text", F.lit(""))
    lines = split_lines(F.col("text"))
    measured = docs.select(
        "doc_id",
        F.col("source").cast("string").alias("host"),
        text_digest(F.col("text")).alias("digest"),
        words_of(F.col("text")).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
        F.filter(lines, lambda x: x.rlike(WORD)).alias("worded"),
    )
    measured = measured.select(
        "*",
        F.expr(
            "transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> xxhash64(w, words[i + 1], words[i + 2]))"
        ).alias("runs"),
        F.expr("length(bin(size(words)))").alias("bits"),
    )
    measured = measured.select(
        "*", F.expr("sort_array(transform(runs, (x, i) -> shiftleft(x, bits) | i))").alias("sorted")
    )
    repeats = (
        "sort_array(transform(filter(sorted, (x, k) -> shiftright(x, bits) = shiftright(get(sorted, k - 1), bits)"
        " or shiftright(x, bits) = shiftright(get(sorted, k + 1), bits)), x -> x & (shiftleft(1L, bits) - 1)))"
    )
    covered = (
        f"aggregate({repeats}, struct(0L as words, 0L as upto),"
        " (a, x) -> struct(a.words + x + 3 - greatest(x, a.upto) as words, x + 3 as upto), a -> a.words)"
    )
    return measured.select(
        "doc_id",
        "host",
        "digest",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("bigint").alias("n_dup_lines"),
        F.expr(covered).alias("n_repeat_words"),
        F.transform(
            line_keys(F.col("lines")),
            lambda key: F.struct(F.xxhash64(key).alias("key"), F.regexp_count(key, F.lit(WORD)).alias("words")),
        ).alias("lines"),
    )


def _boilerplate(measured: DataFrame, max_texts_per_line: int) -> DataFrame:
    """Per document that loses lines: doc_id, digest, host, ``removed`` words and the ascending positions ``dropped``."""
    lines = measured.select("host", "digest", "doc_id", F.posexplode("lines").alias("at", "line")).where("line.words > 0")
    # Documents without an id come last.
    text = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "digest")
    # Written first: the join with the lines then starts from plain exchanges, in which a very common line can be split.
    common = stage(
        lines.groupBy("host", "digest", "line.key")
        .agg(F.min(text).alias("text"))
        .groupBy("host", "key")
        .agg(F.count("*").alias("texts"), F.min("text").alias("first"))
        .where(F.col("texts") > max_texts_per_line)
        .select(F.col("host").alias("h"), F.col("key").alias("k"), F.col("first.digest").alias("keeper"))
    )
    hit = lines.join(common, F.col("host").eqNullSafe(F.col("h")) & (F.col("line.key") == F.col("k"))).where("digest <> keeper")
    # Equal rows add each line again; a set of places and their words counts it once.
    places = hit.groupBy("doc_id", "digest", "host").agg(
        F.sort_array(F.collect_set(F.struct("at", "line.words"))).alias("places")
    )
    return places.select(
        "doc_id",
        "digest",
        "host",
        F.expr("aggregate(places, 0L, (n, x) -> n + x.words)").alias("removed"),
        F.col("places.at").alias("dropped"),
    )


def _judge(docs: DataFrame, min_words: int, max_repeated_percent: int, max_texts_per_line: int, min_left_percent: int):
    measured = stage(_text_measures(docs))
    removed = _boilerplate(measured, max_texts_per_line)
    judged = join_per_document(measured.drop("lines"), removed, ("doc_id", "digest", "host"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return judged.select(
        "doc_id",
        "host",
        "digest",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (100 * left >= min_left_percent * F.col("n_words"))).alias("kept"),
        "dropped",
    )


def judge_documents(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    max_texts_per_line: int = MAX_TEXTS_PER_LINE,
    min_left_percent: int = MIN_LEFT_PERCENT,
) -> DataFrame:
    """Measures and verdict of each document.

    ``docs`` has doc_id, text and source, the host.  ``base_failed`` tells that
    the text has fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` percent of them in runs of three words that it
    repeats.  A line, of any length, that occurs in more than
    ``max_texts_per_line`` different texts of a host counts as removed from all
    of them but the one with the smallest doc_id; ``kept`` is false if the base
    rules fail or if fewer than ``min_left_percent`` percent of the words are left.

    Returns one row per row of ``docs``.  Copies of a text count as one text per
    host and share its fate; documents without a host count as one host; a null
    text has no words.
    """
    return _judge(docs, min_words, max_repeated_percent, max_texts_per_line, min_left_percent).drop("dropped")


def drop_rejected(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    max_texts_per_line: int = MAX_TEXTS_PER_LINE,
    min_left_percent: int = MIN_LEFT_PERCENT,
) -> DataFrame:
    """The rows of ``docs`` that pass, all columns kept, their texts without the lines that count as removed."""
    keys = ("doc_id", "digest", "host")
    judged = _judge(docs, min_words, max_repeated_percent, max_texts_per_line, min_left_percent)
    # Equal rows have equal verdicts.
    kept = judged.where("kept").groupBy(*keys).agg(F.first("dropped").alias("dropped"), F.lit(True).alias("passed"))
    keyed = docs.select(
        F.struct(*docs.columns).alias("row"),
        "doc_id",
        text_digest(F.col("text")).alias("digest"),
        F.col("source").cast("string").alias("host"),
    )
    found = join_per_document(keyed, kept, keys).where("passed")
    found = found.select("row", split_lines(F.col("row.text")).alias("lines"), position_runs("dropped").alias("runs"))
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(lines_outside("lines", "runs"))
    return found.select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
