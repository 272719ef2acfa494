"""Turn raw documents into token ids for training, in stages that can be run one by one.

Each stage takes (spark, docs, folder), where ``folder`` holds the corpus
tables, and returns the documents it keeps, with the columns it was given; the
last one returns token ids.  Every result is written to shared storage before
the next stage reads it, so a lost machine costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm import bpe, decontamination, line_dedup, ngram_join, quality_rules
from ledgerkit.llm.documents import read_corpus_table
from ledgerkit.llm.lines import words_of
from ledgerkit.session import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are long enough, not repetitive and not made of their host's boilerplate.

    Lines that a host repeats in many texts stay in the first of them only; lengths are counted anew.
    """
    kept = quality_rules.drop_rejected(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with lines that ten or more share left in the first of them only; lengths are counted anew.

    A text with many copies thus stays whole once.  Documents of which the
    removal leaves fewer words than the quality rules ask for, such as the other
    copies, go; those that lose no line stay as they are.
    """
    kept = line_dedup.without_shared_lines(docs, keep_first=True)
    whole = (F.col("n_dropped") == 0) | (F.size(words_of(F.col("text"))) >= quality_rules.MIN_WORDS)
    return kept.where(whole).select(*docs.columns).withColumn("n_chars", F.char_length("text").cast("bigint"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return ngram_join.keep_one_of_each(docs, size=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_corpus_table(spark, folder, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as 32-bit integers, and whether they decode to the same text."""
    encoded = bpe.decode_tokens(bpe.encode_texts(docs.select("doc_id", "lang", "source", "text")))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"),
    )


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_shared_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_corpus_table(spark, folder, "documents")
    for _, function in STAGES:
        docs = stage(function(spark, docs, folder))
    return docs
