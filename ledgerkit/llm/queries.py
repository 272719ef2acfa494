"""Named queries over a folder of corpus tables, one per operator.

Each takes (spark, folder), applies its operator to the whole table and returns
one row per input row unless it says otherwise.  Long results, such as texts
and token ids, are given as SHA-256 digests, so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm import (
    bpe,
    decontamination,
    licences,
    line_dedup,
    ngram_join,
    personal_data,
    quality_classifier,
    quality_rules,
    substring_dedup,
    vector_search,
    warc,
)
from ledgerkit.llm.documents import read_corpus_table


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts by strict kind, a digest of their spans, and all spans as text."""
    found = personal_data.find_personal_data(read_corpus_table(spark, folder, "documents"))
    ranked = [x.name for x in (*personal_data.BASE, *personal_data.WEAK)]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")

    both = F.sort_array(
        F.transform(
            F.concat("base", "added"),
            lambda x: F.struct(
                x["start"].alias("start"),
                F.array_position(F.array(*map(F.lit, ranked)), x["kind"]).alias("rank"),
                x["kind"].alias("kind"),
                x["stop"].alias("stop"),
            ),
        )
    )
    kinds = F.transform("base", lambda x: x["kind"])
    counts = (
        (F.size(kinds) - F.size(F.array_remove(kinds, kind.name))).cast("bigint").alias(f"n_{kind.name}")
        for kind in personal_data.BASE
    )
    return found.select(
        "doc_id", *counts, F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"), joined(both).alias("spans")
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per document, how many of them ten documents or more share, and a digest of what stays."""
    kept = line_dedup.without_shared_lines(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text"), min_documents=10, min_chars=1
    )
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Length and repetition of each document, and whether it is kept."""
    return quality_rules.judge_documents(read_corpus_table(spark, folder, "documents")).drop("host", "digest")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages as read back from the WARC archives they were written to."""
    index = warc.write_archives(read_corpus_table(spark, folder, "pages"), min_bytes=0)
    records = warc.read_records(index)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by at least 90 percent common runs of three words."""
    groups = ngram_join.similar_documents(read_corpus_table(spark, folder, "documents"), size=3, percent=90)
    return groups.select("doc_id", F.col("n_grams").alias("n_shingles"), "component_id")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie inside a passage of ten words of a benchmark item."""
    found = decontamination.find_passages(
        read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"), span=10
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text they decode to."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    decoded = bpe.decode_tokens(bpe.encode_texts(docs).drop("text"))
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, with the licence each names."""
    return licences.find_licences(read_corpus_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by a network that learns from four fifths of the labelled ones.

    The fifth that a checksum of the id picks is held out, to measure the network by.
    """
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = quality_classifier.fit_quality(docs, read_corpus_table(spark, folder, "labels").where(~held_out))
    return quality_classifier.score_quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of about fifty words or more that an earlier document has too."""
    return substring_dedup.repeated_passages(read_corpus_table(spark, folder, "documents"), min_words=50).drop("digest")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one, by id, with their distances."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vector_search.build_index(vectors), vectors.where("vec_id % 100 = 0"), k=10)
