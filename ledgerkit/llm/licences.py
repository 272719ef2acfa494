"""Find licence texts and notices in documents by their likeness to templates.

A text is normalised to lower-case words and compared with each template by the
Dice coefficient over word bigrams: twice the common ones over the sum of both.
What is compared is each window of as many words as the template has, across
line ends, so that a notice is found inside a paragraph, wrapped over lines or
in a comment block.

Only windows that begin with a bigram of the template are scored, since moving
the window on to the next such bigram loses nothing.  And since a window must
share a certain number of the template's bigrams, a document that has fewer of
them anywhere rules the template out: for most documents, all of them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.licence_texts import TEMPLATES

MIN_PERCENT = 80


def _normal_words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _template_table(spark, templates: list[tuple[str, str]], min_percent: int) -> list[dict]:
    """Per template: name, words, hashes of its distinct bigrams and how many of them a window must share."""
    words = [(licence, _normal_words(text)) for licence, text in templates]
    words = [(licence, found) for licence, found in words if len(found) > 1]
    if not words:
        return []
    # Spark hashes the bigrams, as it does those of the documents.
    made = spark.createDataFrame([(i, found) for i, (_, found) in enumerate(words)], "i int, words array<string>")
    hashed = dict(made.select("i", F.array_distinct(_bigrams("words"))).collect())
    return [
        # A window of equally many places has Dice 200 * shared / (grams + places) at most, where places >= shared.
        {"licence": licence, "words": len(found), "grams": hashed[i], "least": -(-min_percent * len(hashed[i]) // (200 - min_percent))}
        for i, (licence, found) in enumerate(words)
    ]


def _bigrams(words: str) -> Column:
    """Hashes of the neighbouring pairs in the column ``words``."""
    return F.expr(f"transform(slice({words}, 1, greatest(size({words}) - 1, 0)), (w, i) -> xxhash64(w, {words}[i + 1]))")


def _those(df: DataFrame, test: Callable[[Column], Column], **columns: Column) -> DataFrame:
    """doc_id and ``columns`` of the rows that pass ``test``, a condition on their struct.

    A plain filter would be evaluated below the columns it reads, and so compute them a second time.
    """
    row = F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    return df.select("doc_id", F.explode_outer(F.filter(row, test)).alias("row")).where("row is not null").select("doc_id", "row.*")


def find_licences(
    docs: DataFrame,
    templates: list[tuple[str, str]] | None = None,
    min_percent: int = MIN_PERCENT,
    text: str = "text",
) -> DataFrame:
    """Passages that are like a licence text or notice.

    ``templates`` lists (licence, text) of two words or more; a licence may have
    several.  They are part of the query plan, so there should be hundreds at
    most.  Words are runs of a-z and 0-9 after lower-casing.

    Returns a row per passage of at least ``min_percent`` likeness: doc_id,
    first_word (from 0), n_words, licence, percent and notice, its words.
    Bigrams count once, those of the window that the template lacks each time.
    Passages of one document do not overlap: from the start of the text on, a
    passage gives way to one that begins inside it if that is more alike, or as
    alike and longer; of windows that begin together the best such one is taken,
    of equals the first by licence.  Texts of any length are searched whole.
    Texts without such a passage, null and empty ones included, have no row;
    equal rows of ``docs`` have rows of their own.
    """
    known = _template_table(docs.sparkSession, templates or TEMPLATES, min_percent)
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit("[a-z0-9]+"), F.lit(0))
    found = docs.select("doc_id", words.alias("words")).select("doc_id", "words", _bigrams("words").alias("grams"))
    vocabulary = sorted({gram for template in known for gram in template["grams"]}) or [0]
    hits = F.filter(
        F.transform("grams", lambda gram, at: F.struct(at.alias("at"), gram.alias("gram"))), lambda x: x["gram"].isin(vocabulary)
    )
    fewest = min((x["least"] for x in known), default=1)
    found = _those(found, lambda row: F.size(row["hits"]) >= fewest, words=F.col("words"), hits=hits)

    table = F.array(
        *(
            F.struct(
                F.lit(x["licence"]).alias("licence"),
                F.lit(x["words"]).alias("words"),
                F.array(*map(F.lit, x["grams"])).alias("grams"),
                F.lit(x["least"]).alias("least"),
            )
            for x in known
        )
    )
    if not known:
        table = F.expr("cast(array() as array<struct<licence: string, words: int, grams: array<bigint>, least: int>>)")
    found = found.withColumn("present", F.expr("array_distinct(hits.gram)"))
    possible = F.filter(table, lambda x: F.size(F.array_intersect("present", x["grams"])) >= x["least"])
    found = _those(found, lambda row: F.size(row["possible"]) > 0, words=F.col("words"), hits=F.col("hits"), possible=possible)

    # Per template its own hits, one per place at most, so that a window holds no more of them than it has places.
    own = F.expr(
        "transform(possible, t -> struct(t.licence, t.words, size(t.grams) as size, t.least,"
        " filter(hits, x -> array_contains(t.grams, x.gram)) as hits))"
    )
    # The bigrams in a window: all places in it, less the repeats of those that the template has.
    inside = "filter(slice(t.hits, k + 1, t.words - 1), y -> y.at < x.at + t.words - 1)"
    windows = F.expr(
        "flatten(transform(own, t -> filter(transform(t.hits, (x, k) -> "
        f"transform(array({inside}), w -> struct(x.at as at, least(t.words, size(words) - x.at) as words, t.licence as licence,"
        " 200 * size(array_distinct(w.gram)) / (t.size + least(t.words, size(words) - x.at) - 1"
        " - size(w) + size(array_distinct(w.gram))) as percent))[0]),"
        f" s -> s.percent >= {min_percent})))"
    )
    ordered = F.expr(
        "array_sort(windows, (a, b) -> case when a.at <> b.at then a.at - b.at when a.percent <> b.percent then"
        " if(a.percent > b.percent, -1, 1) when a.words <> b.words then b.words - a.words"
        " when a.licence < b.licence then -1 when a.licence > b.licence then 1 else 0 end)"
    )
    kind = "struct<at: int, words: int, licence: string, percent: double>"
    # Walks through the windows by place; ``last`` may still give way, ``done`` are settled.
    apart = F.expr(
        f"aggregate(windows, struct(cast(array() as array<{kind}>) as done, cast(null as {kind}) as last), (a, x) -> case"
        " when a.last is null then struct(a.done as done, x as last)"
        " when x.at >= a.last.at + a.last.words then struct(concat(a.done, array(a.last)) as done, x as last)"
        " when x.percent > a.last.percent or (x.percent = a.last.percent and x.words > a.last.words)"
        " then struct(a.done as done, x as last) else a end, a -> concat(a.done, array(a.last)))"
    )
    found = found.select("doc_id", "words", own.alias("own"))
    found = _those(found, lambda row: F.size(row["windows"]) > 0, words=F.col("words"), windows=windows)
    found = found.select("doc_id", "words", ordered.alias("windows"))
    return (
        found.select("doc_id", "words", F.explode_outer(apart).alias("x"))
        .where("x is not null")
        .select(
            "doc_id",
            F.col("x.at").alias("first_word"),
            F.col("x.words").alias("n_words"),
            "x.licence",
            "x.percent",
            F.array_join(F.slice("words", F.col("x.at") + 1, F.col("x.words")), " ").alias("notice"),
        )
    )
