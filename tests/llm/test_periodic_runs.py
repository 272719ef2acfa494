"""Periodic runs against a search that compares every word with every later one, on made-up words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerkit.llm.periodic_runs import mark_runs


def plain_runs(words, min_words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= 2 * period:
                found.setdefault((at, end + period), period)
            at = end + 1
    runs = [(a, b - a, p) for (a, b), p in found.items() if b - a >= min_words]
    return sorted(runs, key=lambda x: (x[0], x[2]))


def nested(rng, depth=0):
    """Words that repeat at several levels, with breaks near the ends of the repeats."""
    kind = rng.random()
    if depth > 4 or kind < 0.25:
        return rng.choices("abcdefgh"[: rng.choice([1, 2, 3, 8])], k=rng.randint(1, rng.choice([3, 12, 60])))
    if kind < 0.7:
        part = nested(rng, depth + 1) * rng.randint(2, 6)
        return part[: len(part) - rng.randint(0, 4)]
    return nested(rng, depth + 1) + nested(rng, depth + 1)


@pytest.mark.parametrize("min_words", [3, 24])
def test_runs_and_the_text_without_repeats(spark, min_words):
    rng = random.Random(min_words)
    texts = [nested(rng)[:700] for _ in range(300)]
    # A long period that is itself made of a very short one, and a text with no runs.
    texts += [(["a"] * 90 + ["b"]) * 3, (["a", "b"] * 40 + ["c"]) * 4, [str(i) for i in range(500)], ["A", "a"] * 30]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id bigint, text string")
    rows = mark_runs(docs.repartition(5), min_words).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id]
        expected = plain_runs(words, min_words)
        assert [tuple(x) for x in row.runs] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(x for i, x in enumerate(words) if i not in dropped)


def test_odd_rows(spark):
    long = " ".join(str(i % 7001) for i in range(100_000))
    texts = [None, "", " \t\n", "one", "x" * 200_000, long, long, "é\x0bé\n" * 12, "a a " * 24]
    schema = "doc_id bigint, runs int, text string, collapsed int, other string"
    docs = spark.createDataFrame([(None if i == 3 else i // 2, 1, t, 2, None) for i, t in enumerate(texts)], schema)
    rows = mark_runs(docs).select("text", "runs", "collapsed", "other").collect()
    result = {r.text: ([tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert len(rows) == len(texts)
    assert result[None] == result[""] == result[" \t\n"] == ([], "")
    assert result["one"] == ([], "one")
    assert result[long] == ([(0, 100_000, 7001)], " ".join(map(str, range(7001))))
    assert result["é\x0bé\n" * 12] == ([(0, 24, 1)], "é")
    assert result["a a " * 24] == ([(0, 24, 1)], "a a")
    assert mark_runs(docs.where(F.lit(False))).count() == 0
