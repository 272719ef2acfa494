"""Spelling variants against a comparison of all words, on made-up words."""

from __future__ import annotations

import collections
import random
import re

from ledgerkit.llm.spelling_variants import count_words, group_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def plain_groups(counts, ratio=5):
    near = {a: [b for b in counts if one_edit_apart(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best is not None and counts[best] >= ratio * counts[word]:
            form[word] = best
    out = set()
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        out.add((word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))))
    return out


def test_forms_and_roots(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(400)}
    long = "ab" * 40  # sorted by digests
    words |= {long, long + "b", long[:50] + "x" + long[51:], long[1:], "aaaaaa", "aaaaa", "aaaaaaa"}
    counts = {w: rng.choice([5, 7, 7, 40, 300, 2000, 90_000]) for w in words}
    result = group_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(3))
    assert {tuple(r) for r in result.collect()} == plain_groups(counts)


def test_chains_of_forms(spark):
    words = ["b" * i + "a" * (12 - i) for i in range(9)]
    table = spark.createDataFrame([(w, 6**i) for i, w in enumerate(words)], "word string, n bigint")
    assert {(r.word, r.root) for r in group_variants(table).collect()} == {(w, words[-1]) for w in words}


def test_words_of_odd_texts(spark):
    texts = [None, "", "  ", "Letter-letter LETTER", "letter1letter", "Éclair éclair", "y" * 100_000, "short", "letter"]
    docs = spark.createDataFrame([(None, t, 1, 2) for t in texts * 2], "doc_id bigint, text string, word int, n int")
    expected = collections.Counter()
    for text in texts * 2:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        expected.update(x for x in re.findall("[A-Za-zÀ-ÿ]+", lowered) if len(x) >= 6)
    assert {r.word: r.n for r in count_words(docs, 6, 2).collect()} == expected
    empty = count_words(docs.where("false"))
    assert empty.count() == group_variants(empty).count() == 0
