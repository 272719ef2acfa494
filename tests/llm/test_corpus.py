"""Corpus operators against plain versions of what they compute, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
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
    warc,
)
from ledgerkit.llm.licence_texts import _GNU_HEADER, _MIT, TEMPLATES

SPACES = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def prose(rng, count):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared lines, and the odd cases every operator must stand."""
    rng = random.Random(4)
    base = [prose(rng, rng.randint(20, 300)) for _ in range(40)]
    near = []
    for text in base[:12]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        near += [" ".join(words), text.upper().replace("É", "é")]
    shared = [f"Shared  Line\n{t}\n shared  line\t" for t in base[12:26]]
    odd = [None, "", " \n\t ", "one", "two words", "x" * 30_000, "\n\n\n", "a b c", "a b c", "日本 語 😀 x"]
    return base + near + shared + base[:3] + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"host{i % 2}" if i % 5 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(3)


def test_words_inside_benchmark_passages(spark, docs, texts):
    passage = texts[0].split()[5:17]
    items = [(1, " ".join(passage)), (2, "one"), (3, None), (None, "two words"), (1, "..."), (4, texts[1])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = collections.defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add(item)
    expected = {}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[tuple(own[at : at + size])]
        expected[i] = (len(own), len(hit), sorted(str(x) for x in found if x is not None))
    result = decontamination.find_passages(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in result} == expected
    clean = {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()}
    assert clean == {i for i, x in expected.items() if not x[1]}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_link_exactly(docs, texts, size, percent):
    sets = []
    for text in texts:
        own = re.findall(SPACES, lower(text))
        sets.append({tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set())
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if x == high else x for x in component]
    result = {r.doc_id: (r.n_grams, r.component_id) for r in ngram_join.similar_documents(docs, size, percent).collect()}
    assert result == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_partners_of_much_smaller_size_are_found(spark):
    words = [f"w{i}" for i in range(32)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:23]))], "doc_id bigint, text string")
    found = ngram_join.similar_documents(docs, size=3, percent=70)  # 21 of 30 runs
    assert {(r.doc_id, r.n_grams, r.component_id) for r in found.collect()} == {(1, 30, 1), (2, 21, 1)}


def test_tree_finds_all_pairs_its_bound_allows():
    rng = np.random.default_rng(1)
    left, right = (rng.poisson(2, (n, 8)) + rng.integers(0, 9, (n, 1)) for n in (70, 300))
    shared = np.minimum(left[:, None], right[None]).sum(2)
    allowed = 180 * shared >= 80 * (left.sum(1)[:, None] + right.sum(1)[None])
    i, j = ngram_join.tree_pairs(left, right, 80)
    assert sorted(zip(i.tolist(), j.tolist(), strict=True)) == list(map(tuple, np.argwhere(allowed).tolist()))


def test_lines_of_ten_documents_go(docs, texts):
    def key(line):
        return lower(line.strip(" \t\n\x0b\f\r"))

    found = collections.Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    expected = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or found[key(x)] < 10]
        expected[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    result = {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in line_dedup.without_shared_lines(docs).collect()}
    assert result == expected
    assert sum(x[1] for x in expected.values()) == 28


def test_a_text_with_many_copies_stays_once(spark, texts):
    copied = f"{texts[0]}\n{texts[1]}"
    rows = [(i, copied, "en", "h", 0) for i in (7, *range(20, 32))] + [(1, texts[2], "en", "h", 0), (None, copied, "en", "h", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    left = corpus_pipeline.remove_shared_lines(spark, docs, "")
    left = corpus_pipeline.keep_one_of_similar(spark, left, "")
    assert {r.doc_id: r.text for r in left.where("text <> ''").collect()} == {1: texts[2], 7: copied}


def test_quality_measures_and_boilerplate(spark, docs, texts):
    result = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(SPACES, text or "")
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
        assert (result[i].n_words, result[i].n_repeat_words) == (len(words), len(repeated)), i
        assert result[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    # Menus: forty pages of short lines that all have in common, and a few words of their own.
    rng = random.Random(1)
    menu = "\n".join(prose(rng, 8) for _ in range(8))
    rows = [(i, f"{menu}\n{prose(rng, 5)}", "h") for i in range(40)] + [(40, prose(rng, 80) + "\n" + menu, "h")]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    # The first page keeps its menu, so that no line of the host is lost altogether.
    assert sorted(r.doc_id for r in judged.where("kept").collect()) == [0, 40]


def plain_boilerplate(rows, limit, percent):
    """Of rows (doc_id, text, host): the ids of which enough words are left, with the texts without boilerplate."""
    having = collections.defaultdict(dict)
    for i, text, host in sorted(rows, key=lambda x: (x[0] is None, x[0])):
        for line in (text or "").split("\n"):
            having[host, lower(line.strip(" \t\n\x0b\f\r"))].setdefault(text)
    left = {}
    for i, text, host in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            key = lower(line.strip(" \t\n\x0b\f\r"))
            texts = list(having[host, key])
            if not key or len(texts) <= limit or texts[0] == text:
                kept.append(line)
        words = len(re.findall(SPACES, text or ""))
        if words >= 50 and 100 * len(re.findall(SPACES, "\n".join(kept))) >= percent * words:
            left[i] = "\n".join(kept)
    return left


def test_lines_of_any_length_that_a_host_repeats_go(spark):
    """Made-up pages with long and short notices, near copies, exact copies and odd rows."""
    rng = random.Random(12)
    notices = [prose(rng, n) for n in (30, 30, 4, 55)]
    rows = [(i, f"{notices[0]}\n {notices[1].upper().replace('É', 'é')}\t\n{prose(rng, 3)}", "h") for i in range(60)]
    for i in range(100, 160):
        picked = rng.sample(notices, rng.randint(0, 3)) + [prose(rng, rng.randint(0, 60)) for _ in range(3)]
        rng.shuffle(picked)
        rows.append((i, "\n".join(picked), rng.choice(["h", "other", None])))
    rows += [(200 + i, rows[65][1], rows[65][2]) for i in range(9)]
    rows += [(300, None, "h"), (301, "", "h"), (302, "\n\n", None), (303, notices[3] + "\n" + notices[3], "other")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("dropped", F.lit("own"))
    for limit, percent in ((25, 30), (3, 60)):
        limits = {"max_repeated_percent": 100, "max_texts_per_line": limit, "min_left_percent": percent}
        expected = plain_boilerplate(rows, limit, percent)
        judged = quality_rules.judge_documents(docs, **limits)
        assert {r.doc_id for r in judged.where("kept").collect()} == set(expected)
        left = quality_rules.drop_rejected(docs.unionByName(docs.where("doc_id = 0")), **limits)
        assert left.columns == docs.columns
        assert {r.doc_id: r.text for r in left.collect()} == expected
        assert left.where("doc_id = 0").count() == 2


def test_tokens_equal_the_reference_encoding_and_decode(docs, texts):
    content = bpe.read_ranks()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    signs = [*"ab éß漢😀'\n\t 12.,", "'s", "'ll", "<|endoftext|>", "　", "\x85"]
    mixed = ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(400)]
    encode = bpe._Encoder(content)
    for text, ids in zip([*mixed, *texts], encode(pa.array([*mixed, *texts])).to_pylist(), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text or ""), text
    decoded = bpe.decode_tokens(bpe.encode_texts(docs.withColumn("decoded", F.lit(1)))).collect()
    assert {r.doc_id: r.decoded.decode() for r in decoded} == {i: t or "" for i, t in enumerate(texts)}


def test_long_words_are_encoded_like_short_ones():
    """Made-up words of hundreds to thousands of letters, many of them repetitive."""
    content = bpe.read_ranks()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    words = ["".join(rng.choices("etaoinshré"[: rng.randint(1, 10)], k=rng.randint(130, 3000))) for _ in range(300)]
    words += ["".join(rng.choices(["the", "ing", "an", "aaa", "x"], k=rng.randint(100, 900))) for _ in range(100)]
    for word, ids in zip(words, bpe._Encoder(content)(pa.array(words)).to_pylist(), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(word), word


def test_pages_come_back_from_archives(spark, tmp_path):
    html = ["<p>é</p>", "same", "same", None, "", "same", "<p>é</p>\r\n\r\n"]
    rows = [(9 - i, f"http://h/{i}\n", x) for i, x in enumerate(html)] + [(None, None, "same")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    index = warc.write_archives(pages, str(tmp_path / "archives"))
    records = {r.page_id: r for r in warc.read_records(index).collect()}
    first = {x or "": min(p for p, _, y in rows if p is not None and (y or "") == (x or "")) for x in html}
    for page, _, text in rows:
        own, payload = records[page], (text or "").encode()
        assert own.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert own.payload_bytes == len(payload)
        refers = None if first[text or ""] == page else first[text or ""]
        assert (own.record_type, own.refers_to) == ("response" if refers is None else "revisit", refers)
        assert own.payload == (payload if refers is None else None)
    some = warc.read_records(index.where("url like '%/1%'"), max_gap=0)
    assert [r.page_id for r in some.collect()] == [8]
    assert list(warc.joined_ranges([(0, 5), (6, 4), (90, 9)], 10, 100)) == [(0, 10, [(0, 5), (6, 4)]), (90, 99, [(90, 9)])]


def test_personal_data_spans(spark):
    # Made-up personal data.
    rows = [
        "mail a.b@c.org, or b@c or x@y.zz_q@w.de",
        "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.255",
        "4111 1111-1111 1111 and 4111111111111112",
        "+49 (0)30 1234567 or +1 2",
        'token = "ab12cd34ef56ab12cd34ef56" 😀 a@b.cc',
        None,
        "9" * 20_000,
    ]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    values = {i: [(s.kind, rows[i][s.start : s.stop]) for s in r.base] for i, r in found.items() if r.base}
    assert values == {
        0: [("email", "a.b@c.org"), ("email", "x@y.zz"), ("email", "_q@w.de")],
        1: [("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("ip", "001.2.3.255")],
        2: [("card", "4111 1111-1111 1111")],
        3: [("phone", "+49 (0)30 1234567")],
        4: [("email", "a@b.cc")],
    }
    assert [(s.kind, rows[4][s.start : s.stop]) for s in found[4].added] == [("key", "ab12cd34ef56ab12cd34ef56")]


def test_labels_follow_the_labelers_that_agree():
    likely = personal_data.estimate_labels({"yyy": 40, "nn-": 50, "y--": 5, "nyn": 5})
    assert likely["yyy"] > 0.9 > 0.1 > likely["nn-"]
    assert personal_data.estimate_labels({}) == {}


def plain_licences(text, templates, percent):
    """Every window of every template, scored one by one, and those that stay beside each other."""
    words, windows = re.findall("[a-z0-9]+", (text or "").lower()), []
    for licence, template in templates:
        wanted = re.findall("[a-z0-9]+", template.lower())
        grams = set(zip(wanted, wanted[1:], strict=False))
        for at in range(len(words) - 1):
            window = words[at : at + len(wanted)]
            pairs = list(zip(window, window[1:], strict=False))
            common = [x for x in pairs if x in grams]
            size = len(pairs) - len(common) + len(set(common))
            if pairs[0] in grams and 200 * len(set(common)) >= percent * (len(grams) + size):
                windows.append((at, -200 * len(set(common)) / (len(grams) + size), -len(window), licence))
    apart = []
    for window in sorted(windows):
        if not apart or window[0] >= apart[-1][0] - apart[-1][2]:
            apart.append(window)
        elif window[1:3] < apart[-1][1:3]:
            apart[-1] = window
    return [(at, -length, licence, -score) for at, score, length, licence in apart]


def test_licences_equal_a_plain_search(spark):
    """Made-up documents around real licence texts: whole, wrapped, commented, changed, repeated."""
    rng = random.Random(3)
    texts = [None, "", "the license of a poet", "All rights\nreserved. " * 40, "text\n  released UNDER the MIT license!\nmore"]
    for _, template in TEMPLATES:
        words = template.split()
        for at in range(len(words)):
            if rng.random() < 0.04:
                words[at] = "other"
        comment = "".join(f" {w}" if rng.random() < 0.8 else f"\n * {w}" for w in words)
        texts.append(f"{prose(rng, 30)} {comment} {prose(rng, 20)} {template} {template}")
    texts.append(prose(rng, 30_000) + TEMPLATES[6][1] + prose(rng, 30_000))
    rows = [(i, x, "own") for i, x in enumerate(texts)] + [(4, texts[4], "own"), (None, texts[4], "own")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, words string")
    for templates, percent in ((None, 80), (TEMPLATES[:12], 60), ([("none", "word")], 80)):
        found = licences.find_licences(docs, templates, percent).collect()
        known = [x for x in templates or TEMPLATES if " " in x[1]]
        expected = [(i, *x) for i, text, _ in rows for x in plain_licences(text, known, percent)]
        key = lambda x: (x[0] is None, *map(str, x[:2]))
        rounded = [(r.doc_id, r.first_word, r.n_words, r.licence, round(r.percent, 6)) for r in found]
        assert sorted(rounded, key=key) == sorted([(*x[:4], round(x[4], 6)) for x in expected], key=key)


@pytest.mark.parametrize(
    ("text", "licence"),
    [
        ("/*\n * Permission is hereby granted, free of charge, to any person" + _MIT.split("to any person", 1)[1], "MIT"),
        ("The MIT License (MIT)", "MIT"),
        ("We wrote this in spring. It is released under\nthe MIT License. Have fun with it and tell others.", "MIT"),
        (_GNU_HEADER.format("General Public License", 3), "GPL-3.0"),
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ],
)
def test_notices_as_projects_word_them(spark, text, licence):
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert [r.licence for r in licences.find_licences(docs).collect()] == [licence]


def test_repeated_passages_and_their_removal(spark, docs):
    rng = random.Random(6)
    passage = prose(rng, 60)
    rows = [(i, f"{prose(rng, 90 + i)} {passage} {prose(rng, 70)}") for i in range(5)]
    rows += [(10 + i, prose(rng, 200)) for i in range(20)] + [(40, None), (41, ""), (None, passage)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = substring_dedup.repeated_passages(made).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(i, 0) for i in range(1, 5)}
    texts = dict(rows)
    assert all(texts[r.doc_id].encode()[r.start : r.stop].decode() in passage for r in found)
    left = {r.doc_id: r.text for r in substring_dedup.without_repeats(made).collect()}
    assert left[0] == texts[0] and left[40] is None
    assert all(len(texts[i]) - len(left[i]) > 0.6 * len(passage) for i in range(1, 5))


def test_passages_reach_their_true_ends(spark):
    rng = random.Random(9)
    whole, short = prose(rng, 50), [prose(rng, 30) for _ in range(3)]
    rows = [(1, prose(rng, 90)), (2, f"{prose(rng, 9)} | {whole} | {prose(rng, 40)}"), (3, f"- {whole} . {prose(rng, 9)}")]
    # Three passages of thirty words from different documents are no passage of fifty.
    rows += [(10 + i, f"{prose(rng, 30)} {x} {prose(rng, 30)}") for i, x in enumerate(short)] + [(20, " ".join(short))]
    # A text that repeats itself.
    rows += [(30, "a b " * 400), (31, "c " + "a b " * 500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    texts = dict(rows)
    found = [
        (r.doc_id, r.first_doc_id, r.n_words, texts[r.doc_id].encode()[r.start : r.stop].decode())
        for r in substring_dedup.repeated_passages(docs).where("doc_id < 30").collect()
    ]
    assert found == [(3, 2, 50, whole)]
    left = {r.doc_id: r.text for r in substring_dedup.without_repeats(docs).collect()}
    assert left[20] == texts[20] and left[3] == texts[3].replace(whole, "")
    assert left[31].startswith("c ") and len(left[31].split()) < 25


def test_the_classifier_tells_held_out_texts_apart(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, 80) if i % 3 else re.sub(" ", "### ", prose(rng, 80))) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    network = quality_classifier.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(docs, network).collect()}
    assert len(scores) == 602 and all(0 <= x <= 1 for x in scores.values())
    assert np.mean([(scores[i] > 0.5) == (i % 3 > 0) for i in range(300, 600)]) > 0.95


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for result in (
        decontamination.find_passages(none, benchmark),
        ngram_join.similar_documents(none),
        line_dedup.without_shared_lines(none),
        quality_rules.judge_documents(none),
        bpe.encode_texts(none),
        personal_data.find_personal_data(none),
        licences.find_licences(none),
        substring_dedup.repeated_passages(none),
        warc.read_records(warc.write_archives(none.selectExpr("doc_id as page_id", "text as url", "text as html"))),
    ):
        assert result.count() == 0


def test_pipeline_keeps_columns_and_rows(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    before = docs
    for _, function in corpus_pipeline.STAGES[:-1]:
        after = function(spark, before, sf_small)
        assert after.schema.names == docs.schema.names
        assert 0 < after.count() <= before.count()
        before = after
    assert corpus_pipeline.run(spark, sf_small).where("not exact").isEmpty()


def test_near_copies_that_differ_too_much_are_not_compared_in_all_pairs(spark, monkeypatch):
    """Copies of one text with words of their own, of which a few pairs are alike."""
    rng = random.Random(6)
    base, texts = [f"w{i}" for i in range(200)], []
    for i in range(300):
        words = list(base)
        for at in rng.sample(range(200), 12):
            words[at] = f"own{i}_{at}"
        texts.append(" ".join(words))
    texts += [texts[i].replace("w7 ", "changed ") for i in (5, 9, 9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    compared = []
    similar = ngram_join._similar
    monkeypatch.setattr(ngram_join, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    groups = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs, 3, 90).collect()}
    expected = {i: i for i in range(300)} | {300: 5, 301: 9, 302: 9}
    assert groups == expected
    assert sum(compared) < 2 * len(texts)


def test_long_texts_with_one_passage_in_common_are_not_compared_in_whole(spark, monkeypatch):
    passage = " ".join(f"w{i}" for i in range(1000))
    texts = [passage + "".join(f" own{k}_{i}" for i in range(4000)) for k in range(4)]
    texts.append(texts[3].replace("own3_7 ", "changed "))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    compared = []
    similar = ngram_join._similar
    monkeypatch.setattr(ngram_join, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    groups = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs, 5, 80).collect()}
    assert groups == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3}
    assert sum(compared) == 1


def meeting_places(texts, size, percent):
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    points = pa.Table.from_batches(ngram_join._points(size, percent, np.zeros(0, np.uint64))(iter([batch])))
    return [set(places) for places in points["places"].to_pylist()]


def test_texts_made_of_common_phrases_do_not_meet():
    rng = random.Random(7)
    phrases = [" ".join(f"w{rng.randrange(5000)}" for _ in range(5)) for _ in range(300)]
    texts = [" ".join(rng.sample(phrases, 40)) for _ in range(600)]
    guests = collections.Counter(place for places in meeting_places(texts, 3, 90) for place in places)
    assert sum(n * (n - 1) // 2 for n in guests.values()) < len(texts)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 55)])
def test_similar_texts_of_all_sizes_meet(size, percent):
    texts = []
    for n in range(1, 300):  # runs of the longer text
        words = [f"w{n}_{i}" for i in range(n + size - 1)]
        dropped = n * (100 - percent) // 100
        changed = list(words)
        # A changed word takes up to ``size`` runs from both texts.
        for at in range(0, n * (100 - percent) // (100 + percent) // size * size, size):
            changed[at + size - 1] = "changed"
        texts += [" ".join(x) for x in (words, words[: len(words) - dropped], changed)]
    places = meeting_places(texts, size, percent)
    for at in range(0, len(texts), 3):
        for other in (at + 1, at + 2):
            assert texts[at] == texts[other] or places[at] & places[other]


def test_bit_maps_rule_out_no_similar_pair():
    rng = np.random.default_rng(2)
    sizes, shared = rng.integers(1, 400, (2, 300))
    pairs = [(rng.integers(0, 1 << 63, n + m).astype(np.uint64), n) for n, m in zip(shared, sizes // 8, strict=True)]
    sets = [s for grams, n in pairs for s in (grams, grams[:n])]
    n = np.array([len(s) for s in sets])
    maps = ngram_join._bit_maps(np.concatenate(sets), np.repeat(np.arange(len(n)), n), n)
    keep = ngram_join.can_reach(n[::2], n[1::2], maps[::2], maps[1::2], 80)
    similar = 100 * n[1::2] >= 80 * n[::2]
    assert similar.any() and not similar.all()
    assert (keep == similar).all()
