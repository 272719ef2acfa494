"""Find passages that documents copy from each other, by content-defined anchors.

A gear hash rolls over the bytes of each text: every step shifts the hash and
adds a number that belongs to the byte, so it depends on the last few bytes
only.  Where this hash is smallest among its neighbours, the text is cut.
The cuts thus follow the content, and an insertion moves only those it touches.

The words that follow a cut, half as many as a passage has at least, are an
anchor.  Equal anchors tell where an earlier document may have the same passage;
the bytes of both are then compared from there on to both sides, so that
passages begin and end where the texts begin and cease to agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.documents import join_per_document, text_digest
from ledgerkit.llm.textbytes import NOT_SPACE, as_bytes, slices, span_hashes
from ledgerkit.session import stage

MIN_WORDS = 50

#: Bytes the rolling hash depends on, and on how many to either side a cut must be the smallest.
_REACH = 16
_NEIGHBOURS = 16

#: How far a cut may depend on the bytes before and after it.
_BEFORE, _AFTER = 2 * _REACH + 3, 16

_GEAR = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64)
_ANCHOR = pa.list_(pa.struct([("key", pa.int64()), ("start", pa.int32())]))
_CANDIDATE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("digest", pa.int64()),
        ("low", pa.int32()),
        ("piece", pa.binary()),
        ("first_doc_id", pa.int64()),
        ("first_low", pa.int32()),
        ("first_high", pa.int32()),
        ("anchors", pa.list_(pa.struct([("at", pa.int32()), ("first_at", pa.int32())]))),
    ]
)
_PASSAGE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("digest", pa.int64()),
        ("start", pa.int32()),
        ("stop", pa.int32()),
        ("n_words", pa.int64()),
        ("first_doc_id", pa.int64()),
    ]
)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the last 16 bytes' gear numbers, each shifted by 4 bits per step since."""
    rolled, reach = _GEAR[data], 1
    while reach < _REACH:
        # The hash over 2n bytes is that over the last n plus, shifted n steps, that over the n before.
        longer = rolled.copy()
        longer[reach:] += rolled[:-reach] << np.uint64(4 * reach)
        rolled, reach = longer, 2 * reach
    return rolled


def chunk_starts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where chunks begin, for texts that lie end to end in ``data``; each text begins one.

    A text has the same chunks whatever lies next to it.
    """
    hashes = gear_hashes(data)
    lowest, reach = hashes.copy(), 1
    while reach <= _NEIGHBOURS:  # the minimum of `reach` bytes from here on
        lowest[:-reach] = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    span = reach
    cut = np.zeros(len(data) + 1, bool)
    if len(data) >= span:
        ahead = lowest[: len(data) - span + 1]
        middle = np.arange(len(ahead)) + span // 2
        at = middle[hashes[middle] == ahead] + 1
        for _ in range(3):  # never inside a character
            at = at + ((data[np.minimum(at, len(data) - 1)] & 0xC0) == 0x80)
        text = np.searchsorted(begins, at, "right")
        cut[at[(at - begins[text - 1] >= _BEFORE) & (begins[np.minimum(text, len(begins) - 1)] - at >= _AFTER)]] = True
    cut[begins] = True
    return np.flatnonzero(cut[:-1])


def _word_starts(data: np.ndarray) -> np.ndarray:
    inside = NOT_SPACE[data]
    inside[1:] &= ~inside[:-1]
    return inside


def find_anchors(data: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``size`` words, one after each cut that has so many after it in its text: cut, start and stop."""
    cuts = chunk_starts(data, begins)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = NOT_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[begins] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    stops = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    word = np.searchsorted(starts, cuts)
    upto = np.searchsorted(starts, begins)[np.searchsorted(begins, cuts, "right")]  # the first word of the next text
    fits = word + size <= upto
    fits[1:] &= word[1:] != word[:-1]
    cuts, word = cuts[fits], word[fits]
    return cuts, starts[word], stops[word + size - 1]


def _anchors(size: int):
    """Batches of (doc_id, digest, text) to (doc_id, digest, anchors)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, upto in slices(batch.column(2)):
                part = batch.slice(at, upto - at)
                data, begins = as_bytes(part.column(2))
                _, starts, stops = find_anchors(data, begins, size)
                first = np.searchsorted(starts, begins)
                base = np.repeat(begins[:-1], np.diff(first))
                columns = (span_hashes(data, starts, stops).view(np.int64), (starts - base).astype(np.int32))
                anchors = pa.StructArray.from_arrays([pa.array(x) for x in columns], fields=list(_ANCHOR.value_type))
                anchors = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), anchors).cast(_ANCHOR)
                yield pa.RecordBatch.from_arrays([*part.columns[:2], anchors], names=["doc_id", "digest", "anchors"])

    return run


def _stretches(first: list[int]) -> list[tuple[int, int]]:
    """For each run, the nearest ones before and after it with a greater number; -1 and the length stand for none."""
    before, after, open_runs = [-1] * len(first), [len(first)] * len(first), []
    for i, number in enumerate(first):
        while open_runs and first[open_runs[-1]] < number:
            after[open_runs.pop()] = i
        # Equal numbers share their borders.
        before[i] = before[open_runs[-1]] if open_runs and first[open_runs[-1]] == number else (open_runs or [-1])[-1]
        open_runs.append(i)
    return list(zip(before, after, strict=True))


def _candidates(min_words: int, size: int):
    """Batches of (doc_id, digest, text, copies) to the parts of texts that an earlier document may have.

    A document that has a passage too has its anchors, so the first document of
    each of them is that one or an earlier one.  This bounds how far a passage
    can reach from an anchor, and rules out most before any texts are compared.
    """
    nobody = np.iinfo(np.int64).max

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(2)):
                part = batch.slice(begin, end - begin)
                ids, digests = (part.column(i).to_pylist() for i in (0, 1))
                data, begins = as_bytes(part.column(2))
                cuts, starts, stops = find_anchors(data, begins, size)
                copies = part.column(3)
                copy = copies.flatten()
                start, first_doc, first_at = (copy.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                row = np.repeat(np.arange(len(part)), copies.value_lengths().to_numpy(zero_copy_only=False))
                anchor = np.searchsorted(starts, begins[row] + start)
                first, shift = np.full(len(starts), nobody), np.zeros(len(starts), np.int64)
                first[anchor], shift[anchor] = first_doc, first_at.astype(np.int64) - start
                new = np.ones(len(starts), bool)
                new[1:] = (first[1:] != first[:-1]) | (shift[1:] != shift[:-1])
                begun = np.searchsorted(starts, begins)
                new[begun[begun < len(starts)]] = True
                runs = np.flatnonzero(new)
                words = np.concatenate([[0], np.cumsum(_word_starts(data))])
                bounds = np.searchsorted(runs, begun)
                out = []
                for i in range(len(part)):
                    own = runs[bounds[i] : bounds[i + 1]]
                    numbers = first[own].tolist()
                    found: dict[tuple[int, int, int], list[int]] = {}
                    for k, (before, after) in enumerate(_stretches(numbers)):
                        if numbers[k] != nobody:
                            found.setdefault((numbers[k], before, after), []).append(int(own[k]))
                    for (number, before, after), anchors in found.items():
                        # The passage lacks a part of the next anchor on either side, or of what its cut depends on.
                        low = begins[i] if before < 0 else max(begins[i], cuts[own[before + 1] - 1] - _BEFORE - 1)
                        high = begins[i + 1] if after == len(own) else min(begins[i + 1], stops[own[after]] + _AFTER + 4)
                        if words[high] - words[low] + 1 < min_words:
                            continue
                        at = [int(starts[x] - begins[i]) for x in anchors]
                        shifts = [int(shift[x]) for x in anchors]
                        low, high = int(low - begins[i]), int(high - begins[i])
                        out.append(
                            {
                                "doc_id": ids[i],
                                "digest": digests[i],
                                "low": low,
                                "piece": data[begins[i] + low : begins[i] + high].tobytes(),
                                "first_doc_id": number,
                                "first_low": max(0, low + min(shifts)),
                                "first_high": high + max(shifts),
                                "anchors": [{"at": x, "first_at": x + y} for x, y in zip(at, shifts, strict=True)],
                            }
                        )
                yield pa.RecordBatch.from_pylist(out, _CANDIDATE)

    return run


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many bytes two texts have in common at their beginning."""
    count, done, step = min(len(a), len(b)), 0, 64
    while done < count:
        upto = min(count, done + step)
        differ = np.flatnonzero(a[done:upto] != b[done:upto])
        if len(differ):
            return done + int(differ[0])
        done, step = upto, 4 * step
    return count


def common_passage(a: np.ndarray, b: np.ndarray, at: int, other: int) -> tuple[int, int]:
    """The whole words around ``a[at]`` that ``b`` has around ``b[other]`` too, as a range of ``a``."""
    start = at - _agreeing(a[:at][::-1], b[:other][::-1])
    stop = at + _agreeing(a[at:], b[other:])
    shift = other - at

    def goes_on(i: int) -> bool:
        return (0 <= i < len(a) and NOT_SPACE[a[i]]) or (0 <= i + shift < len(b) and NOT_SPACE[b[i + shift]])

    inside = NOT_SPACE[a[start:stop]]
    spaces = np.flatnonzero(~inside)
    low, high = 0, len(inside)
    if goes_on(start - 1):
        low = int(spaces[0]) if len(spaces) else high
    if goes_on(stop):
        high = int(spaces[-1]) if len(spaces) else low
    filled = np.flatnonzero(inside[low:high])
    return (start + low + int(filled[0]), start + low + int(filled[-1]) + 1) if len(filled) else (at, at)


def _passages(min_words: int):
    """Batches of candidates with the earlier document's part to the passages of ``min_words`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(len(batch)):
                doc_id, digest, low, piece, first_doc_id, first_low, anchors, other = (x[i].as_py() for x in batch.columns)
                a, b = np.frombuffer(piece, np.uint8), np.frombuffer(other, np.uint8)
                words = np.flatnonzero(_word_starts(a))
                upto: dict[tuple[str, int], int] = {}
                for anchor in anchors:
                    at, first_at = anchor["at"] - low, anchor["first_at"] - first_low
                    # Known already, or a text that repeats itself and meets the same place well inside a passage.
                    if at < max(upto.get(("shift", first_at - at), 0), upto.get(("place", first_at), 0)):
                        continue
                    start, stop = common_passage(a, b, at, first_at)
                    upto["shift", first_at - at] = stop
                    upto["place", first_at] = int(words[max(0, np.searchsorted(words, stop) - 2 * min_words)])
                    n_words = int(_word_starts(a[start:stop]).sum())
                    if n_words >= min_words:
                        out.append((doc_id, digest, low + start, low + stop, n_words, first_doc_id))
            columns = zip(*out, strict=True) if out else [[]] * len(_PASSAGE)
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, _PASSAGE, strict=True)], schema=_PASSAGE)

    return run


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``min_words`` words or more that an earlier document has too, byte for byte.

    ``docs`` has an integer doc_id and text.  Returns a row per passage:
    doc_id, digest (of the text), start and stop (bytes of the UTF-8 text),
    n_words and first_doc_id, the earlier document that has all of it.  A passage
    reaches as far as both texts agree, in whole words.  Passages shared with
    different documents may overlap; one that lies inside another has no row.
    The document with the smallest id keeps a passage and has no row for it.

    Each anchor is compared with its first place in the first document that has
    it.  A passage is missed only if all its anchors come from documents that
    have less than the whole of it, or if it has none: cuts are some 33 bytes
    apart, and an anchor needs one in the first half of the passage.  Where both
    texts repeat one phrase over and over, a passage may lack some words at its
    beginning.  Repeats within one document, null and empty texts
    and documents without an id have no rows.  Equal rows count as one document.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_digest(F.col("text")).alias("digest"), "text"
    )
    size = max(1, min_words // 2)
    anchored = stage(
        texts.mapInArrow(_anchors(size), "doc_id bigint, digest bigint, anchors array<struct<key:bigint,start:int>>")
    )
    repeated = (
        anchored.select("doc_id", F.explode("anchors.key").alias("key"))
        .groupBy("key")
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
        .where("first_doc_id < last")
        .drop("last")
    )
    places = anchored.select("doc_id", "digest", F.explode("anchors").alias("anchor")).select("doc_id", "digest", "anchor.*")
    shared = stage(places.join(repeated, "key"))
    sources = shared.where("doc_id = first_doc_id").groupBy("key").agg(F.min("start").alias("first_start"))
    copies = (
        shared.where("doc_id > first_doc_id")
        .join(sources, "key")
        .groupBy("doc_id", "digest")
        .agg(F.collect_set(F.struct("start", "first_doc_id", "first_start")).alias("copies"))
    )
    candidates = stage(
        texts.join(copies, ["doc_id", "digest"])
        .select("doc_id", "digest", "text", "copies")
        .mapInArrow(
            _candidates(min_words, size),
            "doc_id bigint, digest bigint, low int, piece binary, first_doc_id bigint, first_low int, first_high int,"
            " anchors array<struct<at:int,first_at:int>>",
        )
    )
    earlier = texts.select(F.col("doc_id").alias("first_doc_id"), F.col("text").cast("binary").alias("data"))
    found = (
        candidates.join(earlier, "first_doc_id")
        .select(
            "doc_id",
            "digest",
            "low",
            "piece",
            "first_doc_id",
            "first_low",
            "anchors",
            F.expr("coalesce(substring(data, first_low + 1, first_high - first_low), cast('' as binary))").alias("other"),
        )
        .mapInArrow(
            _passages(min_words), "doc_id bigint, digest bigint, start int, stop int, n_words bigint, first_doc_id bigint"
        )
    )
    order = Window.partitionBy("doc_id", "digest").orderBy("start", F.desc("stop"), "first_doc_id")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return found.withColumn("reached", reached).where("reached is null or reached < stop").drop("reached")


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs``, all columns kept, with repeated passages cut out of the texts; their first copies stay."""
    found = repeated_passages(docs, min_words).groupBy("doc_id", "digest")
    cuts = found.agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("cuts"))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", text_digest(F.col("text")).alias("digest"))
    joined = join_per_document(keyed, cuts).select("row", "cuts", F.col("row.text").cast("binary").alias("data"))
    # Passages may overlap: what is kept lies between the end of all earlier ones and the next start.
    rest = F.expr(
        "aggregate(cuts, struct(cast('' as binary) as kept, 0 as upto), (a, x) -> struct("
        "if(x.start > a.upto, concat(a.kept, substring(data, a.upto + 1, x.start - a.upto)), a.kept) as kept,"
        " greatest(a.upto, x.stop) as upto), a -> concat(a.kept, substring(data, a.upto + 1)))"
    )
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(rest.cast("string"))
    return joined.select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
