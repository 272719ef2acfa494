"""Link documents whose sets of word n-grams are alike, by counts of hashed groups.

The n-grams of a document are hashed into groups.  Its counts per group are a
point: two documents have at most the sum of the coordinates' minima in common,
and over a box of points the same sum of the upper corners bounds all of them.
An R-tree over the points finds the pairs that can reach the similarity; their
whole sets decide.

To spread the search over a cluster, documents meet only where a whole part of
their n-grams is equal.  Each set is dealt by hash into more parts than there can be
differences between similar sets, so that some parts of both agree.  A single
n-gram in common, which more and more unrelated documents have as the corpus grows,
does not bring them together.  Sizes are parted into classes, so that only documents
of like size meet.  In each meeting place all documents are first compared with one
of them, which joins groups of copies at a cost in proportion to their size.  Where
only a few are still apart, they are compared with each other.  Those of a crowded
place meet again in their rarest n-grams.  Documents with too many n-grams of their
own thus meet nobody, so that a large group of near copies is not compared in all
pairs.  Crowded places that remain are searched with the tree, in blocks of bounded
size.

Before whole sets are compared, a bit map of each document, much smaller than its
set, rules out most pairs: an n-gram whose bit the other one lacks is not shared.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.components import connected_components
from ledgerkit.llm.textbytes import NOT_SPACE, as_bytes, gram_hashes, hash_words, mix, ranges, slices
from ledgerkit.session import stage

#: Coordinates of a document's point.
AXES = 64
#: Documents of one block of the exact search.
BLOCK = 256
#: Pairs whose bit maps are held at once.
PAIRS = 1 << 12
#: Documents per leaf and leaves per node of the tree.
FANOUT = 16
#: Documents looked at, and n-grams taken, to tell which n-grams are frequent.  They only set an order.
SAMPLE, FREQUENT = 10_000, 1 << 17

_GROWTH = 2


def gram_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's runs of ``size`` words, ascending, and where each text's begin.

    A text with fewer words has one run, all its words.
    """
    words = hash_words(*as_bytes(column), NOT_SPACE)
    counts = np.diff(words.first)
    grams = np.maximum(counts - size + 1, 0)
    hashes = gram_hashes(words.hashes, size)[ranges(words.first[:-1], grams)]
    row = np.repeat(np.arange(len(counts)), grams)
    for short in range(1, size):
        own = np.flatnonzero(counts == short)
        if len(own):
            hashes = np.concatenate([hashes, gram_hashes(words.hashes, short)[words.first[own]]])
            row = np.concatenate([row, own])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


class _Sizes:
    """Classes of set sizes for a similarity of at least ``percent``."""

    def __init__(self, percent: int):
        self.least = Fraction(percent, 100)
        self.edges = [1]
        while self.edges[-1] < 1 << 40:
            # The smallest partner of the next class's smallest set must not lie below this class.
            reached = int((self.edges[-1] - 1) / self.least) + 1
            self.edges.append(max(self.edges[-1] + 1, int(self.edges[-1] * _GROWTH), reached))

        #: Most differences from a smaller set of each class, and the parts to deal its sets into.  A fifth
        #: of the parts is to spare, so that sets can leave out their smallest ones.
        self.differences = self.differing(np.array(self.edges[1:]) - 1)
        self.parts = self.differences + 1 + (self.differences + 4) // 4

    def shared(self, n: np.ndarray) -> np.ndarray:
        """How many n-grams a set has in common with any partner, at least; this is also the smallest partner's size."""
        return -(-n * self.least.numerator // self.least.denominator)

    def differing(self, n: np.ndarray) -> np.ndarray:
        """How many n-grams only one of a set and its partner has, at most."""
        return n * (self.least.denominator - self.least.numerator) // self.least.numerator

    def classes(self, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each set's class, and whether it also meets smaller partners of the class below."""
        own = np.searchsorted(self.edges, n, "right") - 1
        return own, (own > 0) & (self.shared(n) < np.array(self.edges)[own])


def _bit_maps(hashes: np.ndarray, row: np.ndarray, n: np.ndarray) -> list[bytes]:
    """A bit map of each set, with two to four bits for each n-gram; sizes are powers of two."""
    bits = np.int64(64) << np.ceil(np.log2(np.maximum(n / 32, 1))).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(bits)])
    filled = np.zeros(first[-1], bool)
    filled[first[row] + (mix(hashes) >> np.uint64(11)).astype(np.int64) % bits[row]] = True
    packed = np.packbits(filled, bitorder="little").tobytes()
    return [packed[a:b] for a, b in zip(first[:-1] // 8, first[1:] // 8, strict=True)]


def _places(hashes: np.ndarray, usual: np.ndarray, first: np.ndarray, level: np.ndarray, sizes: _Sizes):
    """Meeting places of each set in the class ``level``, as (set, place); -1 leaves a set out.

    A set is dealt into parts.  Each difference from a partner spoils one part at
    most, so with d differences all parts but d agree, and one of them is among the
    first d + 1 of both in any common order.  Parts with many n-grams, ``usual``
    ones not counted, come first.  Without differences there is nobody to meet.
    """
    n = np.diff(first)
    differences = np.minimum(sizes.differing(n), sizes.differences[level])
    inside = (level >= 0) & (differences > 0)
    parts = np.where(inside, sizes.parts[level], 0)
    begin = np.concatenate([[0], np.cumsum(parts)])
    owner = np.repeat(np.arange(len(n)), parts)
    row = np.repeat(np.arange(len(n)), n)
    kept = inside[row]
    row, grams, usual = row[kept], mix(hashes[kept]), usual[kept]
    at = begin[row] + (grams >> np.uint64(20)).astype(np.int64) % parts[row]
    place = mix((np.arange(begin[-1]) - begin[owner] + (level[owner] << 40)).astype(np.uint64))
    np.add.at(place, at, grams)
    place = mix(place)
    order = np.lexsort((place, -np.bincount(at, minlength=len(place)), -np.bincount(at[~usual], minlength=len(place)), owner))
    taken = np.where(inside, differences + 1, 0)
    return np.repeat(np.arange(len(n)), taken), place[order[ranges(begin[:-1], taken)]]


def _points(size: int, percent: int, frequent: np.ndarray):
    """Batches of (doc_id, text) to (doc_id, n_grams, set_id, places, counts, bits)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _Sizes(percent)
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                hashes, first = gram_sets(batch.column(1).slice(start, stop - start), size)
                n = np.diff(first)
                row = np.repeat(np.arange(len(n)), n)
                own, lower = sizes.classes(np.maximum(n, 1))
                usual = np.isin(hashes, frequent)
                found = [_places(hashes, usual, first, level, sizes) for level in (own, np.where(lower, own - 1, -1))]
                owner, place = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(owner, kind="stable")
                ends = np.searchsorted(owner[order], np.arange(len(n) + 1)).astype(np.int32)
                counts = np.zeros((len(n), AXES), np.uint64)
                np.add.at(counts, (row, (hashes % np.uint64(AXES)).astype(np.int64)), np.uint64(1))
                whole = np.zeros(len(n), np.uint64)
                np.add.at(whole, row, mix(hashes))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, stop - start),
                        pa.array(n.astype(np.int64)),
                        pa.array(mix(whole + n.astype(np.uint64)).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(place[order].view(np.int64))),
                        pa.array([x.tobytes() for x in counts.astype(np.uint32)], pa.binary()),
                        pa.array(_bit_maps(hashes, row, n), pa.binary()),
                    ],
                    names=["doc_id", "n_grams", "set_id", "places", "counts", "bits"],
                )

    return run


def _sets(size: int):
    """Batches of (doc_id, text) to (doc_id, grams)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                hashes, first = gram_sets(batch.column(1).slice(start, stop - start), size)
                grams = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))
                ids = batch.column(0).slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([ids, grams], names=["doc_id", "grams"])

    return run


def tree_pairs(left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of points whose counts allow the similarity, found by descending two R-trees together.

    Two sets of p and q n-grams are similar enough if they share at least
    ``percent`` of p + q - shared; the shared ones are at most the sum of the
    minima of their counts.
    """

    def tree(points):
        order = np.lexsort((points[:, 0], points.sum(1)))
        levels = [(points[order], points[order], points[order].sum(1), points[order].sum(1))]
        while len(levels[-1][0]) > 1:
            edges = np.arange(0, len(levels[-1][0]), FANOUT)
            folds = (np.minimum, np.maximum, np.minimum, np.maximum)
            levels.append(tuple(f.reduceat(x, edges, axis=0) for f, x in zip(folds, levels[-1], strict=True)))
        return order, levels

    (order_a, a), (order_b, b) = tree(left), tree(right)
    i = j = np.zeros(1, np.int64)
    depth_a, depth_b = len(a) - 1, len(b) - 1
    while True:
        (_, high_a, least_a, _), (_, high_b, least_b, _) = a[depth_a], b[depth_b]
        kept = []
        for at in range(0, len(i), 1 << 14):
            x, y = i[at : at + (1 << 14)], j[at : at + (1 << 14)]
            shared = np.minimum(high_a[x], high_b[y]).sum(1)
            kept.append((100 + percent) * shared >= percent * (least_a[x] + least_b[y]))
        keep = np.concatenate(kept) if kept else np.zeros(0, bool)
        i, j = i[keep], j[keep]
        if not depth_a and not depth_b:
            return order_a[i], order_b[j]
        if depth_a >= depth_b:
            depth_a -= 1
            counts = np.minimum(FANOUT, len(a[depth_a][0]) - i * FANOUT)
            i, j = ranges(i * FANOUT, counts), np.repeat(j, counts)
        else:
            depth_b -= 1
            counts = np.minimum(FANOUT, len(b[depth_b][0]) - j * FANOUT)
            i, j = np.repeat(i, counts), ranges(j * FANOUT, counts)


def can_reach(n_a: np.ndarray, n_b: np.ndarray, bits_a: list[bytes], bits_b: list[bytes], percent: int) -> np.ndarray:
    """Whether sets of these sizes and bit maps can be similar enough."""
    keep = 100 * np.minimum(n_a, n_b) >= percent * np.maximum(n_a, n_b)
    lengths = np.array([[len(a), len(b)] for a, b in zip(bits_a, bits_b, strict=True)]).reshape(-1, 2)
    for pair in np.unique(lengths[keep], axis=0):
        at = np.flatnonzero(keep & (lengths == pair).all(1))
        maps = []
        for bits, length in zip((bits_a, bits_b), pair, strict=True):
            whole = np.frombuffer(b"".join(bits[k] for k in at), np.uint64)
            # The bits of a smaller map are those of the larger one folded.
            maps.append(np.bitwise_or.reduce(whole.reshape(len(at), length // pair.min(), -1), axis=1))
        a, b = maps
        shared = np.minimum(n_a[at] - np.bitwise_count(a & ~b).sum(1, np.int64), n_b[at] - np.bitwise_count(b & ~a).sum(1, np.int64))
        keep[at] = (100 + percent) * shared >= percent * (n_a[at] + n_b[at])
    return keep


def _can_reach(percent: int):
    """Batches of (a, b, n_a, n_b, bits_a, bits_b) to the pairs that can be similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (batch.column(k).to_numpy() for k in (2, 3))
            keep = can_reach(*sizes, batch.column(4).to_pylist(), batch.column(5).to_pylist(), percent)
            yield batch.select([0, 1]).filter(pa.array(keep))

    return run


def _search(percent: int):
    """The pairs of one block, or of two blocks of one meeting place, that can be similar enough and are still apart."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        points = np.frombuffer(b"".join(block["counts"]), np.uint32).reshape(len(block), AXES).astype(np.int64)
        node, component = block["node"].to_numpy(), block["component"].to_numpy()
        one = np.flatnonzero(block["part"].to_numpy() == block["one"].to_numpy())
        two = np.flatnonzero(block["part"].to_numpy() == block["two"].to_numpy())
        if not len(one) or not len(two):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        i, j = tree_pairs(points[one], points[two], percent)
        i, j = one[i], two[j]
        apart = component[i] != component[j]
        i, j = i[apart], j[apart]
        n, bits = block["n_grams"].to_numpy(), block["bits"].to_numpy()
        keep = [
            can_reach(n[x], n[y], bits[x], bits[y], percent)
            for x, y in ((i[at : at + PAIRS], j[at : at + PAIRS]) for at in range(0, len(i), PAIRS))
        ]
        keep = np.concatenate([np.zeros(0, bool), *keep])
        a, b = node[i[keep]], node[j[keep]]
        return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)}).drop_duplicates()

    return run


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    return (
        pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("grams_b")), "b")
        .join(sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("grams_a")), "a")
        .where((100 + percent) * shared >= percent * (F.size("grams_a") + F.size("grams_b")))
        .select("a", "b")
    )


def _rarest(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Meeting places (place, node, component) for nodes (node, component) that may still be linked with another component.

    Linked sets share at least ``percent`` of either's n-grams.  With all n-grams
    in one order, the first one they share is therefore among the first
    ``n - percent * n / 100 + 1`` of both.  The order begins with n-grams that only
    one component has, which need no place, and goes on from rare to frequent ones.
    """
    grams = (
        sets.withColumnRenamed("doc_id", "node")
        .join(nodes, "node")
        # Documents that share an id have a set each, named once and not for each n-gram.
        .select("node", "component", F.size("grams").alias("n"), F.xxhash64("grams").alias("set"), "grams")
        .select("node", "component", "n", "set", F.explode("grams").alias("place"))
    )
    common = stage(
        grams.groupBy("place")
        .agg(F.count("*").alias("times"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low <> high")
        .select("place", "times")
    )
    shared = (
        grams.join(common, "place")
        .groupBy("node", "component", "set", "n")
        .agg(F.sort_array(F.collect_list(F.struct("times", "place"))).alias("shared"))
    )
    spared = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    taken = F.greatest(F.lit(0), spared - F.col("n") + F.size("shared")).cast("int")
    return shared.select(F.explode(F.slice("shared", F.lit(1), taken)["place"]).alias("place"), "node", "component").distinct()


def _frequent(texts: DataFrame, size: int) -> np.ndarray:
    """N-grams that several documents of a bounded sample have, at most ``FREQUENT`` of them."""
    step = -(-texts.count() // SAMPLE)
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(step, 1))) == 0)
    grams = sample.mapInArrow(_sets(size), "doc_id bigint, grams array<bigint>").select(F.explode("grams").alias("gram"))
    counted = grams.groupBy("gram").count().where("count > 2").orderBy(F.desc("count"), "gram").limit(FREQUENT)
    return counted.select("gram").toPandas()["gram"].to_numpy(np.int64).view(np.uint64)


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that share at least ``percent`` of their distinct runs of ``size`` words.

    Words are parted by ASCII white space and compared with A-Z lower-cased.
    Documents are linked when the runs they share are at least ``percent`` of
    the runs that either has; links chain into components.  A text of fewer
    words is one run; a null text or one without words is linked with nothing.

    ``docs`` has an integer doc_id and text; other columns are ignored.  Returns
    one row per row of ``docs``: doc_id, n_grams and component_id, the smallest
    doc_id of its component.  Rows that share a doc_id count as one document;
    rows without one are returned with their own null as component.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    points = stage(
        texts.mapInArrow(
            _points(size, percent, _frequent(texts, size)),
            "doc_id bigint, n_grams bigint, set_id bigint, places array<bigint>, counts binary, bits binary",
        )
    )
    known = points.where("doc_id is not null and n_grams > 0")
    # Equal sets are one node, the smallest of their documents.  The others are listed, so that
    # the wide rows of points need no shuffle where the list is small.
    nodes = known.groupBy("set_id", "n_grams").agg(F.min("doc_id").alias("node"))
    ids = known.select("set_id", "n_grams", "doc_id").distinct()
    copies = stage(ids.join(nodes, ["set_id", "n_grams"]).where("doc_id <> node").select("set_id", "doc_id"))
    own = known.join(copies, ["set_id", "doc_id"], "left_anti")
    # Dealt out once, for the counting as well as for the join with its result.
    meetings = own.select(F.col("doc_id").alias("node"), F.explode(F.array_distinct("places")).alias("place")).repartition("place")

    hubs = meetings.groupBy("place").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    # Most places have one document; only the others are needed from here on.
    met = stage(meetings.join(hubs, "place"))
    first = stage(met.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct())

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def sets_of(ids: DataFrame) -> DataFrame:
        needed = texts.join(ids, "doc_id", "left_semi")
        return stage(needed.mapInArrow(_sets(size), "doc_id bigint, grams array<bigint>"))

    counts = stage(own.select("doc_id", "n_grams", "counts", "bits").join(ends(first), "doc_id", "left_semi").distinct())

    def reachable(pairs: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(
                counts.select(F.col("doc_id").alias(end), F.col("n_grams").alias(f"n_{end}"), F.col("bits").alias(f"bits_{end}")), end
            )
        pairs = pairs.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        return pairs.select("a", "b", "n_a", "n_b", "bits_a", "bits_b").mapInArrow(_can_reach(percent), "a bigint, b bigint").distinct()

    near = stage(reachable(first))
    # Documents that share an id are one node, whatever their texts.
    links = stage(_similar(near, sets_of(ends(near)), percent))
    joined = stage(connected_components(links))

    # Where only two meet, they have been compared.
    labelled = stage(
        met.where("n > 2").select("place", "node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    )

    def still_open(members: DataFrame) -> DataFrame:
        """Places where documents of several components meet, and the blocks to search each in."""
        found = members.groupBy("place").agg(
            F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
        )
        return found.where("low <> high").select("place", "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))

    def in_pairs(members: DataFrame) -> DataFrame:
        """The pairs (a, b) of documents of different components that share a place."""
        other = members.select("place", F.col("node").alias("b"), F.col("component").alias("component_b"))
        pairs = members.withColumnRenamed("node", "a").join(other, "place").where("a > b and component <> component_b")
        return pairs.select("a", "b").distinct()

    apart = stage(labelled.join(still_open(labelled), "place"))
    # A place that fits into one leaf needs no tree.
    few = apart.where(F.col("n") <= FANOUT).select("place", "node", "component")
    nodes_apart = stage(apart.where(F.col("n") > FANOUT).select("node", "component").distinct())
    rare = stage(_rarest(nodes_apart, sets_of(nodes_apart.select(F.col("node").alias("doc_id"))), percent))
    again = stage(rare.join(still_open(rare), "place"))
    pairs = in_pairs(few).unionByName(in_pairs(again.where(F.col("n") <= FANOUT).select("place", "node", "component")))
    members = again.where(F.col("n") > FANOUT).withColumn("part", F.expr("cast(pmod(xxhash64(node), parts) as int)"))
    blocks = members.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).select(
        "place", "node", "component", "part", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")
    )
    searched = (
        blocks.join(counts.withColumnRenamed("doc_id", "node"), "node")
        .groupBy("place", "one", "two")
        .applyInPandas(_search(percent), "a bigint, b bigint")
    )
    rest = reachable(pairs.distinct()).unionByName(searched).distinct()
    rest = stage(rest.join(near, ["a", "b"], "left_anti"))
    more = stage(_similar(rest, sets_of(ends(rest)), percent))
    if not more.isEmpty():
        joined = stage(connected_components(links.unionByName(more)))
    classes = nodes.join(joined, "node", "left").select(
        "set_id", "n_grams", F.coalesce("component", "node").alias("component_id")
    )
    return points.select("doc_id", "n_grams", "set_id").join(classes, ["set_id", "n_grams"], "left").select(
        "doc_id", "n_grams", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns kept, that are the first of their component; unlinked documents stay."""
    groups = similar_documents(docs, size, percent)
    first = groups.where("doc_id <=> component_id").select("doc_id").distinct()
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]), "left_semi")
    return kept
