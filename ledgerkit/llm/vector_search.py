"""Nearest neighbours by Euclidean distance, from an index of lists scanned a few dimensions at a time.

The index deals all vectors out to lists by their nearest centre.  A query
probes the lists whose centres are nearest to it.  How many it must probe
depends on the data, so it is measured: the true neighbours of a few queries
tell how far down their lists lie.

Within a list, vectors are rotated by a random matrix and laid out in blocks of
columns.  After each block, the distance so far is held against the distance
still worth finding.  In a random rotation, the share of a squared distance that
lies in the first d of D columns follows a Beta(d/2, (D-d)/2) distribution, so a
candidate whose share would be improbably large is abandoned.  Those that pass
all blocks are measured on the original vectors.

Spark groups lists and queries.  Large lists and large sets of queries are dealt
out in parts of bounded size, so that a crowded region needs no large task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.session import stage

#: Vectors of one list, and queries, that meet in one task at most.
LIST_ROWS, QUERY_ROWS = 8192, 16384
#: Vectors per list that the centres are fitted on, and the most lists there are.
SAMPLE_PER_LIST, MOST_LISTS = 64, 4096
#: Vectors that give each query a first bound, and queries that the number of probes is measured with.
PILOTS, TRIALS = 4096, 128
#: Columns in a block, and the chance that the test after a block abandons a neighbour.
BLOCK, RISK = 16, 0.001

_CHUNK = 1 << 20


class Guide:
    """What tasks need to know of the index besides the lists: their centres, and a few vectors as pilots."""

    def __init__(self, centres: np.ndarray, pilot_ids: np.ndarray, pilots: np.ndarray):
        self.centres, self.pilot_ids, self.pilots = centres, pilot_ids, pilots

    def lists(self, points: np.ndarray) -> np.ndarray:
        """All lists for each point, nearest centre first."""
        return np.argsort(_gaps(points, self.centres), axis=1, kind="stable").astype(np.int32)

    def nearest_pilots(self, ids: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Point number, pilot id and distance of the ``k`` nearest pilots of each point but itself."""
        gaps = np.where(ids[:, None] == self.pilot_ids, np.inf, _gaps(points, self.pilots))
        last = min(k, len(self.pilots)) - 1
        limit = np.partition(gaps, last, axis=1)[:, last] + _slack(points, self.pilots)
        row, column = np.nonzero((gaps <= limit[:, None]) & (gaps < np.inf))
        exact = _distances(points, row, self.pilots, column)
        best = _nearest_pairs(row, exact, self.pilot_ids[column], k)
        return row[best], self.pilot_ids[column[best]], exact[best]

    def bounds(self, ids: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
        """For each point a distance within which it has ``k`` neighbours: that of the last of its nearest pilots."""
        row, _, exact = self.nearest_pilots(ids, points, k)
        bound = np.zeros(len(points))
        np.maximum.at(bound, row, exact)
        return np.where(np.bincount(row, minlength=len(points)) == k, bound, np.inf)


@dataclass
class VectorIndex:
    """``members`` has vec_id, embedding and list; ``parts`` says in how many parts each list is scanned."""

    members: DataFrame
    parts: DataFrame
    guide: Guide


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors of an Arrow column as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _slack(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """More than rounding adds to the squared distances of ``_gaps``, for each row of ``a``."""
    return 1e-12 * ((a * a).sum(1) + (b * b).sum(1).max(initial=0))


def _columns(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def _about(df: DataFrame, rows: int, count: int, seed: int) -> DataFrame:
    """About ``rows`` of ``count`` rows, picked by a hash of their id."""
    share = min(1.0, rows / max(1, count))
    return df.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30)))


def _gaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices, up to rounding."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


def _fit_centres(sample: np.ndarray, lists: int, steps: int = 10) -> np.ndarray:
    """Centres by Lloyd's steps, from evenly spread rows of the sample; one without vectors stays where it is."""
    centres = sample[np.linspace(0, len(sample) - 1, min(lists, len(sample))).astype(int)]
    for _ in range(steps):
        owner = _nearest(sample, centres)
        counts = np.bincount(owner, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, owner, sample)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    rows = max(1, _CHUNK // len(centres))
    parts = [_gaps(vectors[i : i + rows], centres).argmin(1) for i in range(0, len(vectors), rows)]
    return np.concatenate([np.zeros(0, np.int64), *parts])


def build_index(vectors: DataFrame) -> VectorIndex | None:
    """Deal the vectors (vec_id, embedding) out to lists, written to shared storage; None if there is none to index.

    Vectors that are null, zero or have null or non-finite components are left
    out, and so are those of another length than most have.  Centres are fitted
    on a sample picked by a hash of the id, of about 64 vectors per list and
    262,144 at most; every vector is indexed.
    """
    usable = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    common = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return None
    width, count = common
    usable = usable.where(F.size("embedding") == width)
    lists = int(np.clip(round(count**0.5 / 4), 8, MOST_LISTS))
    sample = _about(usable, max(PILOTS, SAMPLE_PER_LIST * lists), count, 1).toArrow()
    ids, first = np.unique(sample["vec_id"].to_numpy(), return_index=True)
    points = _matrix(sample["embedding"], width)[first]
    pilots = np.linspace(0, len(ids) - 1, min(PILOTS, len(ids))).astype(int)
    guide = Guide(_fit_centres(points, lists), ids[pilots], points[pilots])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = _nearest(_matrix(batch.column(1), width), guide.centres).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(owner)], names=["vec_id", "embedding", "list"])

    members = stage(usable.mapInArrow(deal, f"{_columns(usable)}, list int"))
    parts = members.groupBy("list").agg(F.ceil(F.count("*") / LIST_ROWS).alias("parts"))
    return VectorIndex(members, stage(parts), guide)


def _nearest_pairs(row: np.ndarray, gap: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Which pairs are the ``k`` nearest of their row, each id once; ties go to the smaller id."""
    order = np.lexsort((gap, ids, row))
    new = np.ones(len(order), bool)
    new[1:] = (row[order][1:] != row[order][:-1]) | (ids[order][1:] != ids[order][:-1])
    order = order[new]
    order = order[np.lexsort((ids[order], gap[order], row[order]))]
    rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
    return order[rank < k]


def _distances(points: np.ndarray, row: np.ndarray, others: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The Euclidean distance of each pair of a point and another vector, in steps of bounded memory."""
    out = np.empty(len(row))
    step = max(1, _CHUNK // points.shape[1])
    for i in range(0, len(row), step):
        out[i : i + step] = np.sqrt(((points[row[i : i + step]] - others[column[i : i + step]]) ** 2).sum(1))
    return out


class BlockScan:
    """Scans lists of vectors of one width, a block of rotated columns at a time."""

    def __init__(self, width: int, block: int = BLOCK, risk: float = RISK):
        rng = np.random.default_rng(width)
        self.rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
        self.edges = [*range(0, width, block), width]
        self.shares = []
        for done in self.edges[1:-1]:
            near, rest = rng.standard_gamma(done / 2, 200_000), rng.standard_gamma((width - done) / 2, 200_000)
            self.shares.append(float(np.quantile(near / (near + rest), 1 - risk)))
        self.shares.append(1.0)

    def __call__(
        self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, bound: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, vector number and distance of each query's ``k`` nearest vectors within its bound."""
        blocks = [np.ascontiguousarray((vectors @ self.rotation)[:, a:b]) for a, b in zip(self.edges, self.edges[1:])]
        rotated = queries @ self.rotation
        found = []
        limit = bound**2 + _slack(queries, vectors)
        step = max(1, _CHUNK // max(1, len(vectors)))
        for at in range(0, len(queries), step):
            part = slice(at, at + step)
            row, column = self._survivors(blocks, rotated[part], limit[part])
            other = query_ids[part][row] != ids[column]
            row, column = row[other] + at, column[other]
            exact = _distances(queries, row, vectors, column)
            best = _nearest_pairs(row, exact, ids[column], k)
            found.append((row[best], column[best], exact[best]))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def _survivors(
        self, blocks: list[np.ndarray], queries: np.ndarray, limit: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that no test abandons.  While most are left, whole blocks are multiplied; after that, pairs are measured."""
        gap = np.zeros((len(queries), len(blocks[0])))
        pairs = None
        for block, share, begin, end in zip(blocks, self.shares, self.edges, self.edges[1:], strict=False):
            wanted = queries[:, begin:end]
            if pairs is None:
                gap += _gaps(wanted, block)
                alive = gap <= (limit * share)[:, None]
                if alive.mean() < 0.1 or end == self.edges[-1]:
                    pairs = np.nonzero(alive)
                    gap = gap[pairs]
                else:
                    gap[~alive] = np.inf
            else:
                row, column = pairs
                gap = gap + ((wanted[row] - block[column]) ** 2).sum(1)
                alive = gap <= limit[row] * share
                pairs, gap = (row[alive], column[alive]), gap[alive]
        return pairs


def _measure_probes(index: VectorIndex, queries: DataFrame, k: int, recall: float) -> int:
    """How many lists a query must probe so that ``recall`` of the true neighbours of some queries lie in them.

    About 128 queries, picked by a hash of their id, are compared with all vectors.
    """
    guide = index.guide
    trial = _about(queries, TRIALS, queries.count(), 2).toArrow()
    ids, points = trial["vec_id"].to_numpy(), _matrix(trial["embedding"], guide.centres.shape[1])
    bound = guide.bounds(ids, points, k) if len(ids) else None

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.column(0).to_numpy()
            vectors = _matrix(batch.column(1), points.shape[1])
            gaps, limit = _gaps(points, vectors), bound**2 + _slack(points, vectors)
            row, column = np.nonzero((gaps <= limit[:, None]) & (ids[:, None] != others))
            best = _nearest_pairs(row, gaps[row, column], others[column], k)
            row, column = row[best], column[best]
            columns = [row, gaps[row, column], batch.column(2).to_numpy()[column]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["trial", "gap", "list"])

    if bound is None:
        return len(guide.centres)
    rank = F.row_number().over(Window.partitionBy("trial").orderBy("gap", "list"))
    near = index.members.mapInArrow(compare, "trial bigint, gap double, list int")
    near = near.withColumn("rank", rank).where(F.col("rank") <= k).toArrow()
    if near.num_rows == 0:
        return len(guide.centres)
    depth = np.sort(np.argsort(guide.lists(points), axis=1)[near["trial"].to_numpy(), near["list"].to_numpy()])
    return int(depth[int(np.ceil(recall * len(depth))) - 1]) + 1


def nearest_vectors(index: VectorIndex | None, queries: DataFrame, k: int = 10, recall: float = 0.97) -> DataFrame:
    """query_id, rank (from 1), vec_id and score, the distance, of the ``k`` nearest vectors found for each query.

    ``queries`` has vec_id and embedding; a vector with the query's own id is no
    neighbour of it.  ``recall`` is the share of the true neighbours that the
    probed lists shall hold, as measured on some of the queries; 1 probes all
    lists.  The scan itself loses few more.  Ties go to the smaller id.  Each
    query has ``k`` rows, or all other vectors if there are fewer.

    Without an index there are no neighbours.  Queries that could not be indexed have no rows.  Repeated rows count once.
    An id that has several vectors is as near as the nearest of them; as a
    query it stands for the smallest, by components.
    """
    queries = queries.select("vec_id", "embedding")
    if index is None:
        nothing = queries.where("false").select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id")
        return nothing.withColumn("score", F.lit(0.0))
    guide = index.guide
    width = guide.centres.shape[1]
    queries = queries.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    queries = stage(queries.where(F.size("embedding") == width).groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    probes = len(guide.centres) if recall >= 1 else _measure_probes(index, queries, k, recall)
    blocks = -(-queries.count() // QUERY_ROWS)
    scan = BlockScan(width)
    id_type = index.members.schema["vec_id"].dataType.simpleString()
    pairs = f"query_id {queries.schema['vec_id'].dataType.simpleString()}, vec_id {id_type}, score double"

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, points = batch.column(0).to_numpy(), _matrix(batch.column(1), width)
            lists = guide.lists(points)[:, :probes]
            offsets = np.arange(len(points) + 1, dtype=np.int32) * lists.shape[1]
            added = [pa.array(guide.bounds(ids, points, k)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(lists.ravel()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=["vec_id", "embedding", "bound", "lists"])

    def meet_pilots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            row, pilot, gap = guide.nearest_pilots(ids, _matrix(batch.column(1), width), k)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[row], pilot, gap)], names=["query_id", "vec_id", "score"])

    def search(members: pa.Table, asked: pa.Table) -> pa.Table:
        ids, own = members["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        row, column, gap = np.zeros((3, 0), np.int64)
        if len(ids) and len(own):
            vectors, points = _matrix(members["embedding"], width), _matrix(asked["embedding"], width)
            row, column, gap = scan(ids, vectors, own, points, asked["bound"].to_numpy(), k)
        columns = [pa.array(own[row]), pa.array(ids[column]), pa.array(gap.astype(np.float64))]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    # Every part of a list meets every block of the queries that probe it.
    parts = F.broadcast(index.parts)
    members = index.members.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    members = members.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))))
    asked = queries.mapInArrow(probe, f"{_columns(queries)}, bound double, lists array<int>")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))).cast("int"))
    asked = asked.withColumn("list", F.explode("lists")).join(parts, "list")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    keys = ("list", "part", "block")
    left = members.select(*keys, "vec_id", "embedding").groupBy(*keys)
    right = asked.select(*keys, "vec_id", "embedding", "bound").groupBy(*keys)
    found = left.cogroup(right).applyInArrow(search, pairs).unionByName(queries.mapInArrow(meet_pilots, pairs))
    # Pilots, and ids with several vectors, may be found more than once.
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
