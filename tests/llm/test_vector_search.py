"""Nearest vectors against a comparison with all vectors, on made-up points."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerkit.llm import vector_search
from ledgerkit.llm.vector_search import BlockScan, build_index, nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def plain_neighbours(ids, points, query, k):
    gap = np.sqrt(((points - points[query]) ** 2).sum(1))
    others = [(gap[i], ids[i]) for i in range(len(ids)) if ids[i] != ids[query]]
    return sorted(others)[:k]


def found(rows):
    out = {}
    for row in rows:
        out.setdefault(row.query_id, []).append((row.rank, row.score, row.vec_id))
    return {q: [x[1:] for x in sorted(v)] for q, v in out.items()}


@pytest.fixture(scope="module")
def points():
    """Crowded and sparse regions, and a third of all rows the same."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 40))
    data = centres[rng.integers(0, 12, 6000)] + 0.4 * rng.normal(size=(6000, 40))
    data[::3] = data[0]
    return data.astype(np.float32).astype(np.float64)


def test_recall_and_order(spark, points, monkeypatch):
    # Small parts, so that lists and queries are dealt out over several tasks.
    monkeypatch.setattr(vector_search, "LIST_ROWS", 500)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 40)
    monkeypatch.setattr(vector_search, "PILOTS", 200)
    ids = np.arange(len(points))
    table = spark.createDataFrame([(int(i), p.tolist(), 0) for i, p in zip(ids, points)], SCHEMA).repartition(4)
    index, queries = build_index(table), table.where("vec_id % 50 = 0")
    expected = {int(q): plain_neighbours(ids, points, q, 10) for q in ids[::50]}
    # Probing all lists loses only what the tests within a list abandon.
    for recall, least in ((1, 0.99), (0.95, 0.9)):
        result = found(nearest_vectors(index, queries, 10, recall).collect())
        assert result.keys() == expected.keys() and {len(v) for v in result.values()} == {10}
        hits = sum(len({i for _, i in result[q]} & {i for _, i in expected[q]}) for q in expected)
        assert hits >= least * 10 * len(expected)
        for q, near in result.items():
            assert near == sorted(near)
            assert np.allclose([s for s, _ in near], [np.linalg.norm(points[i] - points[q]) for _, i in near], atol=1e-12)
    assert result[0] == expected[0]  # all ties


def test_blocks_abandon_far_vectors_only(points):
    scan, ids = BlockScan(40), np.arange(len(points))
    gaps = np.sqrt(((points[1] - points) ** 2).sum(1))
    bound = np.sort(gaps)[30]
    row, column, gap = scan(ids, points, ids[1:2], points[1:2], np.array([bound]), 10)
    assert len(row) == 10 and np.allclose(np.sort(gap), np.sort(np.delete(gaps, 1))[:10])


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),  # a repeated row
        (2, [1.0, 1.0], None),
        (3, None, 0),
        (4, [0.0, 0.0], 0),
        (5, [1.0, None], 0),
        (6, [float("nan"), 1.0], 0),
        (7, [float("inf"), 1.0], 0),
        (8, [1.0, 2.0, 3.0], 0),  # of another length than most
        (9, [], 0),
        (None, [1.0, 1.0], 0),
        (10, [1.0, -1.0], 0),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    result = found(nearest_vectors(build_index(table), table, 10).collect())
    far = 2.0
    assert result == {1: [(1.0, 2), (1.0, 10)], 2: [(1.0, 1), (far, 10)], 10: [(1.0, 1), (far, 2)]}
    none = table.where("vec_id = 3")
    assert build_index(none) is None
    assert nearest_vectors(build_index(none), table).count() == 0
    assert nearest_vectors(build_index(table), none).count() == 0
    alone = table.where("vec_id = 1")
    assert nearest_vectors(build_index(alone), alone).count() == 0
