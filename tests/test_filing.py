"""Voucher batches in the document tree."""

from __future__ import annotations

import pytest

from ledgerkit.operators import filing


def _batches(spark, *numbers):
    return spark.createDataFrame([(n, f"Batch {n}") for n in numbers], "batch_nbr bigint, comment string")


def _nodes(df):
    return [(r.doc_id, r.doc_type, r.parent_id, r.title) for r in df.orderBy("doc_id").collect()]


def test_missing_folders_are_made_once(spark):
    tree = filing.new_tree(spark)
    first = filing.file_batches(_batches(spark, 8, 7), tree, "2024-12")
    assert _nodes(first) == [(3, "F", 2, "2024-12"), (4, "R", 3, "Batch 7"), (5, "R", 3, "Batch 8")]
    second = filing.file_batches(_batches(spark, 9), tree.unionByName(first), "2024-12")
    assert _nodes(second) == [(6, "R", 3, "Batch 9")]


def test_folders_of_other_places_and_classes_do_not_count(spark):
    strays = [(3, "Y", 7200, "F", 2, "2024-12", None), (9, "Y", 1, "F", 1, "2024-12", None)]
    tree = filing.new_tree(spark).unionByName(spark.createDataFrame(strays, filing.NODE_COLUMNS))
    added = filing.file_batches(_batches(spark, 1), tree, "2024-12", folder_option=2)
    assert _nodes(added) == [(10, "F", 1, "2024-12"), (11, "F", 10, "SMGR"), (12, "R", 11, "Batch 1")]


def test_root_only_empty_tree_and_no_batches(spark):
    tree = filing.new_tree(spark)
    assert _nodes(filing.file_batches(_batches(spark, 1), tree, "2024-12", 0)) == [(3, "R", 1, "Batch 1")]
    made = filing.file_batches(_batches(spark, 1), tree.limit(0), "2024-12", 0)
    assert _nodes(made) == [(1, "F", None, "Vouchers"), (2, "R", 1, "Batch 1")]
    assert _nodes(filing.file_batches(_batches(spark), tree, "2024-12")) == []
    with pytest.raises(ValueError):
        filing.file_batches(_batches(spark, 1), tree, "2024-12", 3)
