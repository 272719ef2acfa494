"""Filing voucher batches in the firm's document tree.

A tree is a table of nodes: folders (``F``) and batches (``R``), each with the
id of the folder it lies in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators.ordering import row_rank

NODE_COLUMNS = (
    "doc_id bigint, system_created string, doc_class int, doc_type string, parent_id bigint, title string, batch_nbr bigint"
)
#: Document class of vouchers; nodes of other classes are not looked at.
VOUCHERS = 7200
ROOT_TITLE = "Vouchers"
USER_FOLDER = "SMGR"


def new_tree(spark: SparkSession) -> DataFrame:
    """A tree of the voucher folder and the user's folder in it."""
    rows = [(1, "Y", VOUCHERS, "F", None, ROOT_TITLE, None), (2, "Y", VOUCHERS, "F", 1, USER_FOLDER, None)]
    return spark.createDataFrame(rows, NODE_COLUMNS)


def folder_titles(period: str, folder_option: int) -> list[str]:
    """Titles of the folders below the root that lead to a period's batches."""
    options = {0: [], 1: [USER_FOLDER, period], 2: [period, USER_FOLDER]}
    if folder_option not in options:
        raise ValueError(f"folder_option must be 0, 1 or 2, not {folder_option!r}")
    return options[folder_option]


def file_batches(batches: DataFrame, tree: DataFrame, period: str, folder_option: int = 1) -> DataFrame:
    """The nodes to add to ``tree`` so that each batch (batch_nbr, comment) is filed in its period's folder.

    Folders that exist are used, missing ones come first, parents before
    children; ids go on from the highest of the tree.  Without batches there is
    nothing to add.  A tree without a root gets one.
    """
    spark, titles = tree.sparkSession, folder_titles(period, folder_option)
    if batches.isEmpty():
        return spark.createDataFrame([], NODE_COLUMNS)
    last = tree.agg(F.max("doc_id")).first()[0] or 0
    folders = tree.where((F.col("doc_class") == VOUCHERS) & (F.col("doc_type") == "F"))
    parent = folders.where("parent_id is null").agg(F.min("doc_id")).first()[0]
    missing = []

    def create(title: str, inside: int | None) -> int:
        doc_id = last + len(missing) + 1
        missing.append((doc_id, "Y", VOUCHERS, "F", inside, title, None))
        return doc_id

    if parent is None:
        parent = create(ROOT_TITLE, None)
    for title in titles:
        found = None
        if not missing:  # nothing lies in a new folder yet
            found = folders.where((F.col("parent_id") == parent) & (F.col("title") == title)).agg(F.min("doc_id")).first()[0]
        parent = create(title, parent) if found is None else found
    filed = row_rank(batches.select("batch_nbr", "comment"), [], ["batch_nbr"]).select(
        (F.col("rank") + last + len(missing)).cast("bigint").alias("doc_id"),
        F.lit("Y").alias("system_created"),
        F.lit(VOUCHERS).alias("doc_class"),
        F.lit("R").alias("doc_type"),
        F.lit(parent).cast("bigint").alias("parent_id"),
        F.col("comment").alias("title"),
        "batch_nbr",
    )
    return spark.createDataFrame(missing, NODE_COLUMNS).unionByName(filed)
