"""Bucketed numbering against a plain window; CSV export and feed reading round trips."""

from __future__ import annotations

import csv
import glob
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerkit.operators.ordering import row_rank, running_total
from ledgerkit.plans import queries
from ledgerkit.schemas import FEED_FIELDS, FEED_HEADER_NAMES
from ledgerkit.sources.feed_csv import header_check, read_voucher_feed
from ledgerkit.sources.sinks import export_report_csv


def test_bucketed_rank_equals_window(spark):
    # Skewed groups: one group holds most rows; nulls form a group of their own.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).when(F.col("id") % 10 == 7, F.lit(None)).otherwise(
            (F.col("id") % 13).cast("string")).alias("k"),
        (F.col("id") * 7 % 3001).alias("pos"),
        (F.col("id") % 17 - 8).alias("v"),
    )
    got = running_total(row_rank(df, ["k"], ["pos"], "rank", bucket_span=64), ["k"], ["pos"], F.col("v"), "run", bucket_span=50)
    w = Window.partitionBy("k").orderBy("pos")
    expected = df.select("k", "pos", F.row_number().over(w).alias("rank"),
                         F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    assert sorted(got.select("k", "pos", "rank", "run").collect(), key=str) == sorted(expected.collect(), key=str)


def test_report_export_quotes_every_cell(spark, tmp_path):
    df = spark.createDataFrame([('a"b', None, 1), ("plain", "x y ", 2)], "t string, u string, n int")
    out = str(tmp_path / "report")
    export_report_csv(df, out, single_file=True)
    [path] = glob.glob(os.path.join(out, "*.csv"))
    with open(path, newline="") as fh:
        text = fh.read()
    assert text.splitlines()[0] == '"t","u","n"'
    assert '"a""b",""' in text
    assert '"x y "' in text
    assert text.endswith("\r\n")


def test_affected_bills_export_round_trip(spark, sf_small, tmp_path):
    report = queries.affected_bills_report(spark, sf_small)
    out = str(tmp_path / "bills")
    export_report_csv(report, out, single_file=True)
    [path] = glob.glob(os.path.join(out, "*.csv"))
    with open(path, newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == report.columns
    expected = sorted([str(v) for v in r] for r in report.collect())
    assert sorted(rows[1:]) == expected


def test_feed_csv_reader_keeps_zeros_and_numbers_lines(spark, tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    # Made-up invoice files for the test.
    for name, n in (("a.csv", 5), ("b.csv", 3)):
        with open(folder / name, "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow([h.lower() if name == "b.csv" else h for h in FEED_HEADER_NAMES])
            for i in range(n):
                row = [""] * len(FEED_FIELDS)
                row[0], row[2], row[4] = "A", f"{i:03d}", f"INV{i}"
                w.writerow(row)
    with open(folder / "c.csv", "w") as fh:
        fh.write("Type,VendorCode\nA,1\n")
    fd = read_voucher_feed(spark, str(folder / "[ab].csv"))
    got = sorted((os.path.basename(r.source_file), r.line_no, r.vendor_code) for r in fd.collect())
    assert got[:3] == [("a.csv", 2, "000"), ("a.csv", 3, "001"), ("a.csv", 4, "002")]
    assert [g[1] for g in got if g[0] == "b.csv"] == [2, 3, 4]
    checks = {os.path.basename(r.source_file): r.header_ok for r in header_check(spark, str(folder)).collect()}
    assert checks == {"a.csv": True, "b.csv": True, "c.csv": False}
