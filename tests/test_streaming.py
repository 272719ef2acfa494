"""The streams end where the batch operators do, across a restart."""

from __future__ import annotations

import datetime as dt
import os
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerkit.operators import feed as feedops
from ledgerkit.operators.repair import reflag_time_entries
from ledgerkit.operators.verdicts import MasterData
from ledgerkit.plans import import_job
from ledgerkit.sources.tables import Tables
from ledgerkit.streaming.feed_gate import read_gate, start_gate_stream
from ledgerkit.streaming.imports import imported_files, start_import_stream
from ledgerkit.streaming.time_entries import append_new_entries, read_reflagged, start_reflag_stream
from tests.builders import table
from tests.compare import rows_of_spark


def test_reflag_stream_keeps_entries_that_land_months_late(spark, sf_small, tmp_path):
    t = Tables(spark, sf_small)
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    cuts = t.time_entry.select(F.percentile_approx("entered_at", [0.3, 0.6])).first()[0]
    third = F.when(F.col("entered_at") <= F.lit(cuts[0]), 0).when(F.col("entered_at") <= F.lit(cuts[1]), 1).otherwise(2)
    parts = [t.time_entry.where(third == i) for i in range(3)]
    repeat = parts[2].orderBy("entry_id").limit(5)

    def land(name, rows):
        rows.write.parquet(os.path.join(landing, name))
        start_reflag_stream(spark, os.path.join(landing, "*"), t.matter, out, ckpt).awaitTermination()

    # The newest entries land first, the oldest next, and some land twice.
    land("a", parts[2])
    first_pass = read_reflagged(spark, out).count()
    land("b", parts[0])
    land("c", parts[1].unionByName(repeat))
    assert 0 < first_pass < read_reflagged(spark, out).count()
    assert rows_of_spark(read_reflagged(spark, out)) == rows_of_spark(reflag_time_entries(t.time_entry, t.matter))


def test_first_batch_is_read_once_and_later_ones_leave_out_held_entries(spark, tmp_path):
    matter = table(spark, "matter", [{"matter_id": 1, "agreement": "N"}])
    read = spark.sparkContext.accumulator(0)

    def append(batch_id, *entries):
        rows = [{"entry_id": i, "matter_id": m, "source": "mobile", "billable_flag": "Y", "entered_at": at} for i, m, at in entries]
        entered = table(spark, "time_entry", rows)
        counted = spark.createDataFrame(entered.rdd.map(lambda row: read.add(1) or row), entered.schema)
        append_new_entries(counted, batch_id, matter, str(tmp_path / "out"), "mobile", ("N", "B"))

    january, march = dt.datetime(2024, 1, 31), dt.datetime(2024, 3, 1)
    append(0, (1, 1, january), (1, 1, january), (2, None, march), (3, 2, None))
    assert read.value == 4
    append(1, (1, 1, january), (4, 1, january))
    append(1, (1, 1, january), (4, 1, january))  # run again after a stop
    kept = sorted((r.entry_id, r.billable_flag) for r in read_reflagged(spark, str(tmp_path / "out")).collect())
    assert kept == [(1, "N"), (2, "Y"), (3, "Y"), (4, "N")]


def test_a_file_is_judged_when_its_manifest_lands_last(spark, sf_small, tmp_path):
    fd = Tables(spark, sf_small).voucher_feed
    landing, manifests = str(tmp_path / "landing"), str(tmp_path / "manifests")
    staging, gate, ckpt = (str(tmp_path / n) for n in ("staging", "gate", "ckpt"))
    records = fd.groupBy("source_file").agg(F.count(F.lit(1)).alias("records"))
    records.where("false").write.parquet(manifests)
    fd.write.parquet(os.path.join(landing, "p0"))
    start_gate_stream(spark, os.path.join(landing, "*"), manifests, staging, gate, ckpt).awaitTermination()
    assert read_gate(spark, gate).count() == 0
    records.write.mode("append").parquet(manifests)
    start_gate_stream(spark, os.path.join(landing, "*"), manifests, staging, gate, ckpt).awaitTermination()
    assert rows_of_spark(read_gate(spark, gate)) == rows_of_spark(feedops.file_gate(fd))


def test_gate_stream_judges_each_file_once(spark, sf_small, tmp_path):
    fd = Tables(spark, sf_small).voucher_feed
    landing, manifests = str(tmp_path / "landing"), str(tmp_path / "manifests")
    staging, gate, ckpt = (str(tmp_path / n) for n in ("staging", "gate", "ckpt"))
    fd.groupBy("source_file").agg(F.count(F.lit(1)).alias("records")).write.parquet(manifests)
    fd.filter(F.col("line_no") < 100).coalesce(1).write.parquet(os.path.join(landing, "p0"))
    start_gate_stream(spark, os.path.join(landing, "*"), manifests, staging, gate, ckpt).awaitTermination()
    assert read_gate(spark, gate).count() == 0
    fd.filter(F.col("line_no") >= 100).coalesce(1).write.parquet(os.path.join(landing, "p1"))
    start_gate_stream(spark, os.path.join(landing, "*"), manifests, staging, gate, ckpt).awaitTermination()
    start_gate_stream(spark, os.path.join(landing, "*"), manifests, staging, gate, ckpt).awaitTermination()
    assert rows_of_spark(read_gate(spark, gate)) == rows_of_spark(feedops.file_gate(fd))


def test_import_stream_with_a_stop_equals_one_import(spark, sf_mid, tmp_path, monkeypatch):
    t = Tables(spark, sf_mid)
    masters = MasterData.of(spark, t.ap_vendor, t.posted_voucher, t.client, t.matter)
    landing, out, ckpt, whole = (str(tmp_path / n) for n in ("landing", "out", "ckpt", "whole"))

    def land(name, rows):
        rows.coalesce(1).write.parquet(os.path.join(landing, name))
        start_import_stream(spark, os.path.join(landing, "*"), masters, t.firm_setting, out, ckpt).awaitTermination()

    middle = t.voucher_csv.where("source_file like '%/vouchers_%'").agg(F.min("source_file")).first()[0]
    with monkeypatch.context() as patch:
        patch.setattr(import_job, "publish_version", Mock(side_effect=OSError("stopped")))
        with pytest.raises(StreamingQueryException):
            land("a", t.voucher_csv.where(F.col("source_file") <= middle))
    assert imported_files(spark, out).count() == 0
    land("b", t.voucher_csv.where(F.col("source_file") > middle))
    import_job.import_files(spark, t.voucher_csv, masters, t.firm_setting, whole)
    assert rows_of_spark(imported_files(spark, out)) == rows_of_spark(imported_files(spark, whole))
    assert imported_files(spark, out).count() > 1


def test_many_small_parts_are_one_batch(spark, sf_small, tmp_path):
    t = Tables(spark, sf_small)
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    t.time_entry.repartition(12).write.parquet(os.path.join(landing, "a"))
    start_reflag_stream(spark, os.path.join(landing, "*"), t.matter, out, ckpt).awaitTermination()
    assert len([name for name in os.listdir(out) if name.startswith("batch=")]) == 1
    assert rows_of_spark(read_reflagged(spark, out)) == rows_of_spark(reflag_time_entries(t.time_entry, t.matter))


def test_gate_stream_keeps_no_rows_of_judged_files(spark, sf_small, tmp_path):
    fd = Tables(spark, sf_small).voucher_feed
    landing, manifests = str(tmp_path / "landing"), str(tmp_path / "manifests")
    staging, gate, ckpt = (str(tmp_path / n) for n in ("staging", "gate", "ckpt"))
    fd.groupBy("source_file").agg(F.count(F.lit(1)).alias("records")).write.parquet(manifests)
    last = fd.agg(F.max("source_file")).first()[0]
    for name, rows in (("p0", fd.where(F.col("source_file") < last)), ("p1", fd.where(F.col("source_file") == last))):
        rows.write.parquet(os.path.join(landing, name))
        start_gate_stream(spark, os.path.join(landing, "*"), manifests, staging, gate, ckpt).awaitTermination()
    newest = max((name for name in os.listdir(staging) if name.startswith("batch=")), key=lambda name: int(name[6:]))
    staged = spark.read.parquet(os.path.join(staging, newest))
    assert [r.source_file for r in staged.select("source_file").distinct().collect()] == [last]
    assert rows_of_spark(read_gate(spark, gate)) == rows_of_spark(feedops.file_gate(fd))


def test_texts_of_one_part_are_read_side_by_side(spark, monkeypatch):
    """The texts are made up and hold no invoices."""
    content = F.concat_ws("\n", F.transform(F.sequence(F.lit(1), F.lit(8000)), lambda i: F.sha2(F.concat_ws(":", "id", i), 256)))
    texts = spark.range(40, numPartitions=1).select(F.col("id").cast("string").alias("source_file"), content.alias("content"))
    monkeypatch.setattr(import_job, "run_import", lambda spark, feed, *rest, **options: len(feed.inputFiles()))
    assert import_job.import_files(spark, texts, None, None, "unused") > 1
