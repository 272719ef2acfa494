"""Worked cases of the billable-time repair and its reports."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerkit.functions.keys import code_key, display_code
from ledgerkit.operators import repair, reports, scope
from ledgerkit.plans.repair_job import REWRITTEN, _NewVersion, adjust_fee_summaries, run_repair, unpost_affected_bills
from ledgerkit.sources.sinks import published_rows, published_tables
from ledgerkit.sources.tables import Tables, table_path
from tests.builders import table


def _ledger_case(spark, year=2020, task="T0"):
    """One non-billable matter; mobile and desktop unbilled time and billed mobile time."""
    matter = table(spark, "matter", [{"matter_id": 1, "client_id": 1, "matter_code": "000000000001", "agreement": "N"}])
    entries = table(
        spark,
        "time_entry",
        [
            {"entry_id": 11, "matter_id": 1, "timekeeper_id": 5, "source": "mobile", "status": 7, "billable_flag": "Y",
             "actual_hours": 2.0, "hours_to_bill": 1.5, "amount": 150},
            {"entry_id": 12, "matter_id": 1, "timekeeper_id": 5, "source": "desktop", "status": 7, "billable_flag": "Y",
             "actual_hours": 1.0, "hours_to_bill": 1.0, "amount": 100},
            {"entry_id": 13, "matter_id": 1, "timekeeper_id": 5, "source": "Mobile  ", "status": 9, "billable_flag": "Y",
             "actual_hours": 3.0, "hours_to_bill": 2.5, "amount": 250},
        ],
    )
    links = table(spark, "time_link", [{"entry_id": 11, "detail_id": 101}, {"entry_id": 12, "detail_id": 102},
                                      {"entry_id": 13, "detail_id": 103}])
    keys = {"matter_id": 1, "period_year": year, "period_nbr": 3, "timekeeper_id": 5, "task_code": task, "activity_code": "A1"}
    unbilled = table(spark, "unbilled_time", [
        {**keys, "detail_id": 101, "billable_flag": "Y", "actual_hours": 2.0, "hours_to_bill": 1.5, "amount": 150},
        {**keys, "detail_id": 102, "billable_flag": "Y", "actual_hours": 1.0, "hours_to_bill": 1.0, "amount": 100},
    ])
    billed = table(spark, "billed_time", [
        {**keys, "detail_id": 103, "billable_flag": "Y", "actual_hours": 3.0, "hours_to_bill": 2.5, "amount": 250,
         "bill_nbr": 9, "bill_date": "2020-04-01"},
    ])
    batch = table(spark, "batch_detail", [{"detail_id": 101, "record_type": 1, "billable_flag": "Y"}])
    period = table(spark, "fee_period_summary", [{**keys, "billable_hours": 0, "nonbillable_hours": 0, "fee_value": 0}])
    itd = table(spark, "fee_itd_summary", [{"matter_id": 1, "timekeeper_id": 5, "billable_hours": 0,
                                            "nonbillable_hours": 0, "fee_value": 0}])
    return dict(time_entry=entries, matter=matter, time_link=links, batch_detail=batch, unbilled_time=unbilled,
                billed_time=billed, fee_period_summary=period, fee_itd_summary=itd)


def _measures(df):
    row = df.select("billable_hours", "nonbillable_hours", "fee_value").first()
    return tuple(row)


def test_repair_reflags_and_refreshes_summaries(spark):
    t = _ledger_case(spark)
    result = repair.repair_billable_time(**t)
    flags = {r.entry_id: r.billable_flag for r in result.time_entry.collect()}
    assert flags == {11: "N", 12: "Y", 13: "N"}
    unbilled = {r.detail_id: r.billable_flag for r in result.unbilled_time.collect()}
    assert unbilled == {101: "N", 102: "Y"}
    assert _measures(result.fee_period_summary) == (Decimal("3.50"), Decimal("2.00"), Decimal("500.0000"))
    assert _measures(result.fee_itd_summary) == (Decimal("3.50"), Decimal("2.00"), Decimal("500.0000"))
    counts = {r.table_name: (r.rows, r.changed) for r in result.change_counts().collect()}
    assert counts["time_entry"] == (3, 2)
    assert counts["unbilled_time"] == (2, 1)
    assert counts["batch_detail"] == (1, 1)


def test_literal_merge_stores_billable_as_nonbillable(spark):
    t = _ledger_case(spark)
    rep = repair.reflag_unbilled_time(t["unbilled_time"], t["time_link"], t["time_entry"], t["matter"])
    totals = repair.period_fee_totals(rep, t["billed_time"], t["matter"])
    merged = repair.merge_period_summary(t["fee_period_summary"], totals, literal=True)
    assert _measures(merged) == (Decimal("3.50"), Decimal("3.50"), Decimal("500.0000"))
    itd = repair.merge_itd_summary(t["fee_itd_summary"], repair.itd_fee_totals(rep, t["billed_time"], t["matter"]), literal=True)
    assert _measures(itd)[1] == Decimal("3.50")


def test_null_task_refreshed_by_default_but_not_literally(spark):
    t = _ledger_case(spark, task=None)
    totals = repair.period_fee_totals(t["unbilled_time"], t["billed_time"], t["matter"])
    assert _measures(repair.merge_period_summary(t["fee_period_summary"], totals))[2] == Decimal("500.0000")
    assert _measures(repair.merge_period_summary(t["fee_period_summary"], totals, literal=True)) == (
        Decimal("0.00"), Decimal("0.00"), Decimal("0.0000"))


def test_before_min_year_only_itd_refreshed(spark):
    t = _ledger_case(spark, year=2018)
    result = repair.repair_billable_time(**t)
    assert _measures(result.fee_period_summary) == (Decimal("0.00"), Decimal("0.00"), Decimal("0.0000"))
    assert _measures(result.fee_itd_summary)[2] == Decimal("500.0000")


def test_merge_inserts_nothing_and_keeps_unmatched(spark):
    summary = table(spark, "fee_itd_summary", [{"matter_id": 2, "timekeeper_id": 1, "billable_hours": 1,
                                                "nonbillable_hours": 2, "fee_value": 3}])
    totals = table(spark, "fee_itd_summary", [{"matter_id": 3, "timekeeper_id": 1, "billable_hours": 9,
                                               "nonbillable_hours": 9, "fee_value": 9}])
    merged = repair.merge_itd_summary(summary, totals).collect()
    assert [(r.matter_id, r.fee_value) for r in merged] == [(2, Decimal("3.0000"))]


def test_null_total_overwrites(spark):
    summary = table(spark, "fee_itd_summary", [{"matter_id": 2, "timekeeper_id": 1, "billable_hours": 1,
                                                "nonbillable_hours": 2, "fee_value": 3}])
    totals = table(spark, "fee_itd_summary", [{"matter_id": 2, "timekeeper_id": 1, "billable_hours": None,
                                               "nonbillable_hours": 0, "fee_value": 5}])
    row = repair.merge_itd_summary(summary, totals).first()
    assert row.billable_hours is None and row.fee_value == Decimal("5")


def test_batch_detail_all_types_of_hit_ids(spark):
    matter = table(spark, "matter", [{"matter_id": 1, "client_id": 1, "agreement": "B "}])
    entries = table(spark, "time_entry", [{"entry_id": 1, "matter_id": 1, "source": "mobile", "billable_flag": "Y"},
                                          {"entry_id": 2, "matter_id": 1, "source": "mobile", "billable_flag": "Y"}])
    links = table(spark, "time_link", [{"entry_id": 1, "detail_id": 1}, {"entry_id": 2, "detail_id": 2},
                                       {"entry_id": 1, "detail_id": 1}])
    batch = table(spark, "batch_detail", [{"detail_id": 1, "record_type": 1, "billable_flag": "Y"},
                                          {"detail_id": 1, "record_type": 3, "billable_flag": "Y"},
                                          {"detail_id": 2, "record_type": 3, "billable_flag": "Y"}])
    out = {(r.detail_id, r.record_type): r.billable_flag for r in
           repair.reflag_batch_details(batch, links, entries, matter).collect()}
    assert out == {(1, 1): "N", (1, 3): "N", (2, 3): "Y"}


def test_shared_detail_gives_one_unbilled_row_and_counts_twice_on_bill(spark):
    matter = table(spark, "matter", [{"matter_id": 1, "client_id": 1, "matter_code": "000000000001", "agreement": "N"}])
    client = table(spark, "client", [{"client_id": 1, "client_code": "000000000007"}])
    entries = table(spark, "time_entry", [{"entry_id": 1, "matter_id": 1, "source": "mobile"},
                                          {"entry_id": 2, "matter_id": 1, "source": "mobile"},
                                          {"entry_id": 2, "matter_id": 1, "source": "mobile"}])
    links = table(spark, "time_link", [{"entry_id": 1, "detail_id": 7}, {"entry_id": 2, "detail_id": 7}])
    unbilled = table(spark, "unbilled_time", [{"detail_id": 7, "matter_id": 1, "billable_flag": "Y"}])
    assert repair.reflag_unbilled_time(unbilled, links, entries, matter).count() == 1
    billed = table(spark, "billed_time", [{"detail_id": 7, "matter_id": 1, "bill_nbr": 4, "bill_date": "2021-02-03"}])
    rows = reports.affected_bills(billed, links, entries, matter, client).collect()
    assert [(r.client_code, r.matter_code, r.bill_nbr, r.bill_date, r.total_entries) for r in rows] == [
        ("0007", "000001", 4, "02/03/2021", 2)]


def test_exclude_bills_needs_flag_and_mark(spark):
    billed = table(spark, "billed_time", [{"detail_id": i, "bill_nbr": i} for i in (1, 2, 3)])
    flags = spark.createDataFrame([(1, "N"), (2, "n "), (3, "Y")], "bill_nbr long, billable_flag string")
    marks = spark.createDataFrame([(1,), (3,)], "bill_nbr long")
    kept = sorted(r.bill_nbr for r in reports.exclude_bills(billed, flags, marks).collect())
    assert kept == [2, 3]


def test_status_labels(spark):
    df = spark.createDataFrame([(6,), (7,), (8,), (9,), (None,)], "status int")
    labels = [r[0] for r in df.select(reports.status_label()).collect()]
    assert labels == ["Draft", "Posted", "On Prebill", "Billed", "Billed"]


def test_code_keys_and_display(spark):
    df = spark.createDataFrame([("7",), ("007",), ("ACME",), ("1234567890123",), ("",), (None,), ("7  ",)], "c string")
    keys = [r[0] for r in df.select(code_key("c")).collect()]
    assert keys == ["000000000007", "000000000007", "00000000ACME", "234567890123", None, None, "000000000007"]
    shown = spark.createDataFrame([("000000000007",), ("000012345678",), ("007",), ("A0001",), ("0000",)], "c string")
    assert [r[0] for r in shown.select(display_code("c", 4)).collect()] == ["0007", "12345678", "007", "A0001", "0000"]


def test_scope_ignores_case_and_trailing_blanks_only(spark):
    matter = table(spark, "matter", [{"matter_id": 1, "agreement": "n"}, {"matter_id": 2, "agreement": " N"},
                                     {"matter_id": 3, "agreement": None}])
    entries = table(spark, "time_entry", [
        {"entry_id": 1, "matter_id": 1, "source": "MOBILE"}, {"entry_id": 2, "matter_id": 1, "source": " mobile"},
        {"entry_id": 3, "matter_id": 2, "source": "mobile"}, {"entry_id": 4, "matter_id": 3, "source": "mobile"},
        {"entry_id": 5, "matter_id": 1, "source": None}])
    assert [r.entry_id for r in scope.affected_entries(entries, matter).collect()] == [1]


def test_repair_job_twice_changes_nothing(spark, sf_small, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    first = {r.table_name: r.changed for r in run_repair(spark, sf_small, warehouse).collect()}
    assert first["time_entry"] > 0
    second = {r.table_name: r.changed for r in run_repair(spark, sf_small, warehouse).collect()}
    assert all(v == 0 for v in second.values()), second
    log = published_rows(spark, str(tmp_path / "warehouse"), "audit_log")
    assert log.count() == 10
    assert log.filter(F.col("comment") == F.lit("time_entry: 0 rows changed")).count() == 1


def test_repair_rewrites_only_files_with_changes(spark, sf_small, tmp_path):
    run_repair(spark, sf_small, str(tmp_path / "first"))
    repaired = published_tables(spark, str(tmp_path / "first"))
    # The repaired tables as several files each, in a folder whose name has to be encoded in URIs.
    firm, warehouse = str(tmp_path / "firm 100%"), str(tmp_path / "second")
    stored = Tables(spark, sf_small)
    for name in ("matter", "time_link", "billed_time"):
        stored[name].write.parquet(table_path(firm, name))
    keys = {"time_entry": "entry_id", "batch_detail": "detail_id", "unbilled_time": "detail_id"}
    undone = scope.affected_entries(stored.time_entry, stored.matter).agg(F.min("entry_id")).first()[0]
    for name in REWRITTEN:
        rows = spark.read.parquet(*repaired[name]).repartitionByRange(4, keys.get(name, "matter_id"))
        if name == "time_entry":  # one entry is flagged billable again
            flag = F.when(F.col("entry_id") == undone, "Y").otherwise(F.col("billable_flag"))
            rows = rows.withColumn("billable_flag", flag)
        rows.write.parquet(table_path(firm, name))
    result = {r.table_name: (r.rows, r.changed) for r in run_repair(spark, firm, warehouse).collect()}
    assert result == {name: (spark.read.parquet(*repaired[name]).count(), int(name == "time_entry")) for name in REWRITTEN}
    published = published_tables(spark, warehouse)
    new = {name: [path for path in published[name] if "/second/" in path] for name in REWRITTEN}
    assert {name: len(paths) for name, paths in new.items()} == {name: int(name == "time_entry") for name in REWRITTEN}
    assert len(published["time_entry"]) == 4
    after, before = (spark.read.parquet(*tables["time_entry"]) for tables in (published, repaired))
    assert after.exceptAll(before).isEmpty() and before.exceptAll(after).isEmpty()


def test_files_are_rewritten_without_a_shuffle_of_their_own(spark, sf_small, tmp_path):
    new = _NewVersion(spark, sf_small, str(tmp_path / "warehouse"))
    table = new.files["time_entry"]
    before = table.read().collect()
    spark.sparkContext.setJobGroup("rewrite", "time entries")
    new.rewrite("time_entry", table.rows(), lambda rows: rows.withColumn("__changed", F.lit(True)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = spark.sparkContext.statusTracker()
    write = jobs.getJobInfo(max(jobs.getJobIdsForGroup("rewrite")))
    assert len(write.stageIds) == 1
    assert Counter(table.read().collect()) == Counter(before) and new.changed["time_entry"] == len(before)


def test_summaries_are_adjusted_once(spark, sf_small, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    assert adjust_fee_summaries(spark, sf_small, warehouse).count() > 0
    published = published_tables(spark, warehouse)
    assert adjust_fee_summaries(spark, sf_small, warehouse).count() == 0
    again = published_tables(spark, warehouse)
    assert {name: again[name] for name in REWRITTEN} == {name: published[name] for name in REWRITTEN}


@pytest.mark.parametrize("name", ["time_entry", "unbilled_time"])
def test_repair_keeps_rows_and_amounts(spark, sf_small, name):
    t = Tables(spark, sf_small)
    result = repair.repair_billable_time(
        t.time_entry, t.matter, t.time_link, t.batch_detail, t.unbilled_time, t.billed_time,
        t.fee_period_summary, t.fee_itd_summary)
    out = result.outputs()[name]
    base = t[name].dropDuplicates() if name == "time_entry" else t[name]
    assert out.count() == base.count()
    assert out.agg(F.sum("amount")).first()[0] == base.agg(F.sum("amount")).first()[0]


def test_time_of_bills_taken_back_is_repaired(spark, tmp_path):
    location, warehouse = str(tmp_path / "firm"), str(tmp_path / "warehouse")
    for name, df in _ledger_case(spark).items():
        df.write.parquet(table_path(location, name))
    rows = {r.detail_id: (r.ledger, r.unposted_from, r.bill_nbr) for r in unpost_affected_bills(spark, location, warehouse).collect()}
    assert rows == {101: ("U", None, None), 102: ("U", None, None), 103: ("U", 9, None)}
    run_repair(spark, location, warehouse)
    published = published_tables(spark, warehouse)
    assert spark.read.parquet(*published["billed_time"]).count() == 0
    flags = {r.detail_id: r.billable_flag for r in spark.read.parquet(*published["unbilled_time"]).collect()}
    assert flags == {101: "N", 102: "Y", 103: "N"}
    # Moved time counts once in the refreshed summaries.
    assert _measures(spark.read.parquet(*published["fee_itd_summary"])) == (Decimal("1.00"), Decimal("5.00"), Decimal("500.0000"))
    again = unpost_affected_bills(spark, location, warehouse)
    assert again.where("unposted_from is not null").isEmpty() and again.count() == 3
