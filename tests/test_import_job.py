"""The import job writes what the planned import computes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ledgerkit.operators.verdicts import MasterData
from ledgerkit.plans import import_job
from ledgerkit.operators import build, lookups
from ledgerkit.plans.import_job import RECORDS, import_files, plan_import, run_import
from ledgerkit.sources.counters import claim_numbers
from ledgerkit.sources.feed_text import check_headers
from ledgerkit.sources.sinks import published_rows
from ledgerkit.sources.tables import Tables
from tests.builders import table


def test_run_import_writes_planned_outputs(spark, sf_mid, tmp_path):
    t = Tables(spark, sf_mid)
    masters = MasterData.of(spark, t.ap_vendor, t.posted_voucher, t.client, t.matter)
    out = str(tmp_path / "import")
    written = run_import(spark, t.voucher_feed, masters, out)
    planned = plan_import(t.voucher_feed, masters)
    for name, df in planned.outputs().items():
        assert written[name] == df.count(), name
    assert written["voucher"] == planned.numbered.count() > 0
    assert published_rows(spark, out, "reject_log").count() == planned.reject_log.count()


def test_imports_in_a_row_share_no_number(spark, sf_small, tmp_path, monkeypatch):
    t = Tables(spark, sf_small)
    masters = MasterData.of(spark, t.ap_vendor, t.posted_voucher, t.client, t.matter)
    out = str(tmp_path / "import")
    first = run_import(spark, t.voucher_feed, masters, out)["voucher"]
    with monkeypatch.context() as patch:
        patch.setattr(import_job, "publish_version", Mock(side_effect=KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            run_import(spark, t.voucher_feed, masters, out)
    assert published_rows(spark, out, "voucher").count() == first > 0
    run_import(spark, t.voucher_feed, masters, out)
    vouchers = published_rows(spark, out, "voucher")
    assert vouchers.count() == vouchers.select("voucher_nbr").distinct().count() == 2 * first
    batches = published_rows(spark, out, "voucher_batch")
    assert batches.count() == batches.select("batch_nbr").distinct().count()


def test_import_without_partial_files(spark, sf_mid):
    t = Tables(spark, sf_mid)
    masters = MasterData.of(spark, t.ap_vendor, t.posted_voucher, t.client, t.matter)
    strict = plan_import(t.voucher_feed, masters, allow_partial=False)
    ok_files = strict.summary.filter(F.col("outcome") == "ok").select("source_file")
    numbered_files = strict.numbered.select("source_file").distinct()
    assert numbered_files.join(ok_files, "source_file", "left_anti").count() == 0


def test_rename_mode_accepts_posted_invoices_under_new_numbers(spark, sf_mid):
    t = Tables(spark, sf_mid)
    masters = MasterData.of(spark, t.ap_vendor, t.posted_voucher, t.client, t.matter)
    strict = plan_import(t.voucher_feed, masters)
    renamed = plan_import(t.voucher_feed, masters, on_duplicate="rename")
    assert renamed.numbered.count() >= strict.numbered.count()
    posted = t.posted_voucher.select(F.upper(F.rtrim("invoice_nbr")).alias("k"), "vendor_id", "invoice_date")
    clashes = renamed.vouchers.join(
        posted,
        (F.upper(F.rtrim(renamed.vouchers.invoice_nbr)) == posted.k)
        & (renamed.vouchers.vendor_id == posted.vendor_id)
        & (renamed.vouchers.invoice_date == posted.invoice_date),
    )
    assert clashes.count() == 0
    assert renamed.vouchers.filter(F.col("invoice_nbr").rlike("_[1-9][0-9]*$")).count() > 0


def test_claims_made_at_once_do_not_overlap(spark, tmp_path):
    sizes = [(i % 3, 10 * i) for i in range(8)]
    with ThreadPoolExecutor(8) as pool:
        claims = list(pool.map(lambda i: claim_numbers(spark, str(tmp_path), f"run{i}", *sizes[i], 100, 5000), range(8)))
    for at, total in ((0, 100 + sum(b for b, _ in sizes)), (1, 5000 + sum(v for _, v in sizes))):
        numbers = [n for start, size in zip(claims, sizes) for n in range(start[at] + 1, start[at] + size[at] + 1)]
        assert sorted(numbers) == list(range((100, 5000)[at] + 1, total + 1))
    # A repeated run gets its claim again, and a raised counter is respected.
    assert claim_numbers(spark, str(tmp_path), "run5", *sizes[5], 100, 5000) == claims[5]
    assert claim_numbers(spark, str(tmp_path), "late", 1, 1, 900, 9000) == (900, 9000)


def test_files_are_imported_side_by_side_with_the_settings_in_force(spark, sf_small, tmp_path):
    t = Tables(spark, sf_small)
    masters = MasterData.of(spark, t.ap_vendor, t.posted_voucher, t.client, t.matter)
    settings = [
        {"setting_id": 1, "name": "last_batch_nbr", "number_value": 900},
        {"setting_id": 2, "name": "last_voucher_nbr", "number_value": 70_000},
        {"setting_id": 3, "name": "voucher_options", "text_value": "N,N,N,N,N,Y,N,N,N"},
    ]
    firm_setting, out = table(spark, "firm_setting", settings), str(tmp_path / "imports")

    def run(name):
        return import_files(spark, t.voucher_csv, masters, firm_setting, out, run=name)

    with ThreadPoolExecutor(2) as pool:
        first, second = pool.map(run, ["one", "two"])
    assert first == second and min(first[name] for name in RECORDS) > 0
    numbers = sorted(r[0] for r in published_rows(spark, out, "voucher").select("voucher_nbr").collect())
    assert numbers == list(range(70_001, 70_001 + 2 * first["voucher"]))
    batches = sorted(r[0] for r in published_rows(spark, out, "voucher_batch").select("batch_nbr").collect())
    assert batches == list(range(901, 901 + 2 * first["voucher_batch"]))
    # A finished run is not repeated.
    assert run("one") == first and published_rows(spark, out, "voucher").count() == len(numbers)

    log = published_rows(spark, out, "reject_log")
    unsound = {r.source_file for r in check_headers(t.voucher_csv).where("not valid").collect()}
    assert {r.source_file for r in log.where("rule = 'V1'").collect()} == unsound != set()
    sources = published_rows(spark, out, "voucher_source").select("source_file").distinct().collect()
    assert not unsound & {r.source_file for r in sources}
    notes = {r[0] for r in published_rows(spark, out, "expense_distribution").select("bill_note").distinct().collect()}
    assert "" in notes  # the default options would fill them


def test_a_stopped_run_gets_its_numbers_again(spark, sf_small, tmp_path, monkeypatch):
    t = Tables(spark, sf_small)
    masters = MasterData.of(spark, t.ap_vendor, t.posted_voucher, t.client, t.matter)
    out = str(tmp_path / "imports")
    with monkeypatch.context() as patch:
        patch.setattr(import_job, "publish_version", Mock(side_effect=KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            run_import(spark, t.voucher_feed, masters, out, run="stopped")
    run_import(spark, t.voucher_feed, masters, out, run="other")
    written = run_import(spark, t.voucher_feed, masters, out, run="stopped")
    assert written["voucher"] > 0
    batches = published_rows(spark, out, "voucher_source").select("source_file", "batch_nbr").distinct()
    by_file = {}
    for row in batches.collect():
        by_file.setdefault(row.source_file, []).append(row.batch_nbr)
    assert min(min(v) for v in by_file.values()) == build.DEFAULT_LAST_BATCH + 1
    assert {max(v) - min(v) for v in by_file.values()} == {len(by_file)}


def test_renamed_invoices_are_logged(spark):
    """Made-up vouchers already on file: two get one new number, one a long number, one is not imported."""
    long = "L" * 20
    taken = [f"{long[:18]}_{n}" for n in range(1, 10)]  # the next free number has two digits
    given = [("f1", 2, "I1"), ("f2", 2, "I1"), ("f2", 3, long), ("f2", 4, long)]
    vendor = [{"vendor_id": 7, "vendor_code": "7"}]
    posted = [
        {"voucher_nbr": i, "vendor_id": 7, "invoice_nbr": x, "invoice_date": "2020-01-04"}
        for i, x in enumerate(["I1", long, *taken])
    ]
    rows = [
        {"source_file": f, "line_no": n, "record_type": "A", "vendor_code": "7", "invoice_nbr": x, "invoice_date": "1/4/2020"}
        for f, n, x in given
    ]
    headers = table(spark, "voucher_feed", rows)
    renames = lookups.rename_duplicates(headers, table(spark, "ap_vendor", vendor), table(spark, "posted_voucher", posted))
    numbered = headers.where("line_no < 4").select("source_file", "line_no")
    logged = import_job._rename_warnings(headers, renames, numbered).collect()
    assert sorted((r.source_file, r.line_no, r.rule, r.severity, r.invoice_nbr) for r in logged) == [
        ("f1", 2, "collision", "warning", "I1"),
        ("f2", 2, "collision", "warning", "I1"),
        ("f2", 3, "collision", "warning", long),
        ("f2", 3, "too_long", "warning", long),
    ]
