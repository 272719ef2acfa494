"""Worked cases of the invoice-feed checks, lookups, pricing and numbering.

All feed rows, vendors, matters and invoices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal


from ledgerkit.functions.parsing import date_ok, lenient_number_ok, number_ok, parse_date, parse_number
from ledgerkit.operators import build, feed as feedops, lookups, verdicts
from ledgerkit.operators.verdicts import MasterData
from tests.builders import feed, table

A = {"record_type": "A", "voucher_date": "1/5/2020", "invoice_date": "1/4/2020", "invoice_amt": "100.00",
     "vch_reference": "Ref", "vendor_code": "7"}


def _rules(df):
    return sorted((r.line_no, r.rule) for r in df.collect())


def test_row_rules_limits_and_types(spark):
    rows = [
        {**A, "invoice_nbr": "I1", "po_nbr": "P" * 20},
        {**A, "invoice_nbr": "I2", "po_nbr": "P" * 21},
        {"record_type": "E", "vendor_code": "7", "invoice_nbr": "I1", "exp_client": "1", "exp_matter": "1",
         "exp_code": "E0", "exp_units": "1", "exp_bill_note": "n" * 60},
        {"record_type": "E", "vendor_code": "7", "invoice_nbr": "I1", "exp_client": "1", "exp_matter": "1",
         "exp_code": "E0", "exp_units": "1", "exp_bill_note": "n" * 61},
        {**A, "record_type": "a", "invoice_nbr": "I3"},
        {**A, "invoice_nbr": None, "invoice_amt": "$1,234.50"},
    ]
    got = _rules(feedops.row_violations(feed(spark, rows)))
    assert got == [(3, "V5"), (5, "V13"), (6, "V3"), (7, "V2"), (7, "V8")]


def test_number_and_date_parsing(spark):
    values = ["-12.50", " 7 ", "1e3", "$1,234.50", "(12.00)", "12,5O.00", "NaN", "1d", "", None, "+.5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(number_ok("v"), lenient_number_ok("v"), parse_number("v")).collect()
    assert [r[0] for r in got] == [True, True, True, False, False, False, False, False, False, False, True]
    assert [r[1] for r in got] == [True, True, True, True, True, False, False, False, False, False, True]
    assert got[0][2] == Decimal("-12.5000") and got[2][2] == Decimal("1000.0000")
    dates = ["8/8/2022", "08/08/2022", "2022-08-08", "1/2/99", "1/2/49", "2/30/2022", "13/45/2021", "2022/08/08", None]
    ddf = spark.createDataFrame([(v,) for v in dates], "v string")
    parsed = [r[0] for r in ddf.select(parse_date("v")).collect()]
    assert parsed == [dt.date(2022, 8, 8), dt.date(2022, 8, 8), dt.date(2022, 8, 8), dt.date(1999, 1, 2),
                      dt.date(2049, 1, 2), None, None, None, None]
    assert [r[0] for r in ddf.select(date_ok("v")).collect()][-1] is False


def test_gl_overdistribution_cases(spark):
    pairs = [("100", "100"), ("100", "90"), ("100", "101"), ("-100", "-101"), ("-100", "-90"), ("0", "5")]
    rows = []
    for i, (inv, gl) in enumerate(pairs):
        rows.append({**A, "invoice_nbr": f"N{i}", "invoice_amt": inv})
        rows.append({"record_type": "G", "vendor_code": "7", "invoice_nbr": f"N{i}", "gl_dist_acct": "5000-000", "gl_amt": gl})
    df = feed(spark, rows)
    failing = sorted(r.invoice_amount for r in feedops.gl_overdistribution(df).collect())
    assert failing == [Decimal("-100"), Decimal("100")]
    assert feedops.gl_overdistribution(df, literal=True).count() == 0
    lit = feed(spark, [{**A, "invoice_nbr": "A", "invoice_amt": "10"},
                       {"record_type": "G", "vendor_code": "7", "invoice_nbr": "A", "gl_dist_acct": "x", "gl_amt": "11"}])
    assert feedops.gl_overdistribution(lit, literal=True).count() == 1


def test_a_total_no_amount_can_hold_fails_its_own_voucher_only(spark):
    def voucher(nbr, amount):
        line = {"record_type": "G", "vendor_code": "3", "invoice_nbr": nbr, "gl_amt": amount}
        return [{"record_type": "A", "vendor_code": "3", "invoice_nbr": nbr, "invoice_amt": "10"}, line, line]

    over = feedops.gl_overdistribution(feed(spark, voucher("big", "999999999999999") + voucher("fits", "5")))
    assert [(r.line_no, r.gl_total) for r in over.collect()] == [(2, None)]


def test_duplicates_in_file_ignore_dates_and_compare_raw(spark):
    rows = [{**A, "invoice_nbr": "X", "invoice_date": "1/1/2020"},
            {**A, "invoice_nbr": "X", "invoice_date": "2/1/2020"},
            {**A, "invoice_nbr": "X", "vendor_code": "007"},
            {**A, "invoice_nbr": "X", "invoice_date": "3/1/2020"}]
    got = sorted((r.line_no, r.earlier_copies) for r in feedops.duplicate_headers(feed(spark, rows)).collect())
    assert got == [(3, 1), (5, 2)]


def test_orphans_and_file_gate(spark):
    good = feed(spark, [{**A, "invoice_nbr": "X"},
                        {"record_type": "G", "vendor_code": "7", "invoice_nbr": "X", "gl_dist_acct": "5000-000", "gl_amt": "10"}],
                "good.csv")
    bad = feed(spark, [{**A, "invoice_nbr": "Y"},
                       {"record_type": "G", "vendor_code": "007", "invoice_nbr": "Y", "gl_dist_acct": "5000-000", "gl_amt": "10"},
                       {**A, "invoice_nbr": "Z", "ap_acct": "AP9"}], "bad.csv")
    both = good.unionByName(bad)
    assert [(r.source_file, r.line_no) for r in feedops.orphan_details(both).collect()] == [("bad.csv", 3)]
    gate = {r.source_file: (r.valid, list(r.failed_rules), r.records, r.headers) for r in feedops.file_gate(both).collect()}
    assert gate["good.csv"] == (True, [], 2, 1)
    # V14 stops the second stage, so the orphan line is not reported for bad.csv.
    assert gate["bad.csv"] == (False, ["V14"], 3, 2)


def _masters(spark, vendors=None, posted=None, matters=None, clients=None):
    vendors = vendors or [{"vendor_id": 1, "vendor_code": "000000000007", "vendor_name": "Acme", "due_days": 30,
                           "gets_1099": "Y", "separate_check": "N", "default_gl_account": 3}]
    return MasterData.of(
        spark,
        table(spark, "ap_vendor", vendors),
        table(spark, "posted_voucher", posted or []),
        table(spark, "client", clients or [{"client_id": 1, "client_code": "000000000001"}]),
        table(spark, "matter", matters or [{"matter_id": 1, "client_id": 1, "matter_code": "000000000001",
                                           "status": "O", "lock_level": 0, "expense_schedule": "STDR"}]),
    )


def test_posted_duplicates_need_same_date_and_rename(spark):
    m = _masters(spark, posted=[
        {"voucher_nbr": 1, "vendor_id": 1, "invoice_nbr": "X", "invoice_date": "2020-01-04"},
        {"voucher_nbr": 2, "vendor_id": 1, "invoice_nbr": "x_1 ", "invoice_date": "2020-01-04"},
        {"voucher_nbr": 3, "vendor_id": 1, "invoice_nbr": "X_3", "invoice_date": "2020-01-04"},
        {"voucher_nbr": 4, "vendor_id": 1, "invoice_nbr": "X_02", "invoice_date": "2020-01-04"},
        {"voucher_nbr": 5, "vendor_id": 1, "invoice_nbr": "ABCDEFGHIJKLMNOPQRST", "invoice_date": "2020-01-04"},
        {"voucher_nbr": 6, "vendor_id": 1, "invoice_nbr": "Y", "invoice_date": "2020-01-05"},
    ])
    f = feed(spark, [{**A, "invoice_nbr": "X"}, {**A, "invoice_nbr": "ABCDEFGHIJKLMNOPQRST"}, {**A, "invoice_nbr": "Y"}])
    dups = sorted((r.line_no, r.on_file) for r in lookups.posted_duplicates(f, m.ap_vendor, m.posted_voucher).collect())
    assert dups == [(2, 1), (3, 1)]
    renames = {r.line_no: r.new_invoice_nbr for r in lookups.rename_duplicates(f, m.ap_vendor, m.posted_voucher).collect()}
    assert renames == {2: "X_2", 3: "ABCDEFGHIJKLMNOPQR_1"}


def _trust_rows(spark, rows):
    matters = [{"matter_id": 1, "client_id": 1, "matter_code": "000000000001", "status": "O", "lock_level": 0,
                "trust_accounts": [("B1", 50), ("B2", 200), ("B3", 300), ("B4", None)]},
               {"matter_id": 2, "client_id": 1, "matter_code": "000000000002", "trust_accounts": [("B1", 100)]}]
    m = _masters(spark, matters=matters)
    base = {**A, "record_type": "T", "exp_client": "1"}
    f = feed(spark, [{**base, "invoice_nbr": f"T{i}", **r} for i, r in enumerate(rows)])
    return lookups.trust_headers(f, m.client, m.matter)


def test_trust_funds_each_against_full_balance(spark):
    trust = _trust_rows(spark, [{"exp_matter": "2", "trust_bank": "B1", "invoice_amt": a} for a in ("100", "80", "100.01")])
    short = [r.line_no for r in lookups.trust_funds_shortfall(trust).collect()]
    assert short == [4]
    # One voucher alone exceeds the balance, so this is no joint-overdraw risk.
    assert lookups.trust_overdraw_risk(trust).count() == 0
    pair = _trust_rows(spark, [{"exp_matter": "2", "trust_bank": "B1", "invoice_amt": a} for a in ("60", "50")])
    risk = lookups.trust_overdraw_risk(pair).collect()
    assert [(r.bank, r.voucher_count, r.total_amount, r.balance) for r in risk] == [
        ("B1", 2, Decimal("110.0000"), Decimal("100.0000"))]


def test_pick_trust_bank_lowest_covering(spark):
    trust = _trust_rows(spark, [{"exp_matter": "1", "invoice_amt": "100"}, {"exp_matter": "1", "invoice_amt": "1000"},
                                {"exp_matter": "1", "trust_bank": "b9", "invoice_amt": "1"}])
    picked = {r.line_no: r.chosen_bank for r in lookups.pick_trust_bank(trust).collect()}
    assert picked == {2: "B2", 3: None}
    assert [r.line_no for r in lookups.trust_bank_mismatch(trust).collect()] == [4]


def test_matter_eligibility(spark):
    matters = [{"matter_id": 1, "client_id": 1, "matter_code": "000000000001", "status": "O", "lock_level": 1},
               {"matter_id": 2, "client_id": 1, "matter_code": "000000000002", "status": "O", "lock_level": 2}]
    m = _masters(spark, matters=matters)
    e = {"record_type": "E", "vendor_code": "7", "invoice_nbr": "X", "exp_client": "1", "exp_code": "E0", "exp_units": "1"}
    f = feed(spark, [{**A, "invoice_nbr": "X"}, {**e, "exp_matter": "1"}, {**e, "exp_matter": "2"}, {**e, "exp_matter": "77"}])
    got = {r.line_no: (r.is_open, r.allows_expenses) for r in lookups.expense_matter_eligibility(f, m.client, m.matter).collect()}
    assert got == {3: (True, True), 4: (True, False), 5: (False, False)}
    reasons = {r.line_no: list(r.reasons) for r in verdicts.voucher_verdicts(f, m).collect()}
    assert reasons == {2: ["V28", "V29"]}


def test_expense_pricing(spark):
    matters = [{"matter_id": 1, "client_id": 1, "matter_code": "000000000001", "expense_schedule": "PREM",
                "status": "O", "lock_level": 0},
               {"matter_id": 2, "client_id": 1, "matter_code": "000000000002", "expense_schedule": "STDR",
                "status": "O", "lock_level": 0}]
    m = _masters(spark, matters=matters)
    e = {"record_type": "E", "vendor_code": "7", "invoice_nbr": "X", "exp_client": "1", "exp_code": "e0 ", "exp_units": "10"}
    f = feed(spark, [{**A, "invoice_nbr": "X"}, {**e, "exp_matter": "1"}, {**e, "exp_matter": "2"},
                     {**e, "exp_matter": "2", "exp_amount": "9"}, {**e, "exp_matter": "1", "exp_code": "E4"}])
    got = {r.line_no: (r.amount, r.amount_source) for r in build.price_expense_lines(f, m.client, m.matter).collect()}
    assert got == {3: (Decimal("5.0000"), "1"), 4: (Decimal("2.5000"), "2"), 5: (Decimal("9.0000"), "U"), 6: (None, "1")}
    lit = {r.line_no: r.amount for r in build.price_expense_lines(f, m.client, m.matter, literal=True).collect()}
    assert lit[3] == Decimal("2.5000")
    reasons = {r.line_no: list(r.reasons) for r in verdicts.voucher_verdicts(f, m).collect()}
    assert reasons == {2: ["RATE"]}


def test_payment_dates_and_expense_text(spark):
    m = _masters(spark)
    f = feed(spark, [{**A, "invoice_nbr": "9", "invoice_date": "1/31/2020", "due_date": "2/10/2020"},
                     {**A, "record_type": "T", "invoice_nbr": "8", "invoice_date": "1/31/2020"},
                     {"record_type": "E", "vendor_code": "7", "invoice_nbr": "9", "exp_narrative": "it's"}])
    dates = {r.line_no: (r.due_date, r.discount_date) for r in build.derive_payment_dates(f, m.ap_vendor).collect()}
    assert dates == {2: (dt.date(2020, 2, 10), dt.date(2020, 3, 1)), 3: (dt.date(2020, 3, 1), dt.date(1900, 1, 1))}
    text = build.compose_expense_text(f, m.ap_vendor).first()
    assert (text.narrative, text.bill_note) == ("its", "Invoice # 9")
    blank = feed(spark, [{**A, "invoice_nbr": "9"}, {"record_type": "E", "vendor_code": "7", "invoice_nbr": "9"}])
    text = build.compose_expense_text(blank, m.ap_vendor).first()
    assert (text.narrative, text.bill_note) == ("7; Acme; Invoice # 9", "Invoice # 9")


def test_numbering_and_batch(spark):
    m = _masters(spark, matters=[{"matter_id": 1, "client_id": 1, "matter_code": "000000000001",
                                  "trust_accounts": [("B1", 1000)]}])
    f = feed(spark, [{**A, "invoice_nbr": "1"}, {**A, "invoice_nbr": "2", "vendor_code": "99"},
                     {**A, "record_type": "T", "invoice_nbr": "3", "exp_client": "1", "exp_matter": "1"}])
    judged = verdicts.voucher_verdicts(f, m)
    numbered = build.number_vouchers(judged, 5000)
    got = sorted((r.line_no, r.batch_nbr, r.record_nbr, r.voucher_nbr) for r in numbered.collect())
    assert got == [(2, 101, 1, 5001), (4, 101, 2, 5002)]
    batch = build.batch_headers(numbered, dt.datetime(2024, 1, 1)).first()
    assert (batch.batch_nbr, batch.record_count, batch.comment, batch.status) == (101, 2, "Voucher Import Batch # 101 ", "U")
    gl = build.build_default_gl_distributions(f, numbered, m.ap_vendor).collect()
    assert [(r.record_nbr, r.seq_nbr, r.account_id, r.amount) for r in gl] == [(1, 1, 3, Decimal("100.0000"))]


def test_many_files_are_numbered_in_ranges_of_names(spark):
    rows = [(f"f{i:03}", line, "A", True) for i in range(90) for line in range(1, 2 + i % 3)]
    judged = spark.createDataFrame(rows[::-1], "source_file string, line_no bigint, record_type string, accepted boolean")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = build.number_vouchers(judged, 100, 7)
        got = sorted((r.source_file, r.line_no, r.batch_nbr, r.voucher_nbr) for r in numbered.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == [(f, line, 8 + int(f[1:]), 101 + i) for i, (f, line, _, _) in enumerate(rows)]
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    windows = plan.split("windowspecdefinition(")[1:]
    assert windows and all(" ASC" not in x.split(",")[0] for x in windows)  # each has a partition
