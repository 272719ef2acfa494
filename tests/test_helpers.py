"""Report formatting, column typing, counters and table reads and writes."""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerkit.functions.parsing import coerce_columns, date_ok
from ledgerkit.functions.text import extract_fields, format_money, format_report, moment
from ledgerkit.operators.build import advance_counters
from ledgerkit.sources.sinks import write_table
from ledgerkit.sources.tables import read_table


def test_money_and_report_format(spark):
    df = spark.createDataFrame([(Decimal("1.4"), "000000000007", "2024-01-05"), (Decimal("-1.405"), "ACME", None),
                                (Decimal("12"), "0000123", "2020-12-31")], "amt decimal(19,4), code string, d string")
    df = df.withColumn("d", F.to_date("d"))
    out = format_report(df, codes={"code": 4}, dates=["d"], money=["amt"]).collect()
    assert [(r.amt, r.code, r.d) for r in out] == [("$1.40", "0007", "01/05/2024"), ("$-1.41", "ACME", None),
                                                     ("$12.00", "0123", "12/31/2020")]
    assert spark.range(1).select(format_money(F.lit(None).cast("decimal(19,4)"))).first()[0] is None


def test_coerce_columns(spark):
    df = spark.createDataFrame([("1/2/2020", "$1,000.50"), ("bad", "12")], "d string, n string")
    strict = coerce_columns(df, dates=["d"], numbers=["n"]).collect()
    assert [(r.d.isoformat() if r.d else None, r.n) for r in strict] == [("2020-01-02", None), (None, Decimal("12.0000"))]
    lenient = coerce_columns(df, numbers=["n"], lenient=True).collect()
    assert [r.n for r in lenient] == [Decimal("1000.5000"), Decimal("12.0000")]


def test_extract_first_and_last(spark):
    # Made-up narratives for the test.
    df = spark.createDataFrame([(1, "Hearing prep; TRIAL memo, then hearing"), (2, None), (3, "nothing")],
                               "entry_id long, narrative string")
    last = {r.entry_id: (r.proceeding, r.document) for r in extract_fields(df, "narrative").collect()}
    first = {r.entry_id: r.proceeding for r in extract_fields(df, "narrative", which="first").collect()}
    assert last == {1: ("hearing", "memo"), 2: (None, None), 3: (None, None)}
    assert first[1] == "Hearing"


def test_advance_counters(spark):
    numbered = spark.createDataFrame([(101, 5001), (102, 5007)], "batch_nbr long, voucher_nbr long")
    assert tuple(advance_counters(numbered, 100, 5000).first()) == (102, 5007)
    assert tuple(advance_counters(numbered.limit(0), 100, 5000).first()) == (100, 5000)


def test_write_and_read_tables(spark, sf_small, tmp_path):
    matter = read_table(spark, sf_small, "matter")
    assert write_table(matter, str(tmp_path), "matter") == matter.count()
    again = read_table(spark, str(tmp_path), "matter")
    assert again.schema == matter.schema and again.count() == matter.count()
    matter.createOrReplaceGlobalTempView("matter")
    from_catalog = read_table(spark, "catalog:global_temp", "matter")
    assert from_catalog.columns == matter.columns and from_catalog.count() == matter.count()


def test_dates_need_two_digit_months_in_iso_form(spark):
    rows = spark.createDataFrame([("2022-8-8",), ("2022-08-08",), ("8/8/2022",)], "d string")
    assert [r[0] for r in rows.select(date_ok("d")).collect()] == [False, True, True]


def test_a_moment_without_time_zone_is_utc(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        noon = spark.range(1).select(F.unix_seconds(moment(dt.datetime(2024, 1, 1, 12)))).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert noon == dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc).timestamp()
