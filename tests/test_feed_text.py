"""Invoice files held as text, against Python's own CSV reader."""

from __future__ import annotations

import csv
import io
from collections import Counter, defaultdict

import pytest

from ledgerkit.plans import queries
from ledgerkit.schemas import FEED_FIELDS, FEED_HEADER_NAMES
from ledgerkit.sources import feed_text
from tests.builders import table
from tests.compare import duck, norm, rows_of_spark


def parsed(content: str | None) -> list[list[str]]:
    records = csv.reader(io.StringIO(content or "", newline=""))
    return [r for r in records if r and not (len(r) == 1 and not r[0].strip())]


def missing(records: list[list[str]]) -> tuple[str, ...]:
    names = {v.upper() for v in records[0]} if records else set()
    return tuple(n for n in FEED_HEADER_NAMES if n.upper() not in names)


@pytest.fixture(params=["mid", "odd"])
def folder(request, sf_mid, odd_dir):
    return sf_mid if request.param == "mid" else odd_dir


@pytest.fixture
def files(folder):
    rows = duck(folder).execute("SELECT source_file, content FROM voucher_csv").fetchall()
    return [(name, parsed(content)) for name, content in rows]


def test_records_are_those_of_a_csv_reader(spark, folder, files):
    expected = Counter()
    for name, records in files:
        for at, record in enumerate(records[1:], 2):
            padded = [v or None for v in record[:24]] + [None] * (24 - len(record))
            expected[(name, at, *padded)] += 1
    assert rows_of_spark(queries.read_voucher_csv(spark, folder)) == expected


def test_headers_name_all_fields(spark, folder, files):
    expected = Counter((name, not missing(records), missing(records)) for name, records in files)
    assert rows_of_spark(queries.csv_feed_header_check(spark, folder)) == expected


def test_invoices_sent_twice_counts_vouchers_of_sound_files(spark, folder, files):
    sound = {name for name, records in files if not missing(records)}
    feed = feed_text.feed_of_texts(table(spark, "voucher_csv", []))
    assert feed.columns == ["source_file", "line_no", *FEED_FIELDS]
    con = duck(folder)
    vendors = {}
    for vendor_id, code in con.execute("SELECT vendor_id, vendor_code FROM ap_vendor ORDER BY vendor_id DESC").fetchall():
        vendors[("0" * 12 + code.rstrip(" "))[-12:].upper()] = vendor_id
    groups = defaultdict(list)
    for name, records in files:
        for record in records[1:] if name in sound else []:
            kind, _, vendor, _, number, date = (record + [""] * 6)[:6]
            known = vendors.get(("0" * 12 + vendor.rstrip(" "))[-12:].upper()) if vendor else None
            day = con.execute(
                "SELECT coalesce(CASE WHEN regexp_full_match($1, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime($1, '%Y-%m-%d') END,"
                " CASE WHEN regexp_full_match($1, '\\d+/\\d+/\\d{4}') THEN try_strptime($1, '%m/%d/%Y') END,"
                " CASE WHEN regexp_full_match($1, '\\d+/\\d+/\\d{2}') THEN try_strptime($1, '%m/%d/%y') END)::DATE",
                [date],
            ).fetchone()[0] if kind in ("A", "T") and known is not None and number else None
            if day:
                groups[(known, number.rstrip(" ").upper(), norm(day))].append(name)
    expected = Counter((*key, len(v), tuple(sorted(set(v)))) for key, v in groups.items() if len(v) > 1)
    assert rows_of_spark(queries.invoices_sent_twice(spark, folder)) == expected


def test_quotes_line_breaks_and_blank_lines(spark):
    content = 'Type,VoucherDate\r\n\r\nA,"say ""hi"",\r\nthere", 007 \r\n  \nG,"",x'
    rows = feed_text.feed_of_texts(table(spark, "voucher_csv", [{"source_file": "f", "content": content}, {}])).collect()
    assert [tuple(r)[1:5] for r in rows] == [(2, "A", 'say "hi",\r\nthere', " 007 "), (3, "G", None, "x")]


def test_fields_are_split_once_however_many_filters_use_them(spark):
    feed = feed_text.feed_of_texts(table(spark, "voucher_csv", [{"source_file": "f", "content": "Type\nA,b,c"}]))
    kept = feed.where("record_type = 'A' and vendor_code = 'c' and invoice_nbr is null")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(concat(") == 1
    assert [(r.line_no, r.vendor_code) for r in kept.collect()] == [(2, "c")]


def test_header_is_the_first_record_that_is_not_blank(spark):
    # Contents are made up: blank lines before the header, quoted names, no header, no text at all.
    names = ",".join(FEED_HEADER_NAMES)
    contents = {
        "blank lines": f" \r\n\n\t\n{names.lower()}\r\nA,b",
        "quoted": ",".join(f'"{n}"' for n in FEED_HEADER_NAMES),
        "renamed": names.replace("PONbr", "PO Nbr") + f"\n{names}",
        "quotes are no blank line": f'""\n{names}',
        "blank": " \n\n ",
        "none": None,
    }
    texts = [{"source_file": name, "content": text} for name, text in contents.items()]
    checks = feed_text.check_headers(table(spark, "voucher_csv", [*texts, texts[0]])).collect()
    assert Counter((r.source_file, r.valid, tuple(r.missing_fields)) for r in checks) == {
        ("blank lines", True, ()): 2,
        ("quoted", True, ()): 1,
        ("renamed", False, ("PONbr",)): 1,
        ("quotes are no blank line", False, FEED_HEADER_NAMES): 1,
        ("blank", False, FEED_HEADER_NAMES): 1,
        ("none", False, FEED_HEADER_NAMES): 1,
    }
