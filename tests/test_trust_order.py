"""Trust money drawn down in file order, against a plain walk; and the records an import gives back."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from ledgerkit.operators import feed as feedops
from ledgerkit.operators import verdicts
from ledgerkit.operators.lookups import trust_headers
from ledgerkit.operators.verdicts import MasterData
from ledgerkit.schemas import FEED_FIELDS
from ledgerkit.session import stage
from ledgerkit.sources.feed_text import check_headers, feed_of_texts
from ledgerkit.sources.sinks import write_feed_files
from ledgerkit.sources.tables import Tables
from tests.builders import table


def key(bank):
    return bank.rstrip(" ").upper()


def plain_walk(rows):
    """``rows`` of (place, matter, accounts, named bank, amount, other reasons), in order."""
    held, out = {}, {}
    for place, matter, accounts, named, amount, others in rows:
        if matter is None:
            out[place] = (sorted(others + ([] if named else ["V27"])), None, None)
            continue
        if matter not in held:
            held[matter] = {}
            for bank, balance in accounts or []:
                held[matter].setdefault(key(bank), [bank, balance or Decimal(0), balance is not None])
        mine = held[matter]
        if named:
            account = mine.get(key(named), [None, Decimal(0), False])
            fails = ["V26"] if account[1] < amount else []
        else:
            account = min((a for a in mine.values() if a[2] and a[1] >= amount), default=None)
            fails = [] if account else ["V27"]
        reasons = sorted(others + fails)
        if not reasons:
            account[1] -= amount
        out[place] = (reasons, *((None, None) if reasons else account[:2]))
    return out


@pytest.fixture(scope="module")
def judged(spark, sf_small):
    t = Tables(spark, sf_small)
    gate = stage(feedops.file_gate(t.voucher_feed))
    masters = MasterData.of(spark, t.ap_vendor, t.posted_voucher, t.client, t.matter)
    return t, gate, stage(verdicts.voucher_verdicts(t.voucher_feed, masters, gate))


def test_every_record_is_returned_once_or_imported(spark, judged, tmp_path):
    t, gate, before = judged
    returned = stage(verdicts.rejected_records(t.voucher_feed, gate, before))
    accepted = t.voucher_feed.join(before.where("accepted"), ["source_file", "line_no"], "left_semi")
    lines = feedops.belonging(t.voucher_feed.where("record_type in ('G', 'E')"), accepted)
    places = [(r.source_file, r.line_no) for df in (returned, accepted, lines) for r in df.select("source_file", "line_no").collect()]
    assert sorted(places) == sorted((r.source_file, r.line_no) for r in t.voucher_feed.select("source_file", "line_no").collect())

    path = str(tmp_path / "corrections")
    write_feed_files(returned, path)
    folders = [os.path.join(path, name) for name in os.listdir(path) if name.startswith("source_file=")]
    assert all(len([f for f in os.listdir(folder) if f.endswith(".txt")]) == 1 for folder in folders)
    files = stage(spark.read.text(path, wholetext=True).selectExpr("source_file", "value as content"))
    assert files.count() == returned.select("source_file").distinct().count() > 1
    assert check_headers(files).where("not valid").isEmpty()

    def records(df):
        return sorted((r.source_file, r.line_no, *(r[name] or None for name in FEED_FIELDS)) for r in df.collect())

    # Read back, the records are numbered from 2 again.
    again, places = records(feed_of_texts(files)), {}
    for row in records(returned):
        places.setdefault(row[0], []).append(row[2:])
    assert [r[2:] for r in again] == [row for name in sorted(places) for row in places[name]]
