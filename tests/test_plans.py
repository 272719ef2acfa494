"""Physical plans: no Python per row, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerkit.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "affected_bills_report",
        "time_entry_listing",
        "period_summary_drift",
        "merge_period_summary",
        "repair_impact_preview",
        "voucher_file_gate",
        "duplicate_feed_headers",
        "price_expense_lines",
        "rename_duplicate_invoices",
        "trust_overdraw_risk",
    ],
)
def test_plans_stay_in_the_jvm_without_pairs(spark, sf_small, name):
    text = plan_text(getattr(queries, name)(spark, sf_small))
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in text, f"{name} plans {node}"


def test_scans_are_pruned_and_filtered(spark, sf_small):
    text = plan_text(queries.period_fee_totals(spark, sf_small))
    assert "PushedFilters: [IsNotNull(period_year), GreaterThanOrEqual(period_year,2019)" in text
    listing = plan_text(queries.affected_bills_report(spark, sf_small))
    time_entry_scans = [line for line in listing.splitlines() if "ReadSchema" in line and "source" in line]
    assert time_entry_scans and all("narrative" not in line for line in time_entry_scans)
