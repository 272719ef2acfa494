"""Named queries over a firm's stored tables.

Each function takes a session and the folder holding the firm's tables and
returns a lazy DataFrame; the work happens when the caller acts on it.  The
defaults are those of the firm's own runs: time entered through the ``mobile``
app, non-billable agreements ``N`` and ``B``, fee periods from 2019, and
duplicates of posted invoices rejected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.functions.text import extract_fields, listing_narrative
from ledgerkit.operators import build, feed as feedops, filing, lookups, repair, reports, scope, settings, verdicts
from ledgerkit.operators.verdicts import MasterData
from ledgerkit.plans.import_job import RECORDS, import_files, last_voucher_number, run_import
from ledgerkit.plans import repair_job
from ledgerkit.plans.repair_job import run_repair
from ledgerkit.session import new_run_dir, shared_dir, stage
from ledgerkit.sources import feed_text
from ledgerkit.sources.sinks import published_rows, write_feed_files
from ledgerkit.sources.tables import Tables

SOURCE = scope.DEFAULT_SOURCE
AS_OF = dt.date(2022, 8, 31)
ACTOR = "ledgerkit repair"
PERIOD = "2024-12"


def _t(spark: SparkSession, sf_dir: str) -> Tables:
    return Tables(spark, sf_dir)


def _masters(spark: SparkSession, t: Tables) -> MasterData:
    return MasterData.of(spark, t.ap_vendor, t.posted_voucher, t.client, t.matter)


# --- repair ---------------------------------------------------------------------------


def nonbillable_matters(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scope.nonbillable_matters(_t(spark, sf_dir).matter)


def affected_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return scope.affected_entries(t.time_entry, t.matter, SOURCE)


def reflag_time_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return repair.reflag_time_entries(t.time_entry, t.matter, SOURCE)


def reflag_batch_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return repair.reflag_batch_details(t.batch_detail, t.time_link, t.time_entry, t.matter, SOURCE)


def reflag_unbilled_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return repair.reflag_unbilled_time(t.unbilled_time, t.time_link, t.time_entry, t.matter, SOURCE)


def time_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return repair.time_ledger(t.unbilled_time, t.billed_time)


def period_fee_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return repair.period_fee_totals(t.unbilled_time, t.billed_time, t.matter)


def itd_fee_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return repair.itd_fee_totals(t.unbilled_time, t.billed_time, t.matter)


def wip_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repair.wip_totals(_t(spark, sf_dir).unbilled_time)


def _merge_period(spark: SparkSession, sf_dir: str, literal: bool) -> DataFrame:
    t = _t(spark, sf_dir)
    totals = repair.period_fee_totals(t.unbilled_time, t.billed_time, t.matter)
    return repair.merge_period_summary(t.fee_period_summary, totals, literal=literal)


def merge_period_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _merge_period(spark, sf_dir, False)


def merge_period_summary_literal(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _merge_period(spark, sf_dir, True)


def _merge_itd(spark: SparkSession, sf_dir: str, literal: bool) -> DataFrame:
    t = _t(spark, sf_dir)
    totals = repair.itd_fee_totals(t.unbilled_time, t.billed_time, t.matter)
    return repair.merge_itd_summary(t.fee_itd_summary, totals, literal=literal)


def merge_itd_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _merge_itd(spark, sf_dir, False)


def merge_itd_summary_literal(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _merge_itd(spark, sf_dir, True)


def _repair_result(t: Tables) -> repair.RepairResult:
    return repair.repair_billable_time(
        t.time_entry, t.matter, t.time_link, t.batch_detail, t.unbilled_time,
        t.billed_time, t.fee_period_summary, t.fee_itd_summary, source=SOURCE,
    )


def billable_time_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the repair job into a fresh warehouse under the shared folder and
    return rows written and changed per rewritten table."""
    warehouse = shared_dir(spark, "warehouse", dt.datetime.now().strftime("%Y%m%dT%H%M%S%f"))
    return run_repair(spark, sf_dir, warehouse, source=SOURCE, actor=ACTOR)


def adjust_fee_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summary rows that a repair of unbilled time changes, adjusted by the changed time alone."""
    return repair_job.adjust_fee_summaries(spark, sf_dir, new_run_dir(spark, "warehouse"), source=SOURCE, actor=ACTOR)


def unpost_affected_bills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both ledgers after bills with in-scope time are taken back; they are published as a new version."""
    return repair_job.unpost_affected_bills(spark, sf_dir, new_run_dir(spark, "warehouse"), source=SOURCE)


def repair_audit_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    changes = _repair_result(_t(spark, sf_dir)).change_counts()
    run_ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return repair.audit_rows(changes, ACTOR, run_ts)


def period_summary_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return repair.period_summary_drift(t.fee_period_summary, t.unbilled_time, t.billed_time, t.matter)


def itd_summary_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return repair.itd_summary_drift(t.fee_itd_summary, t.unbilled_time, t.billed_time, t.matter)


def repair_impact_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return repair.repair_impact_preview(t.time_entry, t.matter, t.time_link, t.unbilled_time, SOURCE)


def time_link_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return repair.time_link_orphans(t.time_link, t.time_entry, t.batch_detail, t.unbilled_time, t.billed_time)


def billable_flag_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return repair.billable_flag_conflicts(t.time_link, t.time_entry, t.batch_detail, t.unbilled_time, t.billed_time)


def latest_matter_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return repair.latest_matter_activity(t.matter, t.time_entry, AS_OF)


# --- reports --------------------------------------------------------------------------


def affected_bills_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return reports.affected_bills(t.billed_time, t.time_link, t.time_entry, t.matter, t.client, SOURCE)


def time_entry_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return reports.time_entry_listing(t.time_entry, t.time_link, t.billed_time, t.matter, t.client, SOURCE)


def repair_before_after_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The listing before and after the repair, compared as multisets.  Only
    time entries feed the listing among the rewritten tables."""
    t = _t(spark, sf_dir)
    before = reports.time_entry_listing(t.time_entry, t.time_link, t.billed_time, t.matter, t.client, SOURCE)
    repaired = repair.reflag_time_entries(t.time_entry, t.matter, SOURCE)
    after = reports.time_entry_listing(repaired, t.time_link, t.billed_time, t.matter, t.client, SOURCE)
    return reports.audit_diff(before, after)


def clean_listing_narratives(spark: SparkSession, sf_dir: str) -> DataFrame:
    entries = scope.distinct_entries(_t(spark, sf_dir).time_entry.select("entry_id", "narrative"))
    return entries.select("entry_id", listing_narrative("narrative").alias("narrative_listed"))


def extract_narrative_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    entries = scope.distinct_entries(_t(spark, sf_dir).time_entry.select("entry_id", "narrative"))
    return extract_fields(entries, "narrative").drop("narrative")


# --- invoice feed: file checks --------------------------------------------------------


def voucher_file_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feedops.file_gate(_t(spark, sf_dir).voucher_feed)


def feed_row_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feedops.row_violations(_t(spark, sf_dir).voucher_feed)


def header_format_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feedops.header_format_rejects(_t(spark, sf_dir).voucher_feed)


def unknown_ap_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feedops.unknown_ap_accounts(_t(spark, sf_dir).voucher_feed)


def duplicate_feed_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feedops.duplicate_headers(_t(spark, sf_dir).voucher_feed)


def orphan_feed_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feedops.orphan_details(_t(spark, sf_dir).voucher_feed)


def gl_overdistribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feedops.gl_overdistribution(_t(spark, sf_dir).voucher_feed)


def gl_overdistribution_literal(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feedops.gl_overdistribution(_t(spark, sf_dir).voucher_feed, literal=True)


def expense_overdistribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feedops.expense_overdistribution(_t(spark, sf_dir).voucher_feed)


def split_feed_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feedops.split_headers(_t(spark, sf_dir).voucher_feed)


def split_feed_gl_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feedops.split_gl_lines(_t(spark, sf_dir).voucher_feed)


def split_feed_expense_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feedops.split_expense_lines(_t(spark, sf_dir).voucher_feed)


def coerce_feed_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feedops.coerce_profile(_t(spark, sf_dir).voucher_feed)


def code_key_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feedops.code_key_collisions(_t(spark, sf_dir).voucher_feed)


# --- invoice feed: master-data checks -------------------------------------------------


def resolve_feed_vendors(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return lookups.feed_vendors(t.voucher_feed, t.ap_vendor)


def resolve_client_matters(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return lookups.feed_client_matters(t.voucher_feed, t.client, t.matter)


def expense_matter_eligibility(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return lookups.expense_matter_eligibility(t.voucher_feed, t.client, t.matter)


def unknown_expense_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lookups.unknown_expense_codes(_t(spark, sf_dir).voucher_feed)


def unknown_task_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lookups.unknown_task_codes(_t(spark, sf_dir).voucher_feed)


def resolve_gl_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lookups.resolve_gl_accounts(_t(spark, sf_dir).voucher_feed, lookups.chart_of_accounts(spark))


def posted_duplicate_invoices(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return lookups.posted_duplicates(t.voucher_feed, t.ap_vendor, t.posted_voucher)


def rename_duplicate_invoices(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return lookups.rename_duplicates(t.voucher_feed, t.ap_vendor, t.posted_voucher).drop("invoice_date")


def rename_collision_warnings(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return lookups.rename_collisions(lookups.rename_duplicates(t.voucher_feed, t.ap_vendor, t.posted_voucher))


def posted_history_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lookups.posted_history_duplicates(_t(spark, sf_dir).posted_voucher)


def renamed_invoices_paid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Posted vouchers that paid an invoice again under a renamed number."""
    return lookups.renamed_invoices_paid(_t(spark, sf_dir).posted_voucher)


def read_voucher_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The records of all delivered invoice files."""
    return feed_text.feed_of_texts(_t(spark, sf_dir).voucher_csv)


def csv_feed_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per delivered invoice file, the fields its header line lacks."""
    return feed_text.check_headers(_t(spark, sf_dir).voucher_csv)


def invoices_sent_twice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoices that more than one voucher asks to pay, over the files whose header is sound."""
    t = _t(spark, sf_dir)
    sound = feed_text.check_headers(t.voucher_csv).where("valid").select("source_file")
    files = t.voucher_csv.join(sound, "source_file", "left_semi")
    return lookups.invoices_sent_twice(feed_text.feed_of_texts(files), t.ap_vendor)


def _trust(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return lookups.trust_headers(t.voucher_feed, t.client, t.matter)


def trust_bank_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lookups.trust_bank_mismatch(_trust(spark, sf_dir))


def trust_funds_shortfall(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lookups.trust_funds_shortfall(_trust(spark, sf_dir))


def pick_trust_bank(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lookups.pick_trust_bank(_trust(spark, sf_dir))


def trust_overdraw_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lookups.trust_overdraw_risk(_trust(spark, sf_dir))


def missing_default_gl(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return verdicts.missing_default_gl(t.voucher_feed, t.ap_vendor)


# --- invoice feed: verdicts and import outputs ----------------------------------------


def _gate(t: Tables) -> DataFrame:
    return stage(feedops.file_gate(t.voucher_feed))


def _verdicts(spark: SparkSession, t: Tables, gate: DataFrame | None = None) -> DataFrame:
    gate = _gate(t) if gate is None else gate
    return stage(verdicts.voucher_verdicts(t.voucher_feed, _masters(spark, t), gate))


def voucher_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _verdicts(spark, _t(spark, sf_dir))


def voucher_import_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    gate = _gate(t)
    return verdicts.import_summary(t.voucher_feed, gate, _verdicts(spark, t, gate))


def voucher_reject_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    gate = _gate(t)
    judged = _verdicts(spark, t, gate)
    return verdicts.reject_log(t.voucher_feed, _masters(spark, t), gate=gate, verdicts=judged)


def _numbered(spark: SparkSession, t: Tables) -> DataFrame:
    return stage(build.number_vouchers(_verdicts(spark, t), last_voucher_number(t.posted_voucher)))


def number_vouchers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _numbered(spark, _t(spark, sf_dir))


def number_distributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return build.number_distributions(t.voucher_feed, _numbered(spark, t)).drop("header_line")


def effective_vendor_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build.effective_vendor_terms(_t(spark, sf_dir).ap_vendor)


def derive_payment_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return build.derive_payment_dates(t.voucher_feed, t.ap_vendor)


def compose_expense_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return build.compose_expense_text(t.voucher_feed, t.ap_vendor)


def price_expense_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return build.price_expense_lines(t.voucher_feed, t.client, t.matter)


def price_expense_lines_literal(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return build.price_expense_lines(t.voucher_feed, t.client, t.matter, literal=True)


def build_ap_vouchers(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return build.build_ap_vouchers(t.voucher_feed, _numbered(spark, t), t.ap_vendor)


def build_trust_vouchers(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return build.build_trust_vouchers(t.voucher_feed, _numbered(spark, t), t.ap_vendor, t.client, t.matter)


def build_gl_distributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return build.build_gl_distributions(t.voucher_feed, _numbered(spark, t), lookups.chart_of_accounts(spark))


def build_default_gl_distributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return build.build_default_gl_distributions(t.voucher_feed, _numbered(spark, t), t.ap_vendor)


def build_expense_distributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return build.build_expense_distributions(t.voucher_feed, _numbered(spark, t), t.ap_vendor, t.client, t.matter)


def voucher_batch_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    run_ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return build.batch_headers(_numbered(spark, t), run_ts)


def file_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nodes that filing the imported batches adds to a new document tree, which is written with them."""
    tree_path = new_run_dir(spark, "document_tree")
    filing.new_tree(spark).write.parquet(tree_path)
    tree = spark.read.parquet(tree_path)
    added = stage(filing.file_batches(stage(voucher_batch_headers(spark, sf_dir)), tree, PERIOD))
    added.write.mode("append").parquet(tree_path)
    return added


def attach_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The firm's settings in force."""
    return settings.attach_settings(_t(spark, sf_dir).firm_setting)


def import_vouchers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import all delivered invoice files into a fresh folder; returns the records written per table."""
    t = _t(spark, sf_dir)
    written = import_files(spark, t.voucher_csv, _masters(spark, t), t.firm_setting, new_run_dir(spark, "imports"))
    return spark.createDataFrame([(name, written[name]) for name in RECORDS], "table_name string, rows bigint")


def renamed_voucher_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vouchers imported under a new invoice number where the old one is on file, with their header's place in the feed."""
    t, out = _t(spark, sf_dir), new_run_dir(spark, "imports")
    run_import(spark, t.voucher_feed, _masters(spark, t), out, on_duplicate="rename")
    source = published_rows(spark, out, "voucher_source").select("source_file", "line_no", "batch_nbr", "record_nbr")
    vouchers = published_rows(spark, out, "voucher").join(source, ["batch_nbr", "record_nbr"])
    return vouchers.select("source_file", "line_no", *build.VOUCHER_COLUMNS)


def rejected_voucher_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All records an import leaves out, with the reasons; they are also written as one correction file per invoice file."""
    t = _t(spark, sf_dir)
    gate = _gate(t)
    returned = stage(verdicts.rejected_records(t.voucher_feed, gate, _verdicts(spark, t, gate)))
    write_feed_files(returned, new_run_dir(spark, "corrections"))
    return returned
