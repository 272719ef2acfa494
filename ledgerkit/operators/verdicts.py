"""Voucher verdicts, per-file import outcomes and the reject log.

Only vouchers of files that pass every file rule are judged.  A failure on the
header or on any of its detail lines rejects the whole voucher, and every
reason is kept:

* all headers: V19 unknown vendor, V20 already on file (when duplicates are
  rejected), V21-V23 header formats;
* trust headers: V24 unknown matter, V25 bank not on the matter, V26 named bank
  short of funds, V27 no bank named and none covers the amount;
* A/P headers, from their expense lines: V28 unknown client or matter, V29
  matter closed or locked for expenses, V30 unknown expense code, V31 unknown
  task code, RATE no expense rate; from their G/L lines: V32 unknown account;
  and V33 no G/L line while the vendor has no default account.

Detail-line reasons are computed per line, reduced to a distinct set per voucher
key by a map-side-combined aggregation, and joined to the headers once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.keys import is_blank
from ledgerkit.operators import feed as feedops
from ledgerkit.operators import lookups
from ledgerkit.operators.build import price_expenses
from ledgerkit.operators.feed import VOUCHER_KEY, sorted_rules
from ledgerkit.schemas import FEED_FIELDS

ON_DUPLICATE = ("reject", "rename")


@dataclass
class MasterData:
    """The master tables an import checks vouchers against."""

    ap_vendor: DataFrame
    posted_voucher: DataFrame
    client: DataFrame
    matter: DataFrame
    chart: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, ap_vendor, posted_voucher, client, matter, chart=None) -> "MasterData":
        return cls(ap_vendor, posted_voucher, client, matter, chart if chart is not None else lookups.chart_of_accounts(spark))


def _at(df: DataFrame, rule: str) -> DataFrame:
    return df.select("source_file", "line_no", F.lit(rule).alias("rule"))


def header_reasons(feed: DataFrame, masters: MasterData, on_duplicate: str = "reject") -> DataFrame:
    """Voucher-rule failures of each header as (source_file, line_no, rule)."""
    if on_duplicate not in ON_DUPLICATE:
        raise ValueError(f"on_duplicate must be one of {ON_DUPLICATE}")
    vendors = lookups.resolve_vendors(feedops.headers(feed), masters.ap_vendor)
    parts = [_at(vendors.filter(~F.col("vendor_known")), "V19")]
    if on_duplicate == "reject":
        parts.append(_at(lookups.posted_duplicates(feed, masters.ap_vendor, masters.posted_voucher), "V20"))
    parts.append(feedops.header_format_rejects(feed))

    trust = lookups.trust_headers(feed, masters.client, masters.matter)
    parts.append(_at(trust.filter(~F.col("matter_known")), "V24"))
    parts.append(_at(lookups.trust_bank_mismatch(trust), "V25"))
    parts.append(_at(lookups.trust_funds_shortfall(trust), "V26"))
    picked = lookups.pick_trust_bank(trust).select("source_file", "line_no", "chosen_bank")
    no_bank = (
        trust.filter(is_blank("trust_bank"))
        .join(picked, ["source_file", "line_no"], "left")
        .filter(F.col("chosen_bank").isNull())
    )
    parts.append(_at(no_bank, "V27"))

    a_headers = feedops.details(feed, "A")
    # Expense lines of A/P vouchers, one row per line and reason.
    expenses = lookups.resolve_client_matter(lookups.expense_lines_of_ap(feed), masters.client, masters.matter)
    is_open, allows = lookups.matter_eligibility(expenses)
    priced = price_expenses(expenses)
    no_rate = (
        F.col("matter_known")
        & ~lookups.code_unknown("exp_code", lookups.DEFAULT_EXPENSE_CODES)
        & F.col("multiplier").isNull()
    )
    expense_rules = feedops.rule_rows(
        priced,
        [
            ("V28", ~F.col("client_known") | ~F.col("matter_known")),
            ("V29", ~is_open | ~allows),
            ("V30", lookups.code_unknown("exp_code", lookups.DEFAULT_EXPENSE_CODES)),
            (
                "V31",
                ~is_blank("exp_task_code") & lookups.code_unknown("exp_task_code", lookups.DEFAULT_TASK_CODES),
            ),
            ("RATE", no_rate),
        ],
        keep=VOUCHER_KEY,
    )
    gl = lookups.resolve_gl_accounts(feed, masters.chart).filter(~F.col("known"))
    gl_rules = (
        gl.join(feedops.details(feed, "G").select("source_file", "line_no", *VOUCHER_KEY[1:]), ["source_file", "line_no"])
        .select(*VOUCHER_KEY, F.lit("V32").alias("rule"))
    )
    detail_rules = expense_rules.unionByName(gl_rules).distinct()
    parts.append(
        a_headers.select("source_file", "line_no", *VOUCHER_KEY[1:])
        .join(detail_rules, list(VOUCHER_KEY))
        .select("source_file", "line_no", "rule")
    )
    parts.append(_at(missing_default_gl(feed, masters.ap_vendor), "V33"))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def missing_default_gl(feed: DataFrame, ap_vendor: DataFrame) -> DataFrame:
    """``A`` headers without ``G`` lines whose known vendor has no default G/L account."""
    g_keys = feedops.details(feed, "G").select(*VOUCHER_KEY).distinct()
    a = feedops.details(feed, "A").join(g_keys, list(VOUCHER_KEY), "left_anti")
    resolved = lookups.resolve_vendors(a, ap_vendor)
    return resolved.filter(F.col("vendor_known") & F.col("default_gl_account").isNull()).select(
        "source_file", "line_no", "vendor_id"
    )


def voucher_verdicts(
    feed: DataFrame,
    masters: MasterData,
    gate: DataFrame | None = None,
    on_duplicate: str = "reject",
) -> DataFrame:
    """Accept or reject each header of a valid file, with its sorted reasons."""
    gate = feedops.file_gate(feed) if gate is None else gate
    valid = gate.filter(F.col("valid")).select("source_file")
    scoped = feed.join(valid, "source_file", "left_semi")
    reasons = header_reasons(scoped, masters, on_duplicate)
    per_header = reasons.groupBy("source_file", "line_no").agg(sorted_rules(F.col("rule")).alias("__reasons"))
    hdr = feedops.headers(scoped).select("source_file", "line_no", "record_type")
    joined = hdr.join(per_header, ["source_file", "line_no"], "left")
    reasons_col = F.coalesce(F.col("__reasons"), F.array().cast("array<string>"))
    return joined.select(
        "source_file", "line_no", "record_type", (F.size(reasons_col) == 0).alias("accepted"), reasons_col.alias("reasons")
    )


def import_summary(feed: DataFrame, gate: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per file: records, vouchers, accepted and rejected counts and the outcome
    (``invalid_file``, ``all_rejected``, ``partial`` or ``ok``)."""
    counts = verdicts.groupBy("source_file").agg(
        F.count_if(F.col("accepted")).alias("__accepted"), F.count_if(~F.col("accepted")).alias("__rejected")
    )
    joined = gate.select("source_file", "records", F.col("headers").alias("vouchers"), "valid").join(
        counts, "source_file", "left"
    )
    accepted = F.when(F.col("valid"), F.coalesce(F.col("__accepted"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    rejected = F.when(F.col("valid"), F.coalesce(F.col("__rejected"), F.lit(0))).otherwise(F.col("vouchers")).cast("bigint")
    outcome = (
        F.when(~F.col("valid"), F.lit("invalid_file"))
        .when(accepted == 0, F.lit("all_rejected"))
        .when(rejected > 0, F.lit("partial"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "source_file", "records", "vouchers", accepted.alias("accepted"), rejected.alias("rejected"), outcome.alias("outcome")
    )


def rejected_records(feed: DataFrame, gate: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every feed record that was not imported, as given, with the reasons.

    An invalid file comes back whole, with its failed rules.  From valid files
    come the rejected vouchers: their headers and, with the header's reasons, all
    G/L and expense lines that belong to them.
    """
    invalid = gate.where("not valid").select("source_file", F.col("failed_rules").alias("reasons"))
    rejected = verdicts.where("not accepted").select("source_file", "line_no", "reasons")
    headers = feed.join(rejected, ["source_file", "line_no"])
    lines = feedops.belonging(feed.where("record_type in ('G', 'E')"), headers, ["reasons"])
    columns = ["source_file", "line_no", "reasons", *FEED_FIELDS]
    return (
        feed.join(invalid, "source_file")
        .select(columns)
        .unionByName(headers.select(columns))
        .unionByName(lines.withColumnRenamed("header_reasons", "reasons").select(columns))
    )


def reject_log(
    feed: DataFrame,
    masters: MasterData,
    on_duplicate: str = "reject",
    gate: DataFrame | None = None,
    verdicts: DataFrame | None = None,
) -> DataFrame:
    """One record per failed rule: file, line, rule, severity, vendor and invoice.

    Severity ``file`` for the file rules, ``warning`` for V18 and ``voucher``
    for each verdict reason, at the header's line.  ``gate`` and ``verdicts``
    may be passed in when the caller has already staged them.
    """
    failures, warnings = feedops.file_rule_failures(feed)
    gate = feedops.file_gate(feed) if gate is None else gate
    verdicts = voucher_verdicts(feed, masters, gate, on_duplicate) if verdicts is None else verdicts
    voucher_rows = verdicts.select("source_file", "line_no", F.explode("reasons").alias("rule"))
    logged = (
        failures.withColumn("severity", F.lit("file"))
        .unionByName(warnings.withColumn("severity", F.lit("warning")))
        .unionByName(voucher_rows.withColumn("severity", F.lit("voucher")))
        .dropDuplicates(["source_file", "line_no", "rule"])
    )
    row_ids = feed.select("source_file", "line_no", "vendor_code", "invoice_nbr")
    return logged.join(row_ids, ["source_file", "line_no"]).select(
        "source_file", "line_no", "rule", "severity", "vendor_code", "invoice_nbr"
    )
