"""File-level checks of the invoice feed.

An invoice file holds four record types: ``A`` (accounts-payable voucher
header), ``T`` (trust voucher header), ``G`` (G/L distribution line) and ``E``
(expense line).  A detail line *belongs* to the headers of its file with exactly
the same raw vendor code and invoice number -- case and blanks count and a null
matches nothing -- so ``7`` and ``007`` are different vouchers inside a file even
though they resolve to one vendor.

A file is blocked from import when any file rule fails:

* V2-V13 row formats (:func:`row_violations`), V14 unknown A/P account;
* and, only in files where V2-V14 found nothing, V15 a repeated header, V16 a
  detail without header and V17 G/L lines above the invoice amount.

V18, expense lines above the invoice amount, is a warning only.  All checks are
narrow column expressions or equi-joins on (file, vendor, invoice); none loops
over vouchers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.keys import ci_key, code_key, is_blank, not_blank
from ledgerkit.functions.parsing import (
    date_ok,
    lenient_number_ok,
    number_ok,
    parse_number,
)
from ledgerkit.operators.ordering import row_rank
from ledgerkit.operators.scope import text_key
from ledgerkit.schemas import MONEY

VOUCHER_KEY = ("source_file", "vendor_code", "invoice_nbr")
DEFAULT_AP_ACCOUNTS = ("AP1", "AP2")
PO_MAX_CHARS = 20
BILL_NOTE_MAX_CHARS = 60

HEADER_FIELDS = (
    "record_type",
    "voucher_date",
    "vendor_code",
    "po_nbr",
    "invoice_nbr",
    "invoice_date",
    "due_date",
    "discount_date",
    "invoice_amt",
    "non_disc_amt",
    "vch_reference",
    "separate_check",
    "ap_acct",
    "trust_bank",
    "exp_client",
    "exp_matter",
)
GL_FIELDS = ("vendor_code", "invoice_nbr", "gl_dist_acct", "gl_amt")
EXPENSE_FIELDS = (
    "vendor_code",
    "invoice_nbr",
    "exp_client",
    "exp_matter",
    "exp_code",
    "exp_task_code",
    "exp_units",
    "exp_amount",
    "exp_narrative",
    "exp_bill_note",
)

DATE_COLUMNS = ("voucher_date", "invoice_date", "due_date", "discount_date")
NUMBER_COLUMNS = ("invoice_amt", "non_disc_amt", "gl_amt", "exp_units", "exp_amount")


def _type(*kinds: str) -> Column:
    listed = ", ".join(f"'{k}'" for k in kinds)
    return F.expr(f"coalesce(record_type IN ({listed}), false)")


def headers(feed: DataFrame) -> DataFrame:
    """Rows with record type exactly ``A`` or ``T``."""
    return feed.filter(_type("A", "T"))


def details(feed: DataFrame, kind: str) -> DataFrame:
    return feed.filter(_type(kind))


def belonging(detail_rows: DataFrame, header_rows: DataFrame, header_cols: Sequence[str] = ()) -> DataFrame:
    """Pair each detail row with the headers it belongs to (inner equi-join).

    The header's ``line_no`` comes back as ``header_line`` and its
    ``header_cols`` with a ``header_`` prefix.
    """
    h = header_rows.select(
        *VOUCHER_KEY,
        F.col("line_no").alias("header_line"),
        *[F.col(c).alias(f"header_{c}") for c in header_cols],
    )
    return detail_rows.join(h, list(VOUCHER_KEY))


def rule_rows(df: DataFrame, rules: Sequence[tuple[str, Column]], keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """One row per input row and failed rule, in one narrow pass."""
    hits = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]))
    return df.select(*keep, F.explode(hits).alias("rule"))


def rule_order(rule: Column) -> Column:
    """Sort key of a rule id: by its number, ``RATE`` after all numbered rules."""
    return F.when(rule.startswith("V"), F.substring(rule, 2, 10).try_cast("int")).otherwise(F.lit(1000))


def sorted_rules(rule: Column) -> Column:
    """Aggregate: the distinct rules of a group, sorted by number."""
    pairs = F.sort_array(F.collect_set(F.struct(rule_order(rule).alias("n"), rule.alias("r"))))
    return F.transform(pairs, lambda p: p["r"])


def _blank_or(c: str, ok: Column) -> Column:
    return is_blank(c) | ok


def row_violations(feed: DataFrame) -> DataFrame:
    """Every row-level format failure (V2-V13): (source_file, line_no, rule)."""
    a_or_t = _type("A", "T")
    rules = [
        ("V2", is_blank("vendor_code") | is_blank("invoice_nbr")),
        ("V3", ~_type("A", "T", "G", "E")),
        ("V4", a_or_t & ~(date_ok("voucher_date") & date_ok("invoice_date"))),
        ("V5", a_or_t & F.coalesce(F.length("po_nbr") > PO_MAX_CHARS, F.lit(False))),
        ("V6", a_or_t & ~_blank_or("due_date", date_ok("due_date"))),
        (
            "V7",
            _type("A")
            & ~(_blank_or("discount_date", date_ok("discount_date")) & _blank_or("non_disc_amt", number_ok("non_disc_amt"))),
        ),
        ("V8", a_or_t & ~number_ok("invoice_amt")),
        ("V9", a_or_t & is_blank("vch_reference")),
        ("V10", _type("T", "E") & (is_blank("exp_client") | is_blank("exp_matter"))),
        ("V11", _type("G") & (is_blank("gl_dist_acct") | ~number_ok("gl_amt"))),
        (
            "V12",
            _type("E")
            & (is_blank("exp_code") | ~number_ok("exp_units") | ~_blank_or("exp_amount", number_ok("exp_amount"))),
        ),
        ("V13", _type("E") & F.coalesce(F.length("exp_bill_note") > BILL_NOTE_MAX_CHARS, F.lit(False))),
    ]
    return rule_rows(feed, rules)


def header_format_rejects(feed: DataFrame) -> DataFrame:
    """Per-voucher format failures (V21-V23) of ``A`` and ``T`` headers.

    Unlike the file check, both amounts and all four dates are checked for
    trust vouchers too.
    """
    rules = [
        ("V21", ~number_ok("invoice_amt") | ~_blank_or("non_disc_amt", number_ok("non_disc_amt"))),
        ("V22", is_blank("vch_reference")),
        (
            "V23",
            ~date_ok("voucher_date")
            | ~date_ok("invoice_date")
            | ~_blank_or("due_date", date_ok("due_date"))
            | ~_blank_or("discount_date", date_ok("discount_date")),
        ),
    ]
    return rule_rows(headers(feed), rules)


def unknown_ap_accounts(feed: DataFrame, ap_accounts: Sequence[str] = DEFAULT_AP_ACCOUNTS) -> DataFrame:
    """``A`` headers naming an A/P account the firm does not have (V14)."""
    known = [text_key(a) for a in ap_accounts]
    return details(feed, "A").filter(not_blank("ap_acct") & ~ci_key("ap_acct").isin(known)).select(
        "source_file", "line_no", "ap_acct"
    )


def duplicate_headers(feed: DataFrame) -> DataFrame:
    """Headers with an earlier header of the same raw (file, vendor, invoice) (V15).

    ``earlier_copies`` counts the earlier ones; nulls compare equal here and the
    dates are ignored.  Positions come from the bucketed rank, so one huge group
    of copies does not land in one task.
    """
    ranked = row_rank(
        headers(feed).select("source_file", "line_no", "vendor_code", "invoice_nbr"),
        VOUCHER_KEY,
        ["line_no"],
        "__pos",
    )
    return ranked.filter(F.col("__pos") > 1).select(
        "source_file", "line_no", "vendor_code", "invoice_nbr", (F.col("__pos") - 1).alias("earlier_copies")
    )


def orphan_details(feed: DataFrame) -> DataFrame:
    """``G`` and ``E`` lines with no header of their raw (file, vendor, invoice) (V16).

    Header keys are made distinct before the anti join, so a file full of copies
    of one header does not become one hot join key.
    """
    h = headers(feed).select(*VOUCHER_KEY).distinct()
    return feed.filter(_type("G", "E")).join(h, list(VOUCHER_KEY), "left_anti").select(
        "source_file", "line_no", "record_type"
    )


def _detail_totals(feed: DataFrame, kind: str, amount: Column, name: str) -> DataFrame:
    return (
        details(feed, kind)
        .select(*VOUCHER_KEY, amount.alias("__amt"))
        .groupBy(*VOUCHER_KEY)
        .agg(F.sum("__amt").alias(name))
    )


def _over_distribution(feed: DataFrame, kind: str, amount: Column, name: str) -> DataFrame:
    """Headers whose details total more than they name.

    Totals are compared as summed, with more digits than an amount has; a total
    that no amount can hold is reported as null.
    """
    hdr = details(feed, "A").select(
        "source_file", "line_no", *VOUCHER_KEY[1:], parse_number("invoice_amt").alias("invoice_amount")
    ).filter(F.col("invoice_amount").isNotNull())
    totals = _detail_totals(feed, kind, amount, name)
    joined = hdr.join(totals, list(VOUCHER_KEY), "left")
    total = F.coalesce(F.col(name), F.lit(0))
    inv = F.col("invoice_amount")
    over = ((inv > 0) & (total > inv)) | ((inv < 0) & (total < inv))
    return joined.filter(over).select(
        "source_file", "line_no", "invoice_nbr", "invoice_amount", total.try_cast(MONEY).alias(name)
    )


def gl_overdistribution(feed: DataFrame, literal: bool = False) -> DataFrame:
    """``A`` vouchers whose parsed G/L lines total more than the invoice (V17).

    A short total or a zero invoice passes; G/L amounts that fail to parse are
    skipped.  ``literal=True`` keeps the literal variant of the check,
    which tests only invoices numbered ``A``.
    """
    out = _over_distribution(feed, "G", parse_number("gl_amt"), "gl_total")
    if literal:
        out = out.filter(F.col("invoice_nbr") == F.lit("A"))
    return out.select("source_file", "line_no", "invoice_amount", "gl_total")


def expense_overdistribution(feed: DataFrame) -> DataFrame:
    """``A`` vouchers whose given expense amounts exceed the invoice (V18, warning)."""
    return _over_distribution(feed, "E", parse_number("exp_amount"), "expense_total").select(
        "source_file", "line_no", "invoice_amount", "expense_total"
    )


def split_headers(feed: DataFrame) -> DataFrame:
    """Header records with empty optional fields filled: null becomes ``''``,
    a null non-discount amount ``'0'``."""
    cols = [
        F.coalesce(F.col(c), F.lit("0" if c == "non_disc_amt" else "")).alias(c) for c in HEADER_FIELDS
    ]
    return headers(feed).select("source_file", "line_no", *cols)


def split_gl_lines(feed: DataFrame) -> DataFrame:
    cols = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in GL_FIELDS]
    return details(feed, "G").select("source_file", "line_no", *cols)


def split_expense_lines(feed: DataFrame) -> DataFrame:
    cols = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in EXPENSE_FIELDS]
    return details(feed, "E").select("source_file", "line_no", *cols)


def coerce_profile(feed: DataFrame) -> DataFrame:
    """Blank, valid and invalid counts of the feed's date and number columns.

    One global aggregation over the feed (partial counts per task), then an
    unpivot of its single row.
    """
    aggs = []
    for c in DATE_COLUMNS + NUMBER_COLUMNS:
        valid = date_ok(c) if c in DATE_COLUMNS else number_ok(c)
        lenient = valid if c in DATE_COLUMNS else lenient_number_ok(c)
        aggs += [
            F.count_if(is_blank(c)).alias(f"{c}__blank"),
            F.count_if(not_blank(c) & valid).alias(f"{c}__valid"),
            F.count_if(not_blank(c) & ~valid).alias(f"{c}__invalid"),
            F.count_if(not_blank(c) & lenient).alias(f"{c}__lenient"),
        ]
    wide = feed.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__blank").alias("n_blank"),
                    F.col(f"{c}__valid").alias("n_valid"),
                    F.col(f"{c}__invalid").alias("n_invalid"),
                    F.col(f"{c}__lenient").alias("n_lenient_valid"),
                )
                for c in DATE_COLUMNS + NUMBER_COLUMNS
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def code_key_collisions(feed: DataFrame) -> DataFrame:
    """Distinct raw vendor codes that share one twelve-character key."""
    codes = feed.filter(not_blank("vendor_code")).select("vendor_code").distinct()
    return (
        codes.groupBy(code_key("vendor_code").alias("code_key"))
        .agg(F.count(F.lit(1)).alias("n_codes"), F.sort_array(F.collect_list("vendor_code")).alias("raw_codes"))
        .filter(F.col("n_codes") >= 2)
    )


def file_rule_failures(feed: DataFrame, ap_accounts: Sequence[str] = DEFAULT_AP_ACCOUNTS) -> tuple[DataFrame, DataFrame]:
    """All file-rule failures and warnings, each as (source_file, line_no, rule).

    V15-V18 are judged only on files where V2-V14 found nothing; the set of such
    files is one row per file and is joined back, not collected.
    """
    first = row_violations(feed).unionByName(
        unknown_ap_accounts(feed, ap_accounts).select("source_file", "line_no", F.lit("V14").alias("rule"))
    )
    failed_files = first.select("source_file").distinct()
    clean = feed.join(failed_files, "source_file", "left_anti")
    second = (
        duplicate_headers(clean).select("source_file", "line_no", F.lit("V15").alias("rule"))
        .unionByName(orphan_details(clean).select("source_file", "line_no", F.lit("V16").alias("rule")))
        .unionByName(gl_overdistribution(clean).select("source_file", "line_no", F.lit("V17").alias("rule")))
    )
    warnings = expense_overdistribution(clean).select("source_file", "line_no", F.lit("V18").alias("rule"))
    return first.unionByName(second), warnings


def file_gate(feed: DataFrame, ap_accounts: Sequence[str] = DEFAULT_AP_ACCOUNTS) -> DataFrame:
    """One verdict per file: records, headers, valid, failed_rules, warnings."""
    failures, warnings = file_rule_failures(feed, ap_accounts)
    per_file = feed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(_type("A", "T")).alias("headers")
    )
    rules = failures.groupBy("source_file").agg(sorted_rules(F.col("rule")).alias("__rules"))
    warned = warnings.groupBy("source_file").agg(F.count(F.lit(1)).alias("__warnings"))
    gate = per_file.join(rules, "source_file", "left").join(warned, "source_file", "left")
    failed = F.coalesce(F.col("__rules"), F.array().cast("array<string>"))
    return gate.select(
        "source_file",
        "records",
        "headers",
        (F.size(failed) == 0).alias("valid"),
        failed.alias("failed_rules"),
        F.coalesce(F.col("__warnings"), F.lit(0)).cast("bigint").alias("warnings"),
    )
