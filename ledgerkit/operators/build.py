"""Building the records of an imported voucher batch.

Accepted vouchers are numbered gap-free in file order: each file with an
accepted voucher becomes one batch (numbers from ``last_batch + 1`` in file-name
order), records run 1, 2, ... within the batch, and voucher numbers continue
from ``last_voucher`` over all accepted vouchers.  ``A`` and ``T`` vouchers
share both sequences.  The numbering needs only a per-file count table and the
bucketed rank of :mod:`ledgerkit.operators.ordering`, so no step holds a whole
file in one task.

From the numbered vouchers the module builds the voucher rows, G/L
distributions (given lines, or one line to the vendor's default account), expense
distributions (priced and described) and the batch headers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.keys import ci_key, is_blank, not_blank
from ledgerkit.functions.parsing import parse_date, parse_number
from ledgerkit.functions.text import moment, strip_apostrophes
from ledgerkit.operators import feed as feedops
from ledgerkit.operators import lookups
from ledgerkit.operators.feed import VOUCHER_KEY
from ledgerkit.operators.ordering import row_rank
from ledgerkit.schemas import MONEY
from ledgerkit.session import stage

DEFAULT_LAST_BATCH = 100
DEFAULT_BATCH_TITLE = "Voucher Import Batch #"
DEFAULT_DISCOUNT_ACCOUNT = 1
# The firm's voucher options; fields 4-6 switch on the narrative parts and
# fields 7-9 the bill-note parts (vendor code, vendor name, invoice number).
DEFAULT_VOUCHER_OPTIONS = "N,N,N,Y,Y,Y,N,N,Y"
STANDARD_SCHEDULE = "STDR"
NO_DATE = dt.date(1900, 1, 1)

# Expense rates: (schedule, expense code, multiplier, summarize flag).
DEFAULT_EXPENSE_RATES = (
    ("STDR", "E0", "0.25", "N"),
    ("STDR", "E1", "0.50", "N"),
    ("STDR", "E2", "0.75", "N"),
    ("STDR", "E3", "1.00", "N"),
    ("PREM", "E0", "0.50", "Y"),
    ("PREM", "E1", "1.00", "Y"),
)


# --- vendor terms, dates, text --------------------------------------------------------


def effective_vendor_terms(
    ap_vendor: DataFrame,
    ap_accounts: Sequence[str] = feedops.DEFAULT_AP_ACCOUNTS,
    default_discount_account: int = DEFAULT_DISCOUNT_ACCOUNT,
) -> DataFrame:
    """Per vendor: the A/P account (its own, else the first firm code in sort
    order) and discount account (its own, else the firm's) vouchers use."""
    first_code = sorted(ap_accounts)[0]
    return ap_vendor.select(
        "vendor_id",
        F.when(not_blank("default_ap_account"), F.col("default_ap_account")).otherwise(F.lit(first_code)).alias("ap_account"),
        F.coalesce(F.col("discount_account"), F.lit(default_discount_account).cast("bigint")).alias("discount_account"),
        "gets_1099",
        "separate_check",
        "due_days",
    )


def payment_dates(resolved_headers: DataFrame) -> tuple[Column, Column, Column]:
    """(invoice_date, due_date, discount_date) of headers with a resolved vendor.

    Due date: as given, else invoice date plus the vendor's due days (null counts
    0).  Discount date of an ``A`` voucher: as given, else that same sum even when
    a due date was given; of a ``T`` voucher: 1900-01-01.  A given date that
    fails to parse yields null.
    """
    invoice = parse_date("invoice_date")
    by_terms = F.date_add(invoice, F.coalesce(F.col("due_days"), F.lit(0)))
    due = F.when(not_blank("due_date"), parse_date("due_date")).otherwise(by_terms)
    discount = F.when(F.col("record_type") == F.lit("T"), F.lit(NO_DATE)).otherwise(
        F.when(not_blank("discount_date"), parse_date("discount_date")).otherwise(by_terms)
    )
    return invoice, due, discount


def derive_payment_dates(feed: DataFrame, ap_vendor: DataFrame) -> DataFrame:
    """Due and discount dates of each header with a known vendor and a valid invoice date."""
    resolved = lookups.resolve_vendors(feedops.headers(feed), ap_vendor)
    invoice, due, discount = payment_dates(resolved)
    return resolved.filter(F.col("vendor_known") & invoice.isNotNull()).select(
        "source_file", "line_no", invoice.alias("invoice_date"), due.alias("due_date"), discount.alias("discount_date")
    )


def _option_on(options: str, field: int) -> bool:
    parts = options.split(",")
    return len(parts) >= field and parts[field - 1].strip() in ("Y", "y")


def _composed(given: str, options: str, fields: tuple[int, int, int]) -> Column:
    pieces = [F.col("vendor_code"), F.col("vendor_name"), F.concat(F.lit("Invoice # "), F.col("invoice_nbr"))]
    chosen = [p for p, f in zip(pieces, fields) if _option_on(options, f)]
    built = F.concat_ws("; ", *chosen) if chosen else F.lit("")
    return strip_apostrophes(F.when(not_blank(given), F.col(given)).otherwise(built))


def expense_text(options: str = DEFAULT_VOUCHER_OPTIONS) -> tuple[Column, Column]:
    """(narrative, bill_note) of expense lines with a resolved vendor.

    An empty narrative is built from the parts that option fields 4, 5 and 6
    switch on, joined by ``'; '``; an empty bill note from fields 7, 8 and 9.
    Apostrophes are removed from both.
    """
    return _composed("exp_narrative", options, (4, 5, 6)), _composed("exp_bill_note", options, (7, 8, 9))


def compose_expense_text(feed: DataFrame, ap_vendor: DataFrame, options: str = DEFAULT_VOUCHER_OPTIONS) -> DataFrame:
    resolved = lookups.resolve_vendors(lookups.expense_lines_of_ap(feed), ap_vendor).filter(F.col("vendor_known"))
    narrative, note = expense_text(options)
    return resolved.select("source_file", "line_no", narrative.alias("narrative"), note.alias("bill_note"))


# --- expense pricing ------------------------------------------------------------------


def expense_rates(spark, rates: Sequence[tuple[str, str, str, str]] = DEFAULT_EXPENSE_RATES) -> DataFrame:
    return spark.createDataFrame(
        [(s, c, m, y) for s, c, m, y in rates], "schedule string, expense_code string, multiplier string, summarize string"
    ).select("schedule", "expense_code", F.col("multiplier").cast(MONEY).alias("multiplier"), "summarize")


def price_expenses(
    resolved: DataFrame, rates: DataFrame | None = None, literal: bool = False
) -> DataFrame:
    """Attach schedule, units, multiplier, summarize, amount and amount_source.

    The rate is that of the matter's expense schedule and the code, else the
    standard schedule's; ``literal=True`` always takes the standard schedule's
    (the literal pricing).  A given amount is kept (source ``U``);
    otherwise amount is units times multiplier rounded to 4 places, source ``2``
    on a standard-schedule matter and ``1`` on any other.  Spark
    broadcasts the rates when their measured size is small.
    """
    rates = expense_rates(resolved.sparkSession) if rates is None else rates
    r = rates.select(
        F.col("schedule").alias("__r_schedule"),
        ci_key("expense_code").alias("__r_code"),
        F.col("multiplier").alias("__r_mult"),
        F.col("summarize").alias("__r_sum"),
    )
    std = rates.filter(F.col("schedule") == F.lit(STANDARD_SCHEDULE)).select(
        ci_key("expense_code").alias("__s_code"),
        F.col("multiplier").alias("__s_mult"),
        F.col("summarize").alias("__s_sum"),
    )
    keyed = resolved.withColumn("__code", ci_key("exp_code"))
    if literal:
        joined = keyed.join(std, keyed["__code"] == std["__s_code"], "left")
        mult, summ = F.col("__s_mult"), F.col("__s_sum")
    else:
        joined = keyed.join(
            r, (keyed["expense_schedule"] == r["__r_schedule"]) & (keyed["__code"] == r["__r_code"]), "left"
        ).join(std, keyed["__code"] == std["__s_code"], "left")
        own = F.col("__r_mult").isNotNull()
        mult = F.when(own, F.col("__r_mult")).otherwise(F.col("__s_mult"))
        summ = F.when(own, F.col("__r_sum")).otherwise(F.col("__s_sum"))
    units = parse_number("exp_units")
    given = not_blank("exp_amount")
    computed = F.round(units * mult, 4).cast(MONEY)
    amount = F.when(given, parse_number("exp_amount")).otherwise(computed)
    source = (
        F.when(given, F.lit("U"))
        .when(F.col("expense_schedule") == F.lit(STANDARD_SCHEDULE), F.lit("2"))
        .otherwise(F.lit("1"))
    )
    extra = ["__code", "__r_schedule", "__r_code", "__r_mult", "__r_sum", "__s_code", "__s_mult", "__s_sum"]
    return joined.withColumns(
        {
            "schedule": F.col("expense_schedule"),
            "units": units,
            "multiplier": mult.cast(MONEY),
            "summarize": summ,
            "amount": amount,
            "amount_source": source,
        }
    ).drop(*[c for c in extra if c in joined.columns])


def priceable_expense_lines(feed: DataFrame, client: DataFrame, matter: DataFrame, codes=lookups.DEFAULT_EXPENSE_CODES) -> DataFrame:
    """Expense lines of A/P vouchers with a known matter and a firm expense code."""
    resolved = lookups.resolve_client_matter(lookups.expense_lines_of_ap(feed), client, matter)
    return resolved.filter(F.col("matter_known") & ~lookups.code_unknown("exp_code", codes))


def price_expense_lines(feed: DataFrame, client: DataFrame, matter: DataFrame, literal: bool = False) -> DataFrame:
    priced = price_expenses(priceable_expense_lines(feed, client, matter), literal=literal)
    return priced.select(
        "source_file", "line_no", "matter_id", "schedule", "units", "multiplier", "summarize", "amount", "amount_source"
    )


# --- numbering ------------------------------------------------------------------------


def number_vouchers(
    verdicts: DataFrame,
    last_voucher: Column | int,
    last_batch: int = DEFAULT_LAST_BATCH,
) -> DataFrame:
    """Batch, record and voucher numbers of accepted vouchers, in file order.

    ``last_voucher`` may be a number or a scalar column such as
    ``posted_voucher.agg(F.max("voucher_nbr")).scalar()``.  The batch numbers
    and voucher offsets come from a one-row-per-file table; record numbers from
    the bucketed rank within each file.
    """
    accepted = verdicts.filter(F.col("accepted")).select("source_file", "line_no", "record_type")
    ranked = row_rank(accepted, ["source_file"], ["line_no"], "record_nbr")
    # Files are numbered within ranges of names, which the totals of the earlier ranges shift.
    files = accepted.groupBy("source_file").agg(F.count(F.lit(1)).alias("__n")).repartitionByRange("source_file")
    files = stage(files.withColumn("__range", F.spark_partition_id()))
    totals = files.groupBy("__range").agg(F.count("*").alias("files"), F.sum("__n").alias("rows"))
    totals = totals.agg(F.collect_list(F.struct("__range", "files", "rows")).alias("__totals"))
    in_order = Window.partitionBy("__range").orderBy("source_file")

    def earlier(total: str) -> Column:
        return F.expr(f"aggregate(__totals, 0L, (n, x) -> n + if(x.__range < __range, x.{total}, 0L))")

    files = files.crossJoin(F.broadcast(totals)).select(
        "source_file",
        (F.lit(last_batch).cast("bigint") + earlier("files") + F.row_number().over(in_order)).alias("batch_nbr"),
        (earlier("rows") + F.sum("__n").over(in_order) - F.col("__n")).alias("__before"),
    )
    last = last_voucher if isinstance(last_voucher, Column) else F.lit(last_voucher)
    return ranked.join(files, "source_file").select(
        "source_file",
        "line_no",
        "record_type",
        "batch_nbr",
        F.col("record_nbr").cast("bigint").alias("record_nbr"),
        (F.coalesce(last.cast("bigint"), F.lit(0).cast("bigint")) + F.col("__before") + F.col("record_nbr"))
        .cast("bigint")
        .alias("voucher_nbr"),
    )


def advance_counters(numbered: DataFrame, last_batch: int, last_voucher: Column | int) -> DataFrame:
    """The batch and voucher counters after an import: the last numbers issued,
    or the previous values when nothing was imported (one row)."""
    last = last_voucher if isinstance(last_voucher, Column) else F.lit(last_voucher)
    return numbered.agg(
        F.greatest(F.coalesce(F.max("batch_nbr"), F.lit(last_batch)), F.lit(last_batch)).cast("bigint").alias("last_batch"),
        F.greatest(F.coalesce(F.max("voucher_nbr"), last.cast("bigint")), last.cast("bigint")).alias("last_voucher"),
    )


def number_distributions(feed: DataFrame, numbered: DataFrame) -> DataFrame:
    """Sequence numbers of the ``G`` and ``E`` lines of accepted ``A`` vouchers,
    from 1 in file order, counted apart for each record type."""
    accepted_a = feedops.details(feed, "A").join(
        numbered.filter(F.col("record_type") == F.lit("A")).select("source_file", "line_no"),
        ["source_file", "line_no"],
        "left_semi",
    )
    lines = feedops.belonging(feed.filter(F.col("record_type").isin("G", "E")), accepted_a)
    ranked = row_rank(lines, ["source_file", "header_line", "record_type"], ["line_no"], "seq_nbr")
    nums = numbered.select(
        "source_file", F.col("line_no").alias("header_line"), "batch_nbr", "record_nbr"
    )
    return ranked.join(nums, ["source_file", "header_line"]).select(
        "source_file",
        "line_no",
        "record_type",
        "batch_nbr",
        "record_nbr",
        F.col("seq_nbr").cast("int").alias("seq_nbr"),
        "header_line",
    )


# --- record builders ------------------------------------------------------------------

VOUCHER_COLUMNS = (
    "batch_nbr",
    "record_nbr",
    "type",
    "posted",
    "voucher_nbr",
    "voucher_date",
    "vendor_id",
    "matter_id",
    "bank",
    "po_nbr",
    "invoice_nbr",
    "invoice_date",
    "due_date",
    "discount_date",
    "invoice_amount",
    "non_discount_amount",
    "discount_amount",
    "on_1099",
    "separate_check",
    "discount_account",
    "ap_account",
    "memo",
)

DISTRIBUTION_COLUMNS = ("batch_nbr", "record_nbr", "seq_nbr", "journal_batch", "journal_record", "account_id", "amount")


def _numbered_headers(
    feed: DataFrame, numbered: DataFrame, kind: str, renames: DataFrame | None = None
) -> DataFrame:
    """Numbered headers of one kind; with ``renames`` (source_file, line_no,
    new_invoice_nbr) a renamed header carries its new invoice number."""
    nums = numbered.filter(F.col("record_type") == F.lit(kind)).select(
        "source_file", "line_no", "batch_nbr", "record_nbr", "voucher_nbr"
    )
    hdr = feedops.details(feed, kind).join(nums, ["source_file", "line_no"])
    if renames is None:
        return hdr
    new = renames.select("source_file", "line_no", F.col("new_invoice_nbr").alias("__new_invoice"))
    return hdr.join(new, ["source_file", "line_no"], "left").withColumn(
        "invoice_nbr", F.coalesce(F.col("__new_invoice"), F.col("invoice_nbr"))
    ).drop("__new_invoice")


def _voucher_common(invoice: Column, due: Column, discount: Column) -> dict[str, Column]:
    return {
        "posted": F.lit("N"),
        "voucher_date": parse_date("voucher_date"),
        "po_nbr": F.coalesce(F.col("po_nbr"), F.lit("")),
        "invoice_nbr": F.coalesce(F.col("invoice_nbr"), F.lit("")),
        "invoice_date": invoice,
        "due_date": due,
        "discount_date": discount,
        "invoice_amount": parse_number("invoice_amt"),
        "memo": strip_apostrophes("vch_reference"),
    }


def build_ap_vouchers(
    feed: DataFrame,
    numbered: DataFrame,
    ap_vendor: DataFrame,
    ap_accounts: Sequence[str] = feedops.DEFAULT_AP_ACCOUNTS,
    default_discount_account: int = DEFAULT_DISCOUNT_ACCOUNT,
    renames: DataFrame | None = None,
) -> DataFrame:
    """Voucher rows of accepted ``A`` vouchers.

    Separate-check flag and A/P account come from the feed when given, else
    from the vendor's effective terms; the 1099 flag and discount account from
    the terms; dates as :func:`payment_dates`.  ``renames`` gives the new invoice
    numbers of already-posted invoices when duplicates are renamed.
    """
    hdr = lookups.resolve_vendors(_numbered_headers(feed, numbered, "A", renames), ap_vendor)
    terms = effective_vendor_terms(ap_vendor, ap_accounts, default_discount_account).select(
        "vendor_id",
        F.col("ap_account").alias("__t_ap"),
        F.col("discount_account").alias("__t_disc"),
        F.col("gets_1099").alias("__t_1099"),
        F.col("separate_check").alias("__t_sep"),
    )
    joined = hdr.join(terms, "vendor_id", "left")
    invoice, due, discount = payment_dates(joined)
    cols = _voucher_common(invoice, due, discount)
    cols.update(
        {
            "type": F.lit("A"),
            "matter_id": F.lit(None).cast("bigint"),
            "bank": F.lit(None).cast("string"),
            "non_discount_amount": F.when(is_blank("non_disc_amt"), F.lit(0).cast(MONEY)).otherwise(parse_number("non_disc_amt")),
            "discount_amount": F.lit(0).cast(MONEY),
            "on_1099": F.col("__t_1099"),
            "separate_check": F.when(not_blank("separate_check"), F.col("separate_check")).otherwise(F.col("__t_sep")),
            "discount_account": F.col("__t_disc"),
            "ap_account": F.when(not_blank("ap_acct"), F.col("ap_acct")).otherwise(F.col("__t_ap")),
        }
    )
    return joined.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in VOUCHER_COLUMNS])


def build_trust_vouchers(
    feed: DataFrame,
    numbered: DataFrame,
    ap_vendor: DataFrame,
    client: DataFrame,
    matter: DataFrame,
    renames: DataFrame | None = None,
) -> DataFrame:
    """Voucher rows of accepted ``T`` vouchers, paid from the named trust bank or
    the covering account of the matter.  Separate-check and 1099 flags always
    come from the vendor."""
    hdr = lookups.resolve_vendors(_numbered_headers(feed, numbered, "T", renames), ap_vendor)
    hdr = lookups.resolve_client_matter(hdr, client, matter).withColumn("invoice_amount", parse_number("invoice_amt"))
    invoice, due, discount = payment_dates(hdr)
    cols = _voucher_common(invoice, due, discount)
    cols.update(
        {
            "type": F.lit("T"),
            "bank": F.when(not_blank("trust_bank"), F.col("trust_bank")).otherwise(lookups.covering_bank()),
            "non_discount_amount": F.lit(0).cast(MONEY),
            "discount_amount": F.lit(0).cast(MONEY),
            "on_1099": F.col("gets_1099"),
            "separate_check": F.col("vendor_separate_check"),
            "discount_account": F.lit(None).cast("bigint"),
            "ap_account": F.lit(None).cast("string"),
        }
    )
    return hdr.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in VOUCHER_COLUMNS])


def build_gl_distributions(feed: DataFrame, numbered: DataFrame, chart: DataFrame) -> DataFrame:
    """One distribution per ``G`` line of an accepted ``A`` voucher."""
    seq = number_distributions(feed, numbered).filter(F.col("record_type") == F.lit("G"))
    accounts = lookups.resolve_gl_accounts(feed, chart).select("source_file", "line_no", "account_id")
    amounts = feedops.details(feed, "G").select("source_file", "line_no", parse_number("gl_amt").alias("amount"))
    return (
        seq.join(accounts, ["source_file", "line_no"], "left")
        .join(amounts, ["source_file", "line_no"])
        .select(
            "batch_nbr",
            "record_nbr",
            "seq_nbr",
            F.lit(None).cast("bigint").alias("journal_batch"),
            F.lit(None).cast("bigint").alias("journal_record"),
            "account_id",
            "amount",
        )
    )


def build_default_gl_distributions(feed: DataFrame, numbered: DataFrame, ap_vendor: DataFrame) -> DataFrame:
    """One distribution to the vendor's default account for each accepted ``A``
    voucher without ``G`` lines, for the full invoice amount."""
    g_keys = feedops.details(feed, "G").select(*VOUCHER_KEY).distinct()
    hdr = _numbered_headers(feed, numbered, "A").join(g_keys, list(VOUCHER_KEY), "left_anti")
    resolved = lookups.resolve_vendors(hdr, ap_vendor)
    return resolved.select(
        "batch_nbr",
        "record_nbr",
        F.lit(1).alias("seq_nbr"),
        F.lit(None).cast("bigint").alias("journal_batch"),
        F.lit(None).cast("bigint").alias("journal_record"),
        F.col("default_gl_account").alias("account_id"),
        parse_number("invoice_amt").alias("amount"),
    )


EXPENSE_DISTRIBUTION_COLUMNS = (
    "batch_nbr",
    "record_nbr",
    "seq_nbr",
    "expense_batch",
    "expense_record",
    "matter_id",
    "expense_code",
    "schedule",
    "units",
    "multiplier",
    "amount_source",
    "amount",
    "summarize",
    "authorized_by",
    "budget_phase",
    "task_code",
    "code1",
    "code2",
    "code3",
    "bill_note",
    "narrative",
)


def build_expense_distributions(
    feed: DataFrame,
    numbered: DataFrame,
    ap_vendor: DataFrame,
    client: DataFrame,
    matter: DataFrame,
    options: str = DEFAULT_VOUCHER_OPTIONS,
    literal_rates: bool = False,
) -> DataFrame:
    """One distribution per ``E`` line of an accepted ``A`` voucher, priced and
    with its narrative and bill note filled in."""
    seq = number_distributions(feed, numbered).filter(F.col("record_type") == F.lit("E")).select(
        "source_file", "line_no", "batch_nbr", "record_nbr", "seq_nbr"
    )
    lines = feedops.details(feed, "E").join(seq, ["source_file", "line_no"])
    lines = lookups.resolve_vendors(lines, ap_vendor)
    lines = lookups.resolve_client_matter(lines, client, matter)
    priced = price_expenses(lines, literal=literal_rates)
    narrative, note = expense_text(options)
    return priced.select(
        "batch_nbr",
        "record_nbr",
        "seq_nbr",
        F.lit(None).cast("bigint").alias("expense_batch"),
        F.lit(None).cast("bigint").alias("expense_record"),
        "matter_id",
        F.col("exp_code").alias("expense_code"),
        "schedule",
        "units",
        "multiplier",
        "amount_source",
        "amount",
        "summarize",
        F.lit(1).cast("bigint").alias("authorized_by"),
        F.lit(0).alias("budget_phase"),
        F.coalesce(F.col("exp_task_code"), F.lit("")).alias("task_code"),
        F.lit("").alias("code1"),
        F.lit("").alias("code2"),
        F.lit("").alias("code3"),
        note.alias("bill_note"),
        narrative.alias("narrative"),
    )


def batch_headers(numbered: DataFrame, run_ts: dt.datetime, title: str = DEFAULT_BATCH_TITLE) -> DataFrame:
    """One batch row per file with an accepted voucher, released (status ``U``)."""
    return numbered.groupBy("batch_nbr").agg(F.count(F.lit(1)).alias("record_count")).select(
        "batch_nbr",
        F.concat(F.lit(title + " "), F.col("batch_nbr").cast("string"), F.lit(" ")).alias("comment"),
        F.lit("1").alias("batch_type"),
        F.lit("U").alias("status"),
        "record_count",
        F.lit(1).cast("bigint").alias("user_id"),
        moment(run_ts).alias("created_at"),
        F.lit(None).cast("bigint").alias("journal_batch"),
        F.lit(None).cast("bigint").alias("expense_batch"),
    )
