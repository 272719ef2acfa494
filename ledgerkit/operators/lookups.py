"""Voucher checks against the firm's master data.

Feed codes meet master codes on their twelve-character key (see
:func:`ledgerkit.functions.keys.code_key`), so ``3`` and ``000000000003`` name
one vendor.  Each lookup is one equi-join per master table on a precomputed key
instead of a query per feed row.  Master tables are dimension-sized; Spark's
adaptive execution broadcasts them when their measured size is under the
broadcast threshold and falls back to a sort-merge join otherwise.  Where two
master rows share a key the one with the lowest id is used, so a lookup never
multiplies feed rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.keys import ci_key, code_key, is_blank, not_blank
from ledgerkit.functions.parsing import parse_date, parse_number
from ledgerkit.operators.feed import VOUCHER_KEY, details, headers
from ledgerkit.operators.scope import text_key

DEFAULT_EXPENSE_CODES = ("E0", "E1", "E2", "E3", "E4")
DEFAULT_TASK_CODES = ("T0", "T1")
# The firm's chart of accounts: account k is numbered 5000 + k, then "-000".
CHART_ACCOUNTS = 25
CHART_BASE_NUMBER = 5000
RENAME_STEM_CHARS = 18


def _first_per_key(df: DataFrame, key: Sequence[str], id_col: str) -> DataFrame:
    """One master row per key: the one with the lowest id."""
    others = [c for c in df.columns if c not in key and c != id_col]
    best = F.min(F.struct(F.col(id_col), *[F.col(c) for c in others])).alias("__best")
    return df.groupBy(*key).agg(best).select(*key, "__best.*")


def vendor_lookup(ap_vendor: DataFrame) -> DataFrame:
    """Vendors keyed by ``__vendor_key``; the vendor's own separate-check flag is
    renamed ``vendor_separate_check`` so it cannot shadow the feed's."""
    keyed = ap_vendor.select(
        code_key("vendor_code").alias("__vendor_key"),
        "vendor_id",
        "vendor_name",
        "due_days",
        "gets_1099",
        F.col("separate_check").alias("vendor_separate_check"),
        "discount_account",
        "default_ap_account",
        "default_gl_account",
    ).filter(F.col("__vendor_key").isNotNull())
    return _first_per_key(keyed, ["__vendor_key"], "vendor_id")


def resolve_vendors(rows: DataFrame, ap_vendor: DataFrame) -> DataFrame:
    """Attach the vendor of each row's ``vendor_code`` and a ``vendor_known`` flag."""
    keyed = rows.withColumn("__vendor_key", code_key("vendor_code"))
    joined = keyed.join(vendor_lookup(ap_vendor), "__vendor_key", "left").drop("__vendor_key")
    return joined.withColumn("vendor_known", F.col("vendor_id").isNotNull())


def feed_vendors(feed: DataFrame, ap_vendor: DataFrame) -> DataFrame:
    """Per header: vendor id, name and due days, and whether the vendor is known."""
    return resolve_vendors(headers(feed), ap_vendor).select(
        "source_file", "line_no", "vendor_id", "vendor_name", "due_days", F.col("vendor_known").alias("known")
    )


def resolve_client_matter(rows: DataFrame, client: DataFrame, matter: DataFrame) -> DataFrame:
    """Attach the client of ``exp_client`` and, within it, the matter of ``exp_matter``.

    Adds client_id, matter_id, client_known, matter_known and the matter's
    status, lock level, expense schedule and trust accounts.  An unknown client
    makes the matter unknown.
    """
    clients = _first_per_key(
        client.select(code_key("client_code").alias("__client_key"), "client_id").filter(
            F.col("__client_key").isNotNull()
        ),
        ["__client_key"],
        "client_id",
    )
    matters = _first_per_key(
        matter.select(
            "client_id",
            code_key("matter_code").alias("__matter_key"),
            "matter_id",
            F.col("status").alias("matter_status"),
            "lock_level",
            "expense_schedule",
            "trust_accounts",
        ).filter(F.col("__matter_key").isNotNull()),
        ["client_id", "__matter_key"],
        "matter_id",
    )
    keyed = rows.withColumn("__client_key", code_key("exp_client")).withColumn(
        "__matter_key", code_key("exp_matter")
    )
    joined = keyed.join(clients, "__client_key", "left").join(matters, ["client_id", "__matter_key"], "left")
    return joined.drop("__client_key", "__matter_key").withColumn(
        "client_known", F.col("client_id").isNotNull()
    ).withColumn("matter_known", F.col("matter_id").isNotNull())


def feed_client_matters(feed: DataFrame, client: DataFrame, matter: DataFrame) -> DataFrame:
    rows = feed.filter(F.coalesce(F.col("record_type").isin("T", "E"), F.lit(False)))
    return resolve_client_matter(rows, client, matter).select(
        "source_file", "line_no", "record_type", "client_id", "matter_id", "client_known", "matter_known"
    )


def expense_lines_of_ap(feed: DataFrame) -> DataFrame:
    """``E`` rows that belong to at least one ``A`` header."""
    a_headers = details(feed, "A").select(*VOUCHER_KEY).distinct()
    return details(feed, "E").join(a_headers, list(VOUCHER_KEY), "left_semi")


def matter_eligibility(resolved: DataFrame) -> tuple[Column, Column]:
    """(is_open, allows_expenses) of a resolved matter; both false when unknown."""
    is_open = F.coalesce(F.col("matter_status") == F.lit("O"), F.lit(False))
    allows = F.coalesce(F.col("lock_level") <= F.lit(1), F.lit(False))
    return is_open, allows


def expense_matter_eligibility(feed: DataFrame, client: DataFrame, matter: DataFrame) -> DataFrame:
    resolved = resolve_client_matter(expense_lines_of_ap(feed), client, matter)
    is_open, allows = matter_eligibility(resolved)
    return resolved.select(
        "source_file", "line_no", "matter_id", is_open.alias("is_open"), allows.alias("allows_expenses")
    )


def code_unknown(c: str, codes: Sequence[str]) -> Column:
    return ~F.coalesce(ci_key(c).isin([text_key(x) for x in codes]), F.lit(False))


def unknown_expense_codes(feed: DataFrame, codes: Sequence[str] = DEFAULT_EXPENSE_CODES) -> DataFrame:
    """Expense lines of A/P vouchers with an unknown or blank expense code."""
    return expense_lines_of_ap(feed).filter(code_unknown("exp_code", codes)).select(
        "source_file", "line_no", "exp_code"
    )


def unknown_task_codes(feed: DataFrame, codes: Sequence[str] = DEFAULT_TASK_CODES) -> DataFrame:
    """Expense lines of A/P vouchers naming a task code the firm does not have."""
    return expense_lines_of_ap(feed).filter(not_blank("exp_task_code") & code_unknown("exp_task_code", codes)).select(
        "source_file", "line_no", "exp_task_code"
    )


def chart_of_accounts(spark: SparkSession, accounts: int = CHART_ACCOUNTS, base: int = CHART_BASE_NUMBER) -> DataFrame:
    """The chart of accounts: id k numbered ``<base + k>-000``."""
    return spark.range(accounts).select(
        F.col("id").alias("account_id"),
        F.concat((F.col("id") + F.lit(base)).cast("string"), F.lit("-000")).alias("account_nbr"),
    )


def resolve_gl_accounts(feed: DataFrame, chart: DataFrame) -> DataFrame:
    """Per ``G`` line: the id of the account whose number equals the given one
    without trailing blanks, exactly and without padding."""
    g = details(feed, "G").withColumn("__nbr", F.rtrim("gl_dist_acct"))
    accounts = _first_per_key(chart.select(F.col("account_nbr").alias("__nbr"), "account_id"), ["__nbr"], "account_id")
    joined = g.join(accounts, "__nbr", "left")
    return joined.select("source_file", "line_no", "account_id", F.col("account_id").isNotNull().alias("known"))


def _dated_known_headers(feed: DataFrame, ap_vendor: DataFrame) -> DataFrame:
    return (
        resolve_vendors(headers(feed), ap_vendor)
        .withColumn("__invoice_date", parse_date("invoice_date"))
        .filter(F.col("vendor_known") & F.col("__invoice_date").isNotNull())
    )


def posted_duplicates(feed: DataFrame, ap_vendor: DataFrame, posted_voucher: DataFrame) -> DataFrame:
    """Headers already on file: same vendor, invoice number (ignoring case and
    trailing blanks) and invoice date as posted vouchers; ``on_file`` counts them."""
    posted = posted_voucher.groupBy(
        "vendor_id", ci_key("invoice_nbr").alias("__inv_key"), F.col("invoice_date").alias("__invoice_date")
    ).agg(F.count(F.lit(1)).alias("on_file"))
    hdr = _dated_known_headers(feed, ap_vendor).withColumn("__inv_key", ci_key("invoice_nbr"))
    return hdr.join(posted, ["vendor_id", "__inv_key", "__invoice_date"]).select(
        "source_file", "line_no", "vendor_id", "invoice_nbr", F.col("__invoice_date").alias("invoice_date"), "on_file"
    )


def invoices_sent_twice(feed: DataFrame, ap_vendor: DataFrame) -> DataFrame:
    """Invoices that two or more vouchers of the feed name, in one file or several.

    Vendors are compared after their codes are resolved, numbers ignoring case
    and trailing blanks; the same number on another date is another invoice.
    """
    return (
        _dated_known_headers(feed, ap_vendor)
        .where("invoice_nbr is not null")
        .groupBy("vendor_id", ci_key("invoice_nbr").alias("invoice_key"), F.col("__invoice_date").alias("invoice_date"))
        .agg(F.count(F.lit(1)).alias("headers"), F.sort_array(F.collect_set("source_file")).alias("source_files"))
        .where("headers >= 2")
    )


def _first_free_suffix(used: Column) -> Column:
    """Smallest n >= 1 not in the array ``used``."""
    candidates = F.sequence(F.lit(1).cast("bigint"), (F.size(used) + 1).cast("bigint"))
    return F.array_min(F.array_except(candidates, used))


def rename_duplicates(feed: DataFrame, ap_vendor: DataFrame, posted_voucher: DataFrame) -> DataFrame:
    """New invoice numbers for already-posted headers: the first 18 characters,
    ``_`` and the smallest free suffix for that vendor and date.

    Posted numbers are split into (stem, suffix) once and grouped, so each
    header meets one row of used suffixes instead of all posted numbers of its
    vendor.  ``X_01`` on file does not block ``X_1``.
    """
    pattern = r"^(.*)_([1-9][0-9]*)$"
    key = ci_key("invoice_nbr")
    used = (
        posted_voucher.select(
            "vendor_id",
            F.col("invoice_date").alias("invoice_date"),
            F.regexp_extract(key, pattern, 1).alias("__stem"),
            F.regexp_extract(key, pattern, 2).try_cast("bigint").alias("__n"),
        )
        .filter(key.rlike(pattern) & F.col("__n").isNotNull())
        .groupBy("vendor_id", "invoice_date", "__stem")
        .agg(F.collect_set("__n").alias("__used"))
        .select("vendor_id", "invoice_date", "__stem", _first_free_suffix(F.col("__used")).alias("__free"))
    )
    dups = posted_duplicates(feed, ap_vendor, posted_voucher).withColumn(
        "__stem", F.upper(F.substring("invoice_nbr", 1, RENAME_STEM_CHARS))
    )
    joined = dups.join(used, ["vendor_id", "invoice_date", "__stem"], "left")
    suffix = F.coalesce(F.col("__free"), F.lit(1).cast("bigint")).cast("string")
    return joined.select(
        "source_file",
        "line_no",
        "vendor_id",
        "invoice_nbr",
        F.concat(F.substring("invoice_nbr", 1, RENAME_STEM_CHARS), F.lit("_"), suffix).alias("new_invoice_nbr"),
        "invoice_date",
    )


def rename_collisions(renames: DataFrame, max_chars: int = 20) -> DataFrame:
    """Warnings on renames: ``too_long`` past ``max_chars``, ``collision`` when two
    headers of one vendor and date get the same new number."""
    key = ci_key("new_invoice_nbr")
    counts = renames.groupBy("vendor_id", "invoice_date", key.alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    tagged = renames.withColumn("__k", key).join(counts, ["vendor_id", "invoice_date", "__k"])
    long_rows = tagged.filter(F.length("new_invoice_nbr") > max_chars).select(
        "source_file", "line_no", F.lit("too_long").alias("warning"), "new_invoice_nbr"
    )
    collide = tagged.filter(F.col("__n") >= 2).select(
        "source_file", "line_no", F.lit("collision").alias("warning"), "new_invoice_nbr"
    )
    return long_rows.unionByName(collide)


def posted_history_duplicates(posted_voucher: DataFrame) -> DataFrame:
    """Posted vouchers repeating one (vendor, invoice number, invoice date)."""
    return (
        posted_voucher.groupBy("vendor_id", ci_key("invoice_nbr").alias("invoice_key"), "invoice_date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_list("voucher_nbr")).alias("voucher_nbrs"))
        .filter(F.col("n_rows") >= 2)
    )


def renamed_invoices_paid(posted_voucher: DataFrame) -> DataFrame:
    """Posted vouchers that repeat an earlier one under a renamed number, such as ``X_2`` for ``X``.

    The earlier voucher has the same vendor and invoice date and a lower number;
    the part before the suffix equals its first 18 characters, letter case and
    trailing blanks aside.  ``originals`` lists all such vouchers, ascending;
    ``same_amount`` tells whether one of them has the copy's amount.
    """
    pattern = r"(?s)^(.*)_[1-9][0-9]*\z"
    number = F.rtrim("invoice_nbr")
    copies = posted_voucher.where(number.rlike(pattern)).withColumn("__stem", ci_key(F.regexp_extract(number, pattern, 1)))
    originals = posted_voucher.select(
        "vendor_id",
        "invoice_date",
        ci_key(F.substring("invoice_nbr", 1, 18)).alias("__stem"),
        F.col("voucher_nbr").alias("__original"),
        F.col("invoice_amount").alias("__amount"),
    )
    return (
        copies.join(originals, ["vendor_id", "invoice_date", "__stem"])
        .where("__original < voucher_nbr")
        .groupBy(*posted_voucher.columns)
        .agg(
            F.sort_array(F.collect_list("__original")).alias("originals"),
            F.bool_or(F.col("__amount") == F.col("invoice_amount")).alias("same_amount"),
        )
    )


# --- trust vouchers -------------------------------------------------------------------


def trust_headers(feed: DataFrame, client: DataFrame, matter: DataFrame) -> DataFrame:
    """``T`` headers with their resolved matter and parsed amount (``invoice_amount``)."""
    t = details(feed, "T")
    return resolve_client_matter(t, client, matter).withColumn("invoice_amount", parse_number("invoice_amt"))


def _bank_matches(account: Column, bank: Column) -> Column:
    return ci_key(account["bank"]) == ci_key(bank)


def named_bank_balance(bank: Column | None = None) -> Column:
    """Balance of the matter's first trust account with ``bank`` (by default the
    named ``trust_bank``); 0 when none or null."""
    bank = F.col("trust_bank") if bank is None else bank
    first = F.try_element_at(F.filter(F.col("trust_accounts"), lambda a: _bank_matches(a, bank)), F.lit(1))
    return F.coalesce(first["balance"], F.lit(0).cast("decimal(19,4)"))


def covering_bank() -> Column:
    """Lowest bank code among the matter's accounts whose balance covers the amount."""
    covering = F.filter(F.col("trust_accounts"), lambda a: a["balance"] >= F.col("invoice_amount"))
    return F.array_min(F.transform(covering, lambda a: a["bank"]))


def trust_bank_mismatch(trust: DataFrame) -> DataFrame:
    """Trust vouchers naming a bank that is not one of the matter's accounts."""
    has = F.coalesce(F.exists(F.col("trust_accounts"), lambda a: _bank_matches(a, F.col("trust_bank"))), F.lit(False))
    return trust.filter(F.col("matter_known") & not_blank("trust_bank") & ~has).select(
        "source_file", "line_no", "matter_id", "trust_bank"
    )


def trust_funds_shortfall(trust: DataFrame) -> DataFrame:
    """Trust vouchers whose named account holds less than the invoice amount.

    Each voucher is tested against the full balance, so several vouchers of one
    file can still overdraw an account together; see :func:`trust_overdraw_risk`.
    """
    rows = trust.filter(F.col("matter_known") & not_blank("trust_bank") & F.col("invoice_amount").isNotNull())
    return (
        rows.select("source_file", "line_no", "matter_id", "trust_bank", named_bank_balance().alias("balance"), "invoice_amount")
        .filter(F.col("balance") < F.col("invoice_amount"))
    )


def pick_trust_bank(trust: DataFrame) -> DataFrame:
    """For trust vouchers naming no bank: the lowest bank code whose balance covers
    the amount, or null."""
    rows = trust.filter(F.col("matter_known") & is_blank("trust_bank") & F.col("invoice_amount").isNotNull())
    return rows.select("source_file", "line_no", "matter_id", covering_bank().alias("chosen_bank"))


def _trust_bank_rows(trust: DataFrame) -> DataFrame:
    """Trust rows with a known matter and parsed amount, with the bank they draw
    on (named, normalized; else the covering choice) and its balance."""
    rows = trust.filter(F.col("matter_known") & F.col("invoice_amount").isNotNull())
    bank = F.when(not_blank("trust_bank"), ci_key("trust_bank")).otherwise(covering_bank())
    rows = rows.withColumn("bank", bank).filter(F.col("bank").isNotNull())
    return rows.withColumn("balance", named_bank_balance(F.col("bank")))


def trust_overdraw_risk(trust: DataFrame) -> DataFrame:
    """Accounts that several vouchers of one file overdraw together although each
    voucher fits alone."""
    rows = _trust_bank_rows(trust)
    return (
        rows.groupBy("source_file", "matter_id", "bank")
        .agg(
            F.count(F.lit(1)).alias("voucher_count"),
            F.sum("invoice_amount").alias("total_amount"),
            F.max("balance").alias("balance"),
            F.max("invoice_amount").alias("__largest"),
        )
        .filter((F.col("total_amount") > F.col("balance")) & (F.col("__largest") <= F.col("balance")))
        .drop("__largest")
        .withColumn("total_amount", F.col("total_amount").try_cast("decimal(19,4)"))
    )


__all__ = [
    "chart_of_accounts",
    "expense_lines_of_ap",
    "expense_matter_eligibility",
    "feed_client_matters",
    "feed_vendors",
    "pick_trust_bank",
    "posted_duplicates",
    "posted_history_duplicates",
    "rename_collisions",
    "rename_duplicates",
    "resolve_client_matter",
    "resolve_gl_accounts",
    "resolve_vendors",
    "trust_bank_mismatch",
    "trust_funds_shortfall",
    "trust_headers",
    "trust_overdraw_risk",
    "unknown_expense_codes",
    "unknown_task_codes",
]
