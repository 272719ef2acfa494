"""Declared schemas of the firm's tables.

Money is ``decimal(19,4)``, hours ``decimal(12,2)``, ids 64-bit integers.  The
invoice feed is all text: the 24 fields of a voucher CSV, plus the file it came
from and the record's line in that file.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
HOURS = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRUST_ACCOUNT = T.StructType(
    [T.StructField("bank", T.StringType(), True), T.StructField("balance", MONEY, True)]
)

LEDGER_COLUMNS = (
    ("detail_id", T.LongType()),
    ("matter_id", T.LongType()),
    ("period_year", T.IntegerType()),
    ("period_nbr", T.IntegerType()),
    ("timekeeper_id", T.LongType()),
    ("task_code", T.StringType()),
    ("activity_code", T.StringType()),
    ("billable_flag", T.StringType()),
    ("hours_to_bill", HOURS),
    ("actual_hours", HOURS),
    ("amount", MONEY),
)

MEASURES = (
    ("billable_hours", HOURS),
    ("nonbillable_hours", HOURS),
    ("fee_value", MONEY),
)

# The 24 text fields of a voucher CSV, in file order.
FEED_FIELDS = (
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
    "gl_dist_acct",
    "gl_amt",
    "trust_bank",
    "exp_client",
    "exp_matter",
    "exp_code",
    "exp_task_code",
    "exp_units",
    "exp_amount",
    "exp_narrative",
    "exp_bill_note",
)

# Header names of the 24 fields as the firm's CSV layout writes them.
FEED_HEADER_NAMES = (
    "Type",
    "VoucherDate",
    "VendorCode",
    "PONbr",
    "InvoiceNbr",
    "InvoiceDate",
    "DueDate",
    "DiscountDate",
    "InvoiceAmt",
    "NonDiscAmt",
    "VchReference",
    "SeparateCheck",
    "APAcct",
    "GLDistAcct",
    "GLAmt",
    "TrustBank",
    "ExpClient",
    "ExpMatter",
    "ExpCode",
    "ExpTaskCode",
    "ExpUnits",
    "ExpAmount",
    "ExpNarrative",
    "ExpBillNote",
)

SCHEMAS: dict[str, T.StructType] = {
    "client": _schema(
        ("client_id", T.LongType()),
        ("client_code", T.StringType()),
        ("client_name", T.StringType()),
        ("opened_on", T.DateType()),
    ),
    "matter": _schema(
        ("matter_id", T.LongType()),
        ("client_id", T.LongType()),
        ("matter_code", T.StringType()),
        ("matter_name", T.StringType()),
        ("agreement", T.StringType()),
        ("status", T.StringType()),
        ("lock_level", T.IntegerType()),
        ("expense_schedule", T.StringType()),
        ("opened_on", T.DateType()),
        ("trust_accounts", T.ArrayType(TRUST_ACCOUNT, True)),
    ),
    "time_entry": _schema(
        ("entry_id", T.LongType()),
        ("matter_id", T.LongType()),
        ("timekeeper_id", T.LongType()),
        ("entry_date", T.DateType()),
        ("entered_at", T.TimestampType()),
        ("source", T.StringType()),
        ("status", T.IntegerType()),
        ("billable_flag", T.StringType()),
        ("actual_hours", HOURS),
        ("hours_to_bill", HOURS),
        ("amount", MONEY),
        ("narrative", T.StringType()),
    ),
    "time_link": _schema(("entry_id", T.LongType()), ("detail_id", T.LongType())),
    "batch_detail": _schema(
        ("detail_id", T.LongType()),
        ("record_type", T.IntegerType()),
        ("billable_flag", T.StringType()),
    ),
    "unbilled_time": _schema(*LEDGER_COLUMNS),
    "billed_time": _schema(
        *LEDGER_COLUMNS, ("bill_nbr", T.LongType()), ("bill_date", T.DateType())
    ),
    "fee_period_summary": _schema(
        ("matter_id", T.LongType()),
        ("period_year", T.IntegerType()),
        ("period_nbr", T.IntegerType()),
        ("timekeeper_id", T.LongType()),
        ("task_code", T.StringType()),
        ("activity_code", T.StringType()),
        *MEASURES,
    ),
    "fee_itd_summary": _schema(
        ("matter_id", T.LongType()), ("timekeeper_id", T.LongType()), *MEASURES
    ),
    "voucher_feed": _schema(
        ("source_file", T.StringType()),
        ("line_no", T.LongType()),
        *((name, T.StringType()) for name in FEED_FIELDS),
    ),
    "ap_vendor": _schema(
        ("vendor_id", T.LongType()),
        ("vendor_code", T.StringType()),
        ("vendor_name", T.StringType()),
        ("due_days", T.IntegerType()),
        ("gets_1099", T.StringType()),
        ("separate_check", T.StringType()),
        ("discount_account", T.LongType()),
        ("default_ap_account", T.StringType()),
        ("default_gl_account", T.LongType()),
    ),
    "firm_setting": _schema(
        ("setting_id", T.LongType()),
        ("name", T.StringType()),
        ("number_value", T.LongType()),
        ("text_value", T.StringType()),
    ),
    "voucher_csv": _schema(("source_file", T.StringType()), ("content", T.StringType())),
    "posted_voucher": _schema(
        ("voucher_nbr", T.LongType()),
        ("vendor_id", T.LongType()),
        ("invoice_nbr", T.StringType()),
        ("invoice_date", T.DateType()),
        ("invoice_amount", MONEY),
        ("posted_on", T.DateType()),
    ),
}

AUDIT_LOG = _schema(
    ("logged_at", T.TimestampType()), ("actor", T.StringType()), ("comment", T.StringType())
)
