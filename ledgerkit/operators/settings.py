"""The firm's settings in force.

Settings are kept with their history.  Of the rows with one name, the one with
the highest id is in force, even when its value is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _in_force(name: str, value: str) -> Column:
    named = F.col("name") == name
    # The struct keeps a null value from giving way to an older one.
    return F.max_by(F.when(named, F.struct(value)), F.when(named, F.col("setting_id")))[value]


def _whole_number(text: Column, kind: str) -> Column:
    return F.when(text.rlike(r"^\s*[0-9]+\s*$"), F.btrim(text, F.lit(" \t\r\n")).try_cast(kind))


def attach_settings(firm_setting: DataFrame) -> DataFrame:
    """One row with each setting in its own type, whatever names the table holds.

    A setting that is missing, null or not of its type is null.  All values come
    from one aggregation over the table.
    """
    texts = ("voucher_options", "default_discount_account", "client_code_format", "matter_code_format")
    raw = firm_setting.agg(
        *(_in_force(name, "number_value").alias(name) for name in ("last_batch_nbr", "last_voucher_nbr")),
        *(_in_force(name, "text_value").alias(name) for name in texts),
    )

    def width(layout: str) -> Column:
        return _whole_number(F.get(F.split(layout, ","), F.lit(1)), "int")

    return raw.select(
        "last_batch_nbr",
        "last_voucher_nbr",
        F.split("voucher_options", ",").alias("voucher_options"),
        _whole_number(F.col("default_discount_account"), "bigint").alias("default_discount_account"),
        width("client_code_format").alias("client_code_width"),
        width("matter_code_format").alias("matter_code_width"),
    )
