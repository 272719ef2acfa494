"""The settings in force, from a history with odd rows."""

from __future__ import annotations

from ledgerkit.operators.settings import attach_settings
from tests.builders import table


def test_highest_id_is_in_force(spark):
    rows = [
        {"setting_id": 9, "name": "last_batch_nbr", "number_value": 7},
        {"setting_id": 12, "name": "last_batch_nbr", "number_value": 5},
        {"setting_id": 1, "name": "last_voucher_nbr", "number_value": 5},
        {"setting_id": 2, "name": "last_voucher_nbr", "text_value": "6"},  # null is in force
        {"setting_id": 3, "name": "voucher_options", "text_value": "N, Y,,x"},
        {"setting_id": 4, "name": "default_discount_account", "text_value": " 12 "},
        {"setting_id": 5, "name": "client_code_format", "text_value": "N,4"},
        {"setting_id": 6, "name": "matter_code_format", "text_value": "N,99999999999"},
        {"setting_id": 99, "name": "Last_Batch_Nbr", "number_value": 1},
    ]
    assert [tuple(r) for r in attach_settings(table(spark, "firm_setting", rows)).collect()] == [
        (5, None, ["N", " Y", "", "x"], 12, 4, None)
    ]


def test_missing_settings_are_null(spark):
    assert [tuple(r) for r in attach_settings(table(spark, "firm_setting", [])).collect()] == [(None,) * 6]
    odd = [{"setting_id": 1, "name": "default_discount_account", "text_value": "-3"}]
    assert attach_settings(table(spark, "firm_setting", odd)).first().default_discount_account is None
