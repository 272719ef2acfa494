"""Column expressions shared by the operators: keys, parsing, display and text."""

from ledgerkit.functions.keys import ci_key, code_key, display_code, is_blank, not_blank
from ledgerkit.functions.parsing import (
    date_ok,
    lenient_number_ok,
    number_ok,
    parse_date,
    parse_number,
)
from ledgerkit.functions.text import (
    extract_fields,
    listing_narrative,
    mmddyyyy,
    strip_apostrophes,
)

__all__ = [
    "ci_key",
    "code_key",
    "date_ok",
    "display_code",
    "extract_fields",
    "is_blank",
    "lenient_number_ok",
    "listing_narrative",
    "mmddyyyy",
    "not_blank",
    "number_ok",
    "parse_date",
    "parse_number",
    "strip_apostrophes",
]
