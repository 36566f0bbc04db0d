"""Column expressions built only from Spark's built-in functions."""

from quarry.functions.dates import add_days, elapsed_days, month_key, parse_mdy
from quarry.functions.logic import band, present_flag, recode, restrict_levels
from quarry.functions.text import MISSING_MARKERS, extract_token, last_segment, money_label, null_markers, strip, to_number

__all__ = [
    "MISSING_MARKERS", "add_days", "band", "elapsed_days", "extract_token",
    "last_segment", "money_label", "month_key", "null_markers",
    "parse_mdy", "present_flag", "recode", "restrict_levels", "strip", "to_number",
]
