"""Column functions: calendars, text cleaning, number parsing and transforms.

Every function returns a Column built from Spark's native expressions, so it
stays inside whole-stage code generation.
"""

from demandkit.functions.text import clean_text, cut_text, parse_plain_decimal, is_plain_number, strip_blanks
from demandkit.functions.transforms import box_cox, log_positive, period_labels, round_half_even, inverse_box_cox

__all__ = [
    "box_cox",
    "clean_text",
    "cut_text",
    "inverse_box_cox",
    "is_plain_number",
    "log_positive",
    "parse_plain_decimal",
    "period_labels",
    "round_half_even",
    "strip_blanks",
]
