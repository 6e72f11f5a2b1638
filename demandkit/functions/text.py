"""Text cleaning and strict number parsing for spreadsheet extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest text a dimension field holds in the source system.
FIELD_LENGTH = 254

# A plain decimal number: optional minus, digits, optionally a point and digits.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"

# Leading or trailing white space: ASCII spaces and controls, Unicode space
# separators, and the information separators that Python also treats as space.
_EDGE_BLANKS = r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+$"

# Only spaces and tabs, as trimmed from number cells.
_EDGE_SPACES_TABS = r"^[ \t]+|[ \t]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut_text(column, length: int = FIELD_LENGTH) -> Column:
    """The first ``length`` characters, as a fixed-width text field keeps them."""
    return F.substring(_col(column), 1, length)


def strip_blanks(column) -> Column:
    """Remove leading and trailing white space of any kind; inner text is kept."""
    return F.regexp_replace(_col(column), _EDGE_BLANKS, "")


def clean_text(column, length: int = FIELD_LENGTH, case: str | None = None) -> Column:
    """Cut to the field length, then strip white space; optionally change case."""
    c = strip_blanks(cut_text(column, length))
    if case == "upper":
        c = F.upper(c)
    elif case == "lower":
        c = F.lower(c)
    elif case == "title":
        c = F.initcap(c)
    elif case is not None:
        raise ValueError(f"unknown case {case!r}")
    return c


def trim_spaces_tabs(column) -> Column:
    return F.regexp_replace(_col(column), _EDGE_SPACES_TABS, "")


def is_plain_number(column) -> Column:
    """True when the cell, trimmed of spaces and tabs, is a plain decimal number."""
    return trim_spaces_tabs(column).rlike(PLAIN_NUMBER)


def parse_plain_decimal(column, precision: int = 18, scale: int = 4) -> Column:
    """Parse a plain decimal cell, rounding half up to ``scale`` digits.

    Anything that is not a plain number (empty, thousands separators, ``N/A``,
    ``-``) or does not fit the precision becomes null; nothing throws. The
    text is cut to one digit beyond the scale before casting: half-up rounding
    depends only on that digit, so the result is exact for any input length.
    """
    t = trim_spaces_tabs(column)
    kept = F.regexp_extract(t, r"^(-?[0-9]+(\.[0-9]{1," + str(scale + 1) + r"})?)", 1)
    wide = kept.try_cast(f"decimal(38,{scale + 1})")
    value = F.round(wide, scale).try_cast(f"decimal({precision},{scale})")
    return F.when(t.rlike(PLAIN_NUMBER), value)
