"""Text expressions.  All are built-in Spark expressions, so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding Unicode whitespace, including tabs and no-break spaces; ``trim`` removes spaces only.
_EDGE_WS = r"(?U)^\s+|\s+$"

# Cell texts that a spreadsheet or CSV reader treats as "missing" by default.
MISSING_MARKERS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# A plain decimal literal: optional sign, digits, optional fraction (or a bare fraction), and
# nothing after it (``$`` would also match before a final line break).
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def strip(col: Column | str) -> Column:
    """Remove surrounding Unicode whitespace; null stays null."""
    return F.regexp_replace(_c(col), _EDGE_WS, "")


def null_markers(col: Column | str, markers: list[str] | None = None) -> Column:
    """Null when the whole cell equals one of the missing-value markers."""
    c = _c(col)
    return F.when(~c.isin(markers if markers is not None else MISSING_MARKERS), c)


def extract_token(col: Column | str, pattern: str, group: int = 1) -> Column:
    """First regex capture, or null when the pattern does not match."""
    return F.nullif(F.regexp_extract(_c(col), pattern, group), F.lit(""))


def last_segment(col: Column | str, sep: str = " - ") -> Column:
    """Stripped text after the last ``sep`` (the whole text when ``sep`` is absent)."""
    return strip(F.substring_index(_c(col), sep, -1))


def to_number(col: Column | str) -> Column:
    """Text to double when it is a plain decimal literal; anything else is null.

    ``try_cast`` alone would accept ``NaN`` and ``Infinity``, so the text is checked first.
    """
    c = _c(col)
    return F.when(c.rlike(_PLAIN_NUMBER), c.try_cast("double"))


def money_label(col: Column | str, currency: str = "GBP") -> Column:
    """``'GBP 7.25'``: two decimals, halves rounded up, no thousands separator; null for null."""
    c = _c(col)
    return F.when(c.isNotNull(), F.format_string(f"{currency} %.2f", c))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
