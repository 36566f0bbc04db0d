"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# month/day/four-digit year with one- or two-digit month and day, surrounded by optional
# Unicode whitespace; the capture is the date text without the blanks.
_MDY = r"(?U)^\s*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})\s*$"


def parse_mdy(col: Column | str) -> Column:
    """Strict ``M/d/yyyy`` text to a date; any other form or an impossible date gives null.

    One anchored regex both checks the shape and strips the blanks; ``try_to_date`` then
    rejects impossible dates such as 2/30.  ISO, day-first-beyond-12, empty and placeholder
    texts all fail the shape check.
    """
    text = F.nullif(F.regexp_extract(_c(col), _MDY, 1), F.lit(""))
    return F.try_to_date(text, "M/d/yyyy")


def month_key(col: Column | str) -> Column:
    """Year-month text ``yyyy-MM`` of a date or timestamp."""
    return F.date_format(_c(col), "yyyy-MM")


def add_days(col: Column | str, n: int) -> Column:
    """Shift a timestamp by whole days, keeping its time of day."""
    return _c(col) + F.expr(f"INTERVAL '{int(n)}' DAY")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (floored, so 36 hours is 1)."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
