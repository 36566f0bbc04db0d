"""Conditional and recoding expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(col: Column | str, rules: Sequence[tuple[str, float, str]], default: str | None) -> Column:
    """Label from the first matching threshold rule.

    ``rules`` are ``(op, threshold, label)`` with ``op`` one of ``>=``, ``>``, ``<=``, ``<``, ``==``;
    they are tried in order and ``default`` applies when none matches (also for null).
    """
    c = _c(col)
    ops = {
        ">=": lambda t: c >= t, ">": lambda t: c > t, "<=": lambda t: c <= t,
        "<": lambda t: c < t, "==": lambda t: c == t,
    }
    expr = None
    for op, threshold, label in rules:
        cond = ops[op](F.lit(threshold))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def present_flag(col: Column | str) -> Column:
    """1 when the value is present, 0 when it is null."""
    return _c(col).isNotNull().cast("int")


def recode(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Whole-value, case-sensitive replacement; values not in ``mapping`` pass through."""
    c = _c(col)
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def restrict_levels(col: Column | str, levels: Sequence[str]) -> Column:
    """Keep only values in ``levels``; anything else becomes null."""
    c = _c(col)
    return F.when(c.isin(list(levels)), c)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
