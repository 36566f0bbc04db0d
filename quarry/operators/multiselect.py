"""Multi-select questions: one nullable text column per option, selected when non-null.

Families are tallied with one aggregate (a count per column), and cross-tabs stack the family's
cells into (value, attribute) rows that are counted with partial aggregation, so a popular
option held by a large share of respondents is combined in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def family_columns(df: DataFrame, prefix: str, include_other: bool = True) -> list[str]:
    """Option columns of a family (``<prefix>_part_<i>`` in numeric order, then ``<prefix>_other``)."""
    parts = [c for c in df.columns if c.startswith(f"{prefix}_part_")]
    parts.sort(key=lambda c: int(c.rsplit("_", 1)[1]))
    other = [f"{prefix}_other"] if include_other and f"{prefix}_other" in df.columns else []
    return parts + other


def option_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, n): respondents with a non-null cell per option column, zeros kept."""
    cols = list(cols)
    agg = df.agg(*[F.count(c).alias(f"_{i}") for i, c in enumerate(cols)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").cast("bigint").alias("n")) for i, c in enumerate(cols)
    ])).alias("_r")).select("_r.*")


def selection_count(cols: Sequence[str]) -> Column:
    """Number of selected (non-null) options in a row."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNotNull().cast("int")
    return total.cast("int")


def selected_labels(cols: Sequence[str], labels: Sequence[str | Column]) -> Column:
    """Labels of the selected options in column order; an empty list when none is selected."""
    return F.array_compact(
        F.array(*[F.when(F.col(c).isNotNull(), lbl if isinstance(lbl, Column) else F.lit(lbl))
                  for c, lbl in zip(cols, labels)])
    )


def stacked_cells(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), value_col: str = "value") -> DataFrame:
    """Non-null cells of ``cols`` as rows of (``keep``..., value), text exactly as stored."""
    return df.select(*keep, F.explode(F.array(*[F.col(c).cast("string") for c in cols])).alias(value_col)).where(
        F.col(value_col).isNotNull()
    )


def pooled_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(value, n): frequency of each cell text across all ``cols``."""
    return stacked_cells(df, cols).groupBy("value").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def value_count_by_column(df: DataFrame, cols: Sequence[str], value: str) -> DataFrame:
    """(column_name, n): cells exactly equal to ``value`` per column, 0 when none."""
    cols = list(cols)
    agg = df.agg(*[F.count_if(F.col(c) == F.lit(value)).alias(f"_{i}") for i, c in enumerate(cols)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").cast("bigint").alias("n")) for i, c in enumerate(cols)
    ])).alias("_r")).select("_r.*")


def top_keys(counts: DataFrame, key: str, weight: str, k: int) -> DataFrame:
    """The ``k`` keys with the largest total ``weight``, ties to the smaller key.

    The result has at most ``k`` rows, so joining it back is a bounded broadcast.
    """
    totals = counts.groupBy(key).agg(F.sum(weight).alias("_t"))
    return totals.orderBy(F.col("_t").desc(), F.col(key).asc()).limit(k).select(key)


def keep_top(counts: DataFrame, key: str, weight: str, k: int) -> DataFrame:
    """Rows of ``counts`` whose ``key`` is among the ``k`` heaviest keys (ties to the smaller key).

    Totals and ranks are windows over the already aggregated counts (one row per key and
    attribute, bounded by the answer vocabulary), so the input is counted once and no second
    pass or join is needed.
    """
    total = F.sum(weight).over(Window.partitionBy(key))
    ranked = counts.withColumn("_total", total).withColumn(
        "_rank", F.dense_rank().over(Window.orderBy(F.col("_total").desc(), F.col(key).asc()))
    )
    return ranked.where(F.col("_rank") <= k).drop("_total", "_rank")


def option_crosstab(df: DataFrame, cols: Sequence[str], by: str, value_col: str = "value") -> DataFrame:
    """(value, by, n): selections per cell text and respondent attribute; null attributes drop."""
    return (
        stacked_cells(df.where(F.col(by).isNotNull()), cols, [by], value_col)
        .groupBy(value_col, by)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )
