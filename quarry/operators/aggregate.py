"""Grouped counts, modes, ranked frequency tables and category grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import rank_by


def _best(count: Column, value: Column) -> Column:
    # Highest count first, then the smallest value by binary order: min over (-count, value).
    return F.min(F.struct((-count).alias("neg"), value.alias("v")))


def mode_value(df: DataFrame, col: str) -> DataFrame:
    """One-row table with the most frequent non-null value of ``col`` (ties to the smallest).

    Counting is a grouped aggregate; the winner is picked by an aggregate over the counts, so
    no sort and no single-task window is involved.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(_best(F.col("_n"), F.col(col)).alias("_b")).select(F.col("_b.v").alias(col))


def modes_by(long: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: most frequent non-null value (ties to the smallest) and its count."""
    counts = long.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(group).agg(_best(F.col("_n"), F.col(value)).alias("_b")).select(
        group, F.col("_b.v").alias("mode"), (-F.col("_b.neg")).cast("bigint").alias("n")
    )


def ranked_counts(long: DataFrame, group: Sequence[str], value: str, k: int | None = None) -> DataFrame:
    """Counts per (group, non-null value) ranked by count desc then value, optionally top k.

    The ranking window is partitioned by the group and runs over distinct values only.
    """
    group = list(group)
    counts = long.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    ranked = rank_by(counts, group, [F.col("n").desc(), F.col(value).asc()])
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def level_counts(df: DataFrame, col: Column, levels: Sequence[str]) -> DataFrame:
    """(position, level, n) for each given level in order, 0 for levels never seen; one pass."""
    counts = df.agg(*[F.count_if(col == F.lit(lv)).alias(f"_{i}") for i, lv in enumerate(levels)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(lv).alias("level"), F.col(f"_{i}").alias("n"))
            for i, lv in enumerate(levels)]
    return counts.select(F.explode(F.array(*rows)).alias("_r")).select(
        F.col("_r.position").cast("int").alias("position"), "_r.level", F.col("_r.n").cast("bigint").alias("n")
    )


def domain_grid(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every combination of the distinct non-null values of categorical columns.

    The distinct values of each column are gathered with ``collect_set`` (bounded by the
    category's vocabulary, not by the rows) and the grid is produced by exploding them, so the
    output is exactly the requested combinations and no join is needed.
    """
    cols = list(cols)
    sets = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cols])
    grid = sets
    for c in cols:
        grid = grid.withColumn(c, F.explode(c))
    return grid.select(*cols)
