"""Exact order statistics and quantiles, computed without gathering a column in one task.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation buffer, which
does not survive a column with billions of distinct values.  Here the column is first reduced to
(value, count) pairs, those pairs are range-partitioned on (group, value) and the running count
below each value is built from a per-partition running sum plus the totals of earlier
partitions.  The value at any 0-based position is then the one whose count interval covers it,
picked with a conditional aggregate: no join against the data and no single-task window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize, shuffle_partitions

PositionFn = Callable[[Column], Column]


def value_positions(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values per group with ``_cnt``, ``_below`` (values strictly smaller in
    the group) and ``_n`` (non-null values in the group)."""
    by = list(by)
    n_parts = shuffle_partitions(df.sparkSession)
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    # Written once so the partition tags used for the running sums and for the partition
    # totals come from the same sampled range boundaries.
    ranged = materialize(
        counts.repartitionByRange(n_parts, *by, value_col).withColumn("_qp_part", F.spark_partition_id())
    )
    running = Window.partitionBy("_qp_part", *by).orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_qp_run", F.coalesce(F.sum("_cnt").over(running), F.lit(0)))
    # One row per (range partition, group): at most partitions + groups rows.
    sizes = local.groupBy("_qp_part", *by).agg(F.sum("_cnt").alias("_qp_size"))
    earlier = (
        Window.partitionBy(*by).orderBy("_qp_part").rowsBetween(Window.unboundedPreceding, -1)
        if by else Window.orderBy("_qp_part").rowsBetween(Window.unboundedPreceding, -1)
    )
    whole = Window.partitionBy(*by) if by else Window.partitionBy()
    offsets = sizes.select(
        "_qp_part", *by,
        F.coalesce(F.sum("_qp_size").over(earlier), F.lit(0)).alias("_qp_offset"),
        F.sum("_qp_size").over(whole).alias("_n"),
    )
    return (
        local.join(offsets, ["_qp_part", *by])
        .select(*by, value_col, "_cnt", (F.col("_qp_offset") + F.col("_qp_run")).alias("_below"), "_n")
    )


def order_statistics(
    df: DataFrame,
    value_col: str,
    positions: dict[str, PositionFn],
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per group: ``n`` (non-null count) and, per named position function of ``n``, the
    value at that 0-based position of the ascending sorted values (null when out of range)."""
    pos = value_positions(df, value_col, by)
    n = F.col("_n")
    aggs = [F.max("_n").alias("n")]
    for name, fn in positions.items():
        j = fn(n)
        covers = (F.col("_below") <= j) & (j < F.col("_below") + F.col("_cnt"))
        aggs.append(F.max(F.when(covers, F.col(value_col))).alias(name))
    return pos.groupBy(*by).agg(*aggs)


def _lerp(lo: Column, hi: Column, t: Column) -> Column:
    # Linear interpolation written as numpy does it, for the same rounding.
    diff = hi - lo
    return F.when(t >= 0.5, hi - diff * (F.lit(1.0) - t)).otherwise(lo + diff * t)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: dict[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics at p * (n - 1).

    Returns one row per group with ``n`` and one double column per name in ``probs``.
    """
    positions: dict[str, PositionFn] = {}
    for name, p in probs.items():
        positions[f"_lo_{name}"] = lambda n, p=p: F.floor(F.lit(p) * (n - 1))
        positions[f"_hi_{name}"] = lambda n, p=p: F.ceil(F.lit(p) * (n - 1))
    stats = order_statistics(df.select(*by, F.col(value_col).cast("double").alias(value_col)), value_col, positions, by)
    out = [*by, "n"]
    for name, p in probs.items():
        h = F.lit(p) * (F.col("n") - 1)
        t = h - F.floor(h)
        out.append(_lerp(F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), t).alias(name))
    return stats.select(*out)
