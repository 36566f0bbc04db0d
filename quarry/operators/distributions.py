"""Chart statistics as tables: equal-width histograms, box-plot statistics, kernel density.

All three work on a long table of (group, value) so several metrics or segments share one pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.quantiles import exact_quantiles


def to_long(df: DataFrame, cols: Sequence[str], name_col: str = "metric", value_col: str = "value") -> DataFrame:
    """Stack columns into (name, value double) rows; nulls are kept for the caller to drop."""
    return df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col)) for c in cols
        ])).alias("_kv")
    ).select(f"_kv.{name_col}", f"_kv.{value_col}")


def histogram(long: DataFrame, by: str = "metric", value: str = "value", bins: int = 30) -> DataFrame:
    """Equal-width bins 1..bins over min..max per group, empty bins included.

    Bins are [lo, hi) except the last, which includes the maximum.  A constant group spans
    min - 0.5 .. max + 0.5.  Columns: ``by``, bin, lo, hi, n.  Counts add up to the non-null rows.
    """
    vals = long.where(F.col(value).isNotNull())
    stats = vals.groupBy(by).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"))
    stats = stats.select(
        by,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))

    def edge(i):
        # Edge i of bins + 1 evenly spaced edges; the last one is exactly the range maximum.
        return F.when(i >= F.lit(bins), F.col("_hi")).otherwise(F.col("_lo") + i.cast("double") * F.col("_w"))

    joined = vals.join(stats, by)
    guess = F.least(F.greatest(F.floor((F.col(value) - F.col("_lo")) / F.col("_w")), F.lit(0)), F.lit(bins - 1))
    b0 = guess.cast("int")
    # Correct the arithmetic guess against the actual edges, as the bin rule is stated on them.
    b1 = F.when(F.col(value) < edge(b0), b0 - 1).otherwise(b0)
    b2 = F.when((F.col(value) >= edge(b1 + 1)) & (b1 < bins - 1), b1 + 1).otherwise(b1)
    counts = joined.select(by, (b2 + 1).alias("bin")).groupBy(by, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select(by, "_lo", "_hi", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(
        by, "bin",
        edge(F.col("bin") - 1).alias("lo"),
        edge(F.col("bin")).alias("hi"),
    )
    return (
        grid.join(counts, [by, "bin"], "left")
        .select(by, F.col("bin").cast("int"), "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def box_stats(long: DataFrame, by: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Quartiles, whiskers and outlier count per group.

    Whiskers end at the furthest values within 1.5 IQR of the box and never inside it;
    outliers are the values beyond the whiskers.  Quartiles are exact (see ``exact_quantiles``).
    """
    by = list(by)
    vals = long.where(F.col(value).isNotNull())
    if not by:  # one overall group, keyed by a constant so the same lookup join applies
        vals = vals.withColumn("_all", F.lit(0))
    keys = by or ["_all"]
    q = exact_quantiles(vals, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, keys)
    fences = q.select(
        *keys, "n", "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lf"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hf"),
    )
    v = F.col(value)
    tails = vals.join(fences, keys).groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lf"), v)).alias("_wlo"),
        F.max(F.when(v <= F.col("_hf"), v)).alias("_whi"),
        F.count_if((v < F.col("_lf")) | (v > F.col("_hf"))).alias("n_outliers"),
    )
    return fences.join(tails, keys).select(
        *by, "n", "q1", "median", "q3",
        F.least(F.coalesce("_wlo", "q1"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.coalesce("_whi", "q3"), F.col("q3")).alias("whisker_hi"),
        F.col("n_outliers").cast("bigint"),
    )


def density(long: DataFrame, value: str = "value", points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced grid points.

    Bandwidth h = sample standard deviation * n^(-1/5) (Scott's rule); the grid runs from
    min - 3h to max + 3h.  No rows when n < 2 or the deviation is zero.  The sum over values
    runs on (value, count) pairs, each expanded to the fixed grid, then a grouped sum.
    """
    vals = long.where(F.col(value).isNotNull())
    stats = vals.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(value).alias("sd"),
        F.min(value).alias("mn"), F.max(value).alias("mx"),
    )
    # Scalar subqueries over the same aggregate; Spark merges them into one evaluation.
    n = stats.select(F.col("n").cast("double")).scalar()
    sd = stats.select("sd").scalar()
    h = sd * F.pow(n, F.lit(-0.2))
    start = stats.select("mn").scalar() - 3 * h
    stop = stats.select("mx").scalar() + 3 * h
    step = (stop - start) / F.lit(points - 1)
    counts = vals.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    point = F.col("point")
    expanded = (
        counts.where((n >= 2) & (sd > 0))
        .select(F.col(value), "_c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .withColumn("x", F.when(point == points - 1, stop).otherwise(start + step * point))
    )
    u = (F.col("x") - F.col(value)) / h
    phi = F.exp(-0.5 * u * u) / F.lit(math.sqrt(2 * math.pi))
    return (
        expanded.groupBy("point", "x")
        .agg(F.sum(F.col("_c") * phi).alias("_s"))
        .select(point.cast("int"), "x", (F.col("_s") / (n * h)).alias("density"))
    )
