"""Ranks, row numbers, top-k and period-over-period change.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one task.  ``global_rank``
instead range-partitions on the ordering key (Spark samples boundaries, so a heavy value is
split across partitions by the tie key), numbers rows inside each sorted partition and adds
the row counts of all earlier partitions.  Only one small table of per-partition counts, at
most ``spark.sql.shuffle.partitions`` rows, is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id packs the partition index above bit 33


def global_rank(
    df: DataFrame,
    order_by: Sequence[str | Column],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1..N in ``order_by`` order, computed without a single-task window.

    ``order_by`` must identify rows uniquely (add a tie key), so the numbering is deterministic.
    Cost: one range shuffle, a sort within partitions and one checkpoint write.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    keys = [F.col(k) if isinstance(k, str) else k for k in order_by]
    # Range boundaries come from a sample, so two evaluations of the same plan can disagree.
    # The numbered rows are therefore written once (reliable checkpoint) and both the
    # per-partition counts and the final numbering read that single copy.
    numbered = materialize(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_qr_mid", F.monotonically_increasing_id())
    )
    tagged = numbered.withColumn("_qr_part", F.shiftright(F.col("_qr_mid"), _LOCAL_BITS)).withColumn(
        "_qr_local", F.col("_qr_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    before = Window.orderBy("_qr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_qr_part").agg(F.count(F.lit(1)).alias("_qr_n"))
        .withColumn("_qr_offset", F.coalesce(F.sum("_qr_n").over(before), F.lit(0)))
        .select("_qr_part", "_qr_offset")
    )
    # offsets holds one row per range partition: bounded by the partition count, so broadcast.
    return (
        tagged.join(F.broadcast(offsets), "_qr_part")
        .withColumn(rank_col, F.col("_qr_offset") + F.col("_qr_local") + F.lit(1))
        .drop("_qr_mid", "_qr_part", "_qr_local", "_qr_offset")
    )


def add_row_id(df: DataFrame, order_by: Sequence[str | Column], id_col: str = "id") -> DataFrame:
    """Gap-free ID from 1 in ``order_by`` order (which must be unique per row)."""
    return global_rank(df, order_by, id_col)


def top_k(
    df: DataFrame,
    order_by: Sequence[Column],
    k: int,
    rank_col: str | None = "rank",
) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, numbered 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, never a full sort.
    """
    limited = df.orderBy(*order_by).limit(k)
    if rank_col is None:
        return limited
    # The window runs over the k surviving rows only.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def top_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int = 1,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked within each group by ``rank()`` (ties share a rank) with rank <= k kept.

    Spark pushes the rank limit below the shuffle, so each task forwards only its leaders.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.rank().over(w).cast("int")).where(F.col(rank_col) <= k)


def rank_by(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Dense 1..n numbering within each group, for small per-group result tables."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def period_growth(
    df: DataFrame,
    period_col: str,
    measure_col: str,
    by: Sequence[str] = (),
    growth_col: str = "growth_pct",
) -> DataFrame:
    """Percent change of ``measure_col`` against the immediately preceding calendar month.

    ``period_col`` is ``yyyy-MM`` text and ``df`` has one row per (``by``, month), i.e. an
    already aggregated series.  The previous row of the series is taken with ``lag`` and used
    only when it is exactly one calendar month earlier, so gaps give null.  Null also for the
    first month and for a previous value of 0 or null.  The window runs over the monthly
    series (partitioned by ``by``), never over raw rows.
    """
    month_date = F.to_date(F.concat(F.col(period_col), F.lit("-01")))
    w = Window.partitionBy(*by).orderBy(period_col) if by else Window.orderBy(period_col)
    prev_month = F.lag(month_date).over(w)
    prev_value = F.lag(F.col(measure_col)).over(w)
    previous = F.when(F.add_months(prev_month, 1) == month_date, prev_value)
    change = F.try_divide(
        (F.col(measure_col) - previous).cast("double"), previous.cast("double")
    ) * F.lit(100.0)
    return df.withColumn(growth_col, change)


__all__ = ["add_row_id", "global_rank", "period_growth", "rank_by", "top_k", "top_per_group"]
