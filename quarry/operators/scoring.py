"""Recency / frequency / monetary metrics, 1..5 scores and segments.

Scoring follows quantile binning with a whole-column fallback:

1. Edges are the quantiles 0, .2, ..., 1 (linear interpolation) of the metric over customers.
2. If all six edges differ, score = 1 + number of the four inner edges strictly below the value
   (bins are right-closed).
3. If any two coincide the metric is scored from its ordinal rank instead: customers are ranked
   1..N by value then customer key and score = max(1, ceil(5 (rank - 1) / (N - 1))); N = 1 gives 3.
   Equal values can then get different scores.  The whole column switches, never a subset.
4. Reversed metrics (recency) score 6 - score.

Edges are computed exactly from order statistics.  With sorted values ``s`` (0-based) and
``h(k) = k (N - 1) / 5``, a value lies above edge k iff it exceeds ``s[floor(h(k))]``, and edges k
and k + 1 coincide iff ``s[floor(h(k))] == s[ceil(h(k + 1))]``; this avoids float noise from the
interpolation.  Only the handful of edge values per metric is collected to the driver, to pick
the branch; the scores themselves are column expressions or a distributed rank.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import add_days, elapsed_days
from quarry.functions.logic import band
from quarry.operators.quantiles import order_statistics
from quarry.operators.ranking import global_rank

SCORE_BINS = 5

# Segment thresholds on the 3..15 score sum, tried from the top.
SEGMENT_RULES = [(">=", 12, "VIP"), (">=", 8, "Loyal"), (">=", 5, "Regular")]
SEGMENT_DEFAULT = "At Risk"
SEGMENT_ORDER = ["VIP", "Loyal", "Regular", "At Risk"]

_EXACT = "decimal(38,2)"


def rfm_metrics(
    lines: DataFrame,
    customer: str,
    invoice: str,
    ts: str,
    amount: Column,
    anchor: Column | None = None,
) -> DataFrame:
    """Per customer: ``last_purchase``, ``recency`` (whole days to the anchor), ``frequency``
    (distinct invoices) and ``monetary`` (exact sum of ``amount``).

    The anchor defaults to the latest ``ts`` over *all* lines (customer or not) plus one day,
    evaluated once as a scalar subquery.  Rows without a customer are left out of the result.
    One aggregate computes all three metrics; the distinct count is planned as a two-level
    aggregate, so a customer holding a large share of lines is still spread across tasks.
    """
    if anchor is None:
        anchor = lines.select(add_days(F.max(ts), 1)).scalar()
    per_customer = (
        lines.where(F.col(customer).isNotNull())
        .groupBy(F.col(customer).alias("customer_id"))
        .agg(
            F.max(ts).alias("last_purchase"),
            F.count_distinct(invoice).alias("frequency"),
            F.sum(amount).cast(_EXACT).alias("monetary"),
        )
    )
    return per_customer.select(
        "customer_id",
        "last_purchase",
        elapsed_days(F.col("last_purchase"), anchor).alias("recency"),
        "frequency",
        "monetary",
    )


@dataclass(frozen=True)
class Edges:
    """Order statistics behind the six quantile edges of one metric."""

    n: int
    lo: tuple  # s[floor(h(k))], k = 0..5
    hi: tuple  # s[ceil(h(k))],  k = 0..5

    @property
    def tied(self) -> bool:
        return any(self.lo[k] == self.hi[k + 1] for k in range(SCORE_BINS))


def _edge_positions() -> dict:
    positions = {}
    for k in range(SCORE_BINS + 1):
        positions[f"lo{k}"] = lambda n, k=k: F.floor(F.lit(k) * (n - 1) / F.lit(SCORE_BINS))
        positions[f"hi{k}"] = lambda n, k=k: F.ceil(F.lit(k) * (n - 1) / F.lit(SCORE_BINS))
    return positions


def quantile_edges(df: DataFrame, metrics: Sequence[str]) -> dict[str, Edges]:
    """Exact edge order statistics for several metric columns in one distributed pass."""
    long = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast(_EXACT).alias("value")) for m in metrics
        ])).alias("kv")
    ).select("kv.metric", "kv.value")
    rows = order_statistics(long, "value", _edge_positions(), by=["metric"]).collect()
    out = {}
    for r in rows:
        out[r["metric"]] = Edges(
            n=int(r["n"]),
            lo=tuple(r[f"lo{k}"] for k in range(SCORE_BINS + 1)),
            hi=tuple(r[f"hi{k}"] for k in range(SCORE_BINS + 1)),
        )
    return out


def _quantile_score(value: Column, edges: Edges) -> Column:
    above = [F.when(value.cast(_EXACT) > F.lit(edges.lo[k]).cast(_EXACT), 1).otherwise(0) for k in range(1, SCORE_BINS)]
    total = F.lit(1)
    for a in above:
        total = total + a
    return F.when(value.isNotNull(), total)


def _rank_score(rank: Column, n: int) -> Column:
    if n == 1:
        return F.lit(3)
    # ceil(5 (rank - 1) / (n - 1)) in integer arithmetic, floored at 1.
    num = F.lit(SCORE_BINS) * (rank - 1)
    return F.greatest(F.lit(1), ((num + F.lit(n - 2)) / F.lit(n - 1)).cast("long")).cast("int")


def add_scores(
    df: DataFrame,
    specs: Sequence[tuple[str, str, bool]],
    key: str = "customer_id",
) -> DataFrame:
    """Add 1..5 score columns.  ``specs`` are ``(metric column, score column, reversed)``.

    The edges of all metrics come from one pass; each metric that needs the rank fallback adds
    one distributed ranking of (value, key).
    """
    edges = quantile_edges(df, [m for m, _, _ in specs])
    out = df
    for metric, score_col, reverse in specs:
        e = edges.get(metric)
        if e is None:  # no non-null values at all
            out = out.withColumn(score_col, F.lit(None).cast("int"))
            continue
        if not e.tied:
            score = _quantile_score(F.col(metric), e)
            out = out.withColumn(score_col, (F.lit(SCORE_BINS + 1) - score if reverse else score).cast("int"))
            continue
        ranked = global_rank(
            out.where(F.col(metric).isNotNull()).select(key, metric), [metric, key], "_rank"
        ).select(key, _rank_score(F.col("_rank"), e.n).alias("_score"))
        score = F.lit(SCORE_BINS + 1) - F.col("_score") if reverse else F.col("_score")
        out = out.join(ranked, key, "left").withColumn(score_col, score.cast("int")).drop("_score")
    return out


def segment_label(score: Column) -> Column:
    """VIP at 12 or more, Loyal at 8, Regular at 5, otherwise At Risk."""
    return band(score, SEGMENT_RULES, SEGMENT_DEFAULT)


def rfm_segments(metrics: DataFrame) -> DataFrame:
    """Scores, their 3..15 sum and the segment for every row of an ``rfm_metrics`` table."""
    scored = add_scores(
        metrics,
        [("recency", "r_score", True), ("frequency", "f_score", False), ("monetary", "m_score", False)],
    )
    total = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    return scored.select(
        "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        total.alias("rfm_score"), segment_label(total).alias("segment"),
    )
