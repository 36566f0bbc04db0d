"""Customer value analysis of online-retail invoice lines: recency, frequency, monetary.

Every stored line counts (cancellations, zero or negative prices and repeated lines included);
lines without a customer only move the anchor.  Results are per-customer tables and small
summaries of them.  Functions named after an analysis take ``(spark, base)`` where ``base`` is
the folder holding the input tables; the ``*_from`` variants take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.distributions import box_stats, density, histogram, to_long
from quarry.operators.profiling import correlation_matrix
from quarry.operators.ranking import top_k
from quarry.operators.scoring import SEGMENT_ORDER, rfm_metrics, rfm_segments, segment_label
from quarry.session import materialize
from quarry.sources.tables import read_table

METRICS = ["recency", "frequency", "monetary"]

# Marketing action per segment, used when the caller gives no table of their own.
DEFAULT_ACTIONS = [
    ("VIP", "exclusive rewards"),
    ("Loyal", "loyalty discount"),
    ("Regular", "limited-time promotion"),
    ("At Risk", "win-back offer"),
]


def retail_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "purchase_lines")


def metrics_from(lines: DataFrame) -> DataFrame:
    """Per-customer metrics of retail lines (see ``quarry.operators.scoring.rfm_metrics``)."""
    return rfm_metrics(
        lines, "customer_id", "invoice_no", "invoice_date", F.col("quantity") * F.col("unit_price")
    )


def segments_from(lines: DataFrame) -> DataFrame:
    """Scores and segments per customer.  The metrics are written once to the checkpoint
    folder, because the quantile edges and the scores both read them."""
    return rfm_segments(materialize(metrics_from(lines)))


def rfm_metrics_query(spark: SparkSession, base: str) -> DataFrame:
    return metrics_from(retail_lines(spark, base))


def rfm_top_recent(spark: SparkSession, base: str) -> DataFrame:
    m = metrics_from(retail_lines(spark, base))
    return top_k(m, [F.col("recency").asc(), F.col("customer_id").asc()], 10).select(
        "rank", "customer_id", "recency", "last_purchase"
    )


def rfm_top_frequent(spark: SparkSession, base: str) -> DataFrame:
    m = metrics_from(retail_lines(spark, base))
    return top_k(m, [F.col("frequency").desc(), F.col("customer_id").asc()], 10).select(
        "rank", "customer_id", "frequency"
    )


def rfm_top_spenders(spark: SparkSession, base: str) -> DataFrame:
    m = metrics_from(retail_lines(spark, base))
    return top_k(m, [F.col("monetary").desc(), F.col("customer_id").asc()], 10).select(
        "rank", "customer_id", "monetary"
    )


def rfm_histograms(spark: SparkSession, base: str) -> DataFrame:
    m = metrics_from(retail_lines(spark, base))
    return histogram(to_long(m, METRICS), "metric", "value", 30)


def rfm_recency_box(spark: SparkSession, base: str) -> DataFrame:
    m = metrics_from(retail_lines(spark, base))
    return box_stats(to_long(m, ["recency"]), [], "value")


def rfm_recency_density(spark: SparkSession, base: str) -> DataFrame:
    m = metrics_from(retail_lines(spark, base))
    return density(to_long(m, ["recency"]), "value", 200)


def rfm_correlation(spark: SparkSession, base: str) -> DataFrame:
    m = metrics_from(retail_lines(spark, base))
    return correlation_matrix(m, METRICS)


def rfm_segments_query(spark: SparkSession, base: str) -> DataFrame:
    return segments_from(retail_lines(spark, base))


def rfm_segments_year(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Segments computed on one calendar year of lines, with that subset's own anchor.

    The year filter is a range predicate on the timestamp, so it reaches the Parquet scan.
    """
    lines = retail_lines(spark, base)
    start = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    in_year = lines.where((F.col("invoice_date") >= start) & (F.col("invoice_date") < end))
    return segments_from(in_year)


def segment_shares_from(segments: DataFrame) -> DataFrame:
    """Four rows in fixed order VIP, Loyal, Regular, At Risk with customers and percent."""
    counts = segments.agg(
        *[F.count_if(F.col("segment") == s).alias(f"_{i}") for i, s in enumerate(SEGMENT_ORDER)],
        F.count(F.lit(1)).alias("_all"),
    )
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(s).alias("segment"), F.col(f"_{i}").alias("customers"))
            for i, s in enumerate(SEGMENT_ORDER)]
    return counts.select(F.explode(F.array(*rows)).alias("_r"), "_all").select(
        F.col("_r.position").cast("int").alias("position"),
        "_r.segment",
        F.col("_r.customers").cast("bigint").alias("customers"),
        F.try_divide(F.col("_r.customers") * F.lit(100.0), F.col("_all").cast("double")).alias("pct"),
    )


def score_grid_from(segments: DataFrame) -> DataFrame:
    """Customers on the full 5 x 5 grid of recency score by frequency score, zeros included."""
    counts = segments.groupBy("r_score", "f_score").agg(F.count(F.lit(1)).alias("customers"))
    one_to_five = F.sequence(F.lit(1), F.lit(5))
    grid = (
        counts.sparkSession.range(1)
        .select(F.explode(one_to_five).alias("r_score"))
        .select("r_score", F.explode(one_to_five).alias("f_score"))
    )
    return grid.join(counts, ["r_score", "f_score"], "left").select(
        F.col("r_score").cast("int"), F.col("f_score").cast("int"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
    )


def rfm_segment_shares(spark: SparkSession, base: str) -> DataFrame:
    return segment_shares_from(segments_from(retail_lines(spark, base)))


def rfm_score_grid(spark: SparkSession, base: str) -> DataFrame:
    return score_grid_from(segments_from(retail_lines(spark, base)))


def rfm_spend_by_segment(spark: SparkSession, base: str) -> DataFrame:
    seg = segments_from(retail_lines(spark, base))
    long = seg.select("segment", F.col("monetary").cast("double").alias("value"))
    return box_stats(long, ["segment"], "value")


def segment_actions_from(segments: DataFrame, actions: DataFrame) -> DataFrame:
    """Each customer with the action of its segment (exact match), null when none matches.

    The action table is the caller's and may be large, so it is joined normally and Spark
    picks broadcast or a shuffle from its size; duplicate segments are collapsed first so the
    result keeps one row per customer.
    """
    one_per_segment = actions.groupBy("segment").agg(F.min("action").alias("action"))
    return segments.select("customer_id", "segment").join(one_per_segment, "segment", "left").select(
        "customer_id", "segment", "action"
    )


def rfm_segment_actions(spark: SparkSession, base: str, actions: DataFrame | None = None) -> DataFrame:
    if actions is None:
        actions = spark.createDataFrame(DEFAULT_ACTIONS, "segment string, action string")
    return segment_actions_from(segments_from(retail_lines(spark, base)), actions)


def approx_scores_from(metrics: DataFrame, relative_error: float = 0.0001) -> DataFrame:
    """Quintile scores from approximate edges (``percentile_approx``), without the rank fallback.

    Each edge's rank is within ``relative_error * N`` of the exact quantile's rank (well inside
    a 1% rank error), so a value can move at most one bin.  The sketch is a mergeable summary
    whose size depends on the accuracy, not on the number of customers.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    probs = [0.2, 0.4, 0.6, 0.8]
    edges = metrics.agg(*[
        F.percentile_approx(F.col(m).cast("double"), probs, accuracy).alias(m) for m in METRICS
    ])
    scored = metrics
    for m, col, reverse in [("recency", "r_score", True), ("frequency", "f_score", False), ("monetary", "m_score", False)]:
        arr = edges.select(m).scalar()
        s = F.lit(1)
        for k in range(4):
            s = s + F.when(F.col(m).cast("double") > arr[k], 1).otherwise(0)
        scored = scored.withColumn(col, (F.lit(6) - s if reverse else s).cast("int"))
    total = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    return scored.select(
        "customer_id", "r_score", "f_score", "m_score", total.alias("rfm_score"), segment_label(total).alias("segment")
    )


def rfm_scores_approx(spark: SparkSession, base: str) -> DataFrame:
    return approx_scores_from(metrics_from(retail_lines(spark, base)))


def approx_distinct_by(df: DataFrame, keys: list[str], targets: dict[str, str], log_entries: int = 14) -> DataFrame:
    """Approximate distinct counts per group in one pass.

    Every group has a theta sketch per target.  A sketch keeps up to ``2 ** log_entries`` hashes,
    so counts up to there are exact and larger ones have a standard error under one percent; a
    group holding a large share of rows costs no more memory than a small one.  ``targets`` maps
    output column to input column; null keys form their own group, null values are not counted.
    """
    counts = [
        F.coalesce(F.round(F.theta_sketch_estimate(F.theta_sketch_agg(src, log_entries))), F.lit(0)).cast("bigint").alias(out)
        for out, src in targets.items()
    ]
    return df.groupBy(*keys).agg(*counts)


def distinct_customers_approx_from(lines: DataFrame) -> DataFrame:
    """Approximate distinct customers and invoices per (country, month) of retail lines."""
    with_month = lines.select("country", F.date_format("invoice_date", "yyyy-MM").alias("month"), "customer_id", "invoice_no")
    return approx_distinct_by(with_month, ["country", "month"], {"customers": "customer_id", "invoices": "invoice_no"})


def retail_distinct_customers_approx(spark: SparkSession, base: str) -> DataFrame:
    return distinct_customers_approx_from(retail_lines(spark, base))


__all__ = [
    "approx_distinct_by", "approx_scores_from", "distinct_customers_approx_from", "metrics_from", "retail_distinct_customers_approx",
    "rfm_correlation", "rfm_histograms", "rfm_metrics_query", "rfm_recency_box", "rfm_recency_density",
    "rfm_score_grid", "rfm_scores_approx", "rfm_segment_actions", "rfm_segment_shares", "rfm_segments_query",
    "rfm_segments_year", "rfm_spend_by_segment", "rfm_top_frequent", "rfm_top_recent", "rfm_top_spenders",
    "score_grid_from", "segment_actions_from", "segment_shares_from", "segments_from",
]


def median_day(lines: DataFrame) -> F.Column:
    """The median calendar day of all invoice times (lower middle for an even count), as a
    scalar subquery; computed from exact order statistics of the days."""
    from quarry.operators.quantiles import order_statistics

    days = lines.select(F.to_date("invoice_date").alias("day"))
    return order_statistics(days, "day", {"mid": lambda n: F.floor((n - 1) / 2)}).select("mid").scalar()


def segment_transitions_from(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Customers per (segment in the earlier run, segment in the later run).

    Customers absent from the earlier run have a null ``from_segment``; customers only in the
    earlier run have a null ``to_segment``.  A full outer join on customer, then a count per
    segment pair (at most 5 x 5 rows).
    """
    a = earlier.select("customer_id", F.col("segment").alias("from_segment"))
    b = later.select("customer_id", F.col("segment").alias("to_segment"))
    return a.join(b, "customer_id", "full_outer").groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )


def rfm_segment_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Movement between segments: lines before the median invoice day versus all lines."""
    lines = retail_lines(spark, base)
    cut = median_day(lines).cast("timestamp_ntz")
    earlier = segments_from(lines.where(F.col("invoice_date") < cut))
    return segment_transitions_from(earlier, segments_from(lines))


# Reference SQL (DuckDB dialect) over views named like the input tables, used by the tests.
METRICS_SQL = """
WITH a AS (SELECT max(invoice_date) + INTERVAL 1 DAY AS anchor FROM purchase_lines)
SELECT customer_id, max(invoice_date) AS last_purchase,
       CAST((epoch_us(any_value(anchor)) - epoch_us(max(invoice_date))) // 86400000000 AS BIGINT) AS recency,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS monetary
FROM purchase_lines, a WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

TOP_RECENT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY recency, customer_id) AS INTEGER) AS rank, customer_id, recency, last_purchase
FROM ({METRICS_SQL}) ORDER BY recency, customer_id LIMIT 10
"""

TOP_FREQUENT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, customer_id) AS INTEGER) AS rank, customer_id, frequency
FROM ({METRICS_SQL}) ORDER BY frequency DESC, customer_id LIMIT 10
"""

TOP_SPENDERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS rank, customer_id, monetary
FROM ({METRICS_SQL}) ORDER BY monetary DESC, customer_id LIMIT 10
"""

CORRELATION_SQL = f"""
WITH m AS ({METRICS_SQL}), p AS (
  SELECT * FROM (VALUES ('recency'), ('frequency'), ('monetary')) a(col_a),
                (VALUES ('recency'), ('frequency'), ('monetary')) b(col_b)),
v AS (SELECT CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency,
             CAST(monetary AS DOUBLE) AS monetary FROM m)
SELECT col_a, col_b, CASE WHEN col_a = col_b THEN (CASE WHEN var_samp(x) > 0 THEN 1.0 END)
                          WHEN var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS r
FROM p, LATERAL (SELECT CASE col_a WHEN 'recency' THEN recency WHEN 'frequency' THEN frequency ELSE monetary END AS x,
                        CASE col_b WHEN 'recency' THEN recency WHEN 'frequency' THEN frequency ELSE monetary END AS y FROM v)
GROUP BY col_a, col_b
"""


def segments_sql(metrics_sql: str = METRICS_SQL) -> str:
    """Reference SQL for scores and segments over any metrics query with the standard columns."""

    def score(metric: str, reverse: bool) -> str:
        q = f"(SELECT quantile_cont(CAST({metric} AS DOUBLE), [0, 0.2, 0.4, 0.6000000000000001, 0.8, 1]) FROM m)"
        tied = " OR ".join(f"{q}[{k}] = {q}[{k + 1}]" for k in range(1, 6))
        quant = "1 + " + " + ".join(f"CAST(CAST({metric} AS DOUBLE) > {q}[{k}] AS INTEGER)" for k in range(2, 6))
        rank = f"row_number() OVER (ORDER BY {metric}, customer_id)"
        by_rank = f"(CASE WHEN n = 1 THEN 3 ELSE greatest(1, CAST(ceil(5.0 * ({rank} - 1) / (n - 1)) AS INTEGER)) END)"
        s = f"(CASE WHEN {tied} THEN {by_rank} ELSE {quant} END)"
        return f"CAST({'6 - ' + s if reverse else s} AS INTEGER)"

    return f"""
WITH m AS ({metrics_sql}), c AS (SELECT count(*) AS n FROM m),
s AS (SELECT customer_id, recency, frequency, monetary,
             {score('recency', True)} AS r_score, {score('frequency', False)} AS f_score,
             {score('monetary', False)} AS m_score FROM m, c)
SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
       CASE WHEN r_score + f_score + m_score >= 12 THEN 'VIP' WHEN r_score + f_score + m_score >= 8 THEN 'Loyal'
            WHEN r_score + f_score + m_score >= 5 THEN 'Regular' ELSE 'At Risk' END AS segment FROM s
"""


SEGMENTS_SQL = segments_sql()

SEGMENTS_YEAR_SQL = segments_sql(
    METRICS_SQL.replace("FROM purchase_lines)", "FROM purchase_lines WHERE year(invoice_date) = 2024)")
    .replace("FROM purchase_lines, a WHERE", "FROM purchase_lines, a WHERE year(invoice_date) = 2024 AND")
)

SEGMENT_SHARES_SQL = f"""
WITH s AS ({SEGMENTS_SQL}), l AS (SELECT * FROM (VALUES (1, 'VIP'), (2, 'Loyal'), (3, 'Regular'), (4, 'At Risk')) t(position, segment))
SELECT CAST(l.position AS INTEGER) AS position, l.segment, CAST(count(s.customer_id) AS BIGINT) AS customers,
       100.0 * count(s.customer_id) / nullif((SELECT count(*) FROM s), 0) AS pct
FROM l LEFT JOIN s ON s.segment = l.segment GROUP BY l.position, l.segment
"""

SCORE_GRID_SQL = f"""
WITH s AS ({SEGMENTS_SQL}), g AS (SELECT CAST(r AS INTEGER) AS r_score, CAST(f AS INTEGER) AS f_score
                                  FROM range(1, 6) a(r), range(1, 6) b(f))
SELECT g.r_score, g.f_score, CAST(count(s.customer_id) AS BIGINT) AS customers
FROM g LEFT JOIN s ON s.r_score = g.r_score AND s.f_score = g.f_score GROUP BY g.r_score, g.f_score
"""

RECENCY_BOX_SQL = f"""
WITH m AS (SELECT CAST(recency AS DOUBLE) AS v FROM ({METRICS_SQL})),
q AS (SELECT count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM m),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT CAST(n AS BIGINT) AS n, q1, median, q3,
       least(coalesce((SELECT min(v) FROM m WHERE v >= lf), q1), q1) AS whisker_lo,
       greatest(coalesce((SELECT max(v) FROM m WHERE v <= hf), q3), q3) AS whisker_hi,
       (SELECT CAST(count(*) AS BIGINT) FROM m WHERE v < lf OR v > hf) AS n_outliers
FROM f
"""

SPEND_BY_SEGMENT_SQL = f"""
WITH m AS (SELECT segment, CAST(monetary AS DOUBLE) AS v FROM ({SEGMENTS_SQL})),
q AS (SELECT segment, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM m GROUP BY segment),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.segment, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3,
       least(coalesce(min(v) FILTER (WHERE v >= lf), f.q1), f.q1) AS whisker_lo,
       greatest(coalesce(max(v) FILTER (WHERE v <= hf), f.q3), f.q3) AS whisker_hi,
       CAST(count(*) FILTER (WHERE v < lf OR v > hf) AS BIGINT) AS n_outliers
FROM f JOIN m ON m.segment = f.segment GROUP BY f.segment, f.n, f.q1, f.median, f.q3
"""

_MEDIAN_DAY_SQL = """(SELECT CAST(day AS TIMESTAMP) FROM (
    SELECT CAST(invoice_date AS DATE) AS day, row_number() OVER (ORDER BY CAST(invoice_date AS DATE)) - 1 AS pos,
           count(*) OVER () AS n FROM purchase_lines) WHERE pos = (n - 1) // 2)"""

SEGMENT_TRANSITIONS_SQL = f"""
WITH e AS ({segments_sql(METRICS_SQL.replace("FROM purchase_lines)", f"FROM purchase_lines WHERE invoice_date < {_MEDIAN_DAY_SQL})")
                         .replace("FROM purchase_lines, a WHERE", f"FROM purchase_lines, a WHERE invoice_date < {_MEDIAN_DAY_SQL} AND"))}),
l AS ({SEGMENTS_SQL})
SELECT e.segment AS from_segment, l.segment AS to_segment, CAST(count(*) AS BIGINT) AS customers
FROM e FULL OUTER JOIN l ON e.customer_id = l.customer_id GROUP BY 1, 2
"""

HISTOGRAMS_SQL = f"""
WITH m AS ({METRICS_SQL}),
l AS (SELECT 'recency' AS metric, CAST(recency AS DOUBLE) AS v FROM m UNION ALL
      SELECT 'frequency', CAST(frequency AS DOUBLE) FROM m UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM m),
s AS (SELECT metric, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM l GROUP BY metric),
e AS (SELECT metric, CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / 30) AS blo,
             CASE WHEN b = 30 THEN hi ELSE lo + b * ((hi - lo) / 30) END AS bhi FROM s, range(1, 31) t(b))
SELECT e.metric, e.bin, e.blo AS lo, e.bhi AS hi,
       CAST(count(l.v) AS BIGINT) AS n
FROM e LEFT JOIN l ON l.metric = e.metric AND l.v >= e.blo AND (l.v < e.bhi OR (e.bin = 30 AND l.v <= e.bhi))
GROUP BY e.metric, e.bin, e.blo, e.bhi
"""
