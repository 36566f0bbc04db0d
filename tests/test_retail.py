"""Returns, baskets, cohorts, clusters, repurchase, order dimensions and invoice checks."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from quarry.plans import jobs, retail, rfm, sales, store
from tests.support import assert_same, duck_rows

CASES = [
    (retail.retail_bought_together, retail.BOUGHT_TOGETHER_SQL),
    (retail.retail_cohort_retention, retail.COHORT_RETENTION_SQL),
    (store.store_invoice_reconciliation, store.INVOICE_RECONCILIATION_SQL),
    (jobs.retail_returns_job, retail.MATCHED_RETURNS_SQL),
    (jobs.sales_star_schema_job, sales.STAR_FACTS_SQL),
]
LINES = "invoice_no string, stock_code string, quantity long, invoice_date timestamp_ntz, unit_price decimal(10,2), customer_id long"


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, base, query, sql):
    assert_same(query(spark, base), sql, base)


def lines_of(spark, rows):
    """Retail lines from (invoice, product, quantity, day of 2024 with fraction, customer)."""
    start = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, s, q, start + dt.timedelta(days=d), Decimal(2), c) for i, s, q, d, c in rows], LINES)


def test_returns_take_the_latest_purchase(spark):
    rows = [("2", "x", 5, 0, 1), ("1", "x", 1, 4, 1), ("3", "x", 1, 4, 1), ("C4", "x", -1, 5.5, 1), ("C5", "x", -1, 4, 1), ("C6", "y", -1, 9, 1), ("C7", "x", -1, 9, None)]
    expected = {("C4", "1", 1), ("C5", "1", 0), ("C6", None, None), ("C7", None, None)}
    for later in ([], [("9", "x", 1, 20, 1), ("9", "y", 1, 9.5, 1)]):  # later purchases change no match
        found = retail.matched_returns_from(lines_of(spark, rows + later)).collect()
        assert {(r.invoice_no, r.purchase_invoice_no, r.days_to_return) for r in found} == expected
    rates = {r.stock_code: tuple(r)[1:] for r in retail.return_rates_from(lines_of(spark, rows)).collect()}
    assert rates == {"x": (7, 3, 3 / 7), "y": (0, 1, None)}


def test_pairs_of_a_few_baskets(spark):
    rows = [(b, s, 1, 0, None) for b, basket in enumerate(["xy", "xyy", "x", "z"]) for s in basket] + [("C9", "x", -1, 0, None), ("C9", "z", -1, 0, None)]
    found = retail.bought_together_from(lines_of(spark, [(str(i), *r) for i, *r in rows])).collect()
    assert [tuple(r) for r in found] == [("x", "y", 2, 0.5, pytest.approx(2 / 3), 1.0, pytest.approx(4 / 3))]


def test_months_without_returns_are_zeros(spark):
    rows = [("1", "x", 1, 0, 1), ("2", "x", 1, 65, 1), ("3", "x", 1, 9, 2), ("3", "x", 1, 9, 2)]
    found = retail.cohort_retention_from(lines_of(spark, rows)).orderBy("months_since").collect()
    assert [tuple(r) for r in found] == [("2024-01", 0, 2, 2, 100.0), ("2024-01", 1, 2, 0, 0.0), ("2024-01", 2, 2, 1, 50.0)]


def test_clusters_are_as_good_as_many_starts(spark, base):
    metrics = rfm.rfm_metrics_query(spark, base)
    rows = retail.clusters_from(metrics).collect()
    assert {tuple(r)[:-1] for r in rows} == {tuple(r) for r in metrics.collect()}
    x = np.array([[math.log(r.recency), math.log(r.frequency), math.log1p(max(0, r.monetary))] for r in rows])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    cluster = np.array([r.cluster for r in rows])
    centres = np.array([x[cluster == c].mean(axis=0) for c in (1, 2, 3, 4)])
    distance = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert (distance.argmin(axis=1) + 1 != cluster).mean() <= 0.01
    points = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(spark.createDataFrame(x.tolist(), "a double, b double, c double")).cache()
    lowest = min(KMeans(k=4, seed=100 + s, initMode="random").fit(points).summary.trainingCost for s in range(20))
    assert distance[np.arange(len(x)), cluster - 1].sum() <= 1.05 * lowest
    spend = [np.mean([float(r.monetary) for r in rows if r.cluster == c]) for c in (1, 2, 3, 4)]
    assert spend == sorted(spend, reverse=True)


def area_under_curve(score: dict, label: dict) -> float:
    """How often a customer with label 1 has the higher score; ties count half."""
    ranks = {s: i for i, s in enumerate(sorted(set(score.values())))}
    zeros, ones = (np.bincount([ranks[score[c]] for c in score if label[c] == k], minlength=len(ranks)) for k in (0, 1))
    return float((ones * (np.cumsum(zeros) - zeros / 2)).sum() / (ones.sum() * zeros.sum()))


def test_repurchase_predictions(spark, base):
    lines = rfm.retail_lines(spark, base)
    rows = retail.repurchase_predictions_from(lines).collect()
    score, label = {r.customer_id: r.p_repurchase for r in rows}, {r.customer_id: r.repurchased for r in rows}
    _, expected = duck_rows("""WITH p AS (SELECT *, invoice_date <= (SELECT max(invoice_date) - INTERVAL 90 DAY FROM purchase_lines) AS old
        FROM purchase_lines WHERE invoice_no NOT LIKE 'C%' AND customer_id IS NOT NULL)
        SELECT customer_id, count(DISTINCT invoice_no) FILTER (old), CAST(bool_or(NOT old) AS INT) FROM p GROUP BY 1 HAVING bool_or(old)""", base)
    assert label == {c: later for c, _, later in expected} and len(rows) == len(label)
    assert all(0 <= p <= 1 for p in score.values())
    assert area_under_curve(score, label) >= area_under_curve({c: n for c, n, _ in expected}, label) - 0.03
    # Without the lines after the cutoff, but for one that keeps it in place, all predictions are the same.
    last = lines.select(F.max("invoice_date")).scalar()
    earlier = lines.where((F.col("invoice_date") <= last - F.expr("INTERVAL '90' DAY")) | (F.col("invoice_date") == last))
    again = {r.customer_id: r.p_repurchase for r in retail.repurchase_predictions_from(earlier).collect()}
    assert again == pytest.approx(score, abs=1e-6)


def test_dimensions_hold_every_id_once(spark, base, tmp_path):
    lines = sales.order_lines(spark, base)
    seen = []
    for raw in (lines, lines.union(lines.limit(500))):
        facts = sorted(tuple(r) for r in jobs.sales_star_schema(raw, str(tmp_path)).select("row_id", "order_date", "product_name").collect())
        found = spark.read.parquet(f"{tmp_path}/order_lines")
        for name, key in (("products", "product_id"), ("customers", "customer_id"), ("orders", "order_id")):
            ids = [r[key] for r in spark.read.parquet(f"{tmp_path}/{name}").collect()]
            assert len(ids) == len(set(ids)) and set(ids) == {r[key] for r in found.select(key).distinct().collect()}
        seen.append(facts)
    assert seen[0] == seen[1]  # repeated rows change nothing
