"""Customer value analysis against reference SQL and hand-checked small inputs."""

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest

from quarry.operators.scoring import add_scores, rfm_metrics
from quarry.plans import rfm

CASES = [
    (rfm.rfm_metrics_query, rfm.METRICS_SQL),
    (rfm.rfm_top_recent, rfm.TOP_RECENT_SQL),
    (rfm.rfm_top_frequent, rfm.TOP_FREQUENT_SQL),
    (rfm.rfm_top_spenders, rfm.TOP_SPENDERS_SQL),
    (rfm.rfm_correlation, rfm.CORRELATION_SQL),
    (rfm.rfm_segments_query, rfm.SEGMENTS_SQL),
    (rfm.rfm_segments_year, rfm.SEGMENTS_YEAR_SQL),
    (rfm.rfm_segment_shares, rfm.SEGMENT_SHARES_SQL),
    (rfm.rfm_score_grid, rfm.SCORE_GRID_SQL),
    (rfm.rfm_recency_box, rfm.RECENCY_BOX_SQL),
    (rfm.rfm_spend_by_segment, rfm.SPEND_BY_SEGMENT_SQL),
    (rfm.rfm_histograms, rfm.HISTOGRAMS_SQL),
    (rfm.rfm_segment_transitions, rfm.SEGMENT_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, base, query, sql):
    from tests.support import assert_same

    assert_same(query(spark, base), sql, base)


def _scores(spark, values, reverse=False):
    df = spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(values)], "customer_id long, v double")
    out = add_scores(df, [("v", "s", reverse)]).orderBy("customer_id").collect()
    return [r.s for r in out]


def test_quantile_branch(spark):
    assert _scores(spark, range(1, 11)) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_rank_branch_when_edges_tie(spark):
    assert _scores(spark, [1, 1, 1, 1, 1, 2, 9]) == [1, 1, 2, 3, 4, 5, 5]
    assert _scores(spark, [1, 1, 1, 1, 1, 2, 9], reverse=True) == [5, 5, 4, 3, 2, 1, 1]


def test_single_customer_scores_three(spark):
    assert _scores(spark, [42]) == [3]


def test_recency_anchor_includes_lines_without_customer(spark):
    lines = spark.createDataFrame(
        [(1, "A1", dt.datetime(2020, 1, 9, 20), D("2.00"), 1), (None, "A2", dt.datetime(2020, 1, 10, 8), D("1.00"), 1)],
        "customer_id long, invoice_no string, invoice_date timestamp_ntz, unit_price decimal(10,2), quantity long",
    )
    out = rfm_metrics(lines, "customer_id", "invoice_no", "invoice_date", lines.quantity * lines.unit_price).collect()
    assert [(r.customer_id, r.recency, r.frequency, str(r.monetary)) for r in out] == [(1, 1, 1, "2.00")]


def test_density_matches_direct_sum(spark, base):
    dens = rfm.rfm_recency_density(spark, base).orderBy("point").collect()
    rec = np.array([r.recency for r in rfm.rfm_metrics_query(spark, base).select("recency").collect()], dtype=float)
    n, h = len(rec), rec.std(ddof=1) * len(rec) ** -0.2
    grid = np.linspace(rec.min() - 3 * h, rec.max() + 3 * h, 200)
    expect = np.exp(-0.5 * ((grid[:, None] - rec[None, :]) / h) ** 2).sum(axis=1) / (n * h * np.sqrt(2 * np.pi))
    assert len(dens) == 200
    assert np.allclose([r.x for r in dens], grid)
    assert np.allclose([r.density for r in dens], expect, rtol=1e-9)
    assert abs(np.trapezoid(expect, grid) - 1) < 0.05


def test_approx_scores_within_bound(spark, base):
    exact = {r.customer_id: r for r in rfm.rfm_segments_query(spark, base).collect()}
    approx = rfm.rfm_scores_approx(spark, base).collect()
    assert len(approx) == len(exact)
    for col in ("r_score", "f_score", "m_score"):
        diffs = [abs(getattr(r, col) - getattr(exact[r.customer_id], col)) for r in approx]
        assert max(diffs) <= 1
        assert sum(diffs) <= 0.02 * len(diffs)


def test_distinct_approx_close_to_exact(spark, base):
    from tests.support import duck_rows

    got = {(r.country, r.month): (r.customers, r.invoices) for r in rfm.retail_distinct_customers_approx(spark, base).collect()}
    _, rows = duck_rows(
        "SELECT country, strftime(invoice_date, '%Y-%m'), count(DISTINCT customer_id), count(DISTINCT invoice_no) "
        "FROM purchase_lines GROUP BY 1, 2", base,
    )
    assert len(rows) == len(got)
    for country, month, cust, inv in rows:
        for est, true in zip(got[(country, month)], (cust, inv)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def test_distinct_approx_at_every_size(spark):
    from pyspark.sql import functions as F

    sizes = {"a": 1, "b": 50, "c": 99, "d": 100_000}
    rows = spark.sql("select 'f' as k, cast(null as bigint) as v")
    for k, n in sizes.items():
        rows = rows.union(spark.range(n).select(F.lit(k), F.col("id") * 7919))
    got = {r.k: r.n for r in rfm.approx_distinct_by(rows.union(rows), ["k"], {"n": "v"}).collect()}
    assert got.pop("f") == 0
    for k, n in sizes.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n
