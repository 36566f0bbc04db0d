"""Property tests of the distributed operators against brute-force versions on small inputs."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.distributions import histogram
from quarry.operators.quantiles import exact_quantiles
from quarry.operators.ranking import global_rank
from quarry.operators.scoring import add_scores

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
# Small integers give many ties, which is where ranks and quantile edges go wrong.
VALUES = st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=40)


def _frame(spark, values, parts=3):
    rows = [(i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id long, v double").repartition(parts)


@SETTINGS
@given(values=VALUES)
def test_quantiles_match_numpy(spark, values):
    present = [v for v in values if v is not None]
    got = exact_quantiles(_frame(spark, values), "v", {"a": 0.25, "b": 0.5, "c": 0.9}).collect()[0]
    if not present:
        assert got.n is None or got.n == 0
        return
    expect = np.quantile(np.array(present, dtype=float), [0.25, 0.5, 0.9])
    assert got.n == len(present)
    assert np.allclose([got.a, got.b, got.c], expect)


@SETTINGS
@given(values=VALUES, parts=st.integers(1, 5))
def test_global_rank_is_sorted_order(spark, values, parts):
    df = _frame(spark, [0 if v is None else v for v in values], parts)
    got = sorted((r.rank, r.v, r.id) for r in global_rank(df, ["v", "id"]).collect())
    expect = sorted((v, i) for i, v in enumerate(float(0 if x is None else x) for x in values))
    assert [(r, v, i) for r, v, i in got] == [(k + 1, v, i) for k, (v, i) in enumerate(expect)]


@SETTINGS
@given(values=VALUES)
def test_histogram_counts_add_up(spark, values):
    long = _frame(spark, values).selectExpr("'m' AS metric", "v AS value")
    rows = histogram(long, "metric", "value", 7).collect()
    present = [v for v in values if v is not None]
    if present:
        assert len(rows) == 7 and sum(r.n for r in rows) == len(present)
        counts, _ = np.histogram(present, bins=7) if min(present) < max(present) else (None, None)
        if counts is not None:
            assert [r.n for r in sorted(rows, key=lambda r: r.bin)] == list(counts)
    else:
        assert rows == []


@SETTINGS
@given(values=st.lists(st.integers(0, 9), min_size=1, max_size=40))
def test_scores_are_monotonic(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "customer_id long, m long")
    out = sorted((r.m, r.customer_id, r.s) for r in add_scores(df, [("m", "s", False)]).collect())
    scores = [s for _, _, s in out]
    assert all(1 <= s <= 5 for s in scores)
    assert scores == sorted(scores)
