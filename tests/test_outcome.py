"""Passenger outcome analysis against reference SQL, plus feature rules on odd names."""

import pytest

from quarry.plans import outcome

CASES = [
    (outcome.outcome_imputed, outcome.IMPUTED_SQL),
    (outcome.outcome_features, outcome.FEATURES_SQL),
    (outcome.outcome_rates, outcome.RATES_SQL),
    (outcome.outcome_rate_sex_class, outcome.RATE_SEX_CLASS_SQL),
    (outcome.outcome_describe_numeric, outcome.DESCRIBE_NUMERIC_SQL),
    (outcome.outcome_null_counts, outcome.NULL_COUNTS_SQL),
    (outcome.outcome_correlation, outcome.CORRELATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, base, query, sql):
    from tests.support import assert_same

    assert_same(query(spark, base), sql, base)


def test_title_and_family_rules(spark):
    # Names are made up for the test.
    rows = [
        (1, 1, 1, "Doe, Mlle. A", "female", None, 0, 0, "t", 7.25, None, "S"),
        (2, 0, 3, "Roe, the Countess. B", "female", 30.0, 1, 2, "t", None, "C1 C2", None),
        (3, 0, 3, "Poe, Nobody", "male", 40.0, 4, 1, "t", 0.125, "D", "Q"),
    ]
    df = outcome.features_from(outcome.imputed_from(outcome.passengers_frame(spark, rows)))
    got = {r.passenger_id: r for r in df.collect()}
    assert (got[1].title, got[2].title, got[3].title) == ("Miss", "Rare", None)
    assert (got[1].family_group, got[2].family_group, got[3].family_group) == ("Single", "Small", "Large")
    assert got[1].age == 35.0 and got[2].embarked == "Q"
    assert (got[1].fare_display, got[2].fare_display, got[3].fare_display) == ("GBP 7.25", None, "GBP 0.13")
    assert (got[1].has_cabin, got[2].has_cabin) == (0, 1)


def test_describe_all_covers_every_column(spark, base):
    out = {r.column_name: r for r in outcome.outcome_describe_all(spark, base).collect()}
    assert set(out) == {"passenger_id", "survived", "pclass", "name", "sex", "age", "sib_sp", "parch", "ticket",
                        "fare", "cabin", "embarked", "title", "family_size", "family_group", "has_cabin", "fare_display"}
    assert out["pclass"].mean is None and out["pclass"].top in {"1", "2", "3"}
    assert out["age"].unique is None and out["age"].q50 is not None


def test_describe_all_matches_pandas(spark, base):
    import numpy as np

    rows = outcome.enriched(spark, base).toPandas()
    got = {r.column_name: r for r in outcome.outcome_describe_all(spark, base).collect()}
    for col in rows.columns:
        values = rows[col].dropna()
        r = got[col]
        assert r.n == len(values), col
        if col in outcome.NUMERIC:
            v = values.astype(float).to_numpy()
            assert np.isclose(r.mean, v.mean()) and np.isclose(r.q50, np.quantile(v, 0.5)), col
            assert r.unique is None and r.top is None
        else:
            text = values.astype(str)
            counts = text.value_counts()
            best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[0]
            assert (r.unique, r.top, r.freq) == (len(counts), best[0], best[1]), col
            assert r.mean is None


def test_numeric_columns_follow_the_schema(spark, base):
    from quarry.operators.profiling import numeric_columns

    assert numeric_columns(outcome.enriched(spark, base)) == outcome.NUMERIC  # the class is marked as a category
