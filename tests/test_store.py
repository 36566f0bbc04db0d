"""Store reports against reference SQL run by DuckDB on the same tables."""

from decimal import Decimal as D

import pytest

from quarry.plans import store

CASES = [
    (store.store_top_products, store.TOP_PRODUCTS_SQL),
    (store.store_revenue_by_country, store.REVENUE_BY_COUNTRY_SQL),
    (store.store_monthly_revenue, store.MONTHLY_REVENUE_SQL),
    (store.store_monthly_growth, store.MONTHLY_GROWTH_SQL),
    (store.store_top_tracks_with_artist, store.TOP_TRACKS_WITH_ARTIST_SQL),
    (store.store_best_seller_by_country, store.BEST_SELLER_BY_COUNTRY_SQL),
    (store.store_genre_revenue_by_country, store.GENRE_REVENUE_BY_COUNTRY_SQL),
    (store.store_tables_load, store.TABLES_LOAD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, base, query, sql):
    from tests.support import assert_same

    assert_same(query(spark, base), sql, base)


def test_best_seller_keeps_ties(spark):
    # Two tracks with the same revenue in one country both lead; a null country is its own group.
    lines = spark.createDataFrame(
        [(1, 10, 1, D("2.00"), 1), (2, 10, 2, D("1.50"), 2), (3, 11, 3, D("5.00"), 1), (4, 12, 1, D("1.00"), 1)],
        "invoice_line_id long, invoice_id long, track_id long, unit_price decimal(10,2), quantity long",
    )
    invoices = spark.createDataFrame(
        [(10, 100, None, None, None, None), (11, 101, None, None, None, None), (12, 102, None, None, None, None)],
        "invoice_id long, customer_id long, invoice_date timestamp_ntz, billing_city string, "
        "billing_country string, total decimal(10,2)",
    )
    customers = spark.createDataFrame(
        [(100, "A"), (101, None), (102, "A")], "customer_id long, country string"
    )
    tracks = spark.createDataFrame([(1, "x"), (2, "x"), (3, "z")], "track_id long, name string")
    out = store.best_seller_by_country_from(lines, invoices, customers, tracks).collect()
    got = sorted((r.country or "", r.track_id, str(r.revenue), r.rank) for r in out)
    assert got == [("", 3, "5.00", 1), ("A", 1, "3.00", 1), ("A", 2, "3.00", 1)]


def test_keys_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(store, "KEYS_PER_TASK", 10)
    frame = spark.createDataFrame([(i % 90,) for i in range(94)] + [(None,)], "k long")
    keys = store.distinct_keys(frame, "k")
    assert keys.rdd.getNumPartitions() == 10
    assert {r.k for r in keys.collect()} == {None, *range(90)} and keys.count() == 91
