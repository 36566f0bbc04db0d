"""Inventories and profiles of whole tables against pandas."""

import pandas as pd

from quarry.operators.profiling import as_category
from quarry.sources import inventory
from tests.support import data_dir


def test_column_inventory_brute_force(spark):
    base = data_dir("sf0.001")
    got = {(r.table_name, r.column_name): (r.position, r.null_count) for r in inventory.column_inventory_query(spark, base).collect()}
    expect = {}
    for name in inventory.COLUMN_INVENTORY_TABLES:
        table = pd.read_parquet(f"{base}/{name}.parquet")
        expect |= {(name, c): (i, int(table[c].isna().sum())) for i, c in enumerate(table.columns)}
    assert got == expect


def test_numeric_profile_brute_force(spark):
    base = data_dir("sf0.001")
    got = {(r.table_name, r.column_name): r for r in inventory.table_numeric_profile(spark, base).collect()}
    assert ("passengers", "pclass") not in got and ("passengers", "age") in got
    for (name, column), row in got.items():
        values = pd.read_parquet(f"{base}/{name}.parquet", columns=[column])[column].astype(float)
        kept = values.dropna()
        assert (row.n, row.nulls) == (len(kept), len(values) - len(kept))
        expect = [kept.mean(), kept.std(), kept.min(), *kept.quantile([0.25, 0.5, 0.75]), kept.max()]
        found = pd.Series([row.mean, row.sd, row["min"], row.q25, row.q50, row.q75, row["max"]], dtype=float)
        pd.testing.assert_series_equal(found, pd.Series(expect, dtype=float), rtol=1e-9)


def test_numeric_profile_of_odd_columns(spark):
    odd = spark.createDataFrame([(1, float("nan"), None, 1), (3, 2.0, None, 2)], "a int, b double, c long, code int")
    tables = {"odd": as_category(odd, "code"), "empty": odd.select("a").where("false"), "texts": odd.selectExpr("'x' AS t")}
    got = {(r.table_name, r.column_name): (r.n, r.nulls, r.sd is None, r.q50) for r in inventory.numeric_profile(tables).collect()}
    assert got == {("odd", "a"): (2, 0, False, 2.0), ("odd", "b"): (1, 1, True, 2.0), ("odd", "c"): (0, 2, True, None), ("empty", "a"): (0, 0, True, None)}
    assert inventory.numeric_profile({"texts": tables["texts"]}).count() == 0
