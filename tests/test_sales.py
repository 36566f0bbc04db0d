"""Sales pivots and trends against reference SQL, plus the date rule on odd texts."""

import datetime as dt

import pytest

from quarry.functions.dates import parse_mdy
from quarry.plans import sales

CASES = [
    (sales.sales_clean, sales.CLEAN_SQL),
    (sales.sales_by_subcategory, sales.BY_SUBCATEGORY_SQL),
    (sales.sales_profit_by_discount, sales.PROFIT_BY_DISCOUNT_SQL),
    (sales.sales_units_by_category, sales.UNITS_BY_CATEGORY_SQL),
    (sales.sales_monthly, sales.MONTHLY_SQL),
    (sales.sales_monthly_growth, sales.MONTHLY_GROWTH_SQL),
    (sales.sales_category_monthly_growth, sales.CATEGORY_MONTHLY_GROWTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, base, query, sql):
    from tests.support import assert_same

    assert_same(query(spark, base), sql, base)


def test_date_rule(spark):
    texts = ["7/1/2021", " 07/01/2021\t", "2021-07-01", "13/25/2021", "2/30/2021", "", "TBD", None, "1/2/21"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_mdy("t").alias("d")).collect()]
    assert got == [dt.date(2021, 7, 1), dt.date(2021, 7, 1), None, None, None, None, None, None, None]


def test_growth_example(spark):
    from quarry.operators.ranking import period_growth

    m = spark.createDataFrame(
        [("2020-01", 100.0), ("2020-02", 150.0), ("2020-03", 0.0), ("2020-04", 50.0), ("2020-06", 60.0)], "m string, r double"
    )
    got = [r.growth_pct for r in period_growth(m, "m", "r").orderBy("m").collect()]
    assert got == [None, 50.0, -100.0, None, None]
