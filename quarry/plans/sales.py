"""Superstore sales: typed order dates, category pivots with subtotals, monthly trend and growth.

Dates arrive as text in mixed forms.  Only strict month/day/four-digit-year text (after
stripping blanks) parses; anything else is null and, in the job, goes to a quarantine table.
Pivots use ``rollup`` so subtotals and the grand total come from the same aggregation as the
detail rows (one shuffle, partial aggregation per task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import month_key, parse_mdy
from quarry.operators.ranking import period_growth
from quarry.session import materialize
from quarry.sources.tables import read_table

_REVENUE = "decimal(38,4)"
FACT_COLUMNS = ["row_id", "order_id", "order_date", "ship_date", "customer_id", "product_id", "product_name", "sales", "quantity", "discount", "profit"]


def order_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_lines")


def clean_from(lines: DataFrame) -> DataFrame:
    """Every stored line with typed order and ship dates and the ``yyyy-MM`` order month."""
    order_date = parse_mdy("order_date")
    return lines.select(
        "row_id", "order_id",
        order_date.alias("order_date"),
        parse_mdy("ship_date").alias("ship_date"),
        month_key(order_date).alias("order_month"),
        "category", "sub_category", "sales", "quantity",
    )


def by_subcategory_from(lines: DataFrame) -> DataFrame:
    """Revenue per (category, sub-category) with category subtotals and a grand total.

    ``level`` is Spark's grouping id: 0 detail, 1 category subtotal, 3 grand total.
    """
    return lines.rollup("category", "sub_category").agg(
        F.grouping_id().cast("int").alias("level"), F.sum("sales").cast(_REVENUE).alias("revenue")
    ).select("category", "sub_category", "level", "revenue")


def profit_by_discount_from(lines: DataFrame) -> DataFrame:
    """Lines, revenue, profit and margin per (category, sub-category, discount); no margin without revenue."""
    revenue, profit = F.sum("sales").cast(_REVENUE), F.sum("profit").cast(_REVENUE)
    totals = lines.groupBy("category", "sub_category", "discount").agg(
        F.count("*").alias("lines"), revenue.alias("revenue"), profit.alias("profit")
    )
    margin = 100 * F.col("profit").cast("double") / F.nullif(F.col("revenue").cast("double"), F.lit(0.0))
    return totals.withColumn("discount", F.col("discount").cast("decimal(4,2)")).withColumn("margin_pct", margin)


def sales_profit_by_discount(spark: SparkSession, base: str) -> DataFrame:
    """Where discounts turn profit into loss."""
    return profit_by_discount_from(order_lines(spark, base))


def units_by_category_from(lines: DataFrame) -> DataFrame:
    """Units per category plus one grand-total row (category null, is_total true)."""
    return lines.rollup("category").agg(
        (F.grouping_id() == 1).alias("is_total"), F.sum("quantity").cast("bigint").alias("units")
    ).select("category", "is_total", "units")


def _settled(lines: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per ``key`` with the most frequent non-null value of each column, ties to the smallest.

    Values are counted per key before one is chosen, so a key with very many lines stays spread over tasks.
    """
    each = lines.select(key, F.posexplode(F.array(*[F.struct(F.col(c).cast("string").alias("value")) for c in columns])).alias("at", "held"))
    counts = each.groupBy(key, "at", F.col("held.value").alias("value")).agg(F.count("*").alias("n"))
    best = lambda i: F.min(F.when((F.col("at") == i) & F.col("value").isNotNull(), F.struct((-F.col("n")).alias("n"), "value")))["value"]
    return counts.groupBy(key).agg(*[best(i).cast(lines.schema[c].dataType).alias(c) for i, c in enumerate(columns)])


def star_schema_from(lines: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(fact table, dimensions by name) of order lines, with one row per distinct ``row_id``.

    Copies of a row_id are settled to one row, always the same.  What belongs to a product, customer or order has one
    value in its dimension: the most frequent among its lines, ties to the smallest.  Facts take the order's date and
    the product's name from there.
    """
    columns = [c for c in lines.columns if c != "row_id"]
    one = lines.groupBy("row_id").agg(F.min(F.struct(*columns)).alias("line")).select("row_id", "line.*")
    one = materialize(one.withColumns({"order_date": parse_mdy("order_date"), "ship_date": parse_mdy("ship_date")}))
    dimensions = {
        "products": _settled(one, "product_id", ["product_name", "category", "sub_category"]),
        "customers": _settled(one, "customer_id", ["customer_name", "segment"]),
        "orders": _settled(one, "order_id", ["order_date", "customer_id", "ship_mode", "country", "city", "state", "postal_code", "region"]),
    }
    dimensions = {name: materialize(table) for name, table in dimensions.items()}
    # Null-safe, so that lines without an id keep their place.
    products = dimensions["products"].select(F.col("product_id").alias("_product"), "product_name")
    orders = dimensions["orders"].select(F.col("order_id").alias("_order"), "order_date")
    facts = one.drop("product_name", "order_date").join(products, F.col("product_id").eqNullSafe(F.col("_product"))).join(orders, F.col("order_id").eqNullSafe(F.col("_order")))
    return facts.select(*FACT_COLUMNS), dimensions


def monthly_from(clean: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Revenue per order month (optionally per extra keys); unparsed dates are left out."""
    by = by or []
    return (
        clean.where(F.col("order_month").isNotNull())
        .groupBy(*by, "order_month")
        .agg(F.sum("sales").cast(_REVENUE).alias("revenue"))
    )


def sales_clean(spark: SparkSession, base: str) -> DataFrame:
    return clean_from(order_lines(spark, base))


def sales_by_subcategory(spark: SparkSession, base: str) -> DataFrame:
    return by_subcategory_from(order_lines(spark, base))


def sales_units_by_category(spark: SparkSession, base: str) -> DataFrame:
    return units_by_category_from(order_lines(spark, base))


def sales_monthly(spark: SparkSession, base: str) -> DataFrame:
    return monthly_from(clean_from(order_lines(spark, base))).orderBy("order_month")


def sales_monthly_growth(spark: SparkSession, base: str) -> DataFrame:
    monthly = monthly_from(clean_from(order_lines(spark, base)))
    return period_growth(monthly, "order_month", "revenue").select("order_month", "revenue", "growth_pct")


def sales_category_monthly_growth(spark: SparkSession, base: str) -> DataFrame:
    monthly = monthly_from(clean_from(order_lines(spark, base)), ["category"])
    return period_growth(monthly, "order_month", "revenue", by=["category"]).select(
        "category", "order_month", "revenue", "growth_pct"
    )


# Reference SQL (DuckDB dialect) over views named like the input tables, used by the tests.
_PARSE = (
    "CASE WHEN regexp_matches(regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), "
    "'^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
    "THEN CAST(try_strptime(regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '%m/%d/%Y') AS DATE) END"
)

CLEAN_SQL = f"""
SELECT row_id, order_id, {_PARSE.format(c='order_date')} AS order_date, {_PARSE.format(c='ship_date')} AS ship_date,
       strftime({_PARSE.format(c='order_date')}, '%Y-%m') AS order_month, category, sub_category, sales, quantity
FROM order_lines
"""

BY_SUBCATEGORY_SQL = """
SELECT category, sub_category, CAST(grouping(category, sub_category) AS INTEGER) AS level,
       CAST(sum(sales) AS DECIMAL(38,4)) AS revenue
FROM order_lines GROUP BY ROLLUP (category, sub_category)
"""

PROFIT_BY_DISCOUNT_SQL = """
SELECT category, sub_category, discount, count(*) AS lines, CAST(sum(sales) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(profit) AS DECIMAL(38,4)) AS profit,
       100 * CAST(sum(profit) AS DOUBLE) / nullif(CAST(sum(sales) AS DOUBLE), 0) AS margin_pct
FROM order_lines GROUP BY category, sub_category, discount
"""

UNITS_BY_CATEGORY_SQL = """
SELECT category, grouping(category) = 1 AS is_total, CAST(sum(quantity) AS BIGINT) AS units
FROM order_lines GROUP BY ROLLUP (category)
"""

MONTHLY_SQL = f"""
SELECT order_month, CAST(sum(sales) AS DECIMAL(38,4)) AS revenue FROM ({CLEAN_SQL})
WHERE order_month IS NOT NULL GROUP BY order_month
"""

MONTHLY_GROWTH_SQL = f"""
WITH m AS ({MONTHLY_SQL})
SELECT a.order_month, a.revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE (CAST(a.revenue AS DOUBLE) - CAST(b.revenue AS DOUBLE)) / CAST(b.revenue AS DOUBLE) * 100 END AS growth_pct
FROM m a LEFT JOIN m b
  ON strptime(b.order_month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH = strptime(a.order_month || '-01', '%Y-%m-%d')
"""

CATEGORY_MONTHLY_GROWTH_SQL = f"""
WITH m AS (SELECT category, order_month, CAST(sum(sales) AS DECIMAL(38,4)) AS revenue FROM ({CLEAN_SQL})
           WHERE order_month IS NOT NULL GROUP BY category, order_month)
SELECT a.category, a.order_month, a.revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE (CAST(a.revenue AS DOUBLE) - CAST(b.revenue AS DOUBLE)) / CAST(b.revenue AS DOUBLE) * 100 END AS growth_pct
FROM m a LEFT JOIN m b ON a.category = b.category
  AND strptime(b.order_month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH = strptime(a.order_month || '-01', '%Y-%m-%d')
"""

STAR_FACTS_SQL = f"""
WITH one AS (SELECT DISTINCT ON (row_id) * EXCLUDE (order_date, ship_date), {_PARSE.format(c='order_date')} AS od, {_PARSE.format(c='ship_date')} AS ship_date FROM order_lines),
o AS (SELECT order_id, od FROM (SELECT order_id, od, row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, od) AS k FROM one WHERE od IS NOT NULL GROUP BY 1, 2) WHERE k = 1),
p AS (SELECT product_id, n FROM (SELECT product_id, product_name AS n, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, product_name) AS k FROM one GROUP BY 1, 2) WHERE k = 1)
SELECT row_id, order_id, o.od AS order_date, ship_date, customer_id, product_id, p.n AS product_name, sales, quantity, discount, profit
FROM one LEFT JOIN o USING (order_id) LEFT JOIN p USING (product_id)"""
