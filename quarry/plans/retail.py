"""Retail lines beyond customer value: returns and their purchases, baskets, cohorts, clusters and repurchase.

A purchase is a line whose invoice number does not start with ``C`` (a cancellation).  Functions that end in
``_from`` take the lines table; the others take a session and the folder of the input tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import elapsed_days, month_key
from quarry.plans import rfm
from quarry.session import materialize

CLUSTER_STARTS = 8
HORIZON_DAYS = 90


def _cancelled() -> Column:
    return F.col("invoice_no").startswith("C")


def matched_returns_from(lines: DataFrame) -> DataFrame:
    """Every returned line with the customer's latest purchase of that product up to then.

    A return is a cancelled line with a negative quantity; its match has the same customer and stock code and the
    latest time not after its own, ties to the smallest invoice number.  The match is carried forward along one
    sorted window, so no range join is needed; purchases are first reduced to one per customer, product and time.
    Without a customer or an earlier purchase the last three columns are null.
    """
    returned = lines.where(_cancelled() & (F.col("quantity") < 0)).select("invoice_no", "stock_code", "customer_id", "quantity", "invoice_date")
    keys = ["customer_id", "stock_code", "invoice_date"]
    bought = lines.where(~_cancelled() & (F.col("quantity") > 0) & F.col("customer_id").isNotNull())
    bought = bought.groupBy(*keys).agg(F.min("invoice_no").alias("purchase_invoice_no"))
    events = bought.withColumn("purchase_date", F.col("invoice_date")).unionByName(returned.where("customer_id is not null"), allowMissingColumns=True)
    # Purchases come before returns of the same time.
    so_far = Window.partitionBy("customer_id", "stock_code").orderBy("invoice_date", F.col("quantity").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    purchase = F.last(F.when(F.col("quantity").isNull(), F.struct("purchase_invoice_no", "purchase_date")), ignorenulls=True).over(so_far)
    matched = events.withColumn("match", purchase).where("quantity is not null").select(*returned.columns, "match.purchase_invoice_no", "match.purchase_date")
    whole = matched.unionByName(returned.where("customer_id is null"), allowMissingColumns=True)
    return whole.withColumn("days_to_return", elapsed_days("purchase_date", "invoice_date"))


def return_rates_from(lines: DataFrame) -> DataFrame:
    """Units bought and returned per stock code, and their ratio (null where nothing was bought)."""
    units = lambda kind: F.coalesce(F.sum(F.when(kind, F.abs("quantity"))), F.lit(0)).cast("bigint")
    rates = lines.groupBy("stock_code").agg(
        units(~_cancelled() & (F.col("quantity") > 0)).alias("units_bought"), units(_cancelled() & (F.col("quantity") < 0)).alias("units_returned")
    )
    return rates.withColumn("return_rate", F.try_divide(F.col("units_returned").cast("double"), F.col("units_bought").cast("double")))


def bought_together_from(lines: DataFrame, one_in: int = 100) -> DataFrame:
    """Pairs of products that share at least one in ``one_in`` baskets, with support, confidence and lift.

    A basket is the set of stock codes of one invoice.  A frequent pair has two frequent products, so rare ones are
    dropped before any pair is formed.  What is left of a basket is bounded by the number of frequent products, at
    most ``one_in`` times the mean size of a basket, and equal remainders are paired once.
    """
    entries = materialize(lines.where(~_cancelled()).select("invoice_no", "stock_code").distinct())
    baskets = entries.select(F.count_distinct("invoice_no")).scalar()
    frequent = materialize(entries.groupBy("stock_code").agg(F.count("*").alias("n")).where(F.col("n") * one_in >= baskets))
    remainders = entries.join(frequent, "stock_code", "left_semi").groupBy("invoice_no").agg(F.sort_array(F.collect_list("stock_code")).alias("codes"))
    counted = remainders.where(F.size("codes") > 1).groupBy("codes").agg(F.count("*").alias("n"))
    firsts = counted.select("codes", "n", F.posexplode("codes").alias("at", "stock_a"))
    pairs = firsts.select("stock_a", "n", F.explode(F.expr("slice(codes, at + 2, size(codes))")).alias("stock_b"))
    pairs = pairs.groupBy("stock_a", "stock_b").agg(F.sum("n").alias("invoices")).where(F.col("invoices") * one_in >= baskets)
    with_a = pairs.join(frequent.select(F.col("stock_code").alias("stock_a"), F.col("n").alias("n_a")), "stock_a")
    both = with_a.join(frequent.select(F.col("stock_code").alias("stock_b"), F.col("n").alias("n_b")), "stock_b")
    support = F.col("invoices") / baskets
    return both.select(
        "stock_a", "stock_b", "invoices", support.alias("support"),
        (F.col("invoices") / F.col("n_a")).alias("confidence_ab"), (F.col("invoices") / F.col("n_b")).alias("confidence_ba"),
        (support / ((F.col("n_a") / baskets) * (F.col("n_b") / baskets))).alias("lift"),
    )


def cohort_retention_from(lines: DataFrame) -> DataFrame:
    """Of the customers first seen in a month, how many bought in each month from then to the latest one."""
    months = lambda column: F.year(column) * 12 + F.month(column)
    purchases = lines.where(~_cancelled() & F.col("customer_id").isNotNull())
    active = materialize(purchases.select("customer_id", F.trunc(F.col("invoice_date").cast("date"), "month").alias("month")).distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    since = (months("month") - months("cohort")).alias("months_since")
    returning = active.join(first, "customer_id").groupBy("cohort", since).agg(F.count("*").alias("customers"))
    latest = active.select(F.max("month")).scalar()
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    grid = sizes.select("cohort", "cohort_size", F.explode(F.sequence(F.lit(0), months(latest) - months("cohort"))).alias("months_since"))
    whole = grid.join(returning, ["cohort", "months_since"], "left").withColumn("customers", F.coalesce("customers", F.lit(0)).cast("bigint"))
    percent = (F.col("customers") * F.lit(100.0) / F.col("cohort_size")).alias("retention_pct")
    return whole.select(month_key("cohort").alias("cohort"), "months_since", "cohort_size", "customers", percent)


def clusters_from(metrics: DataFrame, k: int = 4) -> DataFrame:
    """Customers in ``k`` groups by k-means on the logarithms of their metrics, the group that spends most first.

    The metrics are standardised over all customers.  The best of several starts is kept; a group's number follows
    the mean spend of its members.
    """
    logs = [F.log(F.col("recency").cast("double")), F.log(F.col("frequency").cast("double")), F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0)))]
    names = ["x", "y", "z"]
    points = metrics.select("*", *[v.alias(n) for v, n in zip(logs, names, strict=True)])
    scale = points.select(F.struct(*[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.avg, F.stddev_pop)])).scalar()
    standard = [F.coalesce(F.try_divide(F.col(n) - scale[f"avg_{n}"], scale[f"stddev_pop_{n}"]), F.lit(0.0)).alias(n) for n in names]
    points = materialize(VectorAssembler(inputCols=names, outputCol="point").transform(points.select(*metrics.columns, *standard)).drop(*names))
    if points.isEmpty():
        return metrics.withColumn("cluster", F.lit(None).cast("int"))
    fits = (KMeans(featuresCol="point", predictionCol="found", k=k, seed=seed, maxIter=100, tol=1e-5).fit(points) for seed in range(CLUSTER_STARTS))
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    grouped = best.transform(points).drop("point")
    # One row per group.
    order = [r["found"] for r in grouped.groupBy("found").agg(F.avg("monetary").alias("spend")).orderBy(F.desc("spend"), "found").collect()]
    number = F.array_position(F.array(*map(F.lit, order)), F.col("found")).cast("int")
    return grouped.withColumn("cluster", number).drop("found")


def customer_features(purchases: DataFrame, until: Column) -> DataFrame:
    """What the purchases up to a time say about each customer: customer_id and numeric features."""
    days = elapsed_days("invoice_date", until)
    return purchases.where(F.col("invoice_date") <= until).groupBy("customer_id").agg(
        F.log1p(F.count_distinct("invoice_no").cast("double")).alias("invoices"),
        F.log1p(F.min(days).cast("double")).alias("recency"),
        F.log1p(F.max(days).cast("double")).alias("tenure"),
        F.log1p(F.count_distinct(F.when(days < HORIZON_DAYS, F.col("invoice_no"))).cast("double")).alias("recent_invoices"),
        F.log1p(F.greatest(F.sum(F.col("quantity") * F.col("unit_price")).cast("double"), F.lit(0.0))).alias("spend"),
    )


def repurchase_predictions_from(lines: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """The chance that each customer buys again within the horizon, and whether they did.

    The cutoff is the latest line less the horizon.  The model learns from the horizon before the cutoff: features
    of the time before that, labels from within it.  So no line after the cutoff touches a prediction.
    """
    purchases = materialize(lines.where(~_cancelled() & F.col("customer_id").isNotNull()).select("customer_id", "invoice_no", "invoice_date", "quantity", "unit_price"))
    horizon = F.expr(f"INTERVAL '{int(horizon_days)}' DAY")
    cutoff = lines.select(F.max("invoice_date") - horizon).scalar()
    earlier = lines.select(F.max("invoice_date") - horizon - horizon).scalar()

    def labelled(start: Column, end: Column | None) -> DataFrame:
        later = purchases.where((F.col("invoice_date") > start) & (F.lit(True) if end is None else F.col("invoice_date") <= end))
        bought = later.select("customer_id").distinct().withColumn("repurchased", F.lit(1))
        return customer_features(purchases, start).join(bought, "customer_id", "left").fillna(0, ["repurchased"])

    names = ["invoices", "recency", "tenure", "recent_invoices", "spend"]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    past, now = materialize(labelled(earlier, cutoff)), assembler.transform(labelled(cutoff, None))
    if past.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("p_repurchase"), "repurchased")
    model = LogisticRegression(labelCol="repurchased", regParam=0.001, maxIter=100).fit(assembler.transform(past))
    return _probability(model, now)


def _probability(model, rows: DataFrame) -> DataFrame:
    chance = vector_to_array("probability")
    # A model that saw one label only knows no other.
    return model.transform(rows).select("customer_id", F.coalesce(F.get(chance, F.lit(1)), F.lit(0.0)).alias("p_repurchase"), "repurchased")


def retail_bought_together(spark: SparkSession, base: str) -> DataFrame:
    return bought_together_from(rfm.retail_lines(spark, base))


def retail_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return cohort_retention_from(rfm.retail_lines(spark, base))


def rfm_clusters(spark: SparkSession, base: str) -> DataFrame:
    return clusters_from(rfm.rfm_metrics_query(spark, base))


def retail_repurchase_model(spark: SparkSession, base: str) -> DataFrame:
    return repurchase_predictions_from(rfm.retail_lines(spark, base))


# Reference SQL (DuckDB dialect) for tests.

MATCHED_RETURNS_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS k FROM purchase_lines WHERE invoice_no LIKE 'C%' AND quantity < 0),
p AS (SELECT * FROM purchase_lines WHERE invoice_no NOT LIKE 'C%' AND quantity > 0),
m AS (SELECT k, min(struct_pack(age := epoch_us(r.invoice_date) - epoch_us(p.invoice_date), no := p.invoice_no, d := p.invoice_date)) AS b
  FROM r JOIN p USING (customer_id, stock_code) WHERE p.invoice_date <= r.invoice_date GROUP BY k)
SELECT invoice_no, stock_code, customer_id, quantity, invoice_date, b.no AS purchase_invoice_no, b.d AS purchase_date, b.age // 86400000000 AS days_to_return
FROM r LEFT JOIN m USING (k)"""

BOUGHT_TOGETHER_SQL = """
WITH e AS (SELECT DISTINCT invoice_no, stock_code FROM purchase_lines WHERE invoice_no NOT LIKE 'C%'),
t AS (SELECT count(DISTINCT invoice_no) AS n FROM e), c AS (SELECT stock_code, count(*) AS n FROM e GROUP BY 1),
p AS (SELECT a.stock_code AS stock_a, b.stock_code AS stock_b, count(*) AS invoices
  FROM e a JOIN e b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code GROUP BY 1, 2)
SELECT stock_a, stock_b, invoices, invoices / t.n AS support, invoices / a.n AS confidence_ab, invoices / b.n AS confidence_ba,
  (invoices / t.n) / ((a.n / t.n) * (b.n / t.n)) AS lift
FROM p JOIN c a ON stock_a = a.stock_code JOIN c b ON stock_b = b.stock_code CROSS JOIN t WHERE 100 * invoices >= t.n"""

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS m FROM purchase_lines WHERE invoice_no NOT LIKE 'C%' AND customer_id IS NOT NULL),
f AS (SELECT customer_id, min(m) AS c FROM a GROUP BY 1), s AS (SELECT c, count(*) AS n FROM f GROUP BY 1),
g AS (SELECT c, n, unnest(range(datediff('month', c, (SELECT max(m) FROM a)) + 1)) AS k FROM s),
r AS (SELECT c, datediff('month', c, m) AS k, count(*) AS customers FROM a JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT strftime(c, '%Y-%m') AS cohort, CAST(k AS INT) AS months_since, n AS cohort_size, coalesce(customers, 0) AS customers,
  100.0 * coalesce(customers, 0) / n AS retention_pct FROM g LEFT JOIN r USING (c, k)"""
