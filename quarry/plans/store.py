"""Music-store sales reports: best sellers, revenue by country and month, catalog checks.

Catalog tables (tracks, albums, artists) have a fixed size whatever the sales volume, so they
are small enough to be broadcast, which Spark decides by their size; invoices, customers and invoice lines grow with the business and are joined
with shuffles chosen by Spark.  Aggregates are computed before joining the catalog wherever the
result is keyed by track, so the shuffle carries one partial row per track and task instead
of every line, and a track that appears on a large share of lines is combined map-side.
Money is summed as decimal, so rank ties never depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import period_growth, rank_by, top_k, top_per_group
from quarry.operators.scoring import rfm_metrics, rfm_segments
from quarry.plans.rfm import approx_distinct_by
from quarry.session import materialize
from quarry.sources.tables import STORE_TABLES, load_tables, read_table

_MONEY = "decimal(38,2)"

# Different keys that one task holds at a time.
KEYS_PER_TASK = 1_000_000

# Which foreign key of each store table must match which table, for the load report.
FOREIGN_KEYS = {
    "store_invoice_lines": [("invoice_id", "store_invoices", "invoice_id"), ("track_id", "store_tracks", "track_id")],
    "store_invoices": [("customer_id", "store_customers", "customer_id")],
    "store_customers": [],
    "store_tracks": [("album_id", "store_albums", "album_id")],
    "store_albums": [("artist_id", "store_artists", "artist_id")],
    "store_artists": [],
}


def _line_amount() -> F.Column:
    return F.col("unit_price") * F.col("quantity")


def top_products_from(lines: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """The k tracks with most units (lines of unknown tracks drop out), ties by track id."""
    units = lines.groupBy("track_id").agg(F.sum("quantity").alias("units"))
    named = units.join(tracks.select("track_id", F.col("name").alias("product")), "track_id")
    return top_k(named, [F.col("units").desc(), F.col("track_id").asc()], k).select(
        "rank", "track_id", "product", F.col("units").cast("bigint")
    )


def revenue_by_country_from(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Invoice totals per customer country as stored (null is a group), ranked highest first.

    Invoices are summed per customer before joining customers, so the join sees one row per
    customer (a customer with a large share of invoices is collapsed map-side) and the sum of
    per-customer sums is null only when every total of the country is null.
    """
    per_customer = invoices.groupBy("customer_id").agg(F.sum("total").alias("_spent"))
    per_country = (
        per_customer.join(customers.select("customer_id", "country"), "customer_id")
        .groupBy("country")
        .agg(F.sum("_spent").cast(_MONEY).alias("revenue"))
    )
    # One row per country: the ranking window runs over that small table only.
    return rank_by(per_country, [], [F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_first()]).select(
        "country", "revenue", "rank"
    )


def monthly_revenue_from(invoices: DataFrame) -> DataFrame:
    """Invoice totals per ``yyyy-MM`` month; null when every total of the month is null."""
    return (
        invoices.groupBy(F.date_format("invoice_date", "yyyy-MM").alias("month"))
        .agg(F.sum("total").cast(_MONEY).alias("revenue"))
        .orderBy("month")
    )


def top_tracks_with_artist_from(
    lines: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame, k: int = 10
) -> DataFrame:
    """The k tracks by line revenue (price x quantity on the line), with artist and units."""
    per_track = lines.groupBy("track_id").agg(
        F.sum("quantity").alias("units"), F.sum(_line_amount()).cast(_MONEY).alias("revenue")
    )
    catalog = (
        tracks.select("track_id", F.col("name").alias("track"), "album_id")
        .join(albums.select("album_id", "artist_id"), "album_id")
        .join(artists.select("artist_id", F.col("name").alias("artist")), "artist_id")
        .select("track_id", "track", "artist")
    )
    ranked = top_k(per_track.join(catalog, "track_id"),
                   [F.col("revenue").desc(), F.col("track_id").asc()], k)
    return ranked.select("rank", "track_id", "artist", "track", F.col("units").cast("bigint"), "revenue")


def best_seller_by_country_from(
    lines: DataFrame, invoices: DataFrame, customers: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Tracks with the highest line revenue in each customer country, all tied leaders kept."""
    invoice_country = invoices.select("invoice_id", "customer_id").join(
        customers.select("customer_id", "country"), "customer_id"
    )
    per_pair = (
        lines.select("invoice_id", "track_id", _line_amount().alias("_amount"))
        .join(tracks.select("track_id", F.col("name").alias("track")), "track_id")
        .join(invoice_country, "invoice_id")
        .groupBy("country", "track_id", "track")
        .agg(F.sum("_amount").cast(_MONEY).alias("revenue"))
    )
    return top_per_group(per_pair, ["country"], [F.col("revenue").desc()], 1).select(
        "country", "track_id", "track", "revenue", "rank"
    )


def _store(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def store_top_products(spark: SparkSession, base: str) -> DataFrame:
    lines, tracks = _store(spark, base, "store_invoice_lines", "store_tracks")
    return top_products_from(lines, tracks)


def store_revenue_by_country(spark: SparkSession, base: str) -> DataFrame:
    invoices, customers = _store(spark, base, "store_invoices", "store_customers")
    return revenue_by_country_from(invoices, customers)


def store_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    (invoices,) = _store(spark, base, "store_invoices")
    return monthly_revenue_from(invoices)


def store_monthly_growth(spark: SparkSession, base: str) -> DataFrame:
    (invoices,) = _store(spark, base, "store_invoices")
    return period_growth(monthly_revenue_from(invoices), "month", "revenue").select("month", "revenue", "growth_pct")


def store_top_tracks_with_artist(spark: SparkSession, base: str) -> DataFrame:
    lines, tracks, albums, artists = _store(spark, base, "store_invoice_lines", "store_tracks", "store_albums", "store_artists")
    return top_tracks_with_artist_from(lines, tracks, albums, artists)


def store_best_seller_by_country(spark: SparkSession, base: str) -> DataFrame:
    lines, invoices, customers, tracks = _store(
        spark, base, "store_invoice_lines", "store_invoices", "store_customers", "store_tracks"
    )
    return best_seller_by_country_from(lines, invoices, customers, tracks)


def distinct_keys(frame: DataFrame, column: str) -> DataFrame:
    """The different values of a key column, null included.

    Almost every row of a key column is a value of its own, so rows are dealt by value first, to as
    many tasks as hold ``KEYS_PER_TASK`` each, and not collected per input file.
    """
    tasks = max(1, -(-frame.count() // KEYS_PER_TASK))
    return frame.select(column).repartition(tasks, column).distinct()


def tables_load_report(frames: dict[str, DataFrame]) -> DataFrame:
    """Per store table: stored rows, rows whose foreign key matches nothing, repeated keys.

    Each check is an aggregate or a left join against the distinct referenced keys; a line
    failing both of its references is counted once.
    """
    reports = []
    for name in STORE_TABLES:
        df = frames[name]
        flagged = df
        missing = F.lit(False)
        for i, (col, ref_table, ref_col) in enumerate(FOREIGN_KEYS[name]):
            ref = distinct_keys(frames[ref_table], ref_col).select(F.col(ref_col).alias(col), F.lit(True).alias(f"_hit{i}"))
            flagged = flagged.join(ref, col, "left")
            missing = missing | (F.col(col).isNotNull() & F.col(f"_hit{i}").isNull())
        rows = flagged.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(missing).alias("orphan_rows"))
        # A null key is one more distinct value, as a set of stored keys counts it.
        keys = distinct_keys(df, df.columns[0]).agg(F.count(F.lit(1)).alias("_keys"))
        reports.append(
            rows.crossJoin(keys).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.col("orphan_rows").cast("bigint"),
                (F.col("row_count") - F.col("_keys")).cast("bigint").alias("duplicate_key_rows"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def store_tables_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the six store tables with declared schemas, register them as views and report."""
    return tables_load_report(load_tables(spark, base, STORE_TABLES, register=True))


def customer_rfm_from(invoices: DataFrame) -> DataFrame:
    """RFM metrics, scores and segments per store customer, from invoice totals (null = 0)."""
    metrics = rfm_metrics(invoices, "customer_id", "invoice_id", "invoice_date", F.coalesce(F.col("total"), F.lit(0)))
    return rfm_segments(materialize(metrics))


def store_customer_rfm(spark: SparkSession, base: str) -> DataFrame:
    (invoices,) = _store(spark, base, "store_invoices")
    return customer_rfm_from(invoices)


def invoice_reconciliation_from(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices whose stored total is not the sum of their lines, and what is wrong with each.

    Lines that share an invoice_line_id are copies and count once.  The first issue that applies is named:
    ``no invoice``, ``no lines``, ``no total`` or ``differs``.
    """
    once = lines.groupBy("invoice_line_id").agg(F.min(F.struct("invoice_id", "unit_price", "quantity")).alias("line")).select("line.*")
    sums = once.groupBy("invoice_id").agg(F.sum(_line_amount()).cast(_MONEY).alias("line_total"), F.lit(True).alias("has_lines"))
    stored = invoices.select("invoice_id", "total", F.lit(True).alias("has_invoice"))
    issue = (
        F.when(F.col("has_invoice").isNull(), "no invoice").when(F.col("has_lines").isNull(), "no lines")
        .when(F.col("total").isNull(), "no total").when(~F.col("total").eqNullSafe(F.col("line_total")), "differs")
    )
    both = stored.join(sums, "invoice_id", "full_outer").withColumn("issue", issue).where("issue is not null")
    return both.select("invoice_id", "total", "line_total", (F.col("total") - F.col("line_total")).cast(_MONEY).alias("difference"), "issue")


def store_invoice_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return invoice_reconciliation_from(*_store(spark, base, "store_invoices", "store_invoice_lines"))


def genre_revenue_by_country_from(lines: DataFrame, invoices: DataFrame, customers: DataFrame, tracks: DataFrame) -> DataFrame:
    """Line revenue per customer country and genre, with its percentage of the country's and of the genre's revenue.

    A null country or genre is a group of its own; a percentage of nothing is null.
    """
    buyers = invoices.select("invoice_id", "customer_id").join(customers.select("customer_id", "country"), "customer_id")
    revenue = (
        lines.select("invoice_id", "track_id", _line_amount().alias("_amount"))
        .join(tracks.select("track_id", "genre"), "track_id")
        .join(buyers, "invoice_id")
        .groupBy("country", "genre")
        .agg(F.sum("_amount").cast(_MONEY).alias("revenue"))
    )
    # One row per country and genre is left here, so both totals come from small windows.
    share = lambda key: 100 * F.col("revenue").cast("double") / F.nullif(F.sum("revenue").over(Window.partitionBy(key)).cast("double"), F.lit(0.0))
    return revenue.select("country", "genre", "revenue", share("country").alias("pct_of_country"), share("genre").alias("pct_of_genre"))


def store_genre_revenue_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Which genres sell in which country."""
    return genre_revenue_by_country_from(*_store(spark, base, "store_invoice_lines", "store_invoices", "store_customers", "store_tracks"))


def country_customers_approx_from(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Approximate distinct buying customers per customer country and month.

    Each group keeps a sketch of bounded size, so repeated invoices need no removal beforehand.
    """
    pairs = invoices.select("customer_id", F.date_format("invoice_date", "yyyy-MM").alias("month"))
    joined = pairs.join(customers.select("customer_id", "country"), "customer_id")
    return approx_distinct_by(joined, ["country", "month"], {"customers": "customer_id"})


def store_country_customers_approx(spark: SparkSession, base: str) -> DataFrame:
    invoices, customers = _store(spark, base, "store_invoices", "store_customers")
    return country_customers_approx_from(invoices, customers)


# Reference SQL (DuckDB dialect) over views named like the input tables, used by the tests.
TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units DESC, track_id) AS INTEGER) AS rank, track_id, product, units FROM (
  SELECT t.track_id, t.name AS product, CAST(sum(l.quantity) AS BIGINT) AS units
  FROM store_invoice_lines l JOIN store_tracks t ON l.track_id = t.track_id
  GROUP BY t.track_id, t.name) ORDER BY units DESC, track_id LIMIT 10
"""

REVENUE_BY_COUNTRY_SQL = """
SELECT country, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, country ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT c.country, CAST(sum(i.total) AS DECIMAL(38,2)) AS revenue
      FROM store_invoices i JOIN store_customers c ON i.customer_id = c.customer_id GROUP BY c.country)
"""

MONTHLY_REVENUE_SQL = """
SELECT strftime(invoice_date, '%Y-%m') AS month, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
FROM store_invoices GROUP BY 1 ORDER BY 1
"""

MONTHLY_GROWTH_SQL = """
WITH m AS (SELECT strftime(invoice_date, '%Y-%m') AS month, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
           FROM store_invoices GROUP BY 1)
SELECT a.month, a.revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE (CAST(a.revenue AS DOUBLE) - CAST(b.revenue AS DOUBLE)) / CAST(b.revenue AS DOUBLE) * 100 END AS growth_pct
FROM m a LEFT JOIN m b
  ON strptime(b.month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH = strptime(a.month || '-01', '%Y-%m-%d')
"""

TOP_TRACKS_WITH_ARTIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, track_id) AS INTEGER) AS rank, track_id, artist, track, units, revenue FROM (
  SELECT t.track_id, ar.name AS artist, t.name AS track, CAST(sum(l.quantity) AS BIGINT) AS units,
         CAST(sum(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue
  FROM store_invoice_lines l JOIN store_tracks t ON l.track_id = t.track_id
  JOIN store_albums al ON t.album_id = al.album_id JOIN store_artists ar ON al.artist_id = ar.artist_id
  GROUP BY t.track_id, ar.name, t.name) ORDER BY revenue DESC, track_id LIMIT 10
"""

GENRE_REVENUE_BY_COUNTRY_SQL = """
SELECT country, genre, revenue,
       100 * CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY country) AS DOUBLE), 0) AS pct_of_country,
       100 * CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY genre) AS DOUBLE), 0) AS pct_of_genre
FROM (SELECT c.country, t.genre, CAST(sum(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue
      FROM store_invoice_lines l JOIN store_invoices i ON l.invoice_id = i.invoice_id
      JOIN store_customers c ON i.customer_id = c.customer_id JOIN store_tracks t ON l.track_id = t.track_id
      GROUP BY c.country, t.genre)
"""

BEST_SELLER_BY_COUNTRY_SQL = """
SELECT country, track_id, track, revenue, rank FROM (
  SELECT country, track_id, track, revenue,
         CAST(rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM (SELECT c.country, t.track_id, t.name AS track, CAST(sum(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue
        FROM store_invoice_lines l JOIN store_invoices i ON l.invoice_id = i.invoice_id
        JOIN store_customers c ON i.customer_id = c.customer_id JOIN store_tracks t ON l.track_id = t.track_id
        GROUP BY c.country, t.track_id, t.name))
WHERE rank = 1
"""

TABLES_LOAD_SQL = """
SELECT 'store_invoice_lines' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM store_invoices i WHERE i.invoice_id = l.invoice_id)
                         OR NOT EXISTS (SELECT 1 FROM store_tracks t WHERE t.track_id = l.track_id)) AS orphan_rows,
       count(*) - count(DISTINCT invoice_line_id) AS duplicate_key_rows FROM store_invoice_lines l
UNION ALL SELECT 'store_invoices', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM store_customers c WHERE c.customer_id = i.customer_id)),
       count(*) - count(DISTINCT invoice_id) FROM store_invoices i
UNION ALL SELECT 'store_customers', count(*), 0, count(*) - count(DISTINCT customer_id) FROM store_customers
UNION ALL SELECT 'store_tracks', count(*),
       count(*) FILTER (WHERE album_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_albums a WHERE a.album_id = t.album_id)),
       count(*) - count(DISTINCT track_id) FROM store_tracks t
UNION ALL SELECT 'store_albums', count(*),
       count(*) FILTER (WHERE artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_artists r WHERE r.artist_id = a.artist_id)),
       count(*) - count(DISTINCT album_id) FROM store_albums a
UNION ALL SELECT 'store_artists', count(*), 0, count(*) - count(DISTINCT artist_id) FROM store_artists
"""

INVOICE_RECONCILIATION_SQL = """
WITH l AS (SELECT invoice_id, sum(unit_price * quantity) AS t FROM (SELECT DISTINCT ON (invoice_line_id) * FROM store_invoice_lines) GROUP BY 1),
b AS (SELECT coalesce(i.invoice_id, l.invoice_id) AS invoice_id, total, t AS line_total,
  CASE WHEN i.invoice_id IS NULL THEN 'no invoice' WHEN l.invoice_id IS NULL THEN 'no lines' WHEN total IS NULL THEN 'no total' WHEN total <> t THEN 'differs' END AS issue
  FROM store_invoices i FULL JOIN l ON i.invoice_id = l.invoice_id)
SELECT invoice_id, total, line_total, total - line_total AS difference, issue FROM b WHERE issue IS NOT NULL"""
