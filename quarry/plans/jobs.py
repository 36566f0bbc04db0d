"""Whole jobs: raw tables in, result tables written, the headline table returned.

Each job writes its outputs under ``out_dir`` (default: the job's lasting folder below the
cluster's shared one) with ``overwrite``, so rerunning on the same input rewrites the same
tables.  Intermediate tables that several outputs derive from are written first and read back,
which both guarantees that every output sees the same rows and cuts lineage for recovery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_mdy
from quarry.operators.profiling import correlation_matrix, describe_numeric, null_counts
from quarry.operators.ranking import period_growth
from quarry.operators.scoring import rfm_segments
from quarry.plans import outcome, retail, rfm, sales, store, survey
from quarry.session import materialize, lasting_path
from quarry.sources.tables import STORE_TABLES, load_tables, read_table
from quarry.sources.workbooks import promote_headers, read_workbooks


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def rfm_segmentation(lines: DataFrame, out_dir: str) -> DataFrame:
    """Customer segment table, segment shares and score grid, written under ``out_dir``."""
    segments = _write(rfm_segments(materialize(rfm.metrics_from(lines))), f"{out_dir}/customer_segments")
    _write(rfm.segment_shares_from(segments), f"{out_dir}/segment_shares")
    _write(rfm.score_grid_from(segments), f"{out_dir}/score_grid")
    return segments


def rfm_segmentation_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or lasting_path(spark, "rfm-job", base)
    return rfm_segmentation(read_table(spark, base, "purchase_lines"), out_dir)


def sales_report(raw: DataFrame, out_dir: str) -> DataFrame:
    """Typed lines, quarantine of unparseable order dates, pivots and the monthly trend."""
    typed = _write(sales.clean_from(raw), f"{out_dir}/typed_lines")
    quarantine = (
        raw.withColumn("_parsed", parse_mdy("order_date"))
        .where(F.col("_parsed").isNull())
        .drop("_parsed")
        .withColumn("reason", F.lit("order_date is not month/day/year"))
    )
    _write(quarantine, f"{out_dir}/quarantine")
    _write(sales.by_subcategory_from(raw), f"{out_dir}/revenue_by_subcategory")
    _write(sales.units_by_category_from(raw), f"{out_dir}/units_by_category")
    trend = period_growth(sales.monthly_from(typed), "order_month", "revenue").select("order_month", "revenue", "growth_pct")
    return _write(trend, f"{out_dir}/monthly_trend")


def sales_report_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or lasting_path(spark, "sales-job", base)
    return sales_report(read_table(spark, base, "order_lines"), out_dir)


def outcome_analysis(raw: DataFrame, out_dir: str) -> DataFrame:
    """Features table plus every profile and rate table, all from the same written rows."""
    enriched = _write(outcome.features_from(outcome.imputed_from(raw)), f"{out_dir}/enriched")
    _write(null_counts(enriched), f"{out_dir}/null_counts")
    _write(describe_numeric(enriched), f"{out_dir}/describe_numeric")
    _write(outcome.rates_from(enriched), f"{out_dir}/survival_rates")
    _write(outcome.rate_grid_from(enriched), f"{out_dir}/survival_rate_sex_class")
    _write(correlation_matrix(enriched), f"{out_dir}/correlation")
    return _write(enriched.select(*outcome.FEATURE_COLUMNS), f"{out_dir}/features")


def outcome_analysis_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or lasting_path(spark, "outcome-job", base)
    return outcome_analysis(read_table(spark, base, "passengers"), out_dir)


def survey_insights(raw: DataFrame, qs: DataFrame, out_dir: str) -> DataFrame:
    """Cleaned responses, codebook, option tallies and the five insight panels."""
    clean = _write(survey.clean_from(survey.recoded_from(raw)), f"{out_dir}/clean_responses")
    book = _write(qs, f"{out_dir}/codebook")
    for name, fam in (("language_usage", "q7"), ("ide_usage", "q9"), ("notebook_usage", "q10")):
        _write(survey.usage_from(clean, book, survey.family_columns(clean, fam)), f"{out_dir}/{name}")
    return _write(survey.top_insights_from(clean), f"{out_dir}/top_insights")


def survey_insights_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or lasting_path(spark, "survey-job", base)
    return survey_insights(read_table(spark, base, "survey_responses"), read_table(spark, base, "survey_questions"), out_dir)


def store_report(frames: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Four store reports written under ``out_dir``; the best seller per country returned."""
    lines, invoices, customers = frames["store_invoice_lines"], frames["store_invoices"], frames["store_customers"]
    tracks, albums, artists = frames["store_tracks"], frames["store_albums"], frames["store_artists"]
    _write(store.top_products_from(lines, tracks), f"{out_dir}/top_products")
    _write(store.revenue_by_country_from(invoices, customers), f"{out_dir}/revenue_by_country")
    _write(store.monthly_revenue_from(invoices), f"{out_dir}/monthly_revenue")
    _write(store.top_tracks_with_artist_from(lines, tracks, albums, artists), f"{out_dir}/top_tracks_with_artist")
    return _write(store.best_seller_by_country_from(lines, invoices, customers, tracks), f"{out_dir}/best_seller_by_country")


def store_report_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or lasting_path(spark, "store-job", base)
    return store_report(load_tables(spark, base, STORE_TABLES, register=True), out_dir)


def merge_by_key(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert: rows of ``updates`` replace rows of ``current`` with the same key; other rows of
    both are kept.  A full outer join on the key, so both sides are shuffled once by key."""
    cols = [c for c in updates.columns if c != key]
    u = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_in_new"))
    joined = current.join(u, key, "full_outer")
    return joined.select(
        key, *[F.when(F.col("_in_new"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in cols]
    )


def _segment_run(lines: DataFrame) -> DataFrame:
    anchor = lines.select(F.max("invoice_date") + F.expr("INTERVAL '1' DAY")).scalar()
    seg = rfm_segments(materialize(rfm.metrics_from(lines)))
    return seg.select("customer_id", "recency", "frequency", "monetary", "rfm_score", "segment", anchor.alias("as_of"))


def rfm_segments_upsert(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Keep a segment table current: an earlier run, then a later run merged into it by key.

    Run 1 uses lines before the median calendar day of all invoice times; run 2 uses all lines.
    Each merge writes a new version folder; merging run 2 a second time changes nothing.
    """
    out_dir = out_dir or lasting_path(spark, "rfm-upsert", base)
    lines = read_table(spark, base, "purchase_lines")
    run1 = _segment_run(lines.where(F.col("invoice_date") < rfm.median_day(lines).cast("timestamp_ntz")))
    v1 = _write(run1, f"{out_dir}/v1")
    run2 = materialize(_segment_run(lines))
    v2 = _write(merge_by_key(v1, run2, "customer_id"), f"{out_dir}/v2")
    return _write(merge_by_key(v2, run2, "customer_id"), f"{out_dir}/v3")


def retail_returns(lines: DataFrame, out_dir: str) -> DataFrame:
    """Returned lines with the purchases that they undo, and return rates per product, written under ``out_dir``."""
    _write(retail.return_rates_from(lines), f"{out_dir}/return_rates")
    return _write(retail.matched_returns_from(lines), f"{out_dir}/matched_returns")


def retail_returns_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or lasting_path(spark, "returns-job", base)
    return retail_returns(read_table(spark, base, "purchase_lines"), out_dir)


def load_survey_workbooks(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """One responses table, named by question code, from a folder of survey workbooks with two header rows.

    Each workbook names its own columns, so their order may differ; a missing column gives nulls, and cells under
    further codes become further columns.  Empty cells are null, all other text stays as it is, and ``year``
    becomes a number.  Workbooks are decoded once; writes ``responses`` and ``codebook`` under ``out_dir``.
    """
    cells = materialize(read_workbooks(spark, folder, ["first_cell"], na_values=[""]))
    data, codebook = promote_headers(cells.withColumn("source_file", F.regexp_extract("source_file", "[^/]+$", 0)))
    _write(codebook, f"{out_dir}/codebook")
    year = {"year": F.col("year").try_cast("int")} if "year" in data.columns else {}
    return _write(data.withColumns(year), f"{out_dir}/responses")


def sales_star_schema(lines: DataFrame, out_dir: str) -> DataFrame:
    """Fact table of order lines without copies, and product, customer and order dimensions, written under ``out_dir``."""
    facts, dimensions = sales.star_schema_from(lines)
    for name, table in dimensions.items():
        _write(table, f"{out_dir}/{name}")
    return _write(facts, f"{out_dir}/order_lines")


def sales_star_schema_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or lasting_path(spark, "sales-star", base)
    return sales_star_schema(read_table(spark, base, "order_lines"), out_dir)
