"""Passenger outcome analysis: imputation, derived features, profiles and survival rates.

Global fill values (the exact median age, the most frequent port) are single values computed
by distributed aggregates and used as scalar subqueries, so no one-row table is joined to the
passengers and nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.logic import band, present_flag, recode
from quarry.functions.text import extract_token, money_label
from quarry.operators.aggregate import domain_grid, mode_value
from quarry.operators.profiling import as_category, correlation_matrix, describe_all, describe_numeric, null_counts
from quarry.operators.quantiles import exact_quantiles
from quarry.sources.tables import read_table

# Title recoding: rare honorifics fold into "Rare"; French forms map to their English equivalents.
RARE_TITLES = ["Lady", "Countess", "Capt", "Col", "Don", "Dr", "Major", "Rev", "Sir", "Jonkheer", "Dona"]
TITLE_MAP = {**{t: "Rare" for t in RARE_TITLES}, "Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs"}

# The title is the first run of ASCII letters between a space and a period.
TITLE_PATTERN = r" ([A-Za-z]+)\."

# Family size bands: 1 is Single, up to 4 is Small, anything else (or unknown) is Large.
FAMILY_RULES = [("==", 1, "Single"), ("<=", 4, "Small")]
FAMILY_DEFAULT = "Large"

# The columns that numeric profiles cover, as the reference SQL below lists them.
NUMERIC = ["passenger_id", "survived", "age", "sib_sp", "parch", "fare", "family_size", "has_cabin"]
RATE_DIMENSIONS = ["sex", "pclass", "embarked", "title", "family_group"]

FEATURE_COLUMNS = [
    "passenger_id", "survived", "pclass", "sex", "age", "embarked", "title", "family_size",
    "family_group", "has_cabin", "fare_display",
]


def passengers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "passengers")


def passengers_frame(spark: SparkSession, rows: list) -> DataFrame:
    """Passenger rows given in memory, with the declared schema (for small what-if runs)."""
    from quarry.sources.tables import SCHEMAS

    return spark.createDataFrame(rows, SCHEMAS["passengers"])


def port_imputed_from(df: DataFrame) -> DataFrame:
    """Missing port filled by the most common port."""
    return df.withColumn("embarked", F.coalesce(F.col("embarked"), mode_value(df, "embarked").scalar()))


def imputed_from(df: DataFrame) -> DataFrame:
    """Missing age filled by the exact median age, missing port by the most common port."""
    median_age = exact_quantiles(df, "age", {"median": 0.5}).select("median").scalar()
    return port_imputed_from(df).withColumn("age", F.coalesce(F.col("age").cast("double"), median_age))


def features_from(imputed: DataFrame) -> DataFrame:
    """Imputed rows plus title, family size and group, cabin flag and fare label; the class is a category."""
    size = (F.col("sib_sp") + F.col("parch") + F.lit(1)).cast("int")
    return as_category(imputed, "pclass").withColumns({
        "title": recode(extract_token("name", TITLE_PATTERN), TITLE_MAP),
        "family_size": size,
        "family_group": band(size, FAMILY_RULES, FAMILY_DEFAULT),
        "has_cabin": present_flag("cabin"),
        "fare_display": money_label("fare", "GBP"),
    })


def enriched(spark: SparkSession, base: str) -> DataFrame:
    return features_from(imputed_from(passengers(spark, base)))


def rates_from(features: DataFrame) -> DataFrame:
    """Survival rate and count per value of each dimension, from one pass over the rows.

    Each passenger is expanded to one (dimension, value) pair per dimension and the pairs are
    counted with a single grouped aggregate (partial aggregation keeps the shuffle small).
    """
    pairs = features.select(
        "survived",
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in RATE_DIMENSIONS
        ])).alias("_p"),
    ).select("_p.dimension", "_p.value", "survived").where(F.col("value").isNotNull())
    return pairs.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("passengers"), F.avg("survived").alias("survival_rate")
    )


def rate_grid_from(df: DataFrame, row: str = "sex", col: str = "pclass") -> DataFrame:
    """Survival rate on every combination of the observed values of two categories.

    The grid of observed category values (see ``domain_grid``) is left-joined to the observed
    cells, so empty cells have 0 passengers and a null rate.
    """
    cells = df.where(F.col(row).isNotNull() & F.col(col).isNotNull()).groupBy(row, col).agg(
        F.count(F.lit(1)).alias("passengers"), F.avg("survived").alias("survival_rate")
    )
    grid = domain_grid(df, [row, col])
    return grid.join(cells, [row, col], "left").select(
        row, col, F.coalesce("passengers", F.lit(0)).cast("bigint").alias("passengers"), "survival_rate"
    )


def outcome_imputed(spark: SparkSession, base: str) -> DataFrame:
    return imputed_from(passengers(spark, base))


def outcome_features(spark: SparkSession, base: str) -> DataFrame:
    return enriched(spark, base).select(*FEATURE_COLUMNS)


def outcome_null_counts(spark: SparkSession, base: str) -> DataFrame:
    return null_counts(enriched(spark, base))


def outcome_describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    return describe_numeric(enriched(spark, base))


def outcome_describe_all(spark: SparkSession, base: str) -> DataFrame:
    return describe_all(enriched(spark, base))


def outcome_rates(spark: SparkSession, base: str) -> DataFrame:
    return rates_from(features_from(port_imputed_from(passengers(spark, base))))


def outcome_rate_sex_class(spark: SparkSession, base: str) -> DataFrame:
    return rate_grid_from(passengers(spark, base))


def outcome_correlation(spark: SparkSession, base: str) -> DataFrame:
    return correlation_matrix(enriched(spark, base))


# Reference SQL (DuckDB dialect) over views named like the input tables, used by the tests.
IMPUTED_SQL = """
SELECT passenger_id, survived, pclass, name, sex,
       coalesce(age, (SELECT quantile_cont(age, 0.5) FROM passengers)) AS age, sib_sp, parch, ticket, fare, cabin,
       coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL
                           GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked
FROM passengers
"""

_TITLE = """CASE WHEN t IN ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir', 'Jonkheer', 'Dona') THEN 'Rare'
                 WHEN t IN ('Mlle', 'Ms') THEN 'Miss' WHEN t = 'Mme' THEN 'Mrs' ELSE t END"""

ENRICHED_SQL = f"""
SELECT passenger_id, survived, pclass, name, sex, age, sib_sp, parch, ticket, fare, cabin, embarked,
       {_TITLE} AS title, CAST(sib_sp + parch + 1 AS INTEGER) AS family_size,
       CASE WHEN sib_sp + parch + 1 = 1 THEN 'Single' WHEN sib_sp + parch + 1 <= 4 THEN 'Small' ELSE 'Large' END AS family_group,
       CAST(cabin IS NOT NULL AS INTEGER) AS has_cabin,
       'GBP ' || CAST(round(CAST(CAST(fare AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS fare_display
FROM (SELECT *, nullif(regexp_extract(name, ' ([A-Za-z]+)\\.', 1), '') AS t FROM ({IMPUTED_SQL}))
"""

FEATURES_SQL = f"SELECT {', '.join(FEATURE_COLUMNS)} FROM ({ENRICHED_SQL})"

RATES_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT dimension, value, CAST(count(*) AS BIGINT) AS passengers, avg(survived) AS survival_rate FROM (
  SELECT 'sex' AS dimension, sex AS value, survived FROM e UNION ALL
  SELECT 'pclass', CAST(pclass AS VARCHAR), survived FROM e UNION ALL
  SELECT 'embarked', embarked, survived FROM e UNION ALL
  SELECT 'title', title, survived FROM e UNION ALL
  SELECT 'family_group', family_group, survived FROM e)
WHERE value IS NOT NULL GROUP BY dimension, value
"""

RATE_SEX_CLASS_SQL = """
WITH g AS (SELECT * FROM (SELECT DISTINCT sex FROM passengers WHERE sex IS NOT NULL),
                         (SELECT DISTINCT pclass FROM passengers WHERE pclass IS NOT NULL))
SELECT g.sex, g.pclass, CAST(count(p.passenger_id) AS BIGINT) AS passengers, avg(p.survived) AS survival_rate
FROM g LEFT JOIN passengers p ON p.sex = g.sex AND p.pclass = g.pclass GROUP BY g.sex, g.pclass
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH e AS ({ENRICHED_SQL}) """ + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg(CAST({c} AS DOUBLE)) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp(CAST({c} AS DOUBLE)) END AS sd, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM e"""
    for c in NUMERIC
)

NULL_COUNTS_SQL = f"""
WITH e AS ({ENRICHED_SQL}) """ + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM e"
    for c in ["passenger_id", "survived", "pclass", "name", "sex", "age", "sib_sp", "parch", "ticket", "fare",
              "cabin", "embarked", "title", "family_size", "family_group", "has_cabin", "fare_display"]
)

CORRELATION_SQL = f"""
WITH e AS ({ENRICHED_SQL}) """ + " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN regr_count(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) >= 2
                 AND regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0
                 AND regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0
            THEN {'1.0' if a == b else f'corr(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))'} END AS r FROM e"""
    for a in NUMERIC for b in NUMERIC
)
