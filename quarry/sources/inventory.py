"""Table and column inventories: what is stored, how big, and how complete."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.profiling import as_category, null_counts, numeric_columns
from quarry.operators.quantiles import exact_quantiles
from quarry.sources.tables import table_path


def table_inventory(spark: SparkSession, base: str, names: Sequence[str]) -> DataFrame:
    """(table_name, row_count, column_count) per table; counts include repeated rows.

    A bare row count over Parquet is answered from file footers, so this reads no data pages.
    """
    parts = []
    for name in names:
        df = spark.read.parquet(table_path(base, name))
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_inventory(spark: SparkSession, base: str, names: Sequence[str]) -> DataFrame:
    """Per column of each table: 0-based position, name, Spark SQL type name, declared
    nullability and null count (one aggregate pass per table)."""
    parts = []
    for name in names:
        df = spark.read.parquet(table_path(base, name))
        meta = spark.createDataFrame(
            [(name, i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)],
            "table_name string, position int, column_name string, data_type string, nullable boolean",
        )
        parts.append(meta.join(null_counts(df), "column_name").select(
            "table_name", "position", "column_name", "data_type", "nullable", "null_count"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts, moments and exact quartiles of every numeric column of every table, found from the schemas.

    Columns marked with ``as_category`` are left out.  NaN counts as null.  A column without values, also that of
    an empty table, has a row with n = 0.
    """
    columns = {name: numeric_columns(df) for name, df in tables.items()}
    names = [(name, c) for name, found in columns.items() for c in found]
    by = ["table_name", "column_name"]
    expected = next(iter(tables.values())).sparkSession.createDataFrame(names, "table_name string, column_name string")
    if not names:
        return expected.selectExpr(*by, "0L AS n", "0L AS nulls", *[f"0D AS {c}" for c in ("mean", "sd", "min", "q25", "q50", "q75", "max")])
    cell = lambda c: F.struct(F.lit(c).alias("column_name"), F.nullif(F.col(c).cast("double"), F.lit(float("nan"))).alias("value"))
    cells = reduce(DataFrame.unionByName, [
        tables[name].select(F.lit(name).alias("table_name"), F.inline(F.array(*map(cell, found)))) for name, found in columns.items() if found
    ])
    moments = cells.groupBy(by).agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("nulls"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"), F.min("value").alias("min"), F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(cells, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, by).drop("n")
    return expected.join(moments, by, "left").join(quartiles, by, "left").select(
        *by, F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("nulls", F.lit(0)).alias("nulls"),
        "mean", "sd", "min", "q25", "q50", "q75", "max",
    )


INVENTORY_TABLES = [
    "purchase_lines", "order_lines", "passengers", "survey_responses", "survey_questions", "store_artists",
    "store_albums", "store_tracks", "store_customers", "store_invoices", "store_invoice_lines",
]
COLUMN_INVENTORY_TABLES = ["store_invoice_lines", "store_tracks", "store_invoices", "store_customers"]


def table_inventory_query(spark: SparkSession, base: str) -> DataFrame:
    return table_inventory(spark, base, INVENTORY_TABLES)


def table_numeric_profile(spark: SparkSession, base: str, categories: Sequence[str] = ("passengers.pclass",)) -> DataFrame:
    """Numeric summary of all input tables; ``categories`` names columns whose numbers are only codes."""
    marked = [c.split(".") for c in categories]
    return numeric_profile({
        name: as_category(spark.read.parquet(table_path(base, name)), *[column for table, column in marked if table == name])
        for name in INVENTORY_TABLES
    })


def column_inventory_query(spark: SparkSession, base: str) -> DataFrame:
    return column_inventory(spark, base, COLUMN_INVENTORY_TABLES)


# Reference SQL (DuckDB dialect) over views named like the input tables, used by the tests.
TABLE_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count FROM {t}"
    for t in INVENTORY_TABLES
)
