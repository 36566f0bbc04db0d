"""Declared schemas of the input tables and loaders that read them.

Each input is a Parquet table named after the analysis it feeds.  Reading with a declared
schema (rather than whatever the files say) keeps types stable across file batches and lets
Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def _family(prefix: str, parts: int) -> list[tuple[str, T.DataType]]:
    return [(f"{prefix}_part_{i}", _S) for i in range(1, parts + 1)] + [(f"{prefix}_other", _S)]


SCHEMAS: dict[str, T.StructType] = {
    "purchase_lines": _schema(
        ("invoice_no", _S), ("stock_code", _S), ("description", _S), ("quantity", _L),
        ("invoice_date", _TS), ("unit_price", _MONEY), ("customer_id", _L), ("country", _S),
    ),
    "order_lines": _schema(
        ("row_id", _L), ("order_id", _S), ("order_date", _S), ("ship_date", _S), ("ship_mode", _S),
        ("customer_id", _S), ("customer_name", _S), ("segment", _S), ("country", _S), ("city", _S),
        ("state", _S), ("postal_code", _S), ("region", _S), ("product_id", _S), ("category", _S),
        ("sub_category", _S), ("product_name", _S), ("sales", T.DecimalType(18, 4)), ("quantity", _L),
        ("discount", T.DecimalType(4, 2)), ("profit", T.DecimalType(18, 4)),
    ),
    "passengers": _schema(
        ("passenger_id", _L), ("survived", _I), ("pclass", _I), ("name", _S), ("sex", _S),
        ("age", _D), ("sib_sp", _I), ("parch", _I), ("ticket", _S), ("fare", _D), ("cabin", _S),
        ("embarked", _S),
    ),
    "survey_responses": _schema(
        ("source_file", _S), ("source_row", _L), ("year", _I), ("q0", _S), ("q1", _S), ("q2", _S),
        ("q3", _S), ("q4", _S), ("q5", _S), ("q6", _S), *_family("q7", 12), ("q8", _S),
        *_family("q9", 12), ("q11", _S), *_family("q10", 10), *_family("q12", 5),
    ),
    "survey_questions": _schema(("code", _S), ("question", _S)),
    "store_artists": _schema(("artist_id", _L), ("name", _S)),
    "store_albums": _schema(("album_id", _L), ("title", _S), ("artist_id", _L)),
    "store_tracks": _schema(
        ("track_id", _L), ("name", _S), ("album_id", _L), ("genre", _S), ("composer", _S),
        ("milliseconds", _L), ("bytes", _L), ("unit_price", _MONEY),
    ),
    "store_customers": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("company", _S), ("city", _S),
        ("state", _S), ("country", _S), ("postal_code", _S), ("support_rep_id", _L),
    ),
    "store_invoices": _schema(
        ("invoice_id", _L), ("customer_id", _L), ("invoice_date", _TS), ("billing_city", _S),
        ("billing_country", _S), ("total", _MONEY),
    ),
    "store_invoice_lines": _schema(
        ("invoice_line_id", _L), ("invoice_id", _L), ("track_id", _L), ("unit_price", _MONEY),
        ("quantity", _L),
    ),
}

# The input tables of each workload, in the order reports list them.
STORE_TABLES = [
    "store_invoice_lines", "store_invoices", "store_customers",
    "store_tracks", "store_albums", "store_artists",
]
ALL_TABLES = [
    "purchase_lines", "order_lines", "passengers", "survey_responses", "survey_questions",
    "store_artists", "store_albums", "store_tracks", "store_customers", "store_invoices",
    "store_invoice_lines",
]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def load_tables(
    spark: SparkSession, base: str, names: Iterable[str], register: bool = True
) -> dict[str, DataFrame]:
    """Read several tables with declared schemas; optionally register them as temp views."""
    frames = {}
    for name in names:
        df = read_table(spark, base, name)
        if register:
            df.createOrReplaceTempView(name)
        frames[name] = df
    return frames
