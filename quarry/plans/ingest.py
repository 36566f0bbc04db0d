"""Validated ingest of online-retail invoice lines, with a quarantine for rule breakers.

A line is valid when invoice number, stock code, quantity, invoice time and unit price are
present and the quantity is negative exactly when the invoice number marks a cancellation
(leading ``C``).  Valid lines are kept as stored (repeats included) with a cancellation flag and
the exact line amount; the others go to a quarantine table with the first rule they break.
Writes replace the target folders, so a rerun after a stop, or a second run, leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import lasting_path
from quarry.sources.tables import read_table

LINE_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"]
REQUIRED = ["invoice_no", "stock_code", "quantity", "invoice_date", "unit_price"]


def violation() -> Column:
    """The first rule a line breaks, or null for a valid line."""
    reason = None
    for c in REQUIRED:
        cond = F.col(c).isNull()
        msg = F.lit(f"missing {c}")
        reason = F.when(cond, msg) if reason is None else reason.when(cond, msg)
    cancel = F.col("invoice_no").startswith("C")
    sign = (F.col("quantity") < 0) != cancel
    return reason.when(sign, F.lit("quantity sign does not match cancellation marker"))


def split_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines with is_cancellation and amount, quarantined lines with reason)."""
    tagged = raw.select(*LINE_COLUMNS, violation().alias("_reason"))
    valid = tagged.where(F.col("_reason").isNull()).select(
        *LINE_COLUMNS,
        F.col("invoice_no").startswith("C").alias("is_cancellation"),
        (F.col("quantity") * F.col("unit_price")).cast("decimal(21,2)").alias("amount"),
    )
    quarantine = tagged.where(F.col("_reason").isNotNull()).select(*LINE_COLUMNS, F.col("_reason").alias("reason"))
    return valid, quarantine


def ingest_lines(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write valid lines to ``out_dir/lines`` and rule breakers to ``out_dir/quarantine``.

    Both folders are replaced as a whole on every run, so reruns never duplicate rows.
    Returns the written lines table.
    """
    valid, quarantine = split_lines(raw)
    valid.write.mode("overwrite").parquet(f"{out_dir}/lines")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return raw.sparkSession.read.parquet(f"{out_dir}/lines")


def retail_lines_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or lasting_path(spark, "retail-lines", base)
    return ingest_lines(read_table(spark, base, "purchase_lines"), out_dir)
