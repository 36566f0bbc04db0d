"""Incremental versions of the batch analyses, fed by files arriving in a folder.

All streams read with a declared schema and keep their progress and aggregation state in a
checkpoint folder, so a restarted query resumes where it stopped.  Outputs are written per
micro-batch into ``batch_id=<n>`` folders that a re-executed batch overwrites with the same
rows, which makes the writes exactly-once even though ``foreachBatch`` itself is at-least-once.
Aggregating streams run in update mode without a watermark: late rows for old keys still update
their key, and the current value of a key is the one from its latest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import add_days, elapsed_days
from quarry.plans.ingest import split_lines
from quarry.session import lasting_path
from quarry.sources.tables import SCHEMAS


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_glob(base: str, name: str) -> str:
    """Path pattern matching a table stored as one Parquet file or as a folder of parts.

    A pattern (rather than a plain path) lets the file source treat a single file as input.
    """
    return f"{base.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    """Files of a table as they arrive, at most ``max_files`` (default 1,000) in one batch."""
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", max_files or 1000).parquet(source)


def run_to_end(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``).

    State is kept in RocksDB, so that it may outgrow the executors' memory.
    """
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        conf.set(STATE_STORE, before)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder; a retried batch replaces it."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def latest_per_key(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Current rows of an update-mode log: for each key, the row of its latest batch."""
    log = spark.read.parquet(root)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*keys, *[F.col(f"latest.{c}").alias(c) for c in values])


# ---------------------------------------------------------------- validated lines

def ingest_lines_stream(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Validated lines table fed from a file stream; returns the lines written so far."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        valid, quarantine = split_lines(batch)
        write_batch(valid, f"{out_dir}/lines", batch_id)
        write_batch(quarantine, f"{out_dir}/quarantine", batch_id)

    run_to_end(read_stream(spark, source, "purchase_lines", max_files), on_batch, f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/lines").drop("batch_id")


def retail_lines_stream_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or lasting_path(spark, "retail-lines-stream", base)
    return ingest_lines_stream(spark, table_glob(base, "purchase_lines"), out_dir)


# ---------------------------------------------------------------- customer metrics

def rfm_metrics_stream_from(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Per-customer recency, frequency and spend kept current from a stream of retail lines.

    The streaming state is one row per (customer, invoice): latest time and summed amount.
    Distinct invoices per customer are then the number of pairs, and a customer with very
    many invoices is spread over many state keys instead of one growing set.  Lines without a
    customer keep a (null, invoice) pair, so they still move the anchor.
    """
    lines = read_stream(spark, source, "purchase_lines", max_files)
    pairs = lines.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_date").alias("last_time"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("amount"),
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/pairs", batch_id)

    run_to_end(pairs, on_batch, f"{out_dir}/_checkpoint", "update")
    current = latest_per_key(spark, f"{out_dir}/pairs", ["customer_id", "invoice_no"])
    anchor = current.select(add_days(F.max("last_time"), 1)).scalar()
    return (
        current.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("last_time").alias("last_purchase"), F.count(F.lit(1)).alias("frequency"),
             F.sum("amount").cast("decimal(38,2)").alias("monetary"))
        .select("customer_id", "last_purchase", elapsed_days(F.col("last_purchase"), anchor).alias("recency"),
                "frequency", "monetary")
    )


def rfm_metrics_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or lasting_path(spark, "rfm-stream", base)
    return rfm_metrics_stream_from(spark, table_glob(base, "purchase_lines"), out_dir)


# ---------------------------------------------------------------- store revenue

def monthly_revenue_stream_from(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Monthly invoice revenue kept current from a stream of invoices (late invoices update
    their own month; a month whose totals are all null has null revenue)."""
    invoices = read_stream(spark, source, "store_invoices", max_files)
    monthly = invoices.groupBy(F.date_format("invoice_date", "yyyy-MM").alias("month")).agg(
        F.sum("total").alias("revenue")
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/monthly", batch_id)

    run_to_end(monthly, on_batch, f"{out_dir}/_checkpoint", "update")
    return latest_per_key(spark, f"{out_dir}/monthly", ["month"]).select(
        "month", F.col("revenue").cast("decimal(38,2)").alias("revenue")
    )


def store_revenue_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or lasting_path(spark, "store-revenue-stream", base)
    return monthly_revenue_stream_from(spark, table_glob(base, "store_invoices"), out_dir)
