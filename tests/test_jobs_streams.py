"""Jobs rerun cleanly; streams resume and accept late rows; the model beats a simple rule."""

import os
import tempfile

from pyspark.sql import functions as F

from quarry.plans import ingest, jobs, model, rfm, store
from quarry.sources.tables import read_table
from quarry.streaming import incremental


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _stage(spark, base, table, order_col):
    """Split a table into two arrival waves of files; the second wave holds the oldest rows."""
    df = read_table(spark, base, table)
    cut = df.select(F.percentile_approx(order_col, 0.5)).first()[0]
    folder = tempfile.mkdtemp(prefix="arrivals-")
    df.where(F.col(order_col) >= cut).repartition(3).write.mode("overwrite").parquet(f"{folder}/wave1")
    df.where(F.col(order_col) < cut).repartition(3).write.mode("overwrite").parquet(f"{folder}/wave2")
    return folder


def test_ingest_rerun_does_not_duplicate(spark, base):
    out = tempfile.mkdtemp(prefix="ingest-")
    first = ingest.retail_lines_ingest(spark, base, out).count()
    second = ingest.retail_lines_ingest(spark, base, out).count()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert first == second
    assert first + quarantined == read_table(spark, base, "purchase_lines").count()


def test_lines_stream_resumes_with_late_rows(spark, base):
    folder = _stage(spark, base, "purchase_lines", "invoice_date")
    out = tempfile.mkdtemp(prefix="lines-stream-")
    first = incremental.ingest_lines_stream(spark, f"{folder}/wave1/*.parquet", out, max_files=1)
    assert _rows(first) == _rows(ingest.split_lines(spark.read.parquet(f"{folder}/wave1"))[0])
    before = set(os.listdir(f"{out}/lines"))
    # The restart sees older rows that came later, and adds them without reading the first files again.
    again = incremental.ingest_lines_stream(spark, f"{folder}/*/*.parquet", out, max_files=2)
    assert _rows(again) == _rows(ingest.split_lines(read_table(spark, base, "purchase_lines"))[0])
    added = [spark.read.parquet(f"{out}/lines/{x}").count() for x in set(os.listdir(f"{out}/lines")) - before if x.startswith("batch_id")]
    assert sum(added) == ingest.split_lines(spark.read.parquet(f"{folder}/wave2"))[0].count()


def test_default_folders_last(spark, base):
    """A second call without a folder of its own leaves one table with the same rows."""
    for job in (ingest.retail_lines_ingest, incremental.retail_lines_stream_ingest):
        first = job(spark, base)
        rows, folders = _rows(first), {os.path.dirname(f) for f in first.inputFiles()}
        second = job(spark, base)
        assert _rows(second) == rows and {os.path.dirname(f) for f in second.inputFiles()} == folders


def test_rfm_stream_matches_batch_after_late_rows(spark, base):
    folder = _stage(spark, base, "purchase_lines", "invoice_date")
    out = tempfile.mkdtemp(prefix="rfm-stream-")
    incremental.rfm_metrics_stream_from(spark, f"{folder}/wave1/*.parquet", out, max_files=1)
    # Restart with the late, older rows added: state resumes from the checkpoint.
    got = incremental.rfm_metrics_stream_from(spark, f"{folder}/*/*.parquet", out, max_files=2)
    assert _rows(got) == _rows(rfm.rfm_metrics_query(spark, base))


def test_revenue_stream_matches_batch(spark, base):
    folder = _stage(spark, base, "store_invoices", "invoice_date")
    out = tempfile.mkdtemp(prefix="revenue-stream-")
    incremental.monthly_revenue_stream_from(spark, f"{folder}/wave1/*.parquet", out)
    got = incremental.monthly_revenue_stream_from(spark, f"{folder}/*/*.parquet", out, max_files=1)
    assert _rows(got) == _rows(store.store_monthly_revenue(spark, base))


def test_upsert_is_idempotent(spark, base):
    out = tempfile.mkdtemp(prefix="upsert-")
    final = jobs.rfm_segments_upsert(spark, base, out)
    assert _rows(final) == _rows(spark.read.parquet(f"{out}/v2"))
    assert final.count() == final.select("customer_id").distinct().count()
    latest = final.agg(F.max("as_of")).first()[0]
    in_run2 = {r.customer_id for r in rfm.rfm_metrics_query(spark, base).select("customer_id").collect()}
    assert {r.customer_id for r in final.where(F.col("as_of") == latest).collect()} == in_run2


def test_merge_by_key(spark):
    cur = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    new = spark.createDataFrame([(2, "B"), (3, "C")], "k long, v string")
    assert sorted(jobs.merge_by_key(cur, new, "k").collect()) == [(1, "a"), (2, "B"), (3, "C")]


def test_survival_model_quality(spark, base):
    from quarry.plans import outcome

    pred = model.passenger_survival_model(spark, base)
    truth = outcome.passengers(spark, base).select("passenger_id", "survived", "sex")
    rows = pred.join(truth, "passenger_id").collect()
    assert rows and all(0.0 <= r.p_survived <= 1.0 for r in rows)
    acc = sum(r.predicted == r.survived for r in rows) / len(rows)
    rule = sum((1 if r.sex == "female" else 0) == r.survived for r in rows) / len(rows)
    assert acc >= rule - 0.01
    pos = [r.p_survived for r in rows if r.survived == 1]
    neg = [r.p_survived for r in rows if r.survived == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc >= 0.75
