"""Bounded samples of rows to fit a model on, and models fitted in one task."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows at most, spread over all, and the same ones each time: those with the smallest key hashes."""
    total = max(1, rows.count())
    share = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return rows.where(share < limit / total) if total > limit else rows


def fit_in_one_task(sample: DataFrame, fit: Callable[[pd.DataFrame], bytes]) -> bytes:
    """Run ``fit`` on a bounded sample on an executor and return the model that it made."""

    def train(batches):
        held = [b for b in batches if b.num_rows]
        table = pa.Table.from_batches(held).to_pandas() if held else pd.DataFrame(columns=columns)
        yield pa.RecordBatch.from_arrays([pa.array([fit(table)], pa.binary())], ["model"])

    columns = sample.columns
    models = sample.repartition(1).mapInArrow(train, "model binary").collect()
    return models[0]["model"] if models else fit(pd.DataFrame(columns=columns))  # Spark runs no task for no rows
