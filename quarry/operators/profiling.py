"""Column profiles: null counts, numeric summaries, all-column summaries, correlations.

Each profile is one aggregate pass over the table (plus one for exact quartiles), returned as a
long table with one row per column, so adding columns never adds passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.quantiles import exact_quantiles


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column_name, null_count) for every column, in schema order, from one aggregate."""
    cols = list(cols or df.columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)])
    return agg.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").cast("bigint").alias("null_count"))
            for i, c in enumerate(cols)
        ])).alias("_r")
    ).select("_r.*")


def as_category(df: DataFrame, *cols: str) -> DataFrame:
    """Mark columns, in their metadata, as categories even if their values are numbers."""
    for c in cols:
        df = df.withMetadata(c, {"category": True})
    return df


def numeric_columns(df: DataFrame) -> list[str]:
    """Numeric columns in schema order, without those marked as categories."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and not f.metadata.get("category")]


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """n, mean, sample deviation, min, exact quartiles and max per numeric column (default: all).

    Moments come from one aggregate; quartiles from one exact order-statistics pass over the
    stacked (column, value) table.  sd is null when n < 2.
    """
    cols = list(cols or numeric_columns(df))
    moments = df.agg(*[
        F.struct(
            F.count(c).cast("bigint").alias("n"), F.avg(F.col(c).cast("double")).alias("mean"),
            F.stddev_samp(F.col(c).cast("double")).alias("sd"),
            F.min(F.col(c).cast("double")).alias("min"), F.max(F.col(c).cast("double")).alias("max"),
        ).alias(f"_{i}") for i, c in enumerate(cols)
    ])
    moments = moments.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("m")) for i, c in enumerate(cols)
    ])).alias("_r")).select("_r.column_name", "_r.m.*")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_r")).select("_r.*")
    quarts = exact_quantiles(long, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, ["column_name"]).drop("n")
    return moments.join(quarts, "column_name", "left").select(
        "column_name", "n", "mean", F.when(F.col("n") >= 2, F.col("sd")).alias("sd"),
        "min", "q25", "q50", "q75", "max",
    )


def top_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: non-null count, distinct non-null values, most frequent value (ties to the
    smallest by binary order) and its count.  Values are compared as text; a column with no
    non-null value has no row.

    One grouped count over the stacked (column, value) table, then a per-column aggregate of
    the counts; no per-column pass and no collection of values.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_r")).select("_r.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    best = F.min(F.struct((-F.col("_c")).alias("neg"), F.col("value").alias("v")))
    return counts.groupBy("column_name").agg(
        F.sum("_c").cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        best.alias("_b"),
    ).select("column_name", "n", "unique", F.col("_b.v").alias("top"), (-F.col("_b.neg")).cast("bigint").alias("freq"))


def describe_all(df: DataFrame) -> DataFrame:
    """One row per column: n for all; moments and quartiles for numeric ones; distinct count,
    top value and frequency for the others.

    Three passes over the data whatever the width: moments, exact quartiles and the grouped
    value counts.  The per-column results are tiny and are joined onto the list of column names,
    so a column that is entirely null still gets its row (n = 0).
    """
    numeric = numeric_columns(df)
    others = [c for c in df.columns if c not in set(numeric)]
    names = df.sparkSession.range(1).select(
        F.posexplode(F.array(*[F.lit(c) for c in df.columns])).alias("_pos", "column_name")
    )
    num = describe_numeric(df, numeric).withColumnRenamed("n", "_n_num") if numeric else None
    cat = top_values(df, others).withColumnRenamed("n", "_n_cat") if others else None
    out = names
    if num is not None:
        out = out.join(num, "column_name", "left")
    if cat is not None:
        out = out.join(cat, "column_name", "left")
    for c, t in [("_n_num", "bigint"), ("_n_cat", "bigint"), ("unique", "bigint"), ("top", "string"),
                 ("freq", "bigint"), ("mean", "double"), ("sd", "double"), ("min", "double"),
                 ("q25", "double"), ("q50", "double"), ("q75", "double"), ("max", "double")]:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(t))
    is_cat = F.col("column_name").isin(others) if others else F.lit(False)
    return out.select(
        "column_name",
        F.coalesce("_n_num", "_n_cat", F.lit(0)).cast("bigint").alias("n"),
        F.when(is_cat, F.coalesce("unique", F.lit(0))).cast("bigint").alias("unique"),
        "top", "freq", "mean", "sd", "min", "q25", "q50", "q75", "max",
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns (diagonal included) over rows where both are present.

    Null when fewer than two such rows or a column is constant over them (``corr`` would fail
    with a division by zero under ANSI mode).  All pairs are one aggregate pass.
    """
    cols = list(cols or numeric_columns(df))
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [F.regr_sxy(y, x).alias(f"sxy_{i}_{j}"), F.regr_sxx(y, x).alias(f"sxx_{i}_{j}"),
                     F.regr_syy(y, x).alias(f"syy_{i}_{j}"), F.regr_count(y, x).alias(f"n_{i}_{j}")]
    stats = df.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            sxy, sxx, syy = (F.col(f"{p}_{lo}_{hi}") for p in ("sxy", "sxx", "syy"))
            ok = (F.col(f"n_{lo}_{hi}") >= 2) & (sxx > 0) & (syy > 0)
            r = F.lit(1.0) if i == j else F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy)))
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.when(ok, r).alias("r")))
    return stats.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
