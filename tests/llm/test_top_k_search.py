"""Exact search against scores of all pairs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from quarry.llm import queries
from quarry.llm.top_k_search import top_k_search


def exhaustive(vectors: dict, is_query, k: int) -> set:
    """Expected rows, with every pair scored in Python's whole numbers."""
    codes = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items() if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for q in filter(is_query, codes):
        scores = sorted((-sum(a * b for a, b in zip(codes[q], c, strict=False)), i) for i, c in codes.items() if i != q)
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


def test_all_vectors(spark, base):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()}
    assert {tuple(r) for r in queries.nearest_vectors(spark, base).collect()} == exhaustive(vectors, lambda i: i % 20 == 0, 20)


def test_blocks_segments_and_odd_rows(spark):
    """Made-up vectors: copies, ties, other lengths, very large and missing values, in many small segments."""
    chance = random.Random(6)
    vectors = {i: [chance.choice([-0.5, 0.0, 0.02, 0.7]) for _ in range(5)] for i in range(-100, 200)}
    vectors |= {i: [0.5] * 5 for i in range(200, 300)}
    vectors |= {300: None, 301: [], 302: [1.0], 303: [0.1] * 8, 304: [None, 1.0], 305: [math.nan] * 5, 306: [-math.inf, 0.0], 320: [1e4] * 5, 340: [-2e5, 3.0]}
    rows = [(i, v, "a") for i, v in vectors.items()] + [(None, [1.0] * 5, "b"), (0, [-1.0] * 5, None), (0, vectors[0], None)]
    vectors[0] = max(vectors[0], [-1.0] * 5)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").repartition(5)
    vectors = {r.vec_id: r.embedding for r in spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").collect()}
    found = top_k_search(table, F.col("vec_id") % 20 == 0, 6, block_rows=4, slice_rows=50, query_rows=7).collect()
    assert {tuple(r) for r in found} == exhaustive(vectors, lambda i: i % 20 == 0, 6) and len(found) == len(set(found))
    few = top_k_search(table.where("vec_id between 1 and 4"), F.col("vec_id") == 2, 6).collect()
    assert [r["rank"] for r in few] == [1, 2, 3]
    assert top_k_search(table.where("false"), F.col("vec_id") == 2).count() == 0
