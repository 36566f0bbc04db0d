"""Exact search for the vectors with the highest inner products, block by block.

Vectors are rounded to integers, so scores are exact, and kept in ranges of similar ones.  A block of a range
knows the largest and smallest value of every component.  Added up over a query's components, these bound every
score in the block.  A query takes the blocks from the highest bound down, scores the vectors of each, and stops
when the next bound is below its k-th score so far.

Batches of queries go against slices of the table, so that a task's memory does not grow with either: of each
slice a query keeps k candidates at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

SCALE = 64
BLOCK, SLICE, QUERY_BATCH = 128, 1 << 14, 2048
PIVOTS = 64  # vectors that ranges gather around; any choice gives the same results


def rounded_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and codes, floor(scale * x) of each component, of the rows of ``vectors`` that take part.

    A null vec_id, a null vector and one with a null or non-finite component take no part.  Of rows that share a
    vec_id only the one with the greatest vector does.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    one = vectors.where(F.col("vec_id").isNotNull() & finite).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    return one.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("codes"))


def matrix_of(codes: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    sizes = pc.list_value_length(codes).to_numpy(zero_copy_only=False).astype(np.int64)
    found = np.zeros((len(codes), max(width or 0, int(sizes.max(initial=0)))), np.int64)
    found[np.arange(found.shape[1]) < sizes[:, None]] = codes.flatten().to_numpy()
    return found


def _common_width(*matrices: np.ndarray) -> list[np.ndarray]:
    """Matrices without the columns that any of them lacks, as these add nothing to an inner product.

    They are of the narrowest kind of float in which all inner products are whole numbers, exact up to 2^53.
    """
    width = min(m.shape[1] for m in matrices)
    largest = width * np.prod([float(np.abs(m).max(initial=0)) for m in matrices])
    return [m[:, :width].astype(np.float32 if largest < 1 << 24 else np.float64) for m in matrices]


def build_segments(rounded: DataFrame, slice_rows: int = SLICE) -> DataFrame:
    """Segments of similar vectors: segment, ids (64-bit), kind and width of the numbers, and codes, row by row."""
    pivots = rounded.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()
    held = matrix_of(pivots["codes"].combine_chunks()) if len(pivots) else np.zeros((1, 0), np.int64)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, around = _common_width(matrix_of(batch["codes"]), held)
            nearest = np.argmax(own @ around.T - (around**2).sum(axis=1) / 2, axis=1)
            yield batch.append_column("pivot", pa.array(nearest.astype("i4")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, rows = TaskContext.get().partitionId() << 32, [], 0

        def segment(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts).combine_chunks()
            codes = matrix_of(table["codes"].combine_chunks())
            kind = "<i2" if np.abs(codes).max(initial=0) < 1 << 15 else "<i8"
            row = {"segment": number, "ids": table["vec_id"].to_numpy().astype("<i8").tobytes(), "kind": kind, "width": codes.shape[1], "codes": codes.astype(kind).tobytes()}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            while batch.num_rows:
                part, batch = batch.slice(0, slice_rows - rows), batch.slice(slice_rows - rows)
                waiting, rows = [*waiting, part], rows + part.num_rows
                if rows == slice_rows:
                    yield segment(waiting)
                    waiting, rows, number = [], 0, number + 1
        if waiting:
            yield segment(waiting)

    near = rounded.mapInArrow(gather, "vec_id long, codes array<long>, pivot int")
    # The second key spreads a pivot with very many vectors over several ranges.
    ranges = materialize(near).repartitionByRange("pivot", "vec_id").sortWithinPartitions("pivot", "vec_id")
    return ranges.mapInArrow(build, "segment long, ids binary, kind string, width long, codes binary")


def best_in_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, codes: np.ndarray, k: int, block_rows: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its number, and the ids and scores of the k best vectors, ties to smaller ids."""
    queries, codes = _common_width(queries, codes)
    starts = np.arange(0, len(codes), block_rows)
    highest, lowest = np.maximum.reduceat(codes, starts), np.minimum.reduceat(codes, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1)
    for i, query in enumerate(queries):
        best_ids, scores, least = np.zeros(0, np.int64), np.zeros(0, codes.dtype), -np.inf
        for b in order[i]:
            if bounds[i, b] < least:
                break
            block = slice(b * block_rows, (b + 1) * block_rows)
            found = codes[block] @ query
            kept = np.flatnonzero((found >= least) & (ids[block] != query_ids[i]))
            best_ids, scores = np.append(best_ids, ids[block][kept]), np.append(scores, found[kept])
            if len(scores) >= k:
                first = np.lexsort((best_ids, -scores))[:k]
                best_ids, scores = best_ids[first], scores[first]
                least = scores[-1]
        yield i, best_ids, scores


def top_k_search(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: int = SCALE, block_rows: int = BLOCK, slice_rows: int = SLICE, query_rows: int = QUERY_BATCH
) -> DataFrame:
    """The k vectors with the highest inner product for every vector that ``is_query`` chooses by its vec_id.

    Columns: query_id, rank (from 1), vec_id and score, the inner product of the rounded vectors; equal scores are
    ranked by vec_id.  A query is compared with all vectors but its own, and has fewer rows only if there are fewer
    vectors.  Vectors of different lengths are compared as if the shorter one ended in zeros.  Which rows take no
    part is said in ``rounded_vectors``; columns but vec_id and embedding are not read.
    """
    rounded = materialize(rounded_vectors(vectors, scale))
    queries = rounded.where(is_query)
    batches, slices = (max(1, -(-rows.count() // most)) for rows, most in ((queries, query_rows), (rounded, slice_rows)))

    def dealt(column: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(parts))

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    asked = queries.select(dealt("vec_id", batches).alias("batch"), each(slices).alias("slice"), "vec_id", "codes")
    segments = materialize(build_segments(rounded, slice_rows))
    tables = segments.select(each(batches).alias("in_batch"), dealt("segment", slices).alias("in_slice"), "ids", "kind", "width", "codes")

    def search(wanted: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(wanted) and len(held):
            parts = held.to_pylist()
            ids = np.concatenate([np.frombuffer(p["ids"], "<i8") for p in parts])
            codes, at = np.zeros((len(ids), max(p["width"] for p in parts)), np.result_type(*(p["kind"] for p in parts))), 0
            for p in parts:
                rows = len(p["ids"]) // 8
                codes[at : at + rows, : p["width"]] = np.frombuffer(p["codes"], p["kind"]).reshape(rows, p["width"])
                at += rows
            query_ids, queries = wanted["vec_id"].to_numpy(), matrix_of(wanted["codes"].combine_chunks())
            for i, near, scores in best_in_blocks(query_ids, queries, ids, codes, k, block_rows):
                found.append((np.full(len(near), query_ids[i]), near, scores.astype(np.int64)))
        columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns, strict=True)))

    pairs = asked.groupBy("batch", "slice").cogroup(tables.groupBy("in_batch", "in_slice"))
    found = pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
