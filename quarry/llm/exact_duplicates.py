"""Exact duplicates found with a cuckoo-filter index of live text digests.

The index is split into buckets by digest.  Each bucket keeps its stored keys, and a cuckoo filter
of short fingerprints that point at them: a miss is a new text, a hit is verified against the stored
key it points at.  Retired digests are deleted from the filter, and a filter that overflows is built
anew, twice as large, from the stored keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import ROW_ID, with_row_ids
from quarry.session import materialize

BUCKET_ROWS = 200_000
INDEX_SCHEMA = "digest binary, keep_id long, group_size long"


class CuckooIndex:
    """Live digests of one bucket: stored keys behind a filter with two candidate cells per digest.

    A cell holds up to four entries of (16-bit fingerprint, position of the stored key).
    """

    SLOTS, KICKS = 4, 200

    def __init__(self, capacity: int = 1024):
        self.keys: list[bytes | None] = []
        self.keep: list[int | None] = []
        self.size: list[int] = []
        self._clear(capacity)

    def _clear(self, capacity: int) -> None:
        cells = 1
        while cells * self.SLOTS * 0.9 < capacity:
            cells *= 2
        self.mask = cells - 1
        self.cells: list[list[tuple[int, int]]] = [[] for _ in range(cells)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[10:18], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, cell: int, mark: int) -> int:
        return (cell ^ (mark * 0x5BD1E995)) & self.mask

    def find(self, digest: bytes) -> int | None:
        """Position of the stored key, or None: a fingerprint alone is never taken as proof."""
        mark, first, second = self._places(digest)
        for cell in (first, second):
            for m, at in self.cells[cell]:
                if m == mark and self.keys[at] == digest:
                    return at
        return None

    def _place(self, at: int) -> bool:
        mark, first, second = self._places(self.keys[at])
        for cell in (first, second):
            if len(self.cells[cell]) < self.SLOTS:
                self.cells[cell].append((mark, at))
                return True
        cell = first
        for turn in range(self.KICKS):
            slot = (turn + at) % self.SLOTS
            (mark, at), self.cells[cell][slot] = self.cells[cell][slot], (mark, at)
            cell = self._other(cell, mark)
            if len(self.cells[cell]) < self.SLOTS:
                self.cells[cell].append((mark, at))
                return True
        return False

    def add(self, digest: bytes, doc_id: int | None, copies: int) -> None:
        """Insert a new digest, or add copies to a live one; the smallest id is the one to keep."""
        at = self.find(digest)
        if at is not None:
            self.size[at] += copies
            if doc_id is not None and (self.keep[at] is None or doc_id < self.keep[at]):
                self.keep[at] = doc_id
            return
        self.keys.append(digest)
        self.keep.append(doc_id)
        self.size.append(copies)
        if not self._place(len(self.keys) - 1):
            self._resize()

    def _resize(self) -> None:
        live = [i for i, k in enumerate(self.keys) if k is not None]
        capacity = (self.mask + 1) * self.SLOTS * 2
        self._clear(capacity)
        while not all(self._place(i) for i in live):
            capacity *= 2
            self._clear(capacity)

    def retire(self, digest: bytes) -> bool:
        """Delete a live digest; False if it isn't there."""
        at = self.find(digest)
        if at is None:
            return False
        mark, first, second = self._places(digest)
        cell = first if (mark, at) in self.cells[first] else second
        self.cells[cell].remove((mark, at))
        self.keys[at] = None
        return True

    def rows(self) -> pa.RecordBatch:
        live = [i for i, k in enumerate(self.keys) if k is not None]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([self.keys[i] for i in live], pa.binary()),
                pa.array([self.keep[i] for i in live], pa.int64()),
                pa.array([self.size[i] for i in live], pa.int64()),
            ],
            ["digest", "keep_id", "group_size"],
        )


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and SHA-256 of each text, null as empty, any run of ASCII white space as one space."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"))


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest of a batch, so that a text with very many copies is shuffled a few times only."""
    for batch in batches:
        merged = pa.Table.from_batches([batch]).group_by(["bucket", "step", "digest"]).aggregate([("doc_id", "min"), ("copies", "sum")])
        merged = merged.select(["bucket", "step", "digest", "doc_id_min", "copies_sum"]).rename_columns(["bucket", "step", "digest", "doc_id", "copies"])
        yield from merged.combine_chunks().to_batches()


def _apply_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by bucket, and in a bucket: stored keys, then digests to retire, then new texts."""
    bucket, index = None, None
    for batch in batches:
        columns = [batch[c].to_pylist() for c in ("bucket", "step", "digest", "doc_id", "copies")]
        for b, step, digest, doc_id, copies in zip(*columns, strict=True):
            if b != bucket:
                if index is not None:
                    yield index.rows()
                bucket, index = b, CuckooIndex()
            if step == 1:
                index.retire(digest)
            else:
                index.add(digest, doc_id, copies)
    if index is not None:
        yield index.rows()


def update_index(digests: DataFrame, index: DataFrame | None = None, retired: DataFrame | None = None, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Insert texts (doc_id, digest) into an index of live digests, after deleting retired ones.

    Returns the new index: digest, keep_id (smallest doc_id of equal texts), group_size.  ``retired``
    holds digests whose texts count as unseen again.  The number of buckets follows the number of
    rows, so a bucket fits a task at any size of input.
    """
    changes = digests.select(F.lit(2).alias("step"), "digest", "doc_id", F.lit(1).cast("long").alias("copies"))
    if index is not None:
        changes = changes.unionByName(index.select(F.lit(0).alias("step"), "digest", F.col("keep_id").alias("doc_id"), F.col("group_size").alias("copies")))
    if retired is not None:
        changes = changes.unionByName(retired.select(F.lit(1).alias("step"), "digest", F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("copies")))
    buckets = max(64, changes.count() // bucket_rows)
    schema = "bucket long, step int, digest binary, doc_id long, copies long"
    return (
        changes.select(F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket"), "step", "digest", "doc_id", "copies")
        .mapInArrow(_merge_copies, schema)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "step")
        .mapInArrow(_apply_changes, INDEX_SCHEMA)
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are the same after each run of ASCII white space is replaced by one
    space; null counts as the empty text.  Of equal texts the smallest doc_id stays.  Rows that share
    a doc_id share its decision, and a null doc_id stays only where its group has no other id.
    Other columns of ``docs`` are not read.
    """
    digests = materialize(text_digests(docs))
    index = materialize(update_index(digests))
    return digests.join(index, "digest", "left").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row, that of the smallest doc_id, of each group of equal texts; null counts as the largest."""
    rows = with_row_ids(docs, nulls_first=False)
    found = exact_duplicates(rows.select(F.col(ROW_ID).alias("doc_id"), "text"))
    dropped = materialize(found.where(~F.col("kept")).select(F.col("doc_id").alias(ROW_ID)))
    return rows.join(dropped, ROW_ID, "left_anti").select(docs.columns)
