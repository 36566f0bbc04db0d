"""Token ids on disk as wavelet matrices: one compressed payload per shard that answers queries.

A wavelet matrix keeps the ids bit by bit, most significant first.  Each bit-plane lists one bit of
every id, in the order left by moving the ids with a 0 in the plane above before those with a 1.
Counting bits up to a position (rank) follows an id down the planes; finding the n-th bit (select)
leads back up.  So the same file gives the id at a place, the number of times an id occurs before
a place, and the place of its n-th occurrence.

A set of shards is a Parquet folder with one row per shard: ``shard`` (ascending with doc_id),
``n_tokens``, ``doc_ids`` (64-bit; ``missing`` marks null ids), ``lengths`` (64-bit) and ``planes``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.subwords import SubwordEncoder, with_end
from quarry.llm.words import slices, texts_of

SHARD_TOKENS = 4_000_000
SHARD_SCHEMA = "shard long, n_tokens long, doc_ids binary, missing binary, lengths binary, planes binary"


class WaveletMatrix:
    """Bit-planes over a sequence of ids, with rank and select support."""

    BLOCK = 512  # bits between two stored ranks

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        self.zeros = [size - int(np.bitwise_count(p).sum()) for p in planes]
        self._ranks: list[np.ndarray | None] = [None] * len(planes)

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        top = int(ids.max(initial=0))
        ids = ids.astype(np.uint16 if top < 1 << 16 else np.uint32)
        planes = []
        for bit in range(max(1, top.bit_length()) - 1, -1, -1):
            ones = (ids >> bit) & 1 != 0
            planes.append(np.packbits(ones, bitorder="little"))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        head = np.array([self.size, len(self.planes)], "<i8").tobytes()
        return zstandard.ZstdCompressor(level=1).compress(head + b"".join(p.tobytes() for p in self.planes))

    @classmethod
    def from_bytes(cls, payload: bytes) -> WaveletMatrix:
        raw = zstandard.ZstdDecompressor().decompress(payload)
        size, count = (int(x) for x in np.frombuffer(raw[:16], "<i8"))
        width = -(-size // 8)
        return cls(size, [np.frombuffer(raw, np.uint8, width, 16 + i * width) for i in range(count)])

    def ids(self) -> np.ndarray:
        """All ids in order, rebuilt from the lowest plane up."""
        found = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for i in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[i], count=self.size, bitorder="little").view(bool)
            above = np.empty_like(found)
            above[~ones] = found[: self.zeros[i]]
            above[ones] = found[self.zeros[i] :] | found.dtype.type(1 << (len(self.planes) - 1 - i))
            found = above
        return found.astype("<u4")

    def _bit(self, plane: int, at: int) -> int:
        return int(self.planes[plane][at >> 3]) >> (at & 7) & 1

    def _ones(self, plane: int, at: int) -> int:
        """Ones before a position of a plane, from the stored rank of its block and the rest of the block."""
        if self._ranks[plane] is None:
            bits = np.bitwise_count(self.planes[plane])
            self._ranks[plane] = np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])[:: self.BLOCK // 8]
        block = at // self.BLOCK
        rest = self.planes[plane][block * self.BLOCK // 8 : -(-at // 8)]
        over = int(rest[-1]) >> (at & 7) if at & 7 and len(rest) else 0
        return int(self._ranks[plane][block]) + int(np.bitwise_count(rest).sum()) - over.bit_count()

    def access(self, at: int) -> int:
        """The id at a position."""
        found = 0
        for i in range(len(self.planes)):
            bit = self._bit(i, at)
            ones = self._ones(i, at)
            at = self.zeros[i] + ones if bit else at - ones
            found = found << 1 | bit
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where, below the last plane, the occurrences of an id before ``end`` lie."""
        start = 0
        for i in range(len(self.planes)):
            one, two = self._ones(i, start), self._ones(i, end)
            if token >> (len(self.planes) - 1 - i) & 1:
                start, end = self.zeros[i] + one, self.zeros[i] + two
            else:
                start, end = start - one, end - two
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id before a position, or in all."""
        if token >> len(self.planes):
            return 0
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def find(self, token: int, n: int) -> int:
        """Position of the n-th occurrence of an id, from 0."""
        if not 0 <= n < self.count(token):
            raise IndexError(f"id {token} has no occurrence {n}")
        at = self._range(token, self.size)[0] + n
        for i in range(len(self.planes) - 1, -1, -1):
            one = at >= self.zeros[i]
            wanted = at - self.zeros[i] if one else at
            low, high = 0, self.size - 1
            while low < high:  # the last position with so many equal bits before it
                middle = (low + high + 1) // 2
                ones = self._ones(i, middle)
                low, high = (middle, high) if (ones if one else middle - ones) <= wanted else (low, middle - 1)
            at = low
        return at


def write_token_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode whole texts and write their ids, each text followed by ``end_id``, in ascending doc_id order.

    A null text is the end id alone; null doc_ids come first; rows that repeat a doc_id follow each
    other.  A shard ends after about ``shard_tokens`` ids, at the end of a text.
    """

    def shard(doc_ids: list[pa.Array], lengths: list[np.ndarray], ids: list[np.ndarray], number: int) -> pa.RecordBatch:
        docs, all_ids = pa.concat_arrays(doc_ids), np.concatenate(ids)
        values = [
            (TaskContext.get().partitionId() << 24) + number,
            len(all_ids),
            docs.fill_null(0).to_numpy().astype("<i8").tobytes(),
            docs.is_null().to_numpy(zero_copy_only=False).tobytes(),
            np.concatenate(lengths).astype("<i8").tobytes(),
            WaveletMatrix.of(all_ids).to_bytes(),
        ]
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], ["shard", "n_tokens", "doc_ids", "missing", "lengths", "planes"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder(tokenizer_path)
        held: tuple[list, list, list] = ([], [], [])
        number = tokens = 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, starts = with_end(*encoder.encode(texts_of(part)), end_id)
                for column, value in zip(held, (part["doc_id"], np.diff(starts), ids), strict=True):
                    column.append(value)
                tokens += len(ids)
                if tokens >= shard_tokens:
                    yield shard(*held, number)
                    held, tokens, number = ([], [], []), 0, number + 1
        if held[0]:
            yield shard(*held, number)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(build, SHARD_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a set of shards: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are unsigned 32-bit little-endian integers, the end id included.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = {name: batch[name][row].as_py() for name in batch.schema.names}
                lengths = np.frombuffer(get["lengths"], "<i8")
                ends = np.cumsum(lengths)
                ids = WaveletMatrix.from_bytes(get["planes"]).ids().tobytes()
                payload = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32)), pa.py_buffer(ids)])
                doc_ids = pa.array(np.frombuffer(get["doc_ids"], "<i8"), mask=np.frombuffer(get["missing"], bool))
                whole = pa.RecordBatch.from_arrays([doc_ids, pa.array(get["before"] + ends - lengths), pa.array(lengths), payload], ["doc_id", "start", "n_tokens", "ids"])
                yield from (whole.slice(i, 2000) for i in range(0, whole.num_rows, 2000))

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return shards.join(before, "shard").drop("shard", "n_tokens").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Per shard: how often an id occurs, and the place of its first occurrence in the shard (null if none)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = [WaveletMatrix.from_bytes(p) for p in batch["planes"].to_pylist()]
            counts = [m.count(token) for m in matrices]
            first = [m.find(token, 0) if n else None for m, n in zip(matrices, counts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["shard"], pa.array(counts, pa.int64()), pa.array(first, pa.int64())], ["shard", "occurrences", "first_at"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    return shards.select("shard", "planes").mapInArrow(count, "shard long, occurrences long, first_at long")
