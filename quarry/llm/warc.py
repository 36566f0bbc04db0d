"""Web archives: WARC files with one gzip member per record, written by Spark and read back record by record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize

RECORD = "urn:page:"
# An empty gzip member; like that of any record under 16 MB, its last byte is zero.
_PAD = zlib.compressobj(wbits=31).flush()
READ_BYTES = 1 << 16


def with_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Pages (page_id, url, html) with payload_digest (SHA-1) and refers_to.

    Of pages with equal payloads of at least ``min_bytes`` the one with the largest page_id is the
    response (refers_to is null), the others name it.  Null html is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    repeated = materialize(
        digested.where(F.octet_length("payload") >= min_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "response_id")
    )
    refers = F.when(F.col("page_id") < F.col("response_id"), F.col("response_id"))
    return digested.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member: a response, or a revisit that has the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD}{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '', url or '')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[3:3] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{RECORD}{refers_to}>"]
    packer = zlib.compressobj(level=5, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, path: str, records_per_file: int = 20_000) -> None:
    """Write a record per row of ``with_revisits`` as gzip-compressed WARC files in the folder ``path``.

    Spark's text writer gives each row the raw bytes of its member but for the last, which is zero
    and which the writer adds as the row's end.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in range(batch.num_rows):
                member = warc_record(*(batch[c][row].as_py() for c in ("page_id", "url", "payload", "digest", "refers_to")))
                yield {"record": (member if member[-1] == 0 else member + _PAD)[:-1]}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched(members(batches), "record", pa.schema([("record", pa.binary())]))

    records = pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(pack, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", "\x00").option("maxRecordsPerFile", records_per_file).text(path)


def _batched(rows: Iterator[dict], sized_by: str, schema: pa.Schema, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Rows as batches that end after about ``limit`` bytes of one column, or 1,000 rows."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[sized_by] or b"")
        if size >= limit or len(held) >= 1000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


class WarcReader:
    """Records of one archive in order; each member is decompressed piece by piece as it is read."""

    def __init__(self, archive: bytes):
        self.archive, self.at = memoryview(archive), 0

    def _members(self) -> Iterator[Iterator[bytes]]:
        while self.at < len(self.archive):
            yield self._inflate()

    def _inflate(self) -> Iterator[bytes]:
        unpacker = zlib.decompressobj(wbits=31)
        while not unpacker.eof:
            if self.at >= len(self.archive):
                raise EOFError("the archive ends within a record")
            chunk = self.archive[self.at : self.at + READ_BYTES]
            text = unpacker.decompress(chunk)
            self.at += len(chunk) - len(unpacker.unused_data)
            yield text

    def __iter__(self) -> Iterator[tuple[dict[str, str], bytes]]:
        for member in self._members():
            held = bytearray()
            for text in member:
                held += text
            if not held:
                continue
            head, found, rest = bytes(held).partition(b"\r\n\r\n")
            headers = header_fields(head)
            size = int(headers["content-length"])
            if not found or rest[size:] != b"\r\n\r\n":
                raise ValueError(f"record {headers.get('warc-record-id')} is not as long as it says")
            block = rest[:size]
            if headers["warc-block-digest"] != f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}":
                raise ValueError(f"record {headers['warc-record-id']} does not match its digest")
            yield headers, block


def header_fields(head: bytes) -> dict[str, str]:
    """Header lines after the first, by lower-case name."""
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(RECORD)
    return int(number) if number else None


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read every archive below ``path``, one task per file, verifying lengths and digests.

    Columns: page_id, url, record_type, refers_to, payload_bytes, payload_digest (lower-case hex) and
    payload, null for a revisit.  A damaged archive fails the read.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for archive in batch["content"]:
                for headers, block in WarcReader(archive.as_buffer()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = headers["warc-type"] == "revisit"
                    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
                    if not revisit and hashlib.sha1(payload).digest() != digest:
                        raise ValueError(f"the payload of {headers['warc-record-id']} does not match its digest")
                    yield {
                        "page_id": _page_id(headers["warc-record-id"]), "url": headers["warc-target-uri"],
                        "record_type": headers["warc-type"], "refers_to": _page_id(headers.get("warc-refers-to")),
                        "payload_bytes": int(header_fields(http)["content-length"]), "payload_digest": digest.hex(),
                        "payload": None if revisit else payload,
                    }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched(records(batches), "payload", arrow_schema)

    arrow_schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ])
    return spark.read.format("binaryFile").load(path).select("content").where(F.length("content") > 0).mapInArrow(read, schema)
