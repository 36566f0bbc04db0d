"""How two tokenizers cut the same text: groups of tokens that cover the same bytes, and how often ids go together.

Both tokenizers' token ends are byte offsets into one text.  Where both have an end, a group of tokens ends.
Most groups hold one token of each, so the aligner runs along the diagonal: while the ends agree at the
current shift between the two arrays it doubles its stride, and halves it to find the first that does not.
The irregular group there is settled token by token, which gives the next shift.

Neither tokenizer joins letters across the start of a word, so words are aligned once each, in one run over
all new words, and texts are put together from their words.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quarry.llm.subwords import byte_values, vocabulary
from quarry.llm.words import WordMemo, slices, texts_of
from quarry.session import materialize

# Before a single space and around a single line break, where a word ends for both tokenizers.
_CUTS = re.compile(r"(?<=[^ ])(?= \S)|(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)")
CHUNK_BYTES = 4_000_000
WORDS_AT_ONCE = 20_000
# A link is a pair of ids in one number, with marks for the first of a token and of a group.
ID_BITS = 28
NEW_A, NEW_B = 1 << 2 * ID_BITS, 1 << 2 * ID_BITS + 1
PAIR = NEW_A - 1
UNLIKE = -1  # stands for a word that a tokenizer does not give back byte for byte


def align(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """Where groups end: numbers of tokens of each side up to every common end.

    Both arrays ascend and have the same last end.
    """
    stops_a, stops_b = [], []
    i, j, last = 0, 0, len(ends_a)
    while i < last:
        stride = 1
        while ends_a[i : i + stride] == ends_b[j : j + stride]:
            stop = min(i + stride, last)
            stops_a.extend(range(i + 1, stop + 1))
            stops_b.extend(range(j + 1, j + stop - i + 1))
            i, j = stop, j + stop - i
            if i == last:
                return stops_a, stops_b
            stride *= 2
        while stride > 1:
            stride //= 2
            if ends_a[i : i + stride] == ends_b[j : j + stride]:
                stops_a.extend(range(i + 1, i + stride + 1))
                stops_b.extend(range(j + 1, j + stride + 1))
                i, j = i + stride, j + stride
        a, b = ends_a[i], ends_b[j]
        while a != b:
            if a < b:
                i += 1
                a = ends_a[i]
            else:
                j += 1
                b = ends_b[j]
        i, j = i + 1, j + 1
        stops_a.append(i)
        stops_b.append(j)
    return stops_a, stops_b


class PieceVocabulary:
    """Ids of words by a sentencepiece model that writes spaces as U+2581 and puts one before each text."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(len(self.model))]
        self.bytes = [
            b"" if self.model.is_control(i) or self.model.is_unknown(i) else bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode()
            for i, n in enumerate(names)
        ]
        self.newline = self.model.encode("\n")[-1]
        self.lead = len(self.model.encode("\n")) - 1

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of words; those that begin with a space lose it, as the model adds one, the rest are led by a line break."""
        found = self.model.encode([w[1:] if w[:1] == " " else "\n" + w for w in words], num_threads=1)
        return [ids if w[:1] == " " else ids[self.lead + 1 :] for w, ids in zip(words, found, strict=True)]


@functools.cache
def piece_vocabulary(path: str) -> PieceVocabulary:
    """One of each per Python worker."""
    return PieceVocabulary(path)


class WordAligner:
    """Groups of the words of texts, for the length of a task.

    The value of a word is the number of its links (4 bytes), its links (8 bytes each), and its groups as text.
    """

    def __init__(self, path_a: str, path_b: str):
        self.one, self.two = vocabulary(path_a, plain_specials=True), piece_vocabulary(path_b)
        self.bytes_a = byte_values(self.one.whole)
        self.sizes_a, self.sizes_b = (np.array([*map(len, b)], np.int64) for b in (self.bytes_a, self.two.bytes))
        self.names = [str(i) for i in range(max(len(self.bytes_a), len(self.two.bytes)))]
        self.memo = WordMemo(self._align_words, "u1", 40_000_000)

    def _align_words(self, words: list[str]) -> list[bytes]:
        return [v for i in range(0, len(words), WORDS_AT_ONCE) for v in self._align_some(words[i : i + WORDS_AT_ONCE])]

    def _align_some(self, words: list[str]) -> list[bytes]:
        ids_a, ids_b = self.one.encode(words), self.two.encode(words)
        counts_a, counts_b = np.array([*map(len, ids_a)]) // 4, np.array([*map(len, ids_b)])
        flat_a = np.frombuffer(b"".join(ids_a), "<u4").astype(np.int64)
        flat_b = np.fromiter(chain.from_iterable(ids_b), np.int64, int(counts_b.sum()))
        sides = [(flat_a, counts_a, self.bytes_a, self.sizes_a), (flat_b, counts_b, self.two.bytes, self.sizes_b)]
        raw = [w.encode() for w in words]
        unlike = np.zeros(len(words), bool)
        for flat, counts, values, sizes in sides:
            lengths = np.diff(np.concatenate([[0], np.cumsum(sizes[flat])])[np.concatenate([[0], np.cumsum(counts)])])
            unlike |= lengths != np.array([*map(len, raw)])
            if not unlike.any() and b"".join(map(values.__getitem__, flat.tolist())) != b"".join(raw):
                edges = np.concatenate([[0], np.cumsum(counts)]).tolist()
                unlike |= [b"".join(map(values.__getitem__, flat[i:j].tolist())) != w for i, j, w in zip(edges[:-1], edges[1:], raw, strict=True)]
        if unlike.any():
            good = iter(self._align_some([w for w, bad in zip(words, unlike, strict=True) if not bad]))
            nothing = (1).to_bytes(4, "little") + np.int64(UNLIKE).tobytes()
            return [nothing if bad else next(good) for bad in unlike]
        stops_a, stops_b = align(np.cumsum(self.sizes_a[flat_a]).tolist(), np.cumsum(self.sizes_b[flat_b]).tolist())
        groups, links = self._group_texts(flat_a, flat_b, stops_a, stops_b), self._links(flat_a, flat_b, np.array(stops_a), np.array(stops_b))
        # The last group of each word, and the links up to it.
        word_ends = np.searchsorted(stops_a, np.cumsum(counts_a))
        link_ends = np.cumsum(np.diff(stops_a, prepend=0) * np.diff(stops_b, prepend=0))[word_ends].tolist() if len(words) else []
        packed, found, group, link = links.tobytes(), [], 0, 0
        for g, k in zip((word_ends + 1).tolist(), link_ends, strict=True):
            found.append((k - link).to_bytes(4, "little") + packed[8 * link : 8 * k] + ";".join(groups[group:g]).encode())
            group, link = g, k
        return found

    def _group_texts(self, flat_a: np.ndarray, flat_b: np.ndarray, stops_a: list[int], stops_b: list[int]) -> list[str]:
        a, b = (list(map(self.names.__getitem__, x.tolist())) for x in (flat_a, flat_b))
        return [f"{a[i]}|{b[j]}" if k - i == m - j == 1 else f"{','.join(a[i:k])}|{','.join(b[j:m])}" for i, k, j, m in zip([0, *stops_a], stops_a, [0, *stops_b], stops_b, strict=False)]

    @staticmethod
    def _links(flat_a: np.ndarray, flat_b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray) -> np.ndarray:
        """All pairs of tokens of a group, by token of the first tokenizer and then of the second."""
        n_a, n_b = np.diff(stops_a, prepend=0), np.diff(stops_b, prepend=0)
        sizes = n_a * n_b
        group = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at_a, at_b = np.divmod(place, n_b[group])
        pair = flat_a[(stops_a - n_a)[group] + at_a] << ID_BITS | flat_b[(stops_b - n_b)[group] + at_b]
        return pair | (at_b == 0) * NEW_A | (at_a == 0) * NEW_B

    def documents(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Links of all texts in order, where each text's begin (one more at the end), and each text's groups."""
        cut = [_CUTS.split(" " + t) if t else [] for t in texts.to_pylist()]
        coded = pa.array([w for words in cut for w in words], pa.string()).dictionary_encode()
        values = self.memo.values(coded.dictionary.to_pylist())
        codes, ends = coded.indices.to_numpy(), np.cumsum([0, *map(len, cut)])
        sizes = np.array([int.from_bytes(v[:4], "little") for v in values], np.int64)
        flat = np.frombuffer(b"".join(v[4 : 4 + 8 * n] for v, n in zip(values, sizes.tolist(), strict=True)), "<i8")
        groups = [v[4 + 8 * n :] for v, n in zip(values, sizes.tolist(), strict=True)]
        counts = sizes[codes]
        starts = np.concatenate([[0], np.cumsum(counts)])
        links = flat[np.repeat((np.cumsum(sizes) - sizes)[codes] - starts[:-1], counts) + np.arange(starts[-1])]
        order = codes.tolist()
        return links, starts[ends], [b";".join(map(groups.__getitem__, order[a:b])) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


_ALIGNED = (
    "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "places array<int>, times array<int>, pairs array<long>, holders array<int>"
)


def aligned_chunks(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Aligned documents in chunks of about ``CHUNK_BYTES`` of text.

    A row is a document, with its different links as ``places`` in the chunk's list of pairs and how often
    each occurs (``times``), or that list itself: ``pairs``, and how many documents of the chunk hold each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, schema = WordAligner(path_a, path_b), None
        chunk = TaskContext.get().partitionId() << 32
        names = [c.split()[0] for c in _ALIGNED.split(", ")]
        kinds = [*[pa.int64()] * 6, pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
        schema = pa.schema(list(zip(names, kinds, strict=True)))
        for batch in batches:
            for part in slices(batch, "text", CHUNK_BYTES):
                links, starts, groups = aligner.documents(texts_of(part))
                text, rows = np.repeat(np.arange(len(part)), np.diff(starts)), len(part)
                unlike = np.zeros(rows, bool)
                unlike[text[links == UNLIKE]] = True
                if unlike.any():
                    good = ~unlike[text]
                    links, text = links[good], text[good]
                    groups = [b"" if u else g for u, g in zip(unlike, groups, strict=True)]
                first_a, first_b = links & NEW_A != 0, links & NEW_B != 0
                counts = [np.bincount(text[m], minlength=rows) for m in (first_a, first_b, first_a & first_b, slice(None))]
                pairs, place = np.unique(links & PAIR, return_inverse=True)
                held, times = np.unique(text * len(pairs) + place, return_counts=True)
                edges = pa.array(np.searchsorted(held, np.arange(rows + 1) * len(pairs)), pa.int32())
                places = (held % max(1, len(pairs))).astype("i4")
                columns = {
                    "chunk": pa.array(np.full(rows, chunk)), "doc_id": part["doc_id"], **dict(zip(names[2:6], map(pa.array, counts), strict=True)),
                    "groups_sha256": pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in groups], pa.string()),
                    "places": pa.ListArray.from_arrays(edges, pa.array(places)), "times": pa.ListArray.from_arrays(edges, pa.array(times.astype("i4"))),
                }
                whole = pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(rows, f.type)) for f in schema], schema=schema)
                yield from (whole.slice(i, 2000) for i in range(0, rows, 2000))
                holders = np.bincount(places, minlength=len(pairs)).astype("i4")
                yield pa.RecordBatch.from_pylist([{"chunk": chunk, "pairs": pairs, "holders": holders}], schema)
                chunk += 1

    return docs.select("doc_id", "text").mapInArrow(run, _ALIGNED)


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per document: how the tokens of a byte-level vocabulary and of a sentencepiece model line up.

    The text is read with a space before it.  Columns: doc_id; n_a and n_b (tokens), n_groups; n_links
    (pairs of tokens that share a group); n_best, links whose pair of ids is in as many documents as any
    pair with the same first id; count_sum, the number of documents that hold a link's pair, added up over
    links; and groups_sha256, of all groups' ids as ``a1,a2|b1;a3|b2,b3``.  A text that is null, empty
    or not given back byte for byte by both tokenizers has no tokens: zeros and an empty text.  Repeated
    rows are documents of their own; other columns are not read.
    """
    aligned = materialize(aligned_chunks(docs, path_a, path_b))
    listed = aligned.where("pairs is not null").select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "held"))
    listed = listed.select("chunk", "place", F.col("held.pairs").alias("pair"), F.col("held.holders").alias("holders"))
    counts = materialize(listed.groupBy("pair").agg(F.sum("holders").alias("count")))
    first_id = F.shiftright("pair", ID_BITS).alias("first_id")
    best = counts.groupBy(first_id).agg(F.max("count").alias("most"))
    counts = counts.withColumn("first_id", first_id).join(best, "first_id").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    known = listed.join(counts, "pair").select(F.col("chunk").alias("of_chunk"), "place", "count", "best")
    rows = aligned.where("pairs is null").drop("pairs", "holders")

    def add_up(own: pa.Table, counted: pa.Table) -> pa.Table:
        count, best = np.zeros(len(counted), np.int64), np.zeros(len(counted), np.int64)
        count[counted["place"].to_numpy()] = counted["count"].to_numpy()
        best[counted["place"].to_numpy()] = counted["best"].to_numpy()
        places, times = (own[c].combine_chunks() for c in ("places", "times"))
        starts = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy(), dtype=np.int64)])
        at, often = places.flatten().to_numpy(), times.flatten().to_numpy()
        for name, value in (("n_best", best), ("count_sum", count)):
            total = np.concatenate([[0], np.cumsum(value[at] * often)])[starts]
            own = own.append_column(name, pa.array(np.diff(total)))
        return own.select([c.split()[0] for c in result.split(", ")])

    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.groupBy("chunk").cogroup(known.groupBy("of_chunk")).applyInArrow(add_up, result)
