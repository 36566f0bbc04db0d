"""Word-wise work on Arrow columns of whole texts.

Natural text repeats its words, so anything that depends on one word alone (its sub-word ids, its
hash, its role in a template) is computed once per distinct word of a Python worker and then
gathered for whole texts with array operations.
"""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as any of the tokenizers or regular-expression libraries in use sees it.
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# A space inside or at the end of a longer run of white space: the run must stay together there.
_RUNS = f"{_SPACE} {_SPACE}|{_SPACE} $|^ {_SPACE}|^ $"
# A single line break between words is a word of its own.
_LINES = r"([\p{L}.,;:!?|])\n(\p{L})"
_CUTS = re.compile(r"(?<=\S)(?= )|(?<=\s)(?= \S)")


def release_memory() -> None:
    """Give memory that earlier tasks of this Python worker have freed back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes of text (one row at least)."""
    release_memory()
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    release_memory()


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The text column with null as the empty text."""
    return pc.fill_null(batch[column], "")


def pieces(texts: pa.Array) -> pa.ListArray:
    """Texts cut before spaces, each piece keeping its leading space; joined again they are the text.

    Cuts fall only where a byte-level split of the whole text also begins a new word, so pieces
    can be encoded on their own: never inside a longer run of white space.
    """
    if len(texts) and (pc.any(pc.match_substring_regex(texts, _RUNS)).as_py() or pc.any(pc.match_substring(texts, "\x00")).as_py()):
        return pa.array([_CUTS.split(x) for x in texts.to_pylist()], pa.list_(pa.string()))
    lines = pc.replace_substring_regex(texts, _LINES, "\\1\x00\n\x00\\2")
    return pc.split_pattern(pc.replace_substring(lines, " ", "\x00 "), "\x00")


class WordMemo:
    """Values of words, each computed once: ``compute`` takes new words and returns their values as bytes.

    Words are held in two generations of about ``limit`` bytes each.  A word that is met again moves to
    the younger one; when that is full, the older one is forgotten with all words not met since.
    """

    ENTRY = 200  # bytes that a word takes besides its own letters and value

    def __init__(self, compute: Callable[[list[str]], list[bytes]], dtype: str, limit: int = 64_000_000):
        self.compute, self.dtype, self.limit = compute, np.dtype(dtype), limit
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.held = 0

    def values(self, words: list[str]) -> list[bytes]:
        """The values of different words."""
        values = list(map(self.young.get, words))
        absent = [i for i, v in enumerate(values) if v is None]
        for i in absent:
            values[i] = self.old.get(words[i])
        new = [i for i in absent if values[i] is None]
        for i, value in zip(new, self.compute([words[i] for i in new]), strict=True):
            values[i] = value
        self.young.update((words[i], values[i]) for i in absent)
        self.held += sum(len(words[i]) + len(values[i]) + self.ENTRY for i in absent)
        if self.held > self.limit:
            self.young, self.old, self.held = {}, self.young, 0
        return values

    def gather(self, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """All values of all texts in order, and where each text's values begin (one more at the end)."""
        coded = lists.flatten().dictionary_encode()
        return spread(lists, coded.indices.to_numpy(), *self.flat(coded.dictionary.to_pylist()))

    def flat(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The values of different words one after the other, and how many each word has."""
        values = self.values(words)
        return np.frombuffer(b"".join(values), self.dtype), np.fromiter(map(len, values), np.int64, len(values)) // self.dtype.itemsize


def spread(lists: pa.ListArray, codes: np.ndarray, flat: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of whole texts from those of their different words: word ``codes[i]`` stands at place i of the lists."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    counts = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(counts)])
    begins = np.cumsum(sizes) - sizes
    index = np.repeat((begins[codes] - ends[:-1]).astype(np.int32), counts)
    index += np.arange(len(index), dtype=np.int32)
    return flat[index], ends[offsets - offsets[0]]
