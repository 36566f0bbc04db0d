"""Exact token counts at every prefix of a text, for truncation and budget questions.

A text's tokens never cross the start of a word, so the count of a prefix is the count up to the
word it ends in plus the count of that part of the word:

    count(text[:i]) = count(text[:s]) + count(word[: i - s])      with s the start of the word

The counts within a word are kept per distinct word, and words that begin alike share the counts of
their common beginning, so no text is encoded more than once, however many lengths are asked for.

Long runs without spaces (Chinese or Thai texts, encoded data) are counted in one walk.  A row of tokens
is what the merges make of its characters exactly when each two neighbours are what the merges make of
these two alone, so every prefix has one last token that fits the last token of the prefix before it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.subwords import Vocabulary, plain_word, spelled, vocabulary
from quarry.llm.words import WordMemo, pieces, slices, texts_of


LONG_WORD = 64
PREFIX_CHARACTERS = 10_000_000
KNOWN_PAIRS = 1_000_000


class RunCounter:
    """Token counts of every prefix of a long run, for byte-level vocabularies without a normalizer."""

    def __init__(self, subwords: Vocabulary):
        self.tokenizer, self.model = subwords.whole, subwords.whole.model
        self.vocabulary = self.tokenizer.get_vocab(with_added_tokens=False).keys()
        self.beginnings = {t[:k] for t in self.vocabulary for k in range(1, len(t) + 1)}
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.pairs: dict[tuple[str, str], bool] = {}

    @staticmethod
    def knows(subwords: Vocabulary) -> bool:
        whole = subwords.whole
        return subwords.form is str and whole.normalizer is None and type(whole.pre_tokenizer).__name__ == "ByteLevel"

    def _neighbours(self, one: str, two: str) -> bool:
        """Whether the merges leave these two tokens as they are, side by side."""
        known = self.pairs.get((one, two))
        if known is None:
            if len(self.pairs) >= KNOWN_PAIRS:
                self.pairs.clear()
            known = self.pairs[one, two] = [t.value for t in self.model.tokenize(one + two)] == [t for t in (one, two) if t]
        return known

    def _merged(self, piece: str) -> np.ndarray:
        """Counts for a piece that the tokenizer does not split before merging."""
        letters = spelled(piece) if not piece.isascii() or piece.isalpha() else self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)[0][0]
        last, counts = [""] + [None] * len(letters), np.zeros(len(letters) + 1, "<i4")
        for start in range(len(letters)):
            end = start + 1
            while end <= len(letters) and (token := letters[start:end]) in self.beginnings:
                if last[end] is None and token in self.vocabulary and self._neighbours(last[start], token):
                    last[end], counts[end] = token, counts[start] + 1
                end += 1
        return counts[np.cumsum([len(c.encode()) for c in piece])]

    def _split(self, text: str) -> np.ndarray:
        """Counts for a text without added tokens."""
        counts, total = np.zeros(len(text), "<i4"), 0
        for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            counts[a:b] = total + self._merged(text[a:b])
            if text[a:b] in ("'re", "'ve", "'ll"):
                counts[a + 1] = total + 2  # cut short, these are a mark and a letter
            total = counts[b - 1]
        for space in re.finditer(r"\s{2,}", text):
            # The last space of a run stands apart only once something follows it.
            a, b = space.span()
            counts[a:b] = (counts[a - 1] if a else 0) + self._merged(text[a:b])
        return counts

    def counts(self, text: str) -> np.ndarray:
        found, start, total = [], 0, 0
        for token in self.added.finditer(text):
            before = self._split(text[start : token.end() - 1])
            own = token.start() - start
            found.append(total + before)
            total += (int(before[own - 1]) if own else 0) + 1
            found.append([total])
            start = token.end()
        return np.concatenate([*found, total + self._split(text[start:])]).astype("<i4")


class PrefixCounter:
    """Changes of the token count from each prefix of a text to the next, one per character."""

    def __init__(self, path: str):
        self.subwords = vocabulary(path)
        self.runs = RunCounter(self.subwords) if RunCounter.knows(self.subwords) else None
        self.memo = WordMemo(self._steps, "<i4")

    def _encoded(self, words: list[str]) -> dict[str, list[int]]:
        """Counts by encoding every prefix, a bounded number of characters at a time."""
        found: dict[str, list[int]] = {w: [] for w in words}
        batch, held = [], 0
        for w in words:
            for k in range(1, len(w) + 1):
                batch.append((w, k))
                held += k
                if held >= PREFIX_CHARACTERS:
                    self._encode_into(found, batch)
                    batch, held = [], 0
        self._encode_into(found, batch)
        return found

    def _encode_into(self, found: dict[str, list[int]], batch: list[tuple[str, int]]) -> None:
        encoded = self.subwords.whole.encode_batch_fast([w[:k] for w, k in batch], add_special_tokens=False)
        for (w, _), e in zip(batch, encoded, strict=True):
            found[w].append(len(e))

    def _steps(self, words: list[str]) -> list[bytes]:
        long = {w: self.runs.counts(w) for w in words if len(w) > LONG_WORD} if self.runs else {}
        split = {w: plain_word(w) if self.subwords.form is str else ("", "") for w in words if w not in long}
        known: dict[str, list[int]] = {}
        cores = sorted({core for core, _ in split.values()} - {""})
        shared = [len(os.path.commonprefix(pair)) for pair in zip(["", *cores], cores, strict=False)]
        _, starts = self.subwords.merges.ids([c[:k] for c, n in zip(cores, shared, strict=True) for k in range(n + 1, len(c) + 1)]) if cores else (None, np.zeros(1))
        sizes, at, counts = np.diff(starts).tolist(), 0, []
        for core, n in zip(cores, shared, strict=True):
            counts = counts[:n] + sizes[at : at + len(core) - n]
            known[core], at = counts, at + len(core) - n
        found = long | self._encoded([w for w, (core, _) in split.items() if not core])
        # A mark after letters is a token of its own.
        found |= {w: known[core] + [known[core][-1] + 1] if mark else known[core] for w, (core, mark) in split.items() if core}
        totals = (np.array([0, *found[w]], "<i4") for w in words)
        return [(t[1:] - t[:-1]).tobytes() for t in totals]

    def changes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The changes of all texts in order, and where each text's begin (one more at the end)."""
        return self.memo.gather(pieces(texts))


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document: doc_id and ``prefix_counts``, the token count of every prefix of 1, 2, … characters.

    A null or empty text has an empty array.  Other columns of ``docs`` are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(tokenizer_path)
        for batch in batches:
            for part in slices(batch, "text", 2_000_000):
                steps, starts = counter.changes(texts_of(part))
                totals = np.concatenate([[0], np.cumsum(steps, dtype=np.int32)]).astype(np.int32)
                own = totals[1:] - np.repeat(totals[starts[:-1]], np.diff(starts))
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(own, pa.int32()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "prefix_counts"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, prefix_counts array<int>")


def token_budgets(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Per document: its token count, and the longest prefix that keeps within ``limit`` tokens.

    Columns: doc_id, n_bytes (of the text in UTF-8), n_tokens, over_limit, and fits_chars, the number
    of characters of that prefix.  A null text counts as empty: 0 bytes, 0 tokens, nothing to cut.
    Repeated rows are counted each; other columns of ``docs`` are not read.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(tokenizer_path)
        for batch in batches:
            for part in slices(batch, "text"):
                steps, starts = counter.changes(texts_of(part))
                totals = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])
                tokens = totals[starts[1:]] - totals[starts[:-1]]
                fits = np.diff(starts)
                for i in np.flatnonzero(tokens > limit):
                    within = totals[starts[i] : starts[i + 1]] - totals[starts[i]] <= limit
                    fits[i] = len(within) - 1 - np.argmax(within[::-1])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["n_bytes"], pa.array(tokens, pa.int64()), pa.array(tokens > limit), pa.array(fits, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit", "fits_chars"],
                )

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(answer, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fits_chars long")
