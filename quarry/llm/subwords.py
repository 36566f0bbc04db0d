"""Sub-word ids of whole texts, exactly as the ``tokenizers`` library gives them, word by word."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from quarry.llm.words import WordMemo, pieces, spread

_MARKS = frozenset(".,;:!?|")
_LATIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PLAIN = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?|]?\z"  # what ``plain_word`` takes for a word


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_alphabet() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and the rest, in order, from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in printable)
    return {**{b: chr(b) for b in printable}, **{b: chr(256 + i) for i, b in enumerate(rest)}}


_ALPHABET = _byte_alphabet()


def spelled(text: str) -> str:
    """Text in the alphabet of byte-level vocabularies."""
    return text.encode().decode("latin-1").translate(_ALPHABET)


def byte_values(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    letters = {c: b for b, c in _ALPHABET.items()}
    vocab = tokenizer.get_vocab(with_added_tokens=True)
    found = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        found[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    return found


def plain_word(piece: str) -> tuple[str, str]:
    """A piece that is a word of Latin letters, perhaps after a space, and the one mark after it; else two empty texts."""
    mark = piece[-1:] if piece[-1:] in _MARKS else ""
    core = piece[:-1] if mark else piece
    letters = core[1:] if core[:1] == " " else core
    return (core, mark) if letters.isalpha() and (letters.isascii() or _LATIN.fullmatch(letters)) else ("", "")


class WordMerges:
    """The merges of a byte-level vocabulary, for many words of letters in one call.

    The merges run in ``tiktoken``, whose ranks are the ids here: vocabularies number their tokens in the
    order of their merges.  Words are parted by a mark that none of them holds; where a vocabulary has
    tokens of its own for the end of a word, the mark is a part of these.
    """

    MARK = "\x01"

    def __init__(self, tokenizer):
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        letters = {c: b for b, c in _ALPHABET.items()}
        spelled = {t.removesuffix(suffix) + self.MARK if suffix and t.endswith(suffix) else t: i for t, i in tokenizer.get_vocab(with_added_tokens=False).items()}
        letters[self.MARK] = ord(self.MARK)
        ranks = {bytes(letters[c] for c in t): i for t, i in spelled.items()}
        self.ended = bool(suffix)
        pattern = "[^\x01]*\x01" if self.ended else "\x01|[^\x01]+"
        self.encoding = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.last = np.zeros(max(ranks.values()) + 1, bool)  # tokens that end a word
        self.last[[i for t, i in ranks.items() if t[-1:] == b"\x01" and (self.ended or len(t) == 1)]] = True

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and where each word's ids begin (one more at the end)."""
        return self.marked_ids("".join(w + self.MARK for w in words))

    def marked_ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The same for one text in which the mark follows each word."""
        found = self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)
        ends = np.flatnonzero(self.last[found])
        if self.ended:
            return found, np.concatenate([[0], ends + 1])
        return np.delete(found, ends), np.concatenate([[0], ends - np.arange(len(ends))])


class Vocabulary:
    """A vocabulary file of the ``tokenizers`` library, and how words of letters can be encoded apart from their text.

    ``form`` turns such a word, perhaps after a space, into what the merges see; it is None for a
    vocabulary that splits text in a way this does not know.
    """

    PROBES = ("The quick, brown fox. Élan vital!", " Again and again", "zyxwvut Ünder | x")

    def __init__(self, path: str, plain_specials: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.whole.encode_special_tokens = plain_specials
        try:
            self.merges = WordMerges(self.whole)
        except (KeyError, ValueError):  # tokens that are no bytes, or no vocabulary of merges
            self.merges = None
        self.form = next((f for f in (str, lambda w: w.strip().lower()) if self.merges and self._fits(f)), None)

    def _fits(self, form: Callable[[str], str]) -> bool:
        self.form = form
        return all(
            [i for x in self.encode(pieces(pa.array([p]))[0].as_py()) for i in np.frombuffer(x, "<u4")] == self.whole.encode(p, add_special_tokens=False).ids
            for p in self.PROBES
        )

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of pieces of text: words of letters by the merges alone, the rest by the whole tokenizer."""
        split = [plain_word(w) for w in words]
        cores = list({self.form(core): None for core, _ in split if core} | {mark: None for _, mark in split if mark})
        ids, starts = self.merges.ids(cores)
        packed, edges = ids.tobytes(), (starts * 4).tolist()
        known = {c: packed[a:b] for c, a, b in zip(cores, edges[:-1], edges[1:], strict=True)}
        known[""] = b""
        rest = [w for w, (core, _) in zip(words, split, strict=True) if not core]
        others = iter(self.whole.encode_batch_fast(rest, add_special_tokens=False))
        return [known[self.form(core)] + known[mark] if core else np.array(next(others).ids, "<u4").tobytes() for core, mark in split]

    def encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words, each with the one mark that may follow it, in order, and how many each has."""
        if not len(words):
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        end = self.merges.MARK
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), end)[0].as_py() + end
        if self.form is not str:
            text = text.lower().replace(" ", "")
        for mark in _MARKS:  # a token of its own
            text = text.replace(mark, end + mark)
        ids, starts = self.merges.marked_ids(text)
        parts = 1 + pc.match_substring_regex(words, r"[.,;:!?|]\z").to_numpy(zero_copy_only=False)
        return ids, np.diff(starts[np.concatenate([[0], np.cumsum(parts)])])


@functools.cache
def vocabulary(path: str, plain_specials: bool = False) -> Vocabulary:
    """One of each per Python worker."""
    return Vocabulary(path, plain_specials)


class SubwordEncoder:
    """Ids of texts, exactly as the ``tokenizers`` library gives them.

    Plain words are encoded together for each call; the ids of all other pieces are remembered until the task ends.

    Special tokens inside texts become their ids, or are ordinary text with ``plain_specials``.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        self.vocabulary = vocabulary(path, plain_specials)
        self.memo = WordMemo(self.vocabulary.encode, "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and where each text's ids begin (one more at the end)."""
        if self.vocabulary.form is None:
            ids = [e.ids for e in self.vocabulary.whole.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return np.array([i for x in ids for i in x], "<u4"), np.cumsum([0, *map(len, ids)])
        lists = pieces(texts)
        coded = lists.flatten().dictionary_encode()
        words, codes = coded.dictionary, coded.indices.to_numpy()
        plain = pc.match_substring_regex(words, _PLAIN)
        ids, sizes = self.vocabulary.encode_plain(words.filter(plain))
        more_ids, more_sizes = self.memo.flat(words.filter(pc.invert(plain)).to_pylist())
        plain = plain.to_numpy(zero_copy_only=False)
        place = np.where(plain, np.cumsum(plain) - 1, len(sizes) + np.cumsum(~plain) - 1)  # plain words come first
        return spread(lists, place[codes], np.concatenate([ids, more_ids]), np.concatenate([sizes, more_sizes]))


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text."""
    return np.insert(ids, starts[1:], end_id).astype("<u4", copy=False), starts + np.arange(len(starts))
