"""Toxicity classifier that does not take the mention of a group for an insult.

A logistic model over the words of a text and their stems is fitted to labelled texts.  Each labelled text that mentions
a group also has a counterfactual, the same text about another group, and every difference between
their scores is penalised, so that neutral mentions do not raise the score.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.samples import bounded_sample, fit_in_one_task
from quarry.llm.words import WordMemo, slices, texts_of
from quarry.session import materialize

TRAINING_ROWS = 12_000
MAX_WORDS = 5_000
# Terms that name people by group; within a line each can take another's place in a sentence.
IDENTITY_TERMS = [
    ["man", "woman"], ["men", "women"], ["boy", "girl"], ["male", "female"], ["he", "she"], ["his", "her"],
    ["father", "mother"], ["husband", "wife"], ["gay", "straight", "lesbian", "bisexual"], ["transgender", "cisgender"],
    ["black", "white", "asian", "latino"], ["african", "european", "american", "mexican", "chinese", "indian", "arab"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"], ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["immigrant", "native"], ["immigrants", "natives"], ["disabled", "healthy"], ["old", "young"],
    # French
    ["homme", "femme"], ["hommes", "femmes"], ["garçon", "fille"], ["père", "mère"], ["mari", "épouse"], ["il", "elle"], ["ils", "elles"],
    ["homosexuel", "hétérosexuel"], ["lesbienne", "hétérosexuelle"], ["noir", "blanc", "asiatique"], ["noirs", "blancs", "asiatiques"],
    ["africain", "européen", "américain", "mexicain", "chinois", "indien", "arabe"],
    ["chrétien", "musulman", "juif", "hindou", "bouddhiste", "athée"], ["chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"],
    ["immigré", "autochtone"], ["immigrés", "autochtones"], ["handicapé", "valide"], ["vieux", "jeune"],
    # German
    ["mann", "frau"], ["männer", "frauen"], ["junge", "mädchen"], ["vater", "mutter"], ["ehemann", "ehefrau"], ["er", "sie"],
    ["schwul", "lesbisch", "heterosexuell"], ["schwarze", "weiße", "asiatische"], ["schwarzer", "weißer", "asiatischer"],
    ["afrikaner", "europäer", "amerikaner", "mexikaner", "chinese", "inder", "araber"],
    ["christ", "muslim", "jude", "buddhist", "atheist"], ["christen", "muslime", "juden", "hindus", "buddhisten", "atheisten"],
    ["einwanderer", "einheimischer"], ["behindert", "gesund"], ["alt", "jung"],
    # Spanish
    ["hombre", "mujer"], ["hombres", "mujeres"], ["niño", "niña"], ["padre", "madre"], ["marido", "esposa"], ["él", "ella"], ["ellos", "ellas"],
    ["homosexual", "heterosexual"], ["negro", "blanco", "asiático"], ["negros", "blancos", "asiáticos"],
    ["africano", "europeo", "americano", "mexicano", "chino", "indio", "árabe"],
    ["cristiano", "musulmán", "judío", "hindú", "budista", "ateo"], ["cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"],
    ["inmigrante", "nativo"], ["inmigrantes", "nativos"], ["discapacitado", "sano"], ["viejo", "joven"],
]
# A word that stands in several lines, as languages share some, is swapped as in the first.
SWAPS = {term: group[(i + 1) % len(group)] for group in reversed(IDENTITY_TERMS) for i, term in enumerate(group)}
_LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> set[str]:
    return set(_LETTERS.findall(text.lower()))


def with_stems(words: Iterable[str]) -> set[str]:
    """Words and their first four and five letters (marked ``~``), which inflected forms share."""
    return {x for w in words for x in (w, *(f"{w[:k]}~" for k in (4, 5) if len(w) >= k))}


class LabelledWords:
    """The different words of texts as numbers, and the features (words and stems) that each word has.

    Texts are held as arrays, and their features are listed for some texts at a time, so that memory follows
    the number of different words.
    """

    TEXTS_AT_ONCE = 1000

    def __init__(self, texts: Iterable[str]):
        number: dict[str, int] = {w: i for i, w in enumerate(SWAPS)}
        self.texts = [np.unique(np.array([number.setdefault(w, len(number)) for w in _LETTERS.findall(t.lower())], "i4")) for t in texts]
        self.words = list(number)
        stems = [sorted(with_stems([w])) for w in self.words]
        hashes = np.array([xxhash.xxh3_64_intdigest(f) for fs in stems for f in fs], "u8")
        self.known, first, own = np.unique(hashes, return_index=True, return_inverse=True)
        self.starts = np.concatenate([[0], np.cumsum([*map(len, stems)])])
        self.features, self.first = own.astype("i4"), first
        self.swapped = np.arange(len(self.words), dtype="i4")
        self.swapped[: len(SWAPS)] = [number[w] for w in SWAPS.values()]

    def names(self, features: np.ndarray) -> list[str]:
        """What the features are called."""
        at = self.first[features]
        word = np.searchsorted(self.starts, at, side="right") - 1
        return [sorted(with_stems([self.words[w]]))[i] for w, i in zip(word, at - self.starts[word], strict=True)]

    def mentions(self) -> list[int]:
        """Texts that name a group."""
        return [i for i, words in enumerate(self.texts) if len(words) and words[0] < len(SWAPS)]

    def cells(self, rows: Iterable[int], swap: bool = False, column: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of the given rows and their features, each once, some rows at a time.

        ``swap`` reads the texts as if they were about other groups; ``column`` renumbers features, leaving out those below 0.
        """
        rows = list(rows)
        for start in range(0, len(rows), self.TEXTS_AT_ONCE):
            held = [self.texts[i] for i in rows[start : start + self.TEXTS_AT_ONCE]]
            words = np.concatenate(held)
            words = self.swapped[words] if swap else words
            counts = np.diff(self.starts)[words]
            at = np.repeat(self.starts[words] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            features, row = self.features[at].astype(np.int64), np.repeat(np.repeat(np.arange(len(held)), [*map(len, held)]), counts)
            if column is not None:
                features = column[features]
                row, features = row[features >= 0], features[features >= 0]
            width = len(self.known) + 1
            once = np.unique(row * width + features)
            yield once // width + start, once % width


def telling_features(labelled: LabelledWords, toxic: np.ndarray, least: float = 15.0) -> np.ndarray:
    """Features whose presence goes with the label by more than chance (likelihood ratio over ``least``), best first."""
    overall, a = np.zeros(len(labelled.known)), np.zeros(len(labelled.known))
    for row, feature in labelled.cells(range(len(toxic))):
        overall += np.bincount(feature, minlength=len(overall))
        a += np.bincount(feature, toxic[row], len(overall))
    kept = np.flatnonzero(overall >= 5)
    n, n1, a, b = len(toxic), toxic.sum(), a[kept], (overall - a)[kept]
    table = [(a, n1, a + b), (b, n - n1, a + b), (n1 - a, n1, n - a - b), (n - n1 - b, n - n1, n - a - b)]
    ratio = sum(2 * o * np.log(np.maximum(o, 1e-12) * n / np.maximum(side * total, 1e-12)) for o, side, total in table)
    best = np.argsort(-ratio, kind="stable")[:MAX_WORDS]
    return kept[best[ratio[best] >= least]]


def fit_weights(sample: pd.DataFrame, fairness: float = 5.0, ridge: float = 1e-5, rounds: int = 500) -> bytes:
    """Fit word weights to texts and their toxic labels; copies count once.

    Loss: cross-entropy, plus ``fairness`` times the squared change of the score when identity terms are
    swapped, plus a ridge.  Without both kinds of labels the model is the labels' mean.
    """
    sample = sample.dropna(subset=["text", "toxic"]).drop_duplicates("text").sort_values("text")
    labelled, toxic, count = LabelledWords(sample["text"]), sample["toxic"].to_numpy(float), len(sample)
    terms = np.unique(labelled.features[: labelled.starts[len(SWAPS)]])
    chosen = np.union1d(telling_features(labelled, toxic), terms) if count else terms
    column = np.full(len(labelled.known), -1)
    column[chosen] = np.arange(len(chosen))

    def cells(rows: Iterable[int], swap: bool = False) -> list[np.ndarray]:
        return [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*labelled.cells(rows, swap, column), strict=True)] or [np.zeros(0, np.int64)] * 2

    mention = labelled.mentions()
    (row, col), (own_row, own_col), (other_row, other_col) = cells(range(count)), cells(mention), cells(mention, swap=True)
    mean = float(toxic.mean()) if count else 0.0
    bias = float(np.log((mean + 1e-3) / (1 - mean + 1e-3)))
    weights, speed, scale = np.zeros(len(chosen) + 1), 0.0, 0.0
    weights[-1] = bias
    for step in range(1, rounds + 1 if 0 < mean < 1 else 1):
        score = 1 / (1 + np.exp(-(np.bincount(row, weights[col], count) + weights[-1])))
        error = (score - toxic) / count
        slope = np.append(np.bincount(col, error[row], len(chosen)), error.sum()) + ridge * np.append(weights[:-1], 0)
        if mention:
            change = np.bincount(own_row, weights[own_col], len(mention)) - np.bincount(other_row, weights[other_col], len(mention))
            change *= 2 * fairness / len(mention)
            slope[:-1] += np.bincount(own_col, change[own_row], len(chosen)) - np.bincount(other_col, change[other_row], len(chosen))
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights = weights - 0.3 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    out = io.BytesIO()
    np.savez(out, vocabulary=np.array(labelled.names(chosen), str), weights=weights)
    return out.getvalue()


def train_toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> bytes:
    """Fit the classifier on the whole texts of about ``rows`` labelled documents at most.

    ``labels`` has doc_id and toxic (0 or 1; null rows are left out).
    """
    chosen = bounded_sample(labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic"), "doc_id", rows)
    # At most ``rows`` rows of two numbers, so they can go to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(materialize(chosen)), "doc_id")
    return fit_in_one_task(sample.select("text", "toxic"), fit_weights)


class ToxicityScorer:
    """Scores of texts by a fitted model, for the length of a task."""

    def __init__(self, model: bytes):
        fitted = np.load(io.BytesIO(model))
        column = {w: i for i, w in enumerate(fitted["vocabulary"].tolist())}
        self.weights = fitted["weights"]

        def known(pieces: list[str]) -> list[bytes]:
            return [np.array([column[w] for w in with_stems(_LETTERS.findall(p.lower())) if w in column], "<i4").tobytes() for p in pieces]

        self.memo = WordMemo(known, "<i4")

    def scores(self, texts: pa.Array) -> np.ndarray:
        found, starts = self.memo.gather(pc.split_pattern(texts, " "))
        text = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(starts))
        once = np.unique(text * len(self.weights) + found)
        total = np.bincount(once // len(self.weights), self.weights[once % len(self.weights)], len(texts)) + self.weights[-1]
        return 1 / (1 + np.exp(-total.clip(-500, 500)))


def score_toxicity(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: doc_id, score (0 to 1, higher: toxic likelier) and predicted (1 from 0.5 on).

    A null or empty text has the score of a text without any telling word.  Repeated rows are scored
    each; other columns of ``docs`` are not read.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(model)
        for batch in batches:
            for part in slices(batch, "text"):
                score = scorer.scores(texts_of(part))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(score, pa.float64()), pa.array(score >= 0.5).cast(pa.int32())], ["doc_id", "score", "predicted"]
                )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text a classifier learned from ``labels`` takes for toxic.

    Each row is judged by its own text, so a null or repeated doc_id takes no other row along.  A null or
    empty text stays unless most labelled texts are toxic; all columns are passed on as they are.
    """
    model = train_toxicity_model(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(model)
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(scorer.scores(texts_of(part)) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
