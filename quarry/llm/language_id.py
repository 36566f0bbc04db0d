"""Language identification by nearest centroid of TF-IDF weighted letter n-grams."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.samples import bounded_sample, fit_in_one_task
from quarry.llm.words import slices, texts_of

FEATURES = 4096
TRAINING_ROWS = 8_000
CENTROIDS = 3
UNDETERMINED = "und"
# Letters of ASCII in lower case, everything else of ASCII as a space, bytes of other letters as they are.
_FOLD = bytes(b | 32 if 65 <= b <= 90 or 97 <= b <= 122 else b if b > 127 else 32 for b in range(256))


def ngram_counts(texts: list[str]) -> np.ndarray:
    """Counts of byte n-grams of one to three letters of each text, hashed to ``FEATURES`` columns."""
    folded = [b" " + t.encode("utf-8", "replace").translate(_FOLD) + b"  " for t in texts]
    flat = np.frombuffer(b"".join(folded), np.uint8).astype(np.uint32)
    row = np.repeat(np.arange(len(folded), dtype=np.int64) * FEATURES, [len(x) for x in folded])[:-2]
    one, two, three = flat[:-2], flat[1:-1], flat[2:]
    counts = np.zeros(len(folded) * FEATURES, np.float32)
    letter = one != 32
    for code, used in ((one, letter), (one << 8 | two, letter | (two != 32)), (one << 16 | two << 8 | three, two != 32)):
        column = (code * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount((row + column)[used], minlength=len(counts))
    return counts.reshape(len(folded), FEATURES)


def tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Rows of unit length with damped counts, rare n-grams weighing more; a row without letters is zero."""
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _clusters(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids of unit length by spherical k-means, started from vectors that lie far apart."""
    centroids = vectors[:1]
    while len(centroids) < min(count, len(vectors)):
        centroids = np.vstack([centroids, vectors[np.argmin((vectors @ centroids.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def fit_centroids(sample: pd.DataFrame) -> bytes:
    """Several centroids per language, and the distance beyond which a text resembles none.

    ``sample`` has text and lang.  The distance is that of the farthest hundredth of the sample.
    """
    sample = sample[sample["text"].notna() & sample["lang"].notna()].sort_values(["lang", "text"])
    counts = np.concatenate([ngram_counts(sample["text"].iloc[i : i + 200].tolist()) for i in range(0, len(sample), 200)] or [np.zeros((0, FEATURES), np.float32)])
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors = tfidf(counts, idf).astype(np.float32)
    vectors, langs = vectors[vectors.any(axis=1)], sample["lang"].to_numpy(str)[vectors.any(axis=1)]
    names, centroids = [], [np.zeros((0, FEATURES), np.float32)]
    for lang in np.unique(langs):
        own = _clusters(vectors[langs == lang], CENTROIDS)
        names += [lang] * len(own)
        centroids.append(own)
    centroids = np.concatenate(centroids)
    nearest = (vectors @ centroids.T).max(axis=1) if len(names) and len(vectors) else np.ones(1)
    out = io.BytesIO()
    np.savez(out, idf=idf, centroids=centroids.astype(np.float32), names=np.array(names, str), farthest=1 - np.quantile(nearest, 0.01))
    return out.getvalue()


def train_language_model(labelled: DataFrame, rows: int = TRAINING_ROWS) -> bytes:
    """Fit centroids on whole texts (doc_id, text, lang) of a sample of at most about ``rows`` rows."""
    return fit_in_one_task(bounded_sample(labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang"), "doc_id", rows), fit_centroids)


def identify_languages(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: doc_id, lang_pred, score and rejected.

    ``score`` is the cosine similarity (0 to 1) of the nearest centroid, and ``rejected`` tells that the
    text lies farther from it than texts of known languages do.  A null text, or one without a letter,
    is ``und`` with score 0 and rejected.  Other columns of ``docs`` are not read.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = np.load(io.BytesIO(model))
        idf, centroids, names, farthest = (fitted[k] for k in ("idf", "centroids", "names", "farthest"))
        for batch in batches:
            for rows in slices(batch, "text", 2_000_000):
                for part in (rows.slice(i, 500) for i in range(0, rows.num_rows, 500)):
                    likeness = tfidf(ngram_counts(texts_of(part).to_pylist()), idf) @ centroids.T
                    worded = part["worded"].to_numpy(zero_copy_only=False) & (len(names) > 0)
                    best = likeness.argmax(axis=1) if len(names) else np.zeros(len(part), int)
                    score = np.where(worded, likeness.max(axis=1, initial=0), 0).clip(0, 1)
                    lang = [names[b] if w else UNDETERMINED for b, w in zip(best, worded, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(~worded | (1 - score > farthest))],
                        ["doc_id", "lang_pred", "score", "rejected"],
                    )

    worded = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("worded")
    return docs.select("doc_id", "text", worded).mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")
