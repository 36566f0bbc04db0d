"""Near duplicates by ProbMinHash signatures over weighted word shingles.

Each shingle of a text sends arrivals of a Poisson process, faster for shingles that occur more often,
to random places of the signature.  A place keeps its earliest arrival, and a shingle stops as soon as
its next one would be too late for every place.  Two signatures agree in a place with the probability
Jaccard similarity of the weights.  Texts that agree in a band of places are compared by their sets
of shingles: first with a few members of the band, which joins most copies cheaply, and then, where a
band still holds several classes, with every text that shares one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.rows import ROW_ID, with_row_ids
from quarry.llm.words import WordMemo, slices, texts_of
from quarry.session import materialize

WORDS, SIMILARITY = 5, 0.8
# At similarity 0.8 a pair shares no band of 20 with probability 0.00003.
BANDS, ROWS = 20, 4
PLACES = BANDS * ROWS
LEAST_GAIN = 0.02  # links that a turn must find for each text it compares, for hubs to be worth another turn
NO_ID = -(1 << 63)  # stands for a null doc_id while ids are compared
_ODD = np.uint64(0x9E3779B97F4A7C15)


def scatter(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(pieces: list[str]) -> list[bytes]:
    return [np.array([xxhash.xxh3_64_intdigest(w) for w in p.split()], "<u8").tobytes() for p in pieces]


def shingles(texts: pa.Array, memo: WordMemo) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: hash, text and count, by text and hash.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    words, starts = memo.gather(pc.split_pattern(texts, " "))
    sizes = np.diff(starts)
    padded = np.concatenate([words, np.zeros(WORDS, "u8")])
    text = np.repeat(np.arange(len(sizes)), np.maximum(sizes - WORDS + 1, np.minimum(sizes, 1)))
    place = np.arange(len(text)) - np.searchsorted(text, text)
    first = starts[text] + place
    hashes = np.zeros(len(text), "u8")
    for k in range(WORDS):
        word = np.where(k < sizes[text], padded[first + k], 0)
        hashes = (hashes + word) * _ODD
    hashes = scatter(hashes)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return hashes[at], text[at], np.diff(np.append(at, len(text)))


def signatures(hashes: np.ndarray, text: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash signatures, one row per text: the shingle that arrived first at each place."""
    earliest = np.full(texts * PLACES, np.inf)
    winner = np.zeros(texts * PLACES, "u8")
    state, time = hashes.copy(), np.zeros(len(hashes))
    while len(hashes):
        state = scatter(state + _ODD)
        time = time - np.log(((state >> np.uint64(12)).astype(float) + 1) / (1 << 52)) / weights
        place = text * PLACES + (scatter(state ^ _ODD) % np.uint64(PLACES)).astype(np.int64)
        np.minimum.at(earliest, place, time)
        first = earliest[place] == time
        winner[place[first]] = hashes[first]
        on = time < earliest.reshape(texts, PLACES).max(axis=1)[text]
        hashes, text, weights, state, time = hashes[on], text[on], weights[on], state[on], time[on]
    return winner.reshape(texts, PLACES)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A hash for each band of each signature."""
    keys = np.broadcast_to(np.arange(BANDS, dtype="u8"), (len(signature), BANDS))
    for k in range(ROWS):
        keys = scatter(keys * _ODD + signature[:, k::ROWS])
    return keys


def sign(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, digest of its set of shingles, and band keys (none for a text without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordMemo(hash_words, "<u8")
        for batch in batches:
            for part in slices(batch, "text", 3_000_000):
                hashes, text, counts = shingles(texts_of(part), memo)
                edges = np.searchsorted(text, np.arange(part.num_rows + 1))
                digests = [xxhash.xxh3_128_digest(hashes[a:b].tobytes()) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                keys = band_keys(signatures(hashes, text, 1 + np.log(counts), part.num_rows)).view("i8")
                worded = np.diff(edges) > 0
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(worded) * BANDS]), pa.int32()), pa.array(keys[worded].ravel()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(digests, pa.binary()), lists], ["doc_id", "digest", "keys"])

    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").mapInArrow(run, "doc_id long, digest binary, keys array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and its distinct shingles, as 32-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordMemo(hash_words, "<u8")
        for batch in batches:
            for part in slices(batch, "text", 3_000_000):
                hashes, text, _ = shingles(texts_of(part), memo)
                edges = np.searchsorted(text, np.arange(part.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array((hashes >> np.uint64(32)).astype("u4").view("i4")))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles array<int>")


def connected_classes(links: DataFrame) -> DataFrame:
    """Classes of linked ids (columns a, b): id and class_id, the smallest id that links lead to.

    Every round takes the smallest label among neighbours and then that label's own label, so long
    chains shorten quickly.
    """
    both = materialize(links.select(F.col("a").alias("id"), F.col("b").alias("next")).union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy("id").agg(F.least("id", F.min("next")).alias("class_id")))
    while True:
        near = both.join(labels.select(F.col("id").alias("next"), "class_id"), "next").groupBy("id").agg(F.min("class_id").alias("near"))
        lower = labels.join(near, "id").select("id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("via"))
        jump = labels.select(F.col("id").alias("via"), F.col("class_id").alias("beyond"))
        after = materialize(lower.join(jump, "via").select("id", "old", F.least("via", "beyond").alias("class_id")))
        labels = after.select("id", "class_id")
        if after.where("old != class_id").isEmpty():
            return labels


def _hubs(rows: DataFrame, keys: list[str], turn: int) -> DataFrame:
    """Two members of each group, chosen anew each turn: the ends of the group in an order that depends on its key."""
    order = F.xxhash64("key", F.lit(turn)).bitwiseAND(F.lit((1 << 62) - 1))
    ends = F.col("id").bitwiseXOR(order)
    grouped = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.min(ends).alias("first"), F.max(ends).alias("last"))
    return grouped.select(*keys, "n", F.array_distinct(F.array(F.col("first").bitwiseXOR(order), F.col("last").bitwiseXOR(order))).alias("hubs"))


def _first_candidates(members: DataFrame) -> DataFrame:
    """Each text with the hub that it shares most bands with: pairs (a, b)."""
    paired = members.join(_hubs(members, ["key"], 0), "key").select("id", F.explode("hubs").alias("hub")).where("id != hub")
    best = paired.groupBy("id", "hub").agg(F.count("*").alias("bands")).groupBy("id").agg(F.max_by("hub", F.struct("bands", "hub")).alias("hub"))
    return best.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _next_candidates(members: DataFrame, classes: DataFrame, turn: int) -> DataFrame:
    """More pairs (a, b) that share a band, from the bands that hold several classes.

    Within a band, texts outside its largest class are paired with two members of that class and with
    one of each other, never all with all.
    """
    classed = members.join(classes, "id", "left").select("id", "key", F.coalesce("class_id", "id").alias("class_id"))
    largest = _hubs(classed, ["key", "class_id"], turn).groupBy("key").agg(F.max_by(F.struct("class_id", "hubs"), F.struct("n", "class_id")).alias("main"), F.count("*").alias("classes"))
    largest = materialize(largest.where("classes > 1").select("key", F.col("main.class_id").alias("main_id"), F.col("main.hubs").alias("hubs")))
    outside = materialize(classed.join(largest.select("key", "main_id"), "key").where("class_id != main_id").select("id", "key"))
    hubs = largest.select("key", "hubs").union(_hubs(outside, ["key"], turn).select("key", F.slice("hubs", 1, 1)))
    pairs = outside.join(hubs, "key").select("id", F.explode("hubs").alias("hub")).where("id != hub")
    return pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Classes (id, class_id) after more links join some of them."""
    one = classes.select(F.col("id").alias("a"), F.col("class_id").alias("a_class"))
    two = classes.select(F.col("id").alias("b"), F.col("class_id").alias("b_class"))
    between = links.join(one, "a", "left").join(two, "b", "left").select(F.coalesce("a_class", "a").alias("a"), F.coalesce("b_class", "b").alias("b"))
    merged = connected_classes(between)
    moved = merged.select(F.col("id").alias("class_id"), F.col("class_id").alias("new_id"))
    old = classes.join(moved, "class_id", "left").select("id", F.coalesce("new_id", "class_id").alias("class_id"))
    return materialize(old.union(merged.join(classes, "id", "left_anti")))


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sets of shingles are similar enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(one, "a").join(two, "b")
        .select("a", "b", shared.alias("shared"), (F.size("a_set") + F.size("b_set")).alias("sizes"))
        .where(F.col("shared") >= similarity * (F.col("sizes") - F.col("shared"))).select("a", "b")
    )


def _unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Texts that share a band with a text of another class: id and class_id."""
    classed = members.join(classes, "id", "left").select("id", "key", F.coalesce("class_id", "id").alias("class_id"))
    mixed = classed.groupBy("key").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low != high")
    return classed.join(mixed, "key", "left_semi").select("id", "class_id").distinct()


def _rarest_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """The shingles of each text (id, class_id, shingles) of which similar texts must share one.

    With all sets sorted from rare to common, two sets whose overlap is large enough share a shingle
    near the front of both.  Columns: shingle, id, class_id, size (of the set), left (shingles from this
    one on), and front, whether it lies where the smaller set of a pair must have it.  Shingles of one
    class alone are left out.
    """
    each = sets.select("id", "class_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    holders = each.groupBy("shingle").agg(F.count("*").alias("n"), (F.min("class_id") != F.max("class_id")).alias("between"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("n", "shingle"))
    ranked = each.join(holders, "shingle").withColumn("left", F.col("size") - place + 1).where("between")
    front = F.col("left") >= 2 * similarity / (1 + similarity) * F.col("size") - 1e-6
    return ranked.where(F.col("left") >= similarity * F.col("size") - 1e-6).select("shingle", "id", "class_id", "size", "left", front.alias("front"))


def _links_between_classes(members: DataFrame, classes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """All similar pairs (a, b) among the texts whose bands still hold several classes, where the two classes differ."""
    unsettled = sets.withColumnRenamed("doc_id", "id").join(_unsettled(members, classes), "id")
    rare = materialize(_rarest_shingles(materialize(unsettled), similarity))
    one, two = rare.where("front").alias("one"), rare.alias("two")
    overlap = similarity / (1 + similarity) * (F.col("one.size") + F.col("two.size")) - 1e-6
    fits = (
        (F.col("one.shingle") == F.col("two.shingle")) & (F.col("one.class_id") != F.col("two.class_id"))
        & (F.struct("one.size", "one.id") < F.struct("two.size", "two.id")) & (F.least("one.left", "two.left") >= overlap)
    )
    pairs = one.join(two, fits).select(F.least("one.id", "two.id").alias("a"), F.greatest("one.id", "two.id").alias("b")).distinct()
    return _similar(materialize(pairs), sets, similarity)


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of near-equal texts: one row per row of ``docs`` with doc_id, class_id and kept.

    Texts are linked when the Jaccard similarity of their sets of five-word shingles is at least
    ``similarity``; a class is what links join together, directly or through others, and class_id is its
    smallest doc_id, the one ``kept``.  Words are split at white space.  Texts with the same shingles,
    and all texts without words, are one class.  Rows that share a doc_id share its class; a null
    doc_id counts as the smallest.  Other columns are not read.
    """
    signed = materialize(sign(docs))
    copies = materialize(signed.groupBy("digest").agg(F.min("doc_id").alias("id")))
    keyed = signed.join(copies.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    keyed = materialize(keyed.select(F.col("doc_id").alias("id"), F.explode("keys").alias("key")))
    crowded = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = materialize(keyed.join(crowded, "key", "left_semi"))
    whole = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    wanted = materialize(members.select(F.col("id").alias("doc_id")).distinct())
    sets = materialize(shingle_sets(whole.join(wanted, "doc_id", "left_semi")).dropDuplicates(["doc_id"]))
    tried = materialize(_first_candidates(members))
    classes = connected_classes(_similar(tried, sets, similarity))
    turn, gain = 1, True
    while gain:
        pairs = materialize(_next_candidates(members, classes, turn).join(tried, ["a", "b"], "left_anti"))
        found = materialize(_similar(pairs, sets, similarity))
        links = found.count()
        gain = links > LEAST_GAIN * pairs.count()
        if links:
            classes, tried, turn = _merge_classes(classes, found), tried.union(pairs), turn + 1
    found = materialize(_links_between_classes(members, classes, sets, similarity))
    if not found.isEmpty():
        classes = _merge_classes(classes, found)
    labels = copies.join(classes, "id", "left").select("digest", F.coalesce("class_id", "id").alias("class_id"))
    return signed.join(labels, "digest").select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"),
        F.when(F.col("class_id") != NO_ID, F.col("class_id")).alias("class_id"),
        (F.col("doc_id") == F.col("class_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row, that of the smallest doc_id, of each class of near-equal texts; null counts as the smallest."""
    rows = with_row_ids(docs, nulls_first=True)
    found = near_duplicates(rows.select(F.col(ROW_ID).alias("doc_id"), "text"))
    dropped = materialize(found.where(~F.col("kept")).select(F.col("doc_id").alias(ROW_ID)))
    return rows.join(dropped, ROW_ID, "left_anti").select(docs.columns)
