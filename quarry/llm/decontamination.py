"""Benchmark questions in a corpus, also when their numbers, names or units were changed.

Every word is given a role: numbers, units and capitalised names become typed placeholders, other words
stay, and names side by side become one.  Windows of such templates, and of the plain words in lower case, are
joined by hash between benchmark and documents.  Where windows nearly line up, as they do when a word was
added or a name is longer, the replaced values must correspond: most values of the question always became the
same value in the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import ROW_ID, with_row_ids
from quarry.llm.words import WordMemo, slices, texts_of
from quarry.session import materialize

WINDOW = 8
FILTER_BITS = 1 << 24
VERBATIM = 0.9  # share of an item's words from which a document holds it whatever its values
STRETCH = 32  # shifts that count as one place in a document
# Units of measure and currency that may stand for one another in a question.
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg lb lbs pound pounds oz ounce ounces "
    "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days "
    "week weeks month months year years mph kph km/h % percent degrees celsius fahrenheit "
    "$ € £ cent cents dollar dollars euro euros".split()
)
_WORD = re.compile(r"[$€£%]|\d+(?:[.,:/]\d+)*|[^\W\d_]+(?:['’/-][^\W\d_]+)*")
NUMBER, UNIT, NAME = 1, 2, 3
_MULTIPLIER = 0x9E3779B97F4A7C15


def word_role(word: str) -> int:
    """Which placeholder stands for a word: NUMBER, UNIT or NAME; 0 keeps the word."""
    if word[0].isdigit():
        return NUMBER
    if word.lower() in UNITS:
        return UNIT
    return NAME if word[0].isupper() else 0


def _coded(pieces: list[str]) -> list[bytes]:
    """Per piece of text, for each of its words: its role and the hash of its lower-case form."""
    return [
        np.array([x for w in _WORD.findall(p) for x in (word_role(w), xxhash.xxh3_64_intdigest(w.lower()))], "<u8").tobytes()
        for p in pieces
    ]


def _hashes(values: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every window of ``width`` values, the text that it begins in, and whether it ends there too."""
    places = max(0, len(values) - width + 1)
    hashes = np.zeros(places, "u8")
    for k in range(width):
        hashes = (hashes + values[k : k + places]) * np.uint64(_MULTIPLIER)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:places]
    return hashes ^ np.uint64(width), text, np.arange(places) + width <= starts[1:][text]


def _fold_names(roles: np.ndarray, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Roles, values, text starts and first words (one more at the end), with names side by side as one."""
    later = np.zeros(len(roles), bool)
    later[1:] = (roles[1:] == NAME) & (roles[:-1] == NAME)
    later[starts[:-1][np.diff(starts) > 0]] = False
    at = np.flatnonzero(~later)
    values = np.add.reduceat(words, at) if len(at) else words
    return roles[at], values, np.searchsorted(at, starts), np.append(at, len(roles))


_FOUND = "window long, id long, plain boolean, place int, stop int, slots array<long>"


def template_windows(texts: DataFrame, id_column: str, widths: list[int], wanted: bytes | None = None) -> DataFrame:
    """Windows of whole texts: window (hash), id, plain (of words and not of a template), and place and stop in words.

    ``slots`` has the hashes of the values that a template replaces, and 0 for other words.  ``wanted`` is a bitmap
    of ``FILTER_BITS`` bits: windows whose bit is not set are left out, and ``slots`` has the hashes of all words.
    A template of more placeholders than words would say little, so there is none.
    """
    bits = None if wanted is None else np.unpackbits(np.frombuffer(wanted, "u1"), bitorder="little").view(bool)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordMemo(_coded, "<u8", 24_000_000)
        for batch in batches:
            for part in slices(batch, "text", 1_500_000):
                flat, starts = memo.gather(pc.split_pattern(texts_of(part), " "))
                roles, words, starts = flat[::2], flat[1::2], starts // 2
                folded = _fold_names(roles, words, starts)
                # In a window of words too, a word of a longer name has the value of the whole name.
                plain = (roles, np.repeat(folded[1], np.diff(folded[3])), starts, np.arange(len(words) + 1))
                for is_plain, (role, value, start, first) in ((True, plain), (False, folded)):
                    replaced = role != 0
                    filled = np.concatenate([[0], np.cumsum(replaced)])
                    for width in widths:
                        hashes, text, inside = _hashes(words if is_plain else np.where(replaced, role, value), start, width)
                        if is_plain:
                            hashes = ~hashes
                        else:
                            inside &= 2 * (filled[width:] - filled[:-width])[: len(hashes)] <= width
                        if bits is not None:
                            inside &= bits[hashes % np.uint64(FILTER_BITS)]
                        rows = np.flatnonzero(inside)
                        spread = rows[:, None] + np.arange(width)
                        slots = value[spread] if bits is not None else np.where(replaced[spread], value[spread], 0)
                        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * width, pa.int32()), pa.array(slots.astype("u8").view("i8").ravel()))
                        own = starts[text[rows]]
                        columns = [hashes[rows].view("i8"), part["id"].take(pa.array(text[rows])), np.full(len(rows), is_plain)]
                        places = [(first[rows] - own).astype("i4"), (first[rows + width] - own).astype("i4")]
                        yield pa.RecordBatch.from_arrays([*[pa.array(c) for c in columns + places], lists], ["window", "id", "plain", "place", "stop", "slots"])

    return texts.select(F.col(id_column).cast("long").alias("id"), "text").mapInArrow(find, _FOUND)


def window_bitmap(windows: DataFrame) -> bytes:
    """A bitmap of window hashes: 2 MB, however many windows there are."""
    bit = F.pmod(F.col("window"), F.lit(FILTER_BITS))
    cells = windows.groupBy(F.shiftright(bit, 5).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(window, {FILTER_BITS}) % 32 as int))")).alias("bits"))
    found = cells.toPandas()
    bitmap = np.zeros(FILTER_BITS // 32, "<u4")
    bitmap[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bitmap.tobytes()


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.7) -> DataFrame:
    """Documents that hold a benchmark text, or a copy of it with other numbers, names or units.

    One row per (doc_id, item_id): ``share`` of the item's words that lie in windows found close together in the
    document, and ``changed_values``, how many of its values differ there.  A pair counts from ``min_share`` on,
    if at most a third of the values became different ones in different places, or nearly all words are the same.  Letter case and a few added or
    missing words do not matter.  Items of fewer than eight words are looked for as a whole.  Texts that are null or
    without words match nothing; rows that repeat an id count as one; other columns are not read.
    """
    benchmark = benchmark.select("item_id", "text")
    sizes = benchmark.select(F.size(F.regexp_extract_all("text", F.lit(r"([$€£%]|\d+(?:[.,:/]\d+)*|[\p{L}]+(?:['’/-][\p{L}]+)*)"), F.lit(1))).alias("n"))
    widths = [r["n"] for r in sizes.where("n > 0").select(F.least("n", F.lit(WINDOW)).alias("n")).distinct().collect()]
    if not widths:
        return docs.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("share"), F.lit(0).cast("long").alias("changed_values")).where("false")
    asked = template_windows(benchmark, "item_id", widths)
    # Of a longer item only the full windows count.
    longest = asked.groupBy("id").agg(F.max(F.size("slots")).alias("width"), F.max("stop").alias("words"))
    asked = materialize(asked.join(longest, "id").where(F.size("slots") == F.col("width")).dropDuplicates(["id", "place", "plain"]).drop("width"))
    found = template_windows(docs, "doc_id", widths, window_bitmap(asked))
    item = asked.select("window", "plain", F.col("id").alias("item_id"), F.col("place").alias("item_place"), F.col("stop").alias("item_stop"), F.col("slots").alias("item_slots"), "words")
    # Windows whose shifts differ by up to half a stretch have at least one of two overlapping stretches in common.
    shift = F.col("place") - F.col("item_place")
    stretches = F.array(F.floor(shift / STRETCH) * 2, F.floor((shift + STRETCH // 2) / STRETCH) * 2 + 1)
    lined_up = found.join(item, ["window", "plain"]).select(
        F.col("id").alias("doc_id"), "item_id", F.explode(stretches).alias("stretch"), "item_place", "words",
        F.struct((~F.col("plain")).alias("template"), "item_stop", "slots", "item_slots").alias("match"),
    )
    # Where the plain words agree, the template has nothing to add.
    lined_up = materialize(lined_up.groupBy("doc_id", "item_id", "stretch", "item_place", "words").agg(F.min("match").alias("match")))
    lined_up = lined_up.select(F.struct("doc_id", "item_id", "stretch").alias("run"), "item_place", "words", "match.*")
    values = (
        lined_up.select("run", F.explode(F.arrays_zip("item_slots", "slots")).alias("pair"))
        .where("pair.item_slots != 0")
        .groupBy("run", F.col("pair.item_slots").alias("value")).agg(F.min("pair.slots").alias("low"), F.max("pair.slots").alias("high"))
        .groupBy("run").agg(
            F.count("*").alias("values"), F.count_if(F.col("low") != F.col("high")).alias("torn"),
            F.count_if((F.col("low") == F.col("high")) & (F.col("low") != F.col("value"))).alias("changed"),
        )
    )
    own = F.sequence("item_place", F.col("item_stop") - 1)
    covered, verbatim = (F.size(F.array_distinct(F.flatten(F.collect_list(x)))) for x in (own, F.when(~F.col("template"), own)))
    return (
        lined_up.groupBy("run", "words").agg(covered.alias("covered"), verbatim.alias("verbatim")).where(F.col("covered") >= min_share * F.col("words"))
        .join(values, "run", "left").where((F.col("verbatim") >= VERBATIM * F.col("words")) | F.col("torn").isNull() | (3 * F.col("torn") <= F.col("values")))
        .groupBy("run.doc_id", "run.item_id")
        .agg(F.max(F.col("covered") / F.col("words")).alias("share"), F.min(F.coalesce("changed", F.lit(0))).alias("changed_values"))
    )


def drop_benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark text.

    Rows are judged by their own text, so a null or repeated doc_id takes no other row along; null and empty texts stay.
    """
    rows = with_row_ids(docs, nulls_first=True)
    leaked = materialize(benchmark_leaks(rows.select(F.col(ROW_ID).alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(ROW_ID)).distinct())
    return rows.join(leaked, ROW_ID, "left_anti").select(docs.columns)
