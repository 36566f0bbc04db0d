"""Packing tokenised documents into fixed-length training sequences with a grouping genetic algorithm.

Pieces are dealt to islands of bounded size.  On an island a solution is a list of sequences, each
the sizes of its pieces; crossover injects well-filled sequences of one parent into the other, removes
the sequences that hold the same pieces a second time, and puts the displaced pieces back by best fit.
Between epochs the islands exchange the patterns of their full sequences.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.subwords import SubwordEncoder, with_end
from quarry.llm.words import slices, texts_of
from quarry.session import materialize

ISLAND_PIECES = 40_000
MIGRANTS = 1_000
Sequence = tuple[int, ...]


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, the end id included.

    Columns: doc_id, piece (from 0), start (ids of the document before it), length, and ids, unsigned
    32-bit little-endian.  Only longer documents are cut, and of those only the first piece may be
    shorter.  A null text is the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder(tokenizer_path)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, starts = with_end(*encoder.encode(texts_of(part)), end_id)
                sizes = np.diff(starts)
                counts = -(-sizes // capacity)
                first = sizes - (counts - 1) * capacity
                doc = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
                begin = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[doc], capacity)
                raw = ids.tobytes()
                edges = np.concatenate([starts[:-1][doc] + begin, starts[-1:]]).astype(np.int32) * 4
                payload = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(raw)])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(begin, pa.int64()), pa.array(length, pa.int64()), payload],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(sizes: list[int], capacity: int, sequences: list[Sequence] = ()) -> list[Sequence]:
    """Put sizes, largest first, each into the fullest sequence that still has room for it."""
    rooms: dict[int, list[list[int]]] = defaultdict(list)
    open_rooms = 0  # bit r is set while a sequence has room for exactly r more tokens
    for s in sequences:
        room = capacity - sum(s)
        rooms[room].append(list(s))
        open_rooms |= 1 << room
    for size in sorted(sizes, reverse=True):
        fitting = open_rooms >> size
        if fitting and size:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, sequence = capacity, []
        sequence.append(size)
        rooms[room - size].append(sequence)
        open_rooms |= 1 << (room - size)
    return [tuple(s) for group in rooms.values() for s in group]


def fitness(sequences: list[Sequence], capacity: int) -> tuple[int, float]:
    """Fewer sequences win; of as many, the more unevenly filled, which leave room to use."""
    return -len(sequences), sum((sum(s) / capacity) ** 2 for s in sequences)


def fewest(sizes: list[int], capacity: int) -> int:
    """A number of sequences that no solution can go below.

    Pieces of more than half a sequence need one each.  Of the smaller ones, those from some size on must
    fit beside the large ones that leave as much room, or take further sequences; the best such size counts.
    """
    counts = np.bincount(np.array(sizes, np.int64), minlength=capacity + 1)
    number = np.concatenate([[0], np.cumsum(counts)])  # pieces below a size
    total = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    least, half = np.arange(capacity // 2 + 1), capacity // 2 + 1
    paired, above = capacity - least + 1, number[-1] - number[half]
    room = (number[paired] - number[half]) * capacity - (total[paired] - total[half])
    over = total[half] - total[least] - room
    return int(above + max(0, (-(-over // capacity)).max()))


def trade(sequences: list[Sequence], loose: list[int], capacity: int) -> tuple[list[Sequence], list[int]]:
    """Let sequences with room swap a piece for a larger loose one, or take one in; what is left to place gets smaller."""
    stock = Counter(loose)
    sizes = sum(1 << size for size in stock)  # bit s is set while a loose piece has size s
    traded = []
    for s in sequences:
        room = capacity - sum(s)
        while room and sizes:
            gain, given, taken = 0, 0, 0
            for size in (0, *s):
                larger = (sizes & ((2 << (size + room)) - 1)).bit_length() - 1
                if larger - size > gain:
                    gain, given, taken = larger - size, size, larger
            if not gain:
                break
            stock[taken] -= 1
            if not stock[taken]:
                sizes ^= 1 << taken
            kept = list(s)
            if given:
                kept.remove(given)
                stock[given] += 1
                sizes |= 1 << given
            s, room = (*kept, taken), room - gain
        traded.append(s)
    return traded, list(stock.elements())


def inject(chosen: list[Sequence], into: list[Sequence], capacity: int, emptied: int = 0) -> list[Sequence]:
    """Add whole sequences to a solution, take out those with the same pieces, and place what they displace.

    The ``emptied`` least filled sequences are taken apart as well.
    """
    twice = Counter(size for s in chosen for size in s)
    full, left, displaced = [], [], []
    for s in into:
        if any(twice[size] > 0 for size in s):
            for size in s:
                if twice[size] > 0:
                    twice[size] -= 1
                else:
                    displaced.append(size)
        elif sum(s) == capacity:
            full.append(s)
        else:
            left.append(s)
    left.sort(key=sum)
    displaced += [size for s in left[:emptied] for size in s]
    left, displaced = trade(left[emptied:], displaced, capacity)
    return best_fit(displaced, capacity, left) + full + chosen


def evolve(sizes: list[int], capacity: int, seed: int, start: list[Sequence] = (), migrants: list[Sequence] = (), population: int = 8, patience: int = 60) -> list[Sequence]:
    """The best solution that an island finds for its pieces; ``migrants`` are patterns of full sequences.

    The search ends when no solution can have fewer sequences, or after ``patience`` crossovers in a row
    that brought no better one.
    """
    chance = random.Random(seed)
    solutions = [list(start) or best_fit(sizes, capacity)]
    bound = fewest(sizes, capacity)
    if len(solutions[0]) <= bound:
        return solutions[0]
    stock, taken = Counter(sizes), []
    for pattern in migrants:
        need = Counter(pattern)
        for _ in range(min(stock[size] // n for size, n in need.items())):
            stock.subtract(need)
            taken.append(pattern)
    if taken:
        solutions.append(best_fit(list(stock.elements()), capacity, taken))
    while len(solutions) < population:
        held = chance.sample(solutions[0], len(solutions[0]) // 2)
        rest = Counter(sizes)
        rest.subtract(size for s in held for size in s)
        solutions.append(best_fit(list(rest.elements()), capacity, held))
    rated = sorted(((fitness(s, capacity), s) for s in solutions), key=lambda r: r[0], reverse=True)
    idle = 0
    while idle < patience and len(rated[0][1]) > bound:
        one, two = (s for _, s in chance.sample(rated, 2))
        full = [s for s in one if sum(s) == capacity]
        chosen = chance.sample(full, chance.randint(0, len(full) // 2))
        child = inject(chosen, two, capacity, chance.randint(0, 4))
        best = rated[0][0]
        rated[-1] = (fitness(child, capacity), child)
        rated.sort(key=lambda r: r[0], reverse=True)
        idle = 0 if rated[0][0] > best else idle + 1
    return rated[0][1]


def _island_packer(capacity: int, migrants: list[Sequence]):
    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "piece"], kind="stable").reset_index(drop=True)
        island, sizes = int(pieces["island"].iloc[0]), pieces["length"].to_numpy()
        full = sizes == capacity
        start = [tuple(g) for _, g in pieces.loc[~full].groupby("sequence")["length"]] if "sequence" in pieces else []
        found = evolve(sizes[~full].tolist(), capacity, island, start, migrants)
        rows_of = defaultdict(list)
        for row in np.flatnonzero(~full)[::-1].tolist():
            rows_of[int(sizes[row])].append(row)
        sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for number, s in enumerate(found):
            at = 0
            for size in s:
                row = rows_of[size].pop()
                sequence[row], offset[row] = number, at
                at += size
        sequence[full] = len(found) + np.arange(full.sum())
        return pieces[["island", "doc_id", "piece", "length"]].assign(sequence=sequence, offset=offset)

    return pack


def pack(pieces: DataFrame, capacity: int, island_pieces: int = ISLAND_PIECES) -> DataFrame:
    """Place pieces (doc_id, piece, length up to ``capacity``) into as few sequences as it can.

    Returns doc_id, piece, length, sequence_id and offset, the piece's place in its sequence without
    gaps from 0.  Islands follow the number of pieces, so each fits a task; one island's migrants are
    its most frequent full patterns, and ``MIGRANTS`` of them at most reach the others.  Pieces with
    the same doc_id and number are placed each.
    """
    schema = "island long, doc_id long, piece int, length long, sequence long, offset long"
    islands = max(1, -(-pieces.count() // island_pieces))
    dealt = pieces.select(F.pmod(F.xxhash64("doc_id", "piece"), F.lit(islands)).alias("island"), "doc_id", "piece", "length")
    packed = materialize(dealt.groupBy("island").applyInPandas(_island_packer(capacity, []), schema))
    if islands > 1:
        patterns = (
            packed.where(F.col("length") < capacity).groupBy("island", "sequence")
            .agg(F.sum("length").alias("filled"), F.array_sort(F.collect_list("length")).alias("pattern"))
            .where(F.col("filled") == capacity).groupBy("pattern").count()
            .orderBy(F.desc("count"), "pattern").limit(MIGRANTS)
        )
        migrants = [tuple(r["pattern"]) for r in patterns.collect()]
        packed = packed.drop("offset").groupBy("island").applyInPandas(_island_packer(capacity, migrants), schema)
    return packed.select("doc_id", "piece", "length", (F.col("island") * F.lit(1 << 32) + F.col("sequence")).alias("sequence_id"), "offset")
