"""Token counts, shards and packing against the tokenizers library on whole texts."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import queries
from quarry.llm.packing import best_fit, evolve, fewest, inject, pack, token_pieces
from quarry.llm.subwords import tokenizer_file
from quarry.llm.token_counts import PrefixCounter, prefix_token_counts, token_budgets
from quarry.llm.token_shards import WaveletMatrix, count_token, read_token_shards, write_token_shards

BYTE, WORD = "byte_bpe_50k.json", "word_bpe_49k.json"


def whole_ids(name: str, texts: dict, end: list[int]) -> dict:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return {k: tokenizer.encode(t or "", add_special_tokens=False).ids + end for k, t in texts.items()}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_counts_equal_whole_text_encoding(spark, base, texts):
    expected = whole_ids(BYTE, texts, [])
    for r in queries.document_token_counts(spark, base).collect():
        assert (r.n_tokens, r.over_limit, r.n_bytes) == (len(expected[r.doc_id]), len(expected[r.doc_id]) > 512, len(texts[r.doc_id].encode()))


def test_every_prefix_of_odd_texts(odd_docs):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE))
    rows = {(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()}
    texts = dict(rows)
    for r in prefix_token_counts(odd_docs, tokenizer_file(BYTE)).collect():
        text = texts[r.doc_id] or ""
        assert len(r.prefix_counts) == len(text)
        for i in {*range(1, min(60, len(text) + 1)), len(text)} - {0}:
            assert r.prefix_counts[i - 1] == len(tokenizer.encode(text[:i], add_special_tokens=False)), (text[:i])


def test_longest_prefix_within_budget(odd_docs):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE))
    texts = dict({(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()})
    rows = token_budgets(odd_docs, tokenizer_file(BYTE), 3).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        text = (texts[r.doc_id] or "")[:400]
        fits = max(i for i in range(len(text) + 1) if len(tokenizer.encode(text[:i], add_special_tokens=False)) <= 3)
        assert r.fits_chars == fits


def test_long_runs_without_spaces(spark):
    """Made up: 50,000 characters without a space, as in Chinese text or encoded data."""
    chance = random.Random(3)
    texts = {
        1: "".join(chance.choices("的一是不了人我在有他这为之大来以个中上们", k=50_000)),
        2: "".join(chance.choices("ABCDEFGHabcdefgh0123456789+/", k=50_000)),
        3: "".join(chance.choices("日本語テキスト。、é", k=50_000)),
    }
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in token_budgets(docs, tokenizer_file(BYTE)).collect():
        assert r.n_tokens == len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False))
        assert len(tokenizer.encode(texts[r.doc_id][: r.fits_chars], add_special_tokens=False)) <= 512


def test_every_prefix_of_long_runs():
    """Made up: runs of parts that change how the text before or after them is split."""
    chance, counter, tokenizer = random.Random(4), PrefixCounter(tokenizer_file(BYTE)), Tokenizer.from_file(tokenizer_file(BYTE))
    parts = ["'re", "'ll", "'s", "'", "!", "<|endoftext|>", "<|endof", "\n", "\n\n\n", "\t", "\u3000", "中文", "ไทย", "é", "12", "the", "tion", "ing", "-", "==", "😀"]
    for _ in range(60):
        text = "".join(chance.choices(parts, k=70))
        found = counter._steps([text])[0]
        expected = [len(tokenizer.encode(text[:i], add_special_tokens=False)) for i in range(1, len(text) + 1)]
        assert np.cumsum(np.frombuffer(found, "<i4")).tolist() == expected


def test_shards_hold_all_ids_in_order(spark, base, texts):
    expected, start = whole_ids(WORD, texts, [1]), 0
    rows = sorted(queries.token_shard_index(spark, base).collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        ids = expected[r.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)


def test_shards_of_odd_and_no_rows(spark, odd_docs, no_docs, tmp_path):
    write_token_shards(odd_docs, f"{tmp_path}/odd", tokenizer_file(WORD), 1, shard_tokens=50)
    rows = read_token_shards(spark, f"{tmp_path}/odd").collect()
    assert len(rows) == odd_docs.count()
    assert sum(r.occurrences for r in count_token(spark, f"{tmp_path}/odd", 1).collect()) >= len(rows)
    write_token_shards(no_docs, f"{tmp_path}/none", tokenizer_file(WORD), 1)
    assert read_token_shards(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("size", [0, 1, 7, 5000])
def test_wavelet_matrix_answers(size):
    ids = np.array(random.Random(size).choices(range(300), k=size), "<u4")
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes())
    assert (matrix.ids() == ids).all()
    for at in range(0, size, 97):
        token = int(ids[at])
        assert matrix.access(at) == token
        assert matrix.count(token, at) == (ids[:at] == token).sum()
        assert matrix.find(token, matrix.count(token, at)) == at
    assert matrix.count(70000) == 0


def test_packing_places_every_piece_once(spark, base, texts):
    expected = whole_ids(BYTE, texts, [2])
    rows = queries.packed_sequences(spark, base).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc_id, ids in expected.items():
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert all(r.ids_crc32 == crc(ids[r.start : r.start + r.length]) for r in own)
        assert sum(r.length for r in own) == len(ids) and all(r.length == 1024 for r in own[1:])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.01 * -(-sum(map(len, expected.values())) // 1024) + 1


def test_packing_odd_and_no_rows(spark, odd_docs, no_docs):
    pieces = token_pieces(odd_docs, tokenizer_file(BYTE), 2, 16).drop("ids")
    assert pack(pieces, 16, island_pieces=100).count() == pieces.count()
    assert pack(token_pieces(no_docs, tokenizer_file(BYTE), 2, 16), 16).count() == 0


def test_packing_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "three"), (4, "word " * 1500), (4, "word " * 1500), (4, "other")], "doc_id long, text string")
    rows = queries.pack_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.piece) for r in rows) == [(0, 0), (0, 0), (4, 0), (4, 0), (4, 0), (4, 1), (4, 1)]
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    assert all(a[0] != b[0] or a[1] + a[2] == b[1] for a, b in zip(places[:-1], places[1:], strict=True))


def test_crossover_keeps_the_pieces():
    sizes = random.Random(1).choices(range(1, 100), k=400)
    one, two = best_fit(sizes, 100), best_fit(sizes[::-1], 100, [])
    child = inject([s for s in one if sum(s) == 100][:20], two, 100)
    for solution in (child, evolve(sizes, 100, 1, migrants=[(50, 50), (99, 1)])):
        assert sorted(x for s in solution for x in s) == sorted(sizes)
        assert all(sum(s) <= 100 for s in solution)


def test_packing_search_beats_best_fit():
    # Made-up pieces that fill 400 sequences by threes; best fit pairs the large ones and needs many more.
    chance, sizes = random.Random(1), []
    for _ in range(400):
        one = chance.randint(38, 49)
        two = chance.randint(25, (100 - one) // 2)
        sizes += [one, two, 100 - one - two]
    found = evolve(sizes, 100, 1)
    assert sorted(x for s in found for x in s) == sorted(sizes)
    assert all(sum(s) <= 100 for s in found)
    assert fewest(sizes, 100) == 400 <= len(found) < len(best_fit(sizes, 100)) - 30


def test_no_solution_has_fewer_sequences_than_the_bound():
    assert fewest([], 10) == 0
    assert fewest([6, 6, 6], 10) == 3  # large pieces never share
    assert fewest([7, 7, 4, 4, 4], 10) == 4  # none of the small ones fits beside a large one
    assert fewest([10, 5, 5, 1], 10) == 3
