"""Aligned tokenizers against whole-text encoding and a plain walk over byte offsets."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm import queries
from quarry.llm.subwords import byte_values, tokenizer_file
from quarry.llm.token_alignment import align, align_tokenizers

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def expected_rows(texts: list) -> list[tuple]:
    """The result for texts in order, from the libraries' ids of whole texts."""
    one, two = Tokenizer.from_file(tokenizer_file(A)), SentencePieceProcessor(model_file=tokenizer_file(B))
    one.encode_special_tokens = True
    bytes_a = byte_values(one)

    def piece(i: int) -> bytes:
        name = two.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if two.is_byte(i) else name.replace("▁", " ").encode()

    found, holders = [], Counter()
    for text in texts:
        groups = []
        if text:
            a, b = one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)
            parts_a, parts_b = [bytes_a[i] for i in a], [piece(i) for i in b]
            if b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
                ends_a, ends_b = (list(accumulate(map(len, p))) for p in (parts_a, parts_b))
                by_end = defaultdict(lambda: ([], []))
                common = sorted({*ends_a} & {*ends_b})
                for side, (ids, ends) in enumerate([(a, ends_a), (b, ends_b)]):
                    at = 0
                    for i, end in zip(ids, ends, strict=True):
                        while common[at] < end:
                            at += 1
                        by_end[at][side].append(i)
                groups = [by_end[k] for k in range(len(common))]
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        holders.update(links.keys())
        found.append((groups, links))
    most = defaultdict(int)
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    return [
        (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(links.values()),
            sum(n for p, n in links.items() if holders[p] == most[p[0]]), sum(n * holders[p] for p, n in links.items()),
            hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest() if groups else "",
        )
        for groups, links in found
    ]


def test_all_documents(spark, base, texts):
    rows = {r.doc_id: tuple(r)[1:] for r in queries.aligned_tokenizers(spark, base).collect()}
    ids = sorted(texts)
    assert [rows[i] for i in ids] == expected_rows([texts[i] for i in ids])


def test_odd_rows(spark, odd_docs, no_docs):
    """Made-up texts that tokenizers split in unusual ways."""
    chance = random.Random(8)
    parts = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "▁", " ", "　", "\x00", "<s>", "<0x41>", "<|endoftext|>", "'re", "é", "中文", "word", "Ünder", "12", "...", "😀", "\x1c", "\u0085"]
    more = ["".join(chance.choices(parts, k=chance.randrange(1, 12))) for _ in range(600)]
    rows = odd_docs.select("doc_id", "text").collect() + [(100 + i, t) for i, t in enumerate(more)] + [(None, "a word")]
    docs = spark.createDataFrame([tuple(r) for r in rows], "doc_id long, text string").selectExpr("*", "1 n_a", "'x' chunk")
    found = align_tokenizers(docs, tokenizer_file(A), tokenizer_file(B)).collect()
    expected = [(r[0], *e) for r, e in zip(rows, expected_rows([r[1] for r in rows]), strict=True)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert align_tokenizers(no_docs, tokenizer_file(A), tokenizer_file(B)).count() == 0


def test_runs_and_irregular_groups():
    chance = random.Random(9)
    for size in (1, 2, 5, 40, 300):
        for share in (0.02, 0.3, 0.9):
            a, b = (sorted({*(i for i in range(1, size) if chance.random() > share), size}) for _ in "ab")
            common = sorted({*a} & {*b})
            assert align(a, b) == ([a.index(x) + 1 for x in common], [b.index(x) + 1 for x in common])
    assert align([], []) == ([], [])
