"""Exact and near duplicates, and benchmark leaks, against exhaustive comparison."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from quarry.llm import queries
from quarry.llm.decontamination import benchmark_leaks, drop_benchmark_leaks
from quarry.llm.exact_duplicates import CuckooIndex, drop_exact_duplicates, exact_duplicates, text_digests, update_index
from quarry.llm.near_duplicates import drop_near_duplicates, near_duplicates


def test_exact_groups(spark, base, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub("[\x20\x09-\x0d]+", " ", text)].append(doc_id)
    expected = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in queries.exact_duplicate_groups(spark, base).collect()} == expected


def test_exact_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r for r in exact_duplicates(odd_docs).collect()}
    assert (found[0].group_size, found[1].keep_id, found[5].group_size) == (2, 0, 3)  # null is empty; blanks are one space
    assert found[None].kept and found[3].keep_id == 2
    assert exact_duplicates(no_docs).count() == 0
    assert drop_exact_duplicates(odd_docs).columns == odd_docs.columns


def test_index_deletes_and_grows():
    index, digests = CuckooIndex(8), [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    for i, d in enumerate(digests):
        index.add(d, i, 1)
    assert all(index.keep[index.find(d)] == i for i, d in enumerate(digests))
    assert all(index.retire(d) for d in digests[::2]) and not index.retire(digests[0])
    assert [index.find(d) is None for d in digests] == [i % 2 == 0 for i in range(5000)]


def test_index_carries_over(spark):
    first = text_digests(spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "doc_id long, text string"))
    later = text_digests(spark.createDataFrame([(0, "a"), (9, "b")], "doc_id long, text string"))
    gone = first.where("doc_id = 2").select("digest")
    found = update_index(later, update_index(first), gone)
    assert {(r.keep_id, r.group_size) for r in found.collect()} == {(0, 3), (9, 1)}


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(1, len(words)))))


def exhaustive_classes(texts: dict) -> dict:
    sets, holders, lead = {i: shingle_set(t) for i, t in texts.items()}, defaultdict(list), {i: i for i in texts}

    def top(i):
        while lead[i] != i:
            i = lead[i]
        return i

    for i in sorted(sets):
        shared = defaultdict(int)
        for s in sets[i] or {None}:
            for j in holders[s]:
                shared[j] += 1
            holders[s].append(i)
        for j, n in shared.items():
            if not sets[i] or n >= 0.8 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((top(i), top(j)))
                lead[b] = a
    return {i: top(i) for i in texts}


def test_near_classes(spark, base, texts):
    assert {r.doc_id: r.class_id for r in queries.near_duplicate_classes(spark, base).collect()} == exhaustive_classes(texts)


def test_near_group_of_edited_copies(spark):
    """Made up: 300 copies of one text, each with a few words changed, and texts of their own."""
    chance = random.Random(5)
    words = [f"w{i}" for i in range(150)]
    texts = {i: " ".join(w if chance.random() > 0.012 else f"x{chance.random()}" for w in words) for i in range(300)}
    texts |= {i: " ".join(f"y{chance.random()}" for _ in range(50)) for i in range(300, 330)}
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == exhaustive_classes(texts)


def test_near_pairs_among_pages_of_one_template(spark):
    """Made up: 600 pages that share most of their words; only the two pages of a pair are similar enough."""
    template = [f"t{i}" for i in range(104)]
    texts = {i: " ".join([*template, *(f"p{i // 2}-{k}" for k in range(6)), *(f"o{i}-{k}" for k in range(11))]) for i in range(600)}
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i - i % 2 for i in texts}


def test_near_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r for r in near_duplicates(odd_docs).collect()}
    assert found[5].class_id == found[6].class_id == 5 and found[0].class_id == found[3].class_id == 0
    assert found[None].kept and found[None].class_id is None
    assert near_duplicates(no_docs).count() == 0
    assert drop_near_duplicates(odd_docs).columns == odd_docs.columns


def test_leaks_are_the_documents_with_a_question(spark, base, texts):
    items = {r.item_id: " ".join(r.text.split()) for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()}
    flat = {i: " ".join(t.split()) for i, t in texts.items()}
    expected = {(i, k) for i, t in flat.items() for k, q in items.items() if q in t}
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, base).collect()}
    assert expected and found == expected


def test_edited_questions_are_found(spark, base, documents):
    """Made-up copies of all questions: a word more, a word less, lower case, other numbers and a longer name."""
    benchmark = spark.read.parquet(f"{base}/benchmark.parquet")
    items = {r.item_id: r.text.split() for r in benchmark.collect()}
    edits = {
        "more": lambda w: [*w[: len(w) // 2], "really", *w[len(w) // 2 :]],
        "less": lambda w: [*w[: len(w) // 2], *w[len(w) // 2 + 1 :]],
        "lower": lambda w: " ".join(w).lower().split(),
        "numbers": lambda w: [re.sub(r"\d+", lambda m: str(int(m[0]) + 11), x) for x in w],
        "name": lambda w: [x for k in w for x in (["Maria", k] if k[0].isupper() and k != w[0] else [k])],
    }
    texts = {(name, i): "before it " + " ".join(edit(words)) + " and after it" for name, edit in edits.items() for i, words in items.items()}
    keys = sorted(texts)
    found = benchmark_leaks(spark.createDataFrame([(k, texts[key]) for k, key in enumerate(keys)], "doc_id long, text string"), benchmark)
    pairs = {(keys[r.doc_id][0], r.item_id) for r in found.collect() if keys[r.doc_id][1] == r.item_id}
    for name in edits:
        assert sum((name, i) in pairs for i in items) >= 0.95 * len(items), name


def test_changed_values_must_correspond(spark):
    """Made-up questions: other numbers and names are caught only when each value is replaced alike."""
    question = "Anna has 12 apples and gives 5 apples to Bert so how many of the 12 apples does Anna keep"
    docs = [
        (1, "Read this: " + question.replace("12", "30").replace("Anna", "Zoe") + " now."),
        (2, question.replace("Anna", "Zoe", 1).replace("12", "30", 1)),
        (3, "nothing of the kind is asked in this text about apples and people"), (4, None), (5, ""), (None, question),
    ]
    found = benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(7, question), (8, None), (9, "short one"), (10, "!")], "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id, r.changed_values) for r in found.collect()} == {(1, 7, 2), (None, 7, 0)}


def test_rows_without_ids_of_their_own_are_dropped_one_by_one(spark):
    """Made-up rows with null and repeated ids: a copy or a leak takes no other row along, and one copy stays."""
    question = "how many of the small green apples are left in the basket"
    texts = ["a clean text of its own", "the same text twice", "another clean text", "the same text twice", question]
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    for doc_id in (None, 7):
        docs = spark.createDataFrame([(doc_id, t) for t in texts], "doc_id long, text string")
        for drop in (drop_exact_duplicates, drop_near_duplicates):
            assert sorted(r.text for r in drop(docs).collect()) == sorted(set(texts))
        assert sorted(r.text for r in drop_benchmark_leaks(docs, benchmark).collect()) == sorted(texts[:4])


def test_leaks_of_odd_and_no_rows(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(odd_docs, none).count() == 0
    assert benchmark_leaks(no_docs, spark.createDataFrame([(1, "one two three")], none.schema)).count() == 0
    assert drop_benchmark_leaks(odd_docs, spark.createDataFrame([(1, "three four five")], none.schema)).where("doc_id in (5, 6)").count() == 0
