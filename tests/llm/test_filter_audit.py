"""Effects of filters in every order, against running the filters one after the other."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from quarry.llm import queries
from quarry.llm.filter_audit import audit_filters


def run_filters(docs: list, labels: list) -> dict:
    """Every order of the filters, applied to the documents in plain Python."""
    first, marks = {}, {}
    for r in docs:
        if r.doc_id is not None:
            first[r.text or ""] = min(r.doc_id, first.get(r.text or "", r.doc_id))
    for r in labels:
        good, toxic = marks.get(r.doc_id, (False, False))
        marks[r.doc_id] = good or r.quality == 1, toxic or r.toxic == 1
    cells = defaultdict(Counter)
    for r in docs:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": r.doc_id is not None and first[text] < r.doc_id,
        }
        cells[r.source or ""][frozenset(f for f in fails if fails[f]), *(marks.get(r.doc_id, (False, False)) if r.doc_id is not None else (False, False))] += 1
    found = {}
    for part, counts in cells.items():
        share = Counter()
        for order in permutations("ABCDE"):
            alive = dict(counts)
            for step, f in enumerate(order, 1):
                gone = {k: n for k, n in alive.items() if f in k[0]}
                alive = {k: n for k, n in alive.items() if f not in k[0]}
                failing = sum(n for k, n in counts.items() if f in k[0])
                removed = sum(gone.values())
                share[f] += removed
                alone = sum(n for k, n in counts.items() if k[0] == {f})
                good, toxic = (sum(n for k, n in gone.items() if k[i]) for i in (1, 2))
                found[part, "".join(order), step] = [sum(alive.values()), removed, failing - removed, alone, good, toxic]
        for (p, order, step), row in found.items():
            if p == part:
                row.append(share[order[step - 1]])
    return {k: tuple(v) for k, v in found.items()}


def as_dict(rows: list) -> dict:
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_all_documents(spark, base, documents):
    labels = spark.read.parquet(f"{base}/labels.parquet")
    assert as_dict(queries.filter_audit_counts(spark, base).collect()) == run_filters(documents.collect(), labels.collect())


def test_odd_rows(spark, odd_docs, no_docs):
    """Made-up rows: nulls, copies, a repeated doc_id and repeated labels."""
    more = [(20, "A B", "s"), (21, "A B", "s"), (19, "A B", None), (22, "a " * 300, "s"), (22, "a " * 300, "s"), (None, "A B", "s"), (None, None, ""), (23, "x y \x0b z", "t")]
    docs = odd_docs.selectExpr("doc_id", "text", "'odd' source", "score removed", "length n").unionByName(
        spark.createDataFrame(more, "doc_id long, text string, source string"), allowMissingColumns=True
    )
    labels = spark.createDataFrame([(20, 1, 0), (21, 0, 1), (21, 1, None), (None, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    assert as_dict(audit_filters(docs, labels).collect()) == run_filters(docs.collect(), labels.collect())
    assert audit_filters(no_docs.selectExpr("*", "'' source"), labels).count() == 0
