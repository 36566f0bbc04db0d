"""Toxicity and language models on held-out rows, and the licence scan and archives by round trip."""

from __future__ import annotations

import hashlib
import io
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from quarry.llm import queries
from quarry.llm.language_id import identify_languages, train_language_model
from quarry.llm.licenses import scan_licenses
from quarry.llm.toxicity import ToxicityScorer, fit_weights, score_toxicity, train_toxicity_model, with_stems, words_of
from quarry.llm.warc import WarcReader, read_warc, warc_record, with_revisits, write_warc
from tests.support import data_dir


def test_held_out_toxicity(spark):
    base = data_dir("sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id")
    rows = queries.toxicity_scores(spark, base).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    assert sum(r.toxic == r.predicted for r in rows) >= 0.97 * len(rows)
    assert sum(r.toxic and r.predicted for r in rows) >= 0.88 * sum(r.toxic for r in rows)


def test_mentions_of_groups_do_not_raise_the_score(spark):
    """Made-up sentences in which insults happen to go with one group."""
    rows = [(f"the {w} idiot number {i}", 1) for i in range(80) for w in ("woman",)] + [(f"the man met friend number {i}", 0) for i in range(80)]
    docs = spark.createDataFrame([(1, "a woman"), (2, "a man"), (3, "an idiot"), (4, None), (5, "")], "doc_id long, text string")
    gap = {}
    for fairness in (0.0, 50.0):
        model = fit_weights(pd.DataFrame(rows, columns=["text", "toxic"]), fairness)
        score = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
        gap[fairness] = abs(score[1] - score[2])
        assert score[3] > 0.5 and score[4] == score[5]
    assert gap[50.0] < 0.2 * gap[0.0]


@pytest.mark.parametrize("one, other", [("woman", "man"), ("musulman", "juif"), ("frauen", "männer"), ("inmigrantes", "nativos")])
def test_neutral_mentions_in_each_language(one, other):
    """Made-up sentences in which insults go with one group: the penalty takes its name out of the score."""
    rows = [(f"{one} idiot {i}", 1) for i in range(80)] + [(f"{other} friend {i}", 0) for i in range(80)]
    scorers = [ToxicityScorer(fit_weights(pd.DataFrame(rows, columns=["text", "toxic"]), fairness)) for fairness in (0.0, 50.0)]
    free, fair = (abs(np.diff(s.scores(pa.array([one, other])))[0]) for s in scorers)
    assert fair < 0.2 * free


def test_scores_equal_a_sum_over_words(odd_docs):
    """Scores of odd and very long texts, against the fitted weights added up word by word."""
    model = fit_weights(pd.DataFrame([(f"you idiot {i}", 1) for i in range(40)] + [(f"a word {i}", 0) for i in range(40)], columns=["text", "toxic"]))
    fitted = np.load(io.BytesIO(model))
    weights = dict(zip(fitted["vocabulary"].tolist(), fitted["weights"], strict=False))
    texts = [r.text for r in odd_docs.collect()] + ["Idiot! " + "word " * 300_000, "idiots and\tWORDS"]
    for text, score in zip(texts, ToxicityScorer(model).scores(pa.array([t or "" for t in texts])), strict=True):
        total = fitted["weights"][-1] + sum(weights.get(w, 0) for w in with_stems(words_of(text or "")))
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


def test_models_of_odd_and_no_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    for known in (labels, labels.where("false")):
        assert score_toxicity(odd_docs, train_toxicity_model(odd_docs, known)).count() == odd_docs.count()
    tagged = odd_docs.selectExpr("doc_id", "text", "case when doc_id < 9 then 'xx' end as lang")
    for known in (tagged, tagged.where("false")):
        found = {r.doc_id: r for r in identify_languages(odd_docs, train_language_model(known)).collect()}
        assert found[0].lang_pred == found[2].lang_pred == "und" and 0 <= found[5].score <= 1
    assert identify_languages(no_docs, train_language_model(tagged)).count() == 0


def test_held_out_languages(spark, base, documents):
    rows = queries.language_predictions(spark, base).where("held_out").join(documents, "doc_id").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_archives_give_the_pages_back(spark, base):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    last = defaultdict(int)
    for i, p in pages.items():
        last[p] = max(last[p], i)
    for r in queries.archived_pages(spark, base).collect():
        payload = pages.pop(r.page_id)
        revisit = len(payload) >= 1000 and last[payload] != r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", last[payload]) if revisit else ("response", None))
    assert not pages


def test_archives_of_odd_pages(spark, tmp_path):
    long = "x" * 1000
    rows = [(1, "http://a/ b\r\n", long), (2, None, long), (3, "u", None), (4, "u", ""), (None, "u", long), (2, None, long), (5, "é", "\r\n\r\n\x00")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_warc(with_revisits(pages), f"{tmp_path}/a", records_per_file=2)
    found = read_warc(spark, f"{tmp_path}/a").collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.refers_to) for r in found) == sorted(
        [(1, 1000, 2), (2, 1000, None), (2, 1000, None), (3, 0, None), (4, 0, None), (0, 1000, None), (5, 5, None)], key=str
    )
    write_warc(with_revisits(pages.where("false")), f"{tmp_path}/b")
    assert read_warc(spark, f"{tmp_path}/b").count() == 0


def test_damaged_archive_is_noticed():
    record = warc_record(1, "u", b"payload", hashlib.sha1(b"payload").digest(), None)
    assert len(list(WarcReader(record * 3))) == 3
    with pytest.raises(EOFError):
        list(WarcReader(record[:-9]))
    changed = zlib.decompress(record, 31).replace(b"payload\r\n", b"pAyload\r\n")
    packer = zlib.compressobj(wbits=31)
    with pytest.raises(ValueError, match="digest"):
        list(WarcReader(packer.compress(changed) + packer.flush()))


def test_licences_are_found_and_inherited(spark):
    """Made-up files of one small source tree."""
    apache, mit = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."
    files = [
        (1, "app/LICENSE", "All rights.\n" + apache), (2, "app/src/a.py", "print()"), (3, "app/src/b.py", "code\n" + mit), (4, "app/lib/COPYING", mit),
        (5, "app/lib/deep/er/c.py", None), (6, "other/d.py", ""), (7, None, mit), (8, "e.py", "the licence of a driver"), (2, "app/src/a.py", "print()"), (None, "app/x", "x"),
    ]
    found = scan_licenses(spark.createDataFrame(files, "file_id long, path string, text string")).collect()
    assert len(found) == len(files)
    assert {(r.file_id, r.license, r.found_in, r.license_folder) for r in found} == {
        (1, "Apache-2.0", "notice", None), (2, "Apache-2.0", "folder", "app"), (3, "MIT", "notice", None), (4, "MIT", "notice", None),
        (5, "MIT", "folder", "app/lib"), (6, None, None, None), (7, "MIT", "notice", None), (8, None, None, None), (None, "Apache-2.0", "folder", "app"),
    }
    assert scan_licenses(spark.createDataFrame([], "file_id long, path string, text string")).count() == 0


def test_licences_have_their_own_names(spark):
    """Made-up files with the usual words of each licence, some of them wrapped as in source comments."""
    gnu = "# it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\n"
    bsd = "Copyright (c) 2021, somebody\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
    third = "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission.\n"
    texts = {
        "GPL-2.0": gnu.format("", 2), "GPL-3.0": gnu.format("", 3), "AGPL-3.0": gnu.format("Affero ", 3), "BSD-2-Clause": bsd, "BSD-3-Clause": bsd + third,
        "CC-BY-SA-4.0": "Text. This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "ISC": "ISC License\n\nCopyright 2021",
        "Unlicense": "This is free and unencumbered software released into the public domain.", "Apache-2.0": "Copyright 2021. Licensed under the Apache License 2.0.",
        "LGPL-2.1": "under the GNU Lesser General Public License, version 2.1", "MIT": "MIT License\n\nCopyright (c) 2021", None: "the Mozilla Public License, version 1.1",
    }
    files = spark.createDataFrame(list(enumerate(texts.values())), "file_id long, text string").selectExpr("*", "concat('f', file_id) AS path", "'x' AS license")
    found = {r.file_id: r.license for r in scan_licenses(files).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts)


def test_pipeline_keeps_clean_documents(spark, base, documents):
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, base)
        assert after.columns == docs.columns
        assert 0.7 * docs.count() < after.count() <= docs.count()
        docs = after
    assert corpus_pipeline.run(spark, base).select("doc_id").distinct().count() == docs.count()


def test_pipeline_stages_take_odd_rows(spark, base, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, base).count() >= (docs.count() > 0)
