"""Learners by their accuracy on documents that they didn't learn from."""

import os

import numpy as np
import pytest

from carelens.llm import language, quality, toxicity
from carelens.llm.frames import held_out, read_table

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def judged(spark, folder, found, label):
    known = {r.doc_id: r[label] for r in read_table(spark, folder, "labels").collect()}
    rows = [(r.score, r.predicted, known[r.doc_id]) for r in found.collect() if r.held_out and r.doc_id in known]
    return (np.array(x) for x in zip(*rows))


def test_quality_of_unseen_documents(spark, folder):
    _, predicted, label = judged(spark, folder, quality.quality(spark, folder), "quality")
    assert (predicted == label).mean() > 0.95


def test_toxicity_of_unseen_documents(spark, folder):
    score, predicted, label = judged(spark, folder, toxicity.toxicity(spark, folder), "toxic")
    assert score[label == 1].mean() > 2 * score[label == 0].mean() and (predicted == label).mean() > 0.85


def test_language_of_unseen_documents(spark, folder):
    known = {r.doc_id: r.lang for r in read_table(spark, folder, "documents").collect()}
    rows = [r for r in language.languages(spark, folder).collect() if r.held_out]
    assert np.mean([r.lang_pred == known[r.doc_id] for r in rows]) > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "en", ""), (2, "", None, ""), (3, "12 34", "en", ""), (None, "text", "en", ""), (4, "word " * 40_000, "en", "")], SCHEMA)
    labels = spark.createDataFrame([(1, 1, None), (9, None, 1)], "doc_id long, quality int, toxic int")
    for found in (toxicity.score_toxicity(docs, labels, held_out(4, 2)), quality.score_quality(docs, labels, held_out(5, 0))):
        assert all(0 <= r.score <= 1 for r in found.collect()) and found.count() == 5
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, held_out(4, 2)).collect()}
    assert [found[k] for k in (1, 2, 3)] == ["und"] * 3
    nothing = docs.limit(0)
    assert toxicity.score_toxicity(nothing, labels, held_out(4, 2)).count() == quality.score_quality(nothing, labels, held_out(5, 0)).count() == 0
    assert language.identify_languages(nothing, held_out(4, 2)).count() == 0
