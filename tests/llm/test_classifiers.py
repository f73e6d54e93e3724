"""Tests for the quality and toxicity classifiers, evaluated on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from curbscore.llm import quality, queries, toxicity
from curbscore.llm.corpus import read_table
from curbscore.llm.quality import (
    fit_linear_svm,
    fit_quality,
    ngram_indicators,
    score_quality,
)
from curbscore.llm.toxicity import fit_toxicity, score_toxicity
from curbscore.llm.training import TrainingSample, SampleLimits, draw_labelled_sample
from curbscore.llm.words import RaggedArray
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DUPLICATE_AND_NULL_ID_ROWS,
    documents,
    generate_words,
)


@pytest.fixture(scope="module")
def corpus(sample):
    return sample.with_name("sf0.1")


def test_dual_coordinate_descent_finds_max_margin():
    points = [[2.0, 0.0], [-2.0, 0.0], [5.0, 1.0], [-4.0, 3.0]]
    rows = [(np.arange(2), np.array(point, np.float32)) for point in points]
    weights = fit_linear_svm(rows, np.array([1, -1, 1, -1]), 2, cost=10, tolerance=1e-5)
    assert weights == pytest.approx([0.5, 0, 0], abs=1e-3)


def test_predicts_quality_for_held_out_documents(spark, corpus):
    scores = queries.quality_scores(spark, corpus).filter("held_out")
    labelled_scores = scores.join(read_table(spark, corpus, "labels"), "doc_id")
    positive_rates = dict(labelled_scores.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.99 and positive_rates[0] < 0.03


def test_predicts_toxicity_for_held_out_documents(spark, corpus):
    docs, labels = (read_table(spark, corpus, name) for name in ("documents", "labels"))
    chain = fit_toxicity(docs, labels.filter("doc_id % 4 > 0"), kinds=3)
    held_out_df = docs.join(
        labels.filter("doc_id % 4 = 0").withColumnRenamed("toxic", "label"), "doc_id"
    )
    scores_by_label = score_toxicity(held_out_df, chain).groupBy("label")
    positive_rates = dict(scores_by_label.agg(avg(col("toxic").cast("int"))).collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.005


def test_classifier_chain_learns_label_dependencies(spark):
    rng = random.Random(0)
    texts, labels = [], []
    for doc_id in range(900):
        rude = rng.random() < 0.3
        menacing = rng.random() < 0.3
        # Nonsense words are placeholders for abusive terms.
        words = (
            generate_words(rng, 60)
            + ["Zorblax!"] * 2 * rude
            + [f"grimtak{doc_id}"] * 2 * menacing
        )
        texts.append(" ".join(words))
        labels.append((doc_id, int(rude), int(menacing), int(rude and not menacing)))
    docs = documents(spark, enumerate(texts))
    train_labels = spark.createDataFrame(
        labels[:700], "doc_id long, rude int, menacing int, banter int"
    )
    chain = fit_toxicity(docs, train_labels, ["rude", "menacing", "banter"])
    for row in score_toxicity(docs.filter("doc_id >= 700"), chain).collect():
        assert (row.doc_id, *map(round, row.categories)) == labels[row.doc_id]


def test_classifier_chain_trains_on_out_of_fold_predictions(monkeypatch):
    monkeypatch.setattr(
        toxicity, "_markers", lambda _, used, positive: np.flatnonzero(used)
    )
    labels = np.arange(80) % 2 == 0
    unique_word_per_doc = RaggedArray(np.arange(80), np.arange(81))
    ones = RaggedArray(np.ones(80), unique_word_per_doc.offsets)
    sample = TrainingSample(
        unique_word_per_doc, ones, np.column_stack([labels] * 2), 80
    )
    chain = toxicity.train_chain(sample, ["memorised", "later"], folds=4)
    assert abs(chain.weights[len(chain.markers), 1]) < 0.1


def test_sample_respects_limits_and_skips_invalid_labels(spark):
    docs = documents(spark, [(doc_id, f"text number {doc_id}") for doc_id in range(50)])
    rows = [(n, None if n < 10 else n % 2) for n in range(60)] + [(None, 1), (10, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, good int")
    full_sample, doc_limited, feature_limited = (
        draw_labelled_sample(
            docs, labels, ["good"], ngram_indicators, quality.DIMENSIONS, limits
        )
        for limits in (
            SampleLimits(),
            SampleLimits(documents=7),
            SampleLimits(features=100),
        )
    )
    assert (
        len(full_sample.labels),
        full_sample.labels.sum(),
        len(doc_limited.labels),
    ) == (40, 21, 7)
    assert 80 < len(feature_limited.features.values) <= 100


@pytest.mark.parametrize("marks", [[], [1], [0, 1, None]])
@pytest.mark.parametrize(
    ("fit", "score", "column"),
    [(fit_quality, score_quality, "score"), (fit_toxicity, score_toxicity, "toxicity")],
)
def test_scores_edge_case_rows_regardless_of_labels(spark, fit, score, column, marks):
    rows = [*EDGE_CASE_TEXTS.items(), *DUPLICATE_AND_NULL_ID_ROWS]
    docs = documents(spark, rows)
    label_rows = [
        (doc_id, label, label) for (doc_id, _), label in zip(rows, marks * len(rows))
    ]
    model = fit(
        docs, spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    )
    scored = score(docs, model).select("text", column).collect()
    scores_by_text = dict(scored)
    assert len(scored) == len(rows) and all(
        0 <= scores_by_text[text] == p <= 1 for text, p in scored
    )
    assert scores_by_text[None] == scores_by_text[""] and (
        marks or set(scores_by_text.values()) == {0.5}
    )
    assert score(docs.limit(0), model).isEmpty()
