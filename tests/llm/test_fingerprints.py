"""Tests that weighted fingerprints estimate generalised Jaccard similarity."""

import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbscore.llm.fingerprints import (
    fingerprint_similarity,
    compute_weighted_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DUPLICATE_AND_NULL_ID_ROWS,
    documents,
    replace_random_words,
    generate_words,
)

NUM_PAIRS = 150


def generalised_jaccard(left, right):
    return (Counter(left) & Counter(right)).total() / (
        Counter(left) | Counter(right)
    ).total()


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    rng = random.Random(0)
    text = generate_words(rng, 400)
    cases = [
        (["a"], ["a"] * 2),
        (["a"] * 30 + ["b"], ["a"] + ["b"] * 30),
        (["a"] * 300 + text, ["a"] * 900 + text),
        (text, text * 3),
        (text, replace_random_words(rng, text, 60)),
        (text, generate_words(rng, 400)),
        (["a"], ["b"]),
    ]
    # Give each pair its own vocabulary so that the pairs within a case are independent trials.
    rows = [
        (case_id, pair_id, side, " ".join(f"{word}{pair_id}" for word in words))
        for case_id, word_lists in enumerate(cases)
        for side, words in enumerate(word_lists)
        for pair_id in range(NUM_PAIRS)
    ]
    texts = spark.createDataFrame(rows, "kind int, pair int, side int, text string")
    grouped = compute_weighted_fingerprints(texts, ["kind", "pair", "side"]).groupBy(
        "kind", "pair"
    )
    pairs_df = grouped.agg(
        F.min("fingerprint").alias("one"), F.max("fingerprint").alias("other")
    )
    similarities = pairs_df.select(
        "kind", fingerprint_similarity(col("one"), col("other"))
    ).collect()
    for i, word_lists in enumerate(cases):
        collision_rate = mean(value for case_id, value in similarities if case_id == i)
        assert collision_rate == pytest.approx(
            generalised_jaccard(*word_lists), abs=0.02
        ), i


def test_fingerprints_cover_edge_cases_and_match_for_equal_texts(spark):
    rows = compute_weighted_fingerprints(
        documents(spark, [*EDGE_CASE_TEXTS.items(), *DUPLICATE_AND_NULL_ID_ROWS])
    ).collect()
    fingerprints = {
        doc_id: {row.fingerprint for row in rows if row.doc_id == doc_id}
        for doc_id, _ in rows
    }
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3 and {
        len(row.fingerprint) for row in rows
    } == {256}
    assert fingerprints[-7] == fingerprints[-6] == fingerprints[-5] != fingerprints[-4]
    assert (
        fingerprints[-4] < fingerprints[-3]
        and fingerprints[None] == fingerprints[-4] | fingerprints[-7]
    )
    assert sum(map(str.__eq__, *fingerprints[-1], *fingerprints[2**62])) >= 250


def test_empty_input_returns_no_rows(spark):
    assert compute_weighted_fingerprints(documents(spark, [])).isEmpty()
