"""Tests for source mixing against hand-computed targets and expected sampling probabilities."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from curbscore.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DUPLICATE_AND_NULL_ID_ROWS,
    documents,
    split_into_words,
)
from tests.support import assert_rows, collect_rows


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, ((n, "") for n in range(6)), dict(enumerate(["é", "a", "Z", "", "a"]))
    )
    expected = [("", 1.0), ("Z", 2.0), ("a", 3.0), ("é", 1.0), (None, 2.0)]
    assert_rows(assign_cyclic_weights(docs), expected)


def test_redistributes_budget_from_capped_sources_and_approximates_targets(spark):
    rng = random.Random(0)
    big_lengths = [rng.randint(1, 400) for _ in range(600)]
    lengths = {"big": big_lengths, "mid": [50] * 200, "tiny": [10] * 3}
    lengths |= {"unweighted": [9], "twice": [rng.randint(1, 300) for _ in range(200)]}
    doc_specs = [
        (source, length) for source, sizes in lengths.items() for length in sizes
    ]
    texts = {
        doc_id: "w " * length for doc_id, (_, length) in enumerate(doc_specs)
    } | EDGE_CASE_TEXTS
    sources = {doc_id: source for doc_id, (source, _) in enumerate(doc_specs)}
    docs = documents(spark, [*texts.items(), *DUPLICATE_AND_NULL_ID_ROWS], sources)
    weight_rows = [
        ("big", 1.0),
        ("mid", 1.0),
        ("tiny", 6.0),
        (None, 1.0),
        *[("twice", 0.5)] * 2,
    ]
    weights = spark.createDataFrame(weight_rows, "source string, weight double")

    plan = plan_mix(docs, weights)
    rows = plan.collect()
    word_counts = {
        doc_id: len(split_into_words(text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: row["size"] for row in rows} == word_counts
    # "tiny" hits its cap immediately; "mid" only after the excess from "tiny" is redistributed.
    uncapped_target = (sum(row["size"] for row in rows) - 90 - 30_000) / 3
    targets = {"tiny": 90, "mid": 30_000, "unweighted": 0}
    targets |= dict.fromkeys(["big", "twice", None], uncapped_target)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        sizes = [row["size"] for row in source_rows]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.source_size for row in source_rows} == {sum(sizes)}
        assert abs(sum(row.taken for row in source_rows) - target) <= max(sizes) / 2
        full_epochs = target // sum(sizes)
        assert {row.copies for row in source_rows if row["size"]} <= {
            full_epochs,
            min(full_epochs + 1, 3),
        }
    assert all(row.taken == row.copies * row["size"] for row in rows)

    copies_by_id = Counter(row.doc_id for row in apply_mix(docs, plan).collect())
    assert copies_by_id == {row.doc_id: row.copies for row in rows if row.copies}
    assert_rows(plan_mix(docs.repartition(5), weights), collect_rows(plan))


def test_samples_fixed_size_with_probability_proportional_to_preference(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source"
    )
    plan = plan_mix(
        docs, assign_cyclic_weights(docs), budget=0.4, preference=col("doc_id") % 4
    )
    rates = dict(collect_rows(plan.groupBy(col("doc_id") % 4).avg("copies")))
    assert sum(rates.values()) == pytest.approx(4 * 0.4)
    assert rates == pytest.approx(
        {preference: 0.8 * preference / 3 for preference in range(4)}, abs=0.03
    )
