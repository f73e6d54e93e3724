"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

from curbscore.llm.corpus import workspace
from curbscore.llm.forest import (
    _find_cross_group_pairs,
    _build_prefix_postings,
    find_near_duplicate_groups,
)
from curbscore.llm.jaccard import JaccardThreshold
from tests.llm.corpora import (
    replace_random_words,
    generate_words,
    build_shingles,
    is_jaccard_similar,
    build_edge_case_corpus,
    split_into_words,
)
from tests.support import assert_rows


def brute_force_duplicate_groups(texts, width):
    shingle_sets = {
        doc_id: build_shingles(split_into_words(text), width)
        for doc_id, text in texts.items()
    }
    group_by_id = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        low, high = sorted((group_by_id[left], group_by_id[right]))
        if low != high and is_jaccard_similar(shingle_sets[left], shingle_sets[right]):
            group_by_id = {
                doc_id: low if label == high else label
                for doc_id, label in group_by_id.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in group_by_id.items()
    ]


def test_groups_large_clusters_chains_and_borderline_pairs_exactly(spark):
    rng = random.Random(0)
    texts = [generate_words(rng, rng.randint(1, 200)) for _ in range(100)]
    # Variants of a text that is not in the corpus, so only a few pairs meet the threshold.
    original = generate_words(rng, 90)
    texts += [
        replace_random_words(rng, original, rng.choice([2, 2, 3, 4]))
        for _ in range(300)
    ]
    texts += texts[:1] * 200
    texts.append(generate_words(rng, 150))
    for _ in range(30):
        texts.append(replace_random_words(rng, texts[-1], 3))
    for prefix, truncated_length in (("at", 83), ("below", 82)):
        full_text = [f"{prefix}{i}" for i in range(103)]
        texts += [full_text, full_text[:truncated_length]]
    rng.shuffle(texts)
    docs, texts_by_id = build_edge_case_corpus(spark, map(" ".join, texts))
    assert_rows(
        find_near_duplicate_groups(docs, shingle_words=4),
        brute_force_duplicate_groups(texts_by_id, 4),
    )


def test_clusters_without_shared_shingles_are_not_merged(spark):
    texts = [
        " ".join([*(f"{cluster}{i}" for i in range(60)), f"ending{variant}"])
        for cluster in ("one", "other")
        for variant in range(40)
    ]
    docs, texts_by_id = build_edge_case_corpus(spark, texts)
    assert_rows(
        find_near_duplicate_groups(docs), brute_force_duplicate_groups(texts_by_id, 5)
    )


def test_exact_join_finds_all_similar_cross_group_pairs(spark, many_partitions):
    rng = random.Random(1)
    shingle_sets = {
        doc_id: {
            *rng.sample(range(30), rng.randint(22, 30)),
            *rng.sample(range(30, 90), 2),
        }
        for doc_id in range(120)
    }
    group_by_id = {doc_id: doc_id if doc_id % 3 else 0 for doc_id in shingle_sets}
    members = spark.createDataFrame(
        [
            (doc_id, group_by_id[doc_id], sorted(shingles))
            for doc_id, shingles in shingle_sets.items()
        ],
        "doc_id long, group long, shingles array<long>",
    )
    cross_group_pairs = {
        (left, right)
        for left, right in combinations(shingle_sets, 2)
        if group_by_id[left] != group_by_id[right]
    }
    similar_pairs = {
        (left, right)
        for left, right in cross_group_pairs
        if is_jaccard_similar(shingle_sets[left], shingle_sets[right])
    }

    with workspace(spark) as store:
        postings = _build_prefix_postings(members, JaccardThreshold(0.8), store)
        candidate_pairs = set(
            map(
                tuple,
                _find_cross_group_pairs(postings, JaccardThreshold(0.8)).collect(),
            )
        )
    assert set() < similar_pairs <= candidate_pairs < cross_group_pairs
