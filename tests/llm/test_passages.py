"""Test passage deduplication against brute-force 50-gram matching and on injected near-duplicates."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbscore.llm.passages import (
    PassageSearchConfig,
    _find_previous_occurrences,
    find_compact_windows,
    remove_repeated_passages,
    find_similar_spans,
)
from curbscore.llm.shingle_index import ShingleIndex
from curbscore.llm.words import RaggedArray, lengths_to_offsets, hash_shingles
from curbscore.operators.joins import salted_join
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_words,
    is_jaccard_similar,
    build_edge_case_corpus,
    split_into_words,
)

NEAR = range(40, 50)
FAR = range(50, 60)
SHORT = range(60, 70)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=25), max_size=3), st.integers(1, 6)
)
def test_each_long_subsequence_has_one_window_centered_on_its_minimum(sequences, width):
    hashes = RaggedArray(
        np.array(sum(sequences, []), np.uint64),
        lengths_to_offsets(list(map(len, sequences))),
    )
    left, center, right = find_compact_windows(hashes, width)
    for doc_start, doc_end in zip(hashes.offsets, hashes.offsets[1:]):
        for start in range(doc_start, doc_end):
            for end in range(start + width, doc_end + 1):
                contains_span = (left <= start) & (end <= right)
                (center_pos,) = center[
                    contains_span & (start <= center) & (center < end)
                ]
                assert hashes.values[center_pos] == hashes.values[start:end].min()


@pytest.fixture(scope="module")
def cleaned(spark):
    rng = random.Random(0)
    exact, near, short, notice = (
        generate_words(rng, length) for length in (50, 300, 40, 45)
    )
    passages = [[]] * 20 + [exact] * 19 + [near]
    passages += [replace_random_words(rng, near, 5) for _ in NEAR] + [
        replace_random_words(rng, near, 100) for _ in FAR
    ]
    passages += [short for _ in SHORT] + [notice]
    # These pairs are duplicates, but most of their windows point to the earlier, shorter notice.
    passages += [
        notice + suffix
        for suffix in (generate_words(rng, 5) for _ in range(10))
        for _ in range(2)
    ]
    passages += [
        ["ha"] * 400,
        ["ha"] * 300,
        ["tick", "tock"] * 100,
        generate_words(rng, 70) * 2,
    ]

    def embed_passage(index, passage):
        words = [
            *generate_words(rng, rng.randint(0, 80)),
            f"<{index}",
            *passage,
            f"{index}>",
        ]
        return (
            " ".join(words) + "\n" + " ".join(generate_words(rng, rng.randint(0, 80)))
        )

    docs_df, texts_by_id = build_edge_case_corpus(
        spark, (embed_passage(*item) for item in enumerate(passages))
    )
    rows = remove_repeated_passages(docs_df).collect()
    assert len(rows) == len(texts_by_id) + 3 and {row["size"] for row in rows} == {
        "size"
    }
    return texts_by_id, {row.doc_id: row for row in rows}


def get_removed_positions(row):
    return {pos for start, end, _ in row.removed_passages for pos in range(start, end)}


def test_removes_exact_duplicates_and_preserves_clean_documents(cleaned):
    texts, rows = cleaned
    first_doc_by_ngram = {}
    for doc_id, text in texts.items():
        words, duplicated = split_into_words(text), set()
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                duplicated.update(range(start, start + 50))
        removed = get_removed_positions(rows[doc_id])
        assert (
            removed >= duplicated if doc_id in NEAR else removed == duplicated
        ), doc_id


def test_detects_near_duplicate_passage_as_single_span(cleaned):
    _, rows = cleaned
    for doc_id in NEAR:
        ((start, end, source_id),) = rows[doc_id].removed_passages
        assert 280 <= end - start <= 300 and source_id == NEAR.start - 1


def test_removes_only_words_in_reported_passages(cleaned):
    texts, rows = cleaned
    for doc_id, text in texts.items():
        row, removed = rows[doc_id], get_removed_positions(rows[doc_id])
        assert row.removed_words == len(removed) and (removed or row.text == text)
        assert split_into_words(row.text) == [
            w for pos, w in enumerate(split_into_words(text)) if pos not in removed
        ]
    assert rows[2**62].text == "and so on"


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def replace_words_at(words, *positions):
    """Return a copy of the words with placeholder tokens at the given positions."""
    return [f"<{pos}>" if pos in positions else word for pos, word in enumerate(words)]


def test_detects_near_duplicates_whose_shingles_first_occur_in_other_documents(spark):
    rng = random.Random(1)
    texts, duplicate_ids = [], []
    for cluster_id in range(10):
        passage = generate_words(rng, 70)
        fragments = [
            passage[start : start + 45] + generate_words(rng, 20) for start in (0, 25)
        ]
        texts += (
            fragments if cluster_id % 2 else [replace_words_at(passage, 10, 22, 48, 60)]
        )
        texts += [passage, replace_words_at(passage, 35)]
        duplicate_ids.append(len(texts) - 1)
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    rows = {row.doc_id: row for row in remove_repeated_passages(docs_df).collect()}
    assert [rows[doc_id].removed_passages for doc_id in duplicate_ids] == [
        [(0, 70, doc_id - 1)] for doc_id in duplicate_ids
    ]
    assert {doc_id for doc_id, row in rows.items() if row.removed_words} == set(
        duplicate_ids
    )


def build_passage_shingles(target_words, source_words, config):
    words = RaggedArray(
        np.array(target_words + source_words, np.uint64),
        lengths_to_offsets([len(target_words), len(source_words)]),
    )
    return hash_shingles(words, config.shingle_words)


def get_covered_positions(target_shingles, source_shingles, config):
    return {
        pos
        for span in find_similar_spans(target_shingles, source_shingles, config)
        for pos in range(*span)
    }


def test_detects_single_edit_passage_inside_heavily_edited_copy():
    config = PassageSearchConfig()
    source = list(range(101))
    copy = [1000 + pos if pos in (6, 12, 19, 50, 81, 88, 94) else pos for pos in source]
    assert get_covered_positions(
        *build_passage_shingles(copy, source, config), config
    ) == set(range(20, 81))


@pytest.mark.parametrize("vocabulary", [3, 8, 1000])
def test_similar_spans_match_brute_force(vocabulary):
    rng = random.Random(vocabulary)
    config = PassageSearchConfig(min_words=12, shingle_words=2)
    for _ in range(60):
        source = rng.choices(range(vocabulary), k=rng.randint(12, 40))
        source[6:6] = source[: rng.randint(0, 3)] * 5
        copy = list(source)
        for _ in range(rng.randint(1, 4)):
            pos = rng.randrange(len(copy))
            source_pos = rng.randrange(len(source))
            replacement = rng.choice(
                [[], [rng.randrange(vocabulary)], source[source_pos : source_pos + 6]]
            )
            copy[pos : pos + rng.randint(0, 2)] = replacement
        target_shingles, source_shingles = build_passage_shingles(copy, source, config)
        source_sets = {
            frozenset(source_shingles[a:b].tolist())
            for b in range(len(source_shingles) + 1)
            for a in range(b)
        }
        expected = set()
        for start in range(len(target_shingles)):
            for end in range(start + config.min_shingles, len(target_shingles) + 1):
                target_set, endpoints = set(target_shingles[start:end].tolist()), set(
                    target_shingles[[start, end - 1]].tolist()
                )
                if any(
                    endpoints <= source_set
                    and is_jaccard_similar(target_set, source_set)
                    for source_set in source_sets
                ):
                    expected.update(range(start, end + config.shingle_words - 1))
        assert (
            get_covered_positions(target_shingles, source_shingles, config) == expected
        ), (copy, source)


def test_recall_is_high_for_minimum_length_passages_at_threshold(spark):
    rng, num_pairs = random.Random(2), 1500
    passages = [generate_words(rng, 50) for _ in range(num_pairs)]
    texts = passages + [replace_words_at(passage, 25) for passage in passages]
    cleaned_df = remove_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    num_detected = cleaned_df.filter(
        f"doc_id >= {num_pairs} AND removed_words = 50"
    ).count()
    assert num_detected >= 0.995 * num_pairs


def apply_random_edits(rng, words, num_edits, vocabulary):
    """Return a copy of the words with random substitutions, deletions and insertions."""
    copy = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(copy))
        copy[pos : pos + rng.randint(0, 1)] = rng.choices(
            vocabulary, k=rng.randint(0, 1)
        )
    return copy


@pytest.mark.parametrize("vocabulary", [range(4), range(12), range(1000)])
def test_candidate_filter_has_no_false_negatives(vocabulary):
    rng = random.Random(3)
    config = PassageSearchConfig(min_words=20, shingle_words=3)
    original = rng.choices(vocabulary, k=40)
    original[25:25] = original[5:12]
    copies = [
        apply_random_edits(rng, original, rng.randint(0, 10), vocabulary)
        for _ in range(30)
    ]
    words = RaggedArray(
        np.array(sum(copies, []), np.uint64), lengths_to_offsets(list(map(len, copies)))
    )
    doc_shingles = hash_shingles(words, config.shingle_words)
    index = ShingleIndex(doc_shingles, config.threshold)
    false_positives = 0
    true_negatives = 0
    for _ in copies:
        target_shingles, _ = build_passage_shingles(
            apply_random_edits(rng, original, rng.randint(0, 10), vocabulary),
            [],
            config,
        )
        shingle_ids = index.numbers(target_shingles)
        min_span_ends = np.arange(len(target_shingles)) + config.min_shingles - 1
        candidates = index.sieve(
            index.holders(shingle_ids, len(doc_shingles)),
            shingle_ids,
            _find_previous_occurrences(target_shingles),
            min_span_ends,
        )
        matches = {
            i
            for i, source_shingles in enumerate(doc_shingles)
            if get_covered_positions(target_shingles, source_shingles, config)
        }
        assert matches <= set(candidates)
        false_positives += len(candidates) - len(matches)
        true_negatives += len(doc_shingles) - len(candidates)
    assert len(vocabulary) < 1000 or false_positives < true_negatives


def test_searches_entire_near_duplicate_cluster_without_pairwise_join(
    spark, monkeypatch
):
    rng = random.Random(4)
    config = PassageSearchConfig()
    join_row_counts = []
    copies = [
        apply_random_edits(rng, range(120), rng.randint(3, 9), range(200, 203))
        for _ in range(150)
    ]

    def salted_join_spy(*args):
        join_row_counts.append((joined_df := salted_join(*args)).count())
        return joined_df

    monkeypatch.setattr("curbscore.llm.passages.salted_join", salted_join_spy)
    monkeypatch.setattr("curbscore.llm.passages._TILE_BYTES", 20_000, raising=False)
    docs_df = documents(spark, enumerate(" ".join(map(str, copy)) for copy in copies))
    for row in remove_repeated_passages(docs_df).collect():
        pairs = (
            build_passage_shingles(copies[row.doc_id], source, config)
            for source in copies[: row.doc_id]
        )
        assert get_removed_positions(row) == {
            pos for pair in pairs for pos in get_covered_positions(*pair, config)
        }
    assert max(join_row_counts) < sum(map(len, copies))
