"""Test vectorized tokenization and shingling against pure-Python reference implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from curbscore.llm.words import WordSpans, hash_shingles, chunk_texts
from tests.llm.corpora import build_shingles, split_into_words

TEXTS = st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x00\x1c", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = WordSpans(pa.array(texts, pa.string())).hashes()
    words = [word for text in texts for word in split_into_words(text)]
    assert hashes.lengths.tolist() == [len(split_into_words(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_overlaps_match_reference(texts, width):
    actual, _ = hash_shingles(
        WordSpans(pa.array(texts, pa.string())).hashes(), width
    ).tally()
    expected = [build_shingles(split_into_words(text), width) for text in texts]
    overlaps = [len(set(left) & set(right)) for left in actual for right in actual]
    assert overlaps == [len(left & right) for left in expected for right in expected]


def test_long_words_are_hashed_without_truncation():
    prefix = "x" * 100_000
    assert (
        len(set(WordSpans(pa.array([f"{prefix}a {prefix}b {prefix}"])).hashes().values))
        == 3
    )


def test_chunks_cover_every_text_exactly_once():
    texts = pa.array(["x" * 700_000] * 5 + [None, ""])
    chunks = [texts[row_slice] for row_slice in chunk_texts(texts)]
    assert len(chunks) > 2 and pa.concat_arrays(chunks) == texts
