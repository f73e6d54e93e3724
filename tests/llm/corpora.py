"""Synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from curbscore.llm.corpus import WORD_PATTERN

_VOCABULARY_RNG = random.Random(0)
VOCABULARY = [
    "".join(
        _VOCABULARY_RNG.choices(
            string.ascii_lowercase + "é", k=_VOCABULARY_RNG.randint(2, 11)
        )
    )
    for _ in range(3000)
]
_CUMULATIVE_WEIGHTS = list(
    accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1))
)
# Names that collide with the operators' own columns.
CONFLICTING_COLUMNS = "size count words rank score toxic copy lines original_lines removed_lines a.b".split()


def generate_words(rng: random.Random, length: int) -> list[str]:
    """Sample ``length`` words from the vocabulary with a Zipf distribution."""
    return rng.choices(VOCABULARY, cum_weights=_CUMULATIVE_WEIGHTS, k=length)


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` positions replaced by random words."""
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        rng.choice(VOCABULARY) if i in positions else word
        for i, word in enumerate(words)
    ]


def split_into_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def build_shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    """Return all ``width``-word shingles; a shorter non-empty text yields a single shingle."""
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def is_jaccard_similar(left: set, right: set) -> bool:
    """Return whether two sets have a Jaccard similarity of at least 0.8."""
    overlap = len(left & right)
    return overlap > 0 and 5 * overlap >= 4 * (len(left) + len(right) - overlap)


LONG_TEXT = " ".join(generate_words(random.Random(1), 40_000))
EDGE_CASE_TEXTS = {
    -7: None,
    -6: "",
    -5: " \t\r\n\x0b\x0c",
    -4: "One",
    -3: "oNE\n",
    -2: "É\xa0é \x00 😀\x1c <|endoftext|>",
    -1: LONG_TEXT,
    2**62: LONG_TEXT + " and so on",
}
# An exact duplicate row, a duplicate id with a shorter text, and rows with a null id.
DUPLICATE_AND_NULL_ID_ROWS = [
    (-4, "One"),
    (-3, "x"),
    (None, "One"),
    (None, "One"),
    (None, None),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], sources: Mapping = {}
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows plus ``source`` and ``CONFLICTING_COLUMNS``."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "source": pa.array([sources.get(doc_id) for doc_id, _ in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def build_edge_case_corpus(
    spark: SparkSession, texts: Iterable[str]
) -> tuple[DataFrame, dict]:
    """Return a corpus of ``texts`` (ids from 0) and edge-case rows, and the expected text by id."""
    texts_by_id = dict(sorted((dict(enumerate(texts)) | EDGE_CASE_TEXTS).items()))
    return (
        documents(spark, [*DUPLICATE_AND_NULL_ID_ROWS, *reversed(texts_by_id.items())]),
        texts_by_id,
    )
