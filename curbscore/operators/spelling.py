"""Exact nearest-word search within Levenshtein distance 2, using blocking to avoid a cross join.

Each word is split into five segments. Two edits affect at most two of them, so a matching name
contains the other three unchanged. Words and names that agree on three segments form a block,
and a name is compared only with the words in its blocks. Oversized blocks, such as those caused
by a long common suffix, are split recursively on the two remaining segments.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    substring,
    when,
    xxhash64,
)

from curbscore.execution import materialize, repartition_small_scan
from curbscore.operators.selection import first_per_key, union_by_name

MAX_EDIT_DISTANCE = 2
MAX_SMALL_BLOCK_WORDS = 256
_NUM_SEGMENTS = 5
# A split is two segment indices and each segment's length delta relative to the word. In a name,
# non-adjacent segments have at most one edit each. Adjacent segments form one substring, so only
# their total delta matters; that also covers two edits in a single segment.
_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), 2))
_ADJACENT_PAIRS = list(pairwise(range(_NUM_SEGMENTS)))
_NON_ADJACENT_PAIRS = [pair for pair in _SEGMENT_PAIRS if pair not in _ADJACENT_PAIRS]
_WORD_SPLITS = [(*pair, 0, 0) for pair in _SEGMENT_PAIRS]
_NAME_SPLITS = [
    *(
        (*pair, *deltas)
        for pair in _NON_ADJACENT_PAIRS
        for deltas in product((-1, 0, 1), repeat=2)
    ),
    *(
        (*pair, 0, delta)
        for pair in _ADJACENT_PAIRS
        for delta in range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    ),
]


def _explode_literals(rows: Iterable[tuple[int, ...]], *names: str) -> Column:
    return inline(expr(f"array({', '.join(map(str, rows))})")).alias(*names)


def _assign_blocking_keys(
    texts: DataFrame, splits: Sequence[tuple[int, ...]]
) -> DataFrame:
    """For each split, keep its two segments in ``rest`` and hash the others into ``block``."""
    first, second, delta1, delta2 = map(col, ("first", "second", "growth1", "growth2"))
    word_length = col("length") - delta1 - delta2

    def segment_start(segment: Column) -> Column:
        return (segment * word_length.cast("long") / _NUM_SEGMENTS).cast("int")

    are_adjacent = second == first + 1
    boundaries = [
        lit(0),
        segment_start(first),
        segment_start(when(are_adjacent, first).otherwise(first + 1)) + delta1,
        segment_start(when(are_adjacent, first).otherwise(second)) + delta1,
        segment_start(second + 1) + delta1 + delta2,
        col("length"),
    ]
    substrings = [
        substring("rest", start + 1, end - start) for start, end in pairwise(boundaries)
    ]
    return (
        repartition_small_scan(texts)
        .withColumn("length", length("rest"))
        .select("*", _explode_literals(splits, "first", "second", "growth1", "growth2"))
        .filter(
            (word_length >= 0)
            & (boundaries[1] <= boundaries[2])
            & (boundaries[3] <= boundaries[4])
        )
        .select(
            "text",
            xxhash64("block", word_length, first, second, *substrings[::2]).alias(
                "block"
            ),
            concat(*substrings[1::2]).alias("rest"),
        )
    )


def _pairs(names: DataFrame, words: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark cannot estimate the row count after exploding into blocks
    # and might try to broadcast them.
    words = words.select("block", col("text").alias("word")).hint("merge")
    return names.join(words, "block").select("text", "word")


def _match_by_character(names: DataFrame, words: DataFrame) -> DataFrame:
    """Return candidate pairs for blocks whose words differ only in a ``rest`` of length 2 or less.

    Words that match a name on the same characters have the same edit distance, so only the
    lexicographically first is kept.
    """

    def block_by_characters(
        texts: DataFrame, positions: Iterable[tuple[int, int]]
    ) -> DataFrame:
        key_chars = [
            when(col(p) > 0, substring("rest", col(p), 1)).otherwise("") for p in "ab"
        ]
        exploded = texts.select("*", _explode_literals(positions, "a", "b"))
        return exploded.select("text", xxhash64("block", *key_chars).alias("block"))

    words_by_block = block_by_characters(words, product((0, 1), (0, 2))).groupBy(
        "block"
    )
    all_positions = product(range(2 * MAX_EDIT_DISTANCE + 1), repeat=2)
    return _pairs(
        block_by_characters(names, all_positions),
        words_by_block.agg(F.min("text").alias("text")),
    )


def nearest_spelling(
    names: DataFrame,
    vocabulary: DataFrame,
    column: str,
    block_limit: int = MAX_SMALL_BLOCK_WORDS,
) -> DataFrame:
    """Return ``(column, suggestion, distance)`` for each name with a word at most two edits away.

    An edit inserts, deletes or replaces one code point; ties go to the lexicographically first
    word. Both tables must have distinct strings in ``column``, and should be materialized.
    """
    initial_cols = [
        col(column).alias("text"),
        lit(0).alias("block"),
        col(column).alias("rest"),
    ]
    names = names.select(initial_cols)
    words = vocabulary.select(initial_cols)
    candidates = []
    while True:
        names = _assign_blocking_keys(names, _NAME_SPLITS)
        words = _assign_blocking_keys(words, _WORD_SPLITS)
        block_stats = words.groupBy("block").agg(
            count("*").alias("words"),
            F.max(length("rest") <= MAX_EDIT_DISTANCE).alias("is_last"),
        )
        oversized_blocks = materialize(
            block_stats.filter(col("words") > block_limit).drop("words")
        )
        if oversized_blocks.isEmpty():
            candidates.append(_pairs(names, words))
            break
        candidates.append(
            _pairs(names, words.join(oversized_blocks, "block", "left_anti"))
        )
        names = materialize(names.join(oversized_blocks, "block").distinct())
        words = materialize(
            words.join(names.select("block", "is_last").distinct(), "block")
        )
        candidates.append(
            _match_by_character(names.filter("is_last"), words.filter("is_last"))
        )
        names = names.filter("NOT is_last")
        words = words.filter("NOT is_last")

    scored_pairs = union_by_name(candidates).select(
        col("text").alias(column),
        col("word").alias("suggestion"),
        levenshtein("text", "word", MAX_EDIT_DISTANCE).cast("long").alias("distance"),
    )
    return first_per_key(
        scored_pairs.filter("distance >= 0"), [column], ["distance", "suggestion"]
    )
