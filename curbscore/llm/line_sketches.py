"""Compact per-line sketches that the line similarity join uses instead of the full text.

A *token* packs a word's frequency level into the high bits and its hash into the low bits, so rare
words sort first. The level is the logarithm of the word count in the word's hash slot. The join is
exact under any global order, so slot collisions are harmless and the frequency table stays bounded.

A line's sketch consists of its token set's ``size``, its ``prefix``, and a 64-bit parity bitmap in
``bits``. Long lines also have ``odd_bits``, a second bitmap over their odd-valued tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    explode_outer,
    first,
    flatten,
    floor,
    greatest,
    lit,
    log2,
    lower,
    posexplode_outer,
    regexp_replace,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from curbscore.execution import register_pickle_by_value
from curbscore.llm.corpus import Materializer
from curbscore.llm.jaccard import JaccardThreshold
from curbscore.llm.words import (
    RaggedArray,
    WordSpans,
    chunks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from curbscore.operators.shares import global_aggregate

register_pickle_by_value(__name__)

LINE_KEY = ["doc_id", "line_no"]
HASH_BITS = 55
LEVELS_PER_DOUBLING = 2
# The bitmap filter is weak on long lines, so require one extra prefix match per this many words.
WORDS_PER_EXTRA_MATCH = 64
_SLOTS_PER_BLOCK = 4096
# Count adjacent slots in a single row so that each task holds and shuffles fewer rows.
_ROW_BITS = 4
_SLOTS_PER_ROW = 1 << _ROW_BITS
_NON_SPACE_WHITESPACE = "\t\x0b\x0c\r"
_SKETCH_SCHEMA = (
    "doc_id long, line_no int, size int, bits long, odd_bits long, prefix array<long>"
)


def split_lines(text: Column) -> Column:
    """Split text into lines on line feeds."""
    return split(text, "\n")


def normalize_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank ``line``, trimmed and lowercased, with whitespace converted to spaces."""
    text = col("text")
    has_other_whitespace = reduce(
        or_, (text.contains(char) for char in _NON_SPACE_WHITESPACE)
    )
    normalized = when(
        has_other_whitespace, regexp_replace(text, f"[{_NON_SPACE_WHITESPACE}]", " ")
    ).otherwise(text)
    numbered_lines = posexplode_outer(split_lines(lower(normalized))).alias(
        "line_no", "line"
    )
    return (
        texts.select("doc_id", numbered_lines)
        .withColumn("line", trim("line"))
        .filter("line != ''")
    )


def split_words(line: Column) -> Column:
    """Split a normalized line into words. Splitting on a single character avoids the regex engine."""
    return when(line.contains("  "), split(line, " +")).otherwise(split(line, " "))


def extra_prefix_matches(size: Column) -> Column:
    """Return the number of prefix matches beyond the first required for a line of this size."""
    return floor(size / WORDS_PER_EXTRA_MATCH).cast("int")


def _hash_slot(word: Column, slot_bits: int) -> Column:
    return shiftrightunsigned(F.hash(word), 32 - slot_bits)


def _build_frequency_table(lines: DataFrame, slot_bits: int) -> DataFrame:
    """Return a single row whose ``levels`` array holds the frequency level of every hash slot."""
    words = lines.select(explode_outer(split("line", " ")).alias("word"))
    slots = words.select(_hash_slot(col("word"), slot_bits).alias("slot"))
    row_id = shiftright("slot", _ROW_BITS)
    offset = col("slot").bitwiseAND(_SLOTS_PER_ROW - 1)
    counts = (
        greatest(F.count(when(offset == n, 1)), lit(1)) for n in range(_SLOTS_PER_ROW)
    )
    levels = array(
        *((log2(count) * LEVELS_PER_DOUBLING).cast("tinyint") for count in counts)
    )
    observed_rows = slots.groupBy(row_id.alias("id")).agg(levels.alias("levels"))

    row_ids = lines.sparkSession.range(1 << max(slot_bits - _ROW_BITS, 0))
    rows = row_ids.select(col("id").cast("int")).join(
        observed_rows.hint("shuffle_hash"), "id", "left"
    )
    zero_levels = array_repeat(lit(0).cast("tinyint"), _SLOTS_PER_ROW)
    rows = rows.withColumn("levels", coalesce("levels", zero_levels))
    ordered_levels = flatten(sort_array(collect_list(struct("id", "levels")))["levels"])
    blocks = rows.groupBy(floor(col("id") * _SLOTS_PER_ROW / _SLOTS_PER_BLOCK)).agg(
        ordered_levels
    )
    return blocks.toDF("id", "levels").agg(
        F.slice(ordered_levels, 1, 1 << slot_bits).alias("levels")
    )


def _parity_bitmap(tokens: Column, odd_only: bool) -> Column:
    """Build a 64-bit parity bitmap. Two sets differ in at least as many tokens as bitmap bits."""

    def toggle_bit(bitmap: Column, token: Column) -> Column:
        bit = token.bitwiseAND(1) if odd_only else lit(1).cast("long")
        return bitmap.bitwiseXOR(call_function("shiftleft", bit, F.hash(token)))

    return aggregate(tokens, lit(0).cast("long"), toggle_bit)


def native_sketches(
    lines: DataFrame, slot_bits: int, jaccard: JaccardThreshold, store: Materializer
) -> DataFrame:
    """Compute the sketch of each normalized line using only built-in Spark functions."""
    levels = global_aggregate(
        store(_build_frequency_table(lines, slot_bits)), first("levels")
    )

    def encode_token(word: Column) -> Column:
        level = coalesce(
            col("levels")[_hash_slot(word, slot_bits)].cast("long"), lit(0)
        )
        word_hash = shiftrightunsigned(xxhash64(word), 64 - HASH_BITS)
        return shiftleft(level, HASH_BITS).bitwiseOR(word_hash)

    sorted_tokens = sort_array(
        array_distinct(transform(split_words(col("line")), encode_token))
    )
    token_sets = lines.withColumn("levels", levels).select(
        *LINE_KEY, sorted_tokens.alias("tokens")
    )
    tokens, size = col("tokens"), F.size("tokens")
    return token_sets.select(
        *LINE_KEY,
        size.alias("size"),
        _parity_bitmap(tokens, odd_only=False).alias("bits"),
        when(
            size >= WORDS_PER_EXTRA_MATCH, _parity_bitmap(tokens, odd_only=True)
        ).alias("odd_bits"),
        F.slice(
            tokens, 1, jaccard.prefix_length(size) + extra_prefix_matches(size)
        ).alias("prefix"),
    )


def _compute_frequency_levels(texts: DataFrame, slot_bits: int) -> np.ndarray:
    """Compute each slot's frequency level by counting words per task, then summing by slot block."""
    block_size = min(_SLOTS_PER_BLOCK, 1 << slot_bits)
    shape = ((1 << slot_bits) // block_size, block_size)
    schema = "block long, counts binary"

    def serialize_blocks(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(block_ids := np.flatnonzero(counts.any(axis=1))):
            yield pa.record_batch(
                {"block": block_ids, "counts": list(map(bytes, counts[block_ids]))}
            )

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << slot_bits, np.int64)
        for chunk in chunks(batches):
            slots = WordSpans(chunk["text"]).hashes().values >> 64 - slot_bits
            np.add.at(counts, slots.view(np.int64), 1)
        return serialize_blocks(counts.reshape(shape))

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            for block_id, counts in zip(*batch.columns):
                totals[block_id.as_py()] += np.frombuffer(counts.as_py(), np.int64)
        return totals

    partial_counts = (
        texts.select("text").mapInArrow(count_words, schema).repartition("block")
    )
    totals = partial_counts.mapInArrow(
        lambda batches: serialize_blocks(merge_counts(batches)), schema
    ).toArrow()
    return (
        np.log2(merge_counts(totals.to_batches()).ravel() + 1) * LEVELS_PER_DOUBLING
    ).astype(np.uint8)


def arrow_sketches(
    lines: DataFrame, slot_bits: int, jaccard: JaccardThreshold
) -> DataFrame:
    """Compute the sketch of each normalized line using NumPy, which is faster per word."""
    texts = lines.withColumnRenamed("line", "text")
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(
        _compute_frequency_levels(texts, slot_bits)
    )
    numerator, denominator = jaccard.ratio.as_integer_ratio()

    def sketch_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        word_hashes = WordSpans(chunk["text"]).hashes(fold_case=False)
        levels = broadcast_levels.value[word_hashes.values >> 64 - slot_bits].astype(
            np.uint64
        )
        unsorted_tokens = (
            levels << HASH_BITS | word_hashes.values & (1 << HASH_BITS) - 1
        )
        token_sets, _ = RaggedArray(unsorted_tokens, word_hashes.offsets).tally()

        tokens = token_sets.values
        starts = token_sets.offsets[:-1]
        sizes = token_sets.lengths
        bits = np.uint64(1) << (tokens >> 1 & 63)
        bitmaps, odd_bitmaps = (
            np.bitwise_xor.reduceat(b, starts) for b in (bits, bits * (tokens & 1))
        )
        prefix_lengths = np.minimum(
            sizes,
            sizes * (denominator - numerator) // denominator
            + 1
            + sizes // WORDS_PER_EXTRA_MATCH,
        )
        columns = {
            "doc_id": chunk["doc_id"],
            "line_no": chunk["line_no"],
            "size": sizes.astype(np.int32),
            "bits": bitmaps.view(np.int64),
            "odd_bits": pa.array(
                odd_bitmaps.view(np.int64), mask=sizes < WORDS_PER_EXTRA_MATCH
            ),
            "prefix": RaggedArray(
                tokens[concat_ranges(starts, prefix_lengths)],
                lengths_to_offsets(prefix_lengths),
            ).to_arrow(),
        }
        return pa.record_batch(columns)

    return texts.mapInArrow(
        lambda batches: map(sketch_chunk, chunks(batches)), _SKETCH_SCHEMA
    )
