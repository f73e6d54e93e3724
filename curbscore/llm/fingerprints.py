"""Weighted MinHash fingerprints using improved consistent weighted sampling (Ioffe, 2010).

Terms are lowercased words, weighted by term frequency. Each sample selects a term and a quantized
weight level. Two texts select the same pair with probability equal to their generalized Jaccard
similarity: the sum of the per-term minimum weights divided by the sum of the maximum weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    length,
    lit,
    ln,
    lower,
    lpad,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    substr,
    transform,
    when,
    xxhash64,
)

from curbscore.execution import with_column_once
from curbscore.llm.corpus import WORD_PATTERN, repartition_if_small

_HEX_DIGITS_PER_SAMPLE = 4
_BITS_PER_SAMPLE = 4 * _HEX_DIGITS_PER_SAMPLE
# A sample's minimum key is exponentially distributed with the text's total weight as its rate. It
# exceeds this multiple of the mean once in nine million samples, so larger keys can be pruned.
_PRUNING_CUTOFF = 16.0


def _compute_term_weights(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per text and distinct ``term``, counting within each row to avoid a shuffle.

    Texts with no words share a single sentinel term that cannot occur in any other text.
    """
    words = regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    words = when(col("text").rlike(WORD_PATTERN), words).otherwise(array(lit("")))
    terms, ends = col("terms"), col("ends")
    hashes = transform(words, lambda word: xxhash64(word))
    hashed = with_column_once(texts, "terms", sort_array(hashes))
    run_ends = F.filter(
        sequence(lit(1), size(terms)),
        lambda pos: ~terms[pos - 1].eqNullSafe(get(terms, pos)),
    )
    runs = with_column_once(hashed, "ends", run_ends)
    runs = runs.select(*keys, terms, ends, posexplode(ends).alias("run", "end"))
    return runs.select(
        *keys,
        terms[col("end") - 1].alias("term"),
        (col("end") - coalesce(get(ends, col("run") - 1), lit(0))).alias("weight"),
        (_PRUNING_CUTOFF / size(terms)).alias("horizon"),
    )


def _uniform_pair(hash_bits: Column) -> tuple[Column, Column]:
    """Split a 64-bit hash into two independent uniform values in the open interval (0, 1)."""
    halves = shiftrightunsigned(hash_bits, 32), hash_bits.bitwiseAND(2**32 - 1)
    return tuple((half + 0.5) * 2.0**-32 for half in halves)


def _get_candidate_terms(
    terms: DataFrame, keys: Sequence[str], num_samples: int, seed: int
) -> DataFrame:
    """Return the candidate terms per ``sample``; the one with the minimum ``ticket`` is selected.

    The step ``r = -ln(u1 u2)`` and the scale ``c = -ln(u3 u4)`` are Gamma(2, 1), and the offset
    ``b = -ln(u1) / r`` is uniform and independent of both. The level ``floor(ln(weight) / r + b)``
    is then 0 if and only if ``weight u2 < 1``, and the key ``c / exp(r (level - b + 1))`` equals
    ``c u2 (u1 u2)^level``. Since ``c >= 1 - u3 u4``, most draws are pruned without computing a
    logarithm.
    """
    weight = col("weight")
    level = col("level")
    cutoff = col("horizon")
    draws = terms.withColumn("sample", explode(sequence(lit(0), lit(num_samples - 1))))
    draws = draws.withColumn(
        "bits", xxhash64(col("sample") + seed * num_samples, "term")
    )
    u1, u2 = _uniform_pair(col("bits"))
    u3, u4 = _uniform_pair(xxhash64("bits"))
    is_level_zero = weight * u2 < 1
    key_lower_bound = (1 - u3 * u4) * when(is_level_zero, u2).otherwise(
        u1 * u2 / weight
    )
    draws = draws.filter(key_lower_bound < cutoff)
    draws = with_column_once(
        draws,
        "level",
        when(is_level_zero, 0).otherwise(floor(ln(u1 / weight) / ln(u1 * u2))),
    )
    decay = when(level == 0, 1.0).otherwise(F.pow(u1 * u2, level))
    draws = with_column_once(draws, "key", -ln(u3 * u4) * u2 * decay)

    quantized_key = (col("key") / cutoff * 2.0 ** (62 - _BITS_PER_SAMPLE)).cast("long")
    sample_hash = shiftrightunsigned(xxhash64("bits", level), 64 - _BITS_PER_SAMPLE)
    packed_key = shiftleft(quantized_key, _BITS_PER_SAMPLE).bitwiseOR(sample_hash)
    return draws.filter(col("key") < cutoff).select(
        *keys, "sample", packed_key.alias("ticket")
    )


def compute_weighted_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    num_samples: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``keys`` and ``fingerprint``, with four hex digits per sample.

    Identical texts have identical fingerprints, and all null or wordless texts share one. Rows
    with the same keys and text are deduplicated; null keys are grouped like any other value. Other
    columns are ignored, and empty input returns no rows. The aggregation shuffles only
    fingerprints, not text.
    """
    if num_samples < 1:
        raise ValueError("a fingerprint needs at least one sample")
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(*keys, col("text").cast("string")).toDF(*key_aliases, "text")
    texts = repartition_if_small(texts).withColumn("version", xxhash64("text"))
    group_cols = [*key_aliases, "version"]
    candidates = _get_candidate_terms(
        _compute_term_weights(texts, group_cols), group_cols, num_samples, seed
    )
    min_keys = array(
        *(expr(f"min(ticket) FILTER (WHERE sample = {i})") for i in range(num_samples))
    )

    def encode_sample(packed_key: Column) -> Column:
        sample_hash = coalesce(packed_key, lit(0)).bitwiseAND(2**_BITS_PER_SAMPLE - 1)
        return lpad(F.hex(sample_hash), _HEX_DIGITS_PER_SAMPLE, "0")

    fingerprint = lower(array_join(transform("winners", encode_sample), ""))
    signatures = candidates.groupBy(*group_cols).agg(min_keys.alias("winners"))
    return signatures.select(*key_aliases, fingerprint).toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of samples that match between two fingerprints, from 0 to 1."""
    positions = sequence(lit(1), length(left), lit(_HEX_DIGITS_PER_SAMPLE))
    left, right, width = (
        left.cast("binary"),
        right.cast("binary"),
        lit(_HEX_DIGITS_PER_SAMPLE),
    )
    matches = F.filter(
        positions, lambda pos: substr(left, pos, width) == substr(right, pos, width)
    )
    return size(matches) / size(positions)
