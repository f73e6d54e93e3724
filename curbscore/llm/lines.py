"""Line-level deduplication using an exact set-similarity join.

Each line is treated as a set of lowercased words. Exact duplicates are reduced to their first
occurrence before the join. Words are ordered by ascending frequency, and only each line's prefix
is indexed. Postings are joined on their token and must pass the length, positional and bitmap
filters. The remaining candidates are verified against their full word sets.

A line is marked as a duplicate as soon as one earlier match is found, so a large cluster of
similar lines costs about one comparison per line rather than one per pair.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    bit_count,
    coalesce,
    col,
    collect_list,
    expr,
    least,
    lit,
    posexplode_outer,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from curbscore.execution import materialize, with_column_once
from curbscore.llm.corpus import (
    WORD_PATTERN,
    Materializer,
    join_doc_results,
    select_texts_with_id,
    deduplicate_by_id,
    repartition_if_small,
    apply_preserving_columns,
    workspace,
)
from curbscore.llm.jaccard import JaccardThreshold
from curbscore.llm.line_sketches import (
    HASH_BITS,
    LEVELS_PER_DOUBLING,
    LINE_KEY,
    WORDS_PER_EXTRA_MATCH,
    arrow_sketches,
    extra_prefix_matches,
    split_lines,
    native_sketches,
    normalize_lines,
    split_words,
)
from curbscore.operators.joins import salted_join

# To avoid skew, the postings of a word with more than 2**16 occurrences are spread across tasks.
_CROWDED_LEVEL = 16 * LEVELS_PER_DOUBLING
_BITMAP_COLUMNS = ("bits", "odd_bits")
# Number of earliest postings to probe in each round, and the minimum list length per probe.
_TRIES, _POSTINGS_PER_TRY = (1, 32, 1000), 8
_EARLIER_LINE_KEY = ["earlier_doc_id", "earlier_line_no"]


def _alias_as_earlier(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else f"earlier_{name}" for name in df.columns)
    )


def _passes_filters(
    jaccard: JaccardThreshold, left_prefix: str = "", right_prefix: str = "earlier_"
) -> Column:
    """Check whether two postings of the same token pass the length, positional and bitmap filters.

    The prefixes select each side's columns. ``reach`` is an upper bound on the overlap, derived
    from the line's length and the token's position in it.
    """
    size = col(f"{left_prefix}size")
    other_size = col(f"{right_prefix}size")
    bits_diff, odd_bits_diff = (
        col(left_prefix + name).bitwiseXOR(col(right_prefix + name))
        for name in _BITMAP_COLUMNS
    )
    odd_even_distance = coalesce(
        bit_count(odd_bits_diff) + bit_count(odd_bits_diff.bitwiseXOR(bits_diff)),
        lit(0),
    )
    return (
        jaccard.tolerates(bit_count(bits_diff), size, other_size)
        & jaccard.reached(
            least(f"{left_prefix}reach", f"{right_prefix}reach"), size, other_size
        )
        & jaccard.tolerates(odd_even_distance, size, other_size)
    )


def _is_later() -> Column:
    doc_id = col("doc_id")
    earlier_doc_id = col("earlier_doc_id")
    return (doc_id > earlier_doc_id) | (doc_id == earlier_doc_id) & (
        col("line_no") > col("earlier_line_no")
    )


def _get_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct normalized line."""
    # Grouping by the hash first avoids most string comparisons in the sort.
    by_line = normalize_lines(texts).groupBy(xxhash64("line"), "line")
    return by_line.agg(F.min(struct(*LINE_KEY)).alias("first")).select(
        "first.*", "line"
    )


def _is_frequent_token(column_prefix: str = "") -> Column:
    return shiftright(f"{column_prefix}token", HASH_BITS) >= _CROWDED_LEVEL


def _posting_list_key(column_prefix: str = "") -> Column:
    """Return a posting's join key: its token, or a per-posting hash if the token is frequent."""
    posting_hash = xxhash64(*(column_prefix + name for name in ("token", *LINE_KEY)))
    return when(_is_frequent_token(column_prefix), posting_hash).otherwise(
        col(f"{column_prefix}token")
    )


def _filter_candidate_postings(
    sketches: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Keep the postings that pass the filters against another line or have a frequent token.

    The shorter line of a pair must have the shared token among its ``leading`` tokens, about half
    of its prefix. The first semi join therefore matches longer lines against leading postings
    only, and the second recovers the other side of each match.
    """
    size = col("size")
    postings = sketches.select(
        "*", posexplode_outer("prefix").alias("position", "token")
    )
    max_overlap = least(
        size, size - col("position") + extra_prefix_matches(size)
    ).alias("reach")
    # Both sides of both joins reuse this shuffle.
    postings = postings.select(
        "token", *LINE_KEY, size, max_overlap, *_BITMAP_COLUMNS
    ).repartition(_posting_list_key())
    is_leading = _is_frequent_token() | jaccard.reached(col("reach"), size, size)
    postings = with_column_once(postings, "leading", is_leading)

    def semi_join_postings(other_postings: DataFrame, condition: Column) -> DataFrame:
        is_same_key = _posting_list_key("own.") == _posting_list_key("other.")
        return postings.alias("own").join(
            other_postings.alias("other"), is_same_key & condition, "left_semi"
        )

    is_candidate = _passes_filters(jaccard, "own.", "other.") & expr(
        "own.leading OR other.leading"
    )
    is_same_line = expr("own.doc_id = other.doc_id AND own.line_no = other.line_no")
    leading_postings = postings.filter("leading").hint("merge")
    matched_postings = semi_join_postings(
        leading_postings, is_candidate & ~is_same_line | _is_frequent_token("own.")
    )
    return semi_join_postings(
        matched_postings.hint("shuffle_hash"), is_candidate | is_same_line
    ).drop("leading")


def _verify_candidates(
    posting_pairs: DataFrame,
    lines: DataFrame,
    jaccard: JaccardThreshold,
    store: Materializer,
) -> DataFrame:
    """Return the lines that share enough prefix tokens with an earlier line and meet the threshold."""
    sizes = col("size"), col("earlier_size")
    filtered = posting_pairs.filter(_passes_filters(jaccard) & _is_later())
    pairs = filtered.groupBy(*LINE_KEY, *_EARLIER_LINE_KEY, *sizes).count()
    pairs = store(
        pairs.filter(col("count") > extra_prefix_matches(least(*sizes))).drop("count")
    )
    joined = salted_join(
        pairs, _alias_as_earlier(lines), _EARLIER_LINE_KEY, "inner"
    ).join(lines, LINE_KEY)
    common_words = array_intersect(
        split_words(col("line")), split_words(col("earlier_line"))
    )
    return store(
        joined.filter(jaccard.reached(F.size(common_words), *sizes))
        .select(*LINE_KEY)
        .distinct()
    )


def _find_near_duplicate_lines(
    lines: DataFrame,
    sketches: DataFrame,
    jaccard: JaccardThreshold,
    store: Materializer,
) -> DataFrame:
    """Given distinct lines, return those that are near-duplicates of an earlier line.

    For long posting lists, each line is compared with the earliest posting, then with progressively
    more. Only the lines that are still unmatched are compared with all earlier postings.
    """
    postings = store(_filter_candidate_postings(sketches, jaccard))
    candidate_keys = postings.select(*LINE_KEY).distinct().hint("shuffle_hash")
    candidate_lines = store(lines.join(candidate_keys, LINE_KEY, "left_semi"))
    long_list_counts = (
        postings.groupBy("token").count().filter(col("count") >= _POSTINGS_PER_TRY)
    )
    long_list_postings = store(
        salted_join(postings, long_list_counts, ["token"], "inner")
    )
    (max_list_length,) = long_list_postings.agg(F.max("count")).first()
    row_number = F.row_number().over(Window.partitionBy("token").orderBy(*LINE_KEY))
    duplicates = postings.select(*LINE_KEY).limit(0)
    for num_probes in (
        n for n in _TRIES if n * _POSTINGS_PER_TRY <= (max_list_length or 0)
    ):
        eligible = long_list_postings.filter(
            col("count") >= num_probes * _POSTINGS_PER_TRY
        )
        earliest = eligible.withColumn("place", row_number).filter(
            col("place") <= num_probes
        )
        unmatched = (
            store(eligible.join(duplicates, LINE_KEY, "left_anti"))
            if num_probes > 1
            else eligible
        )
        posting_pairs = salted_join(
            unmatched, _alias_as_earlier(earliest, "token"), ["token"], "inner"
        )
        duplicates = duplicates.union(
            _verify_candidates(posting_pairs, candidate_lines, jaccard, store)
        )
    unmatched = postings.join(duplicates, LINE_KEY, "left_anti")
    posting_pairs = salted_join(
        _alias_as_earlier(postings, "token"), unmatched, ["token"], "inner"
    )
    return duplicates.union(
        _verify_candidates(posting_pairs, candidate_lines, jaccard, store)
    )


def find_original_lines(
    texts: DataFrame, threshold: float = 0.8, slot_bits: int = 20, native: bool = True
) -> DataFrame:
    """Return ``(doc_id, original_lines)``, the zero-based numbers of lines with no earlier match.

    ``texts`` must have unique ids. Blank lines are not listed, and documents with no original
    lines are omitted. Every task receives a word frequency table of ``2 ** slot_bits`` bytes.
    Both ``slot_bits`` and ``native`` affect only performance: with ``native`` no Python runs on
    the executors, while without it the cost per word is lower.
    """
    jaccard = JaccardThreshold(threshold)
    if threshold * WORDS_PER_EXTRA_MATCH < 2:
        raise ValueError(
            f"the threshold for lines is at least {2 / WORDS_PER_EXTRA_MATCH}"
        )
    with workspace(texts.sparkSession) as store:
        lines = store(_get_first_occurrences(repartition_if_small(texts)))
        compute_sketches = (
            partial(native_sketches, store=store) if native else arrow_sketches
        )
        sketches = compute_sketches(lines, slot_bits, jaccard)
        duplicates = _find_near_duplicate_lines(lines, sketches, jaccard, store).toDF(
            "doc_id", "repeat"
        )
        combined = lines.select(*LINE_KEY).unionByName(
            duplicates, allowMissingColumns=True
        )
        line_numbers = array_except(collect_list("line_no"), collect_list("repeat"))
        # A document's lines are spread across partitions, so map-side aggregation would not help.
        by_document = combined.repartition("doc_id").groupBy("doc_id")
        return materialize(
            by_document.agg(sort_array(line_numbers).alias("original_lines"))
        )


def _drop_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Remove the non-blank lines that are not in a document's ``original_lines``."""
    text = col("text").cast("string")
    lines = col("lines")
    removed_numbers = col("removed_lines")
    eligible_text = coalesce(when(col("doc_id").isNotNull(), text), lit(""))
    docs = with_column_once(docs, "lines", split_lines(eligible_text))

    line_numbers = sequence(lit(0), F.size(lines) - 1)
    non_original_numbers = array_except(
        line_numbers, coalesce("original_lines", array())
    )
    duplicate_numbers = F.filter(
        non_original_numbers, lambda line_no: lines[line_no].rlike(WORD_PATTERN)
    )
    retained_lines = transform(
        array_except(line_numbers, removed_numbers), lambda line_no: lines[line_no]
    )
    deduplicated_text = when(
        F.size(removed_numbers) > 0, array_join(retained_lines, "\n")
    ).otherwise(text)
    return with_column_once(docs, "removed_lines", duplicate_numbers).withColumn(
        "text", deduplicated_text
    )


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, slot_bits: int = 20, native: bool = True
) -> DataFrame:
    """Remove every line whose Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by ``doc_id`` and position. The earlier line may be in
    the same document and may itself be removed. Returns all columns, with ``text`` deduplicated,
    and adds or replaces ``removed_lines``, the zero-based numbers of the removed lines.

    Blank lines are always kept, so null and empty texts are unchanged. If all of a document's lines
    are removed, its text is empty. Lines are compared in full, regardless of length. Rows are
    deduplicated by id, rows with a null id pass through unchanged, and empty input produces empty
    output.
    """
    docs = deduplicate_by_id(docs)
    original_lines = find_original_lines(
        select_texts_with_id(docs), threshold, slot_bits, native
    )
    return apply_preserving_columns(
        docs,
        lambda df: _drop_duplicate_lines(join_doc_results(df, original_lines)),
        "removed_lines",
    )
