"""Near-duplicate document detection with an LSH forest over MinHash signatures (Bawa et al., 2005).

Each tree sorts the signatures from a different offset. A *region* is an LSH bucket: the documents
that agree on a tree's first few values. Two documents at the threshold almost surely share one.
In a sparse region, all pairs are candidates. In a dense region, candidates are limited to the
neighbours with the longest common prefix. An exact prefix-filter join then checks the documents
in dense regions that are still unconnected, so this limit does not reduce recall.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    first,
    greatest,
    lead,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from curbscore.execution import materialize, register_pickle_by_value
from curbscore.llm.corpus import (
    Materializer,
    join_doc_results,
    select_texts_with_id,
    deduplicate_by_id,
    repartition_if_small,
    workspace,
)
from curbscore.llm.jaccard import JaccardThreshold
from curbscore.llm.words import (
    RaggedArray,
    WordSpans,
    chunks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_shingles,
)
from curbscore.operators.components import connected_components
from curbscore.operators.joins import salted_join

register_pickle_by_value(__name__)

# Number of additional signature values used to sort the leaves within a region.
_EXTRA_LEVELS = 7
_LEAVES_PER_RUN = 512
_SHINGLES_PER_STEP = 1024
_SHINGLES_PER_BLOCK = 1_000_000


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest parameters. The false negative rate for two sets with similarity ``s`` is
    ``(1 - s ** min_depth) ** trees``, or 3 in a million at 0.8 with the defaults."""

    trees: int = 32
    min_depth: int = 5
    neighbours: int = 2


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    return hash_shingles(WordSpans(texts).hashes(), shingle_words).tally()[0]


def _compute_minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Return 16 bits of the set's minimum value under each multiplicative hash function."""
    odd_hashes = shingles.astype(np.uint32) | 1
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(odd_hashes), _SHINGLES_PER_STEP):
        products = np.multiply.outer(
            multipliers, odd_hashes[start : start + _SHINGLES_PER_STEP]
        )
        np.minimum(min_hashes, products.min(axis=1), out=min_hashes)
    return (min_hashes >> 1).astype("<u2").tobytes()


def _compute_sketches(
    texts: DataFrame, shingle_words: int, forest: LSHForestConfig
) -> DataFrame:
    """Compute the size, 128-bit digest and MinHash signature of each document's shingle set."""
    multipliers = (
        mix64(np.arange(forest.trees * forest.min_depth)).astype(np.uint32) | 1
    )

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            shingle_sets = _build_shingle_sets(chunk["text"], shingle_words)
            digests = np.column_stack(
                [
                    shingle_sets.sums(shingle_sets.values),
                    shingle_sets.sums(mix64(shingle_sets.values)),
                ]
            )
            columns = {
                "doc_id": chunk["doc_id"],
                "size": shingle_sets.lengths,
                "digest": [digest.tobytes() for digest in digests],
                "signature": [
                    _compute_minhash_signature(shingles, multipliers)
                    for shingles in shingle_sets
                ],
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        sketch_batches, "doc_id long, size long, digest binary, signature binary"
    )


def _join_shingle_sets(
    texts: DataFrame, selected_docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Add each document's distinct ``shingles`` to ``selected_docs``, which has one row per document."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            shingle_sets = _build_shingle_sets(chunk["text"], shingle_words)
            yield chunk.drop_columns("text").append_column(
                "shingles", shingle_sets.to_arrow()
            )

    joined = texts.join(selected_docs.hint("shuffle_hash"), "doc_id")
    return joined.mapInArrow(
        shingle_batches,
        f"{selected_docs.schema.toNullable().toDDL()}, shingles array<long>",
    )


def _find_colliding_leaves(
    representatives: DataFrame, forest: LSHForestConfig, store: Materializer
) -> DataFrame:
    """Return a row for each tree in which a document collides with another, with its ``region``,
    the region's size (``members``), and its ``path`` below that region."""
    wrapped_signature = concat(
        "signature", substring("signature", 1, 2 * _EXTRA_LEVELS)
    )
    leaves = representatives.withColumn("signature", wrapped_signature)
    leaves = leaves.withColumn("tree", explode(lit(list(range(forest.trees)))))
    start = col("tree") * 2 * forest.min_depth + 1
    length = 2 * forest.min_depth
    leaves = leaves.select(
        "doc_id",
        xxhash64("tree", substring("signature", start, length)).alias("region"),
        substring("signature", start + length, 2 * _EXTRA_LEVELS).alias("path"),
    )
    region_sizes = leaves.groupBy("region").agg(count("*").alias("members"))
    return store(
        salted_join(
            leaves, store(region_sizes.filter("members > 1")), ["region"], "inner"
        )
    )


def _common_prefix_depth(path: Column, other_path: Column) -> Column:
    """Return the length, in tree levels, of the common prefix of two leaf paths."""
    levels = range(1, _EXTRA_LEVELS + 1)
    return sum(
        (path.substr(1, 2 * n) == other_path.substr(1, 2 * n)).cast("int")
        for n in levels
    )


def _to_distinct_pairs(df: DataFrame) -> DataFrame:
    ordered_ids = least("doc_id", "other").alias("other"), greatest(
        "doc_id", "other"
    ).alias("doc_id")
    return df.filter("doc_id != other").select(*ordered_ids).distinct()


def _generate_candidate_pairs(
    leaves: DataFrame, is_dense: Column, forest: LSHForestConfig
) -> DataFrame:
    """Pair documents with their neighbours in each tree's sort order, adapting to region density.

    In dense regions, a document keeps the neighbours with the longest common prefix across all
    trees. It is also paired with the most central member of those regions, which tends to be the
    original that the others were edited from. Very large regions are salted and sorted in
    several runs.
    """
    centrality = F.sum("members").over(Window.partitionBy("doc_id"))
    salt = pmod(xxhash64("doc_id", "region"), ceil(col("members") / _LEAVES_PER_RUN))
    salted_leaves = leaves.withColumns({"pull": centrality, "run": salt})

    run_window = Window.partitionBy("region", "run")
    leaf = struct(col("doc_id").alias("other"), col("path").alias("other_path"), "pull")
    offsets = [
        offset for offset in range(-forest.neighbours, forest.neighbours + 1) if offset
    ]
    neighbours = (
        lead(leaf, offset).over(run_window.orderBy("path", "doc_id"))
        for offset in offsets
    )
    centre = when(is_dense, max_by(leaf, struct("pull", "doc_id")).over(run_window))
    candidates = salted_leaves.withColumn("offers", array(centre, *neighbours))
    candidates = candidates.select("*", posexplode("offers").alias("place", "offer"))

    is_centre = col("place") == 0
    depth = _common_prefix_depth(col("path"), col("offer.other_path"))
    candidates = candidates.select(
        "doc_id",
        "offer.other",
        when(is_centre, "central")
        .when(is_dense, "deep")
        .otherwise("sparse")
        .alias("kind"),
        when(is_centre, col("offer.pull")).otherwise(depth).alias("merit"),
    ).filter("other != doc_id")
    scores = candidates.repartition("doc_id").groupBy("doc_id", "kind", "other")
    scores = scores.agg(F.max("merit").alias("merit"), count("*").alias("trees"))
    sort_keys = desc("merit"), desc("trees"), "other"
    rank_window = Window.partitionBy("doc_id", "kind").orderBy(*sort_keys)
    ranked = scores.withColumn("rank", row_number().over(rank_window))
    max_rank = when(col("kind") == "deep", forest.neighbours).otherwise(1)
    return _to_distinct_pairs(
        ranked.filter((col("kind") == "sparse") | (col("rank") <= max_rank))
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard threshold."""
    other_sets = shingle_sets.select("doc_id", "shingles").toDF("other", "others")
    joined = salted_join(pairs, other_sets, ["other"], "inner").join(
        shingle_sets, "doc_id"
    )
    is_similar = jaccard.holds(col("shingles"), col("others"))
    return joined.filter(is_similar).select("other", "doc_id")


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    labelled = df.join(groups.toDF("doc_id", "group"), "doc_id", "left")
    return labelled.withColumn("group", coalesce("group", "doc_id"))


def _build_prefix_postings(
    dense_docs: DataFrame, jaccard: JaccardThreshold, store: Materializer
) -> DataFrame:
    """Build an inverted index of the prefix shingles that could match documents across groups.

    Shingles are ordered by document frequency within ``dense_docs``. A document's unique edits
    therefore come first, and a heavily edited document is never indexed under the shingles common
    to all its variants. ``reach`` is an upper bound on a document's overlap with another group
    from that shingle onward.

    Documents are hash-partitioned into evenly sized blocks. Each block looks up a shingle once,
    however many of its documents contain it, and sorts its own sets.
    """
    numerator, denominator = jaccard.ratio.as_integer_ratio()
    (total_shingles,) = dense_docs.agg(F.sum(F.size("shingles"))).first()
    num_blocks = (
        dense_docs.sparkSession.sparkContext.defaultParallelism
        + total_shingles // _SHINGLES_PER_BLOCK
    )
    dense_docs = dense_docs.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_blocks))
    )
    exploded = dense_docs.withColumn("size", F.size("shingles")).select(
        "block", "group", "size", explode("shingles").alias("shingle")
    )
    block_stats = store(
        exploded.groupBy("shingle", "block").agg(
            count("*").alias("holders"),
            F.min("size").alias("least_size"),
            F.min("group").alias("first_group"),
            F.max("group").alias("last_group"),
        )
    )
    shingle_stats = block_stats.groupBy("shingle").agg(
        F.sum("holders").alias("holders"),
        F.min("least_size").alias("least_size"),
        (F.min("first_group") != F.max("last_group")).alias("crossing"),
    )
    lookup_keys = block_stats.select("shingle", "block")
    cross_group_stats = salted_join(
        lookup_keys,
        shingle_stats.filter("crossing").drop("crossing"),
        ["shingle"],
        "inner",
    )

    def build_block_postings(docs: pa.Table, stats: pa.Table) -> pa.Table:
        stats = stats.sort_by([("holders", "descending"), ("shingle", "ascending")])
        shingle_sets = RaggedArray.from_arrow(docs["shingles"])
        ranks = pc.index_in(shingle_sets.values, stats["shingle"].combine_chunks())
        shared_counts = shingle_sets.sums(ranks.is_valid().cast(pa.int64()).to_numpy())
        sorted_ranks, _ = RaggedArray(
            ranks.drop_null().to_numpy(), lengths_to_offsets(shared_counts)
        ).tally()
        max_overlap = concat_ranges(np.ones_like(shared_counts), shared_counts)
        size = shingle_sets.lengths[sorted_ranks.owners]
        min_other_size = np.maximum(
            stats["least_size"].to_numpy()[sorted_ranks.values], max_overlap
        )
        in_prefix = (
            max_overlap * (denominator + numerator)
            >= (size + min_other_size) * numerator
        )
        posting_docs = docs.select(["doc_id", "group"]).take(
            sorted_ranks.owners[in_prefix]
        )
        columns = {
            "shingle": stats["shingle"].take(sorted_ranks.values[in_prefix]),
            "doc_id": posting_docs["doc_id"],
            "group": posting_docs["group"],
            "size": size[in_prefix],
            "reach": max_overlap[in_prefix],
        }
        return pa.table(columns)

    by_block = dense_docs.groupBy("block").cogroup(cross_group_stats.groupBy("block"))
    schema = "shingle long, doc_id long, group long, size long, reach long"
    return store(by_block.applyInArrow(build_block_postings, schema))


def _find_cross_group_pairs(
    postings: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Return all pairs of documents from different groups that pass the prefix filter.

    For each shingle, the join avoids pairing members of the largest group with each other.
    """
    group_counts = postings.groupBy("shingle", "group").count()
    largest_groups = group_counts.groupBy("shingle").agg(
        F.max(struct("count", "group")).alias("largest")
    )
    other_postings = salted_join(postings, largest_groups, ["shingle"]).filter(
        "group != largest.group"
    )
    other_postings = other_postings.select(postings.columns)
    other_postings = other_postings.toDF(
        "shingle", "other", "other_group", "other_size", "other_reach"
    )
    joined = salted_join(postings, other_postings, ["shingle"], "inner")
    can_match = jaccard.reached(
        least("reach", "other_reach"), col("size"), col("other_size")
    )
    return _to_distinct_pairs(
        joined.filter((col("group") != col("other_group")) & can_match)
    )


def _cluster_documents(
    texts: DataFrame,
    representatives: DataFrame,
    shingle_words: int,
    jaccard: JaccardThreshold,
    forest: LSHForestConfig,
    store: Materializer,
) -> DataFrame:
    """Return ``(node, component)`` for each distinct shingle set's representative that has a match."""
    is_dense = col("members") > forest.neighbours + 1
    leaves = _find_colliding_leaves(representatives, forest, store)
    if leaves.isEmpty():
        return leaves.select("doc_id", "doc_id").toDF("node", "component")
    colliding_docs = leaves.groupBy("doc_id").agg(F.max(is_dense).alias("crowded"))
    shingle_sets = store(_join_shingle_sets(texts, colliding_docs, shingle_words))
    candidates = store(_generate_candidate_pairs(leaves, is_dense, forest))
    groups = connected_components(
        store(_verify_pairs(candidates, shingle_sets, jaccard))
    )

    dense_docs = store(_with_group(shingle_sets.filter("crowded"), groups))
    if dense_docs.isEmpty():
        return groups
    cross_group_pairs = store(
        _find_cross_group_pairs(
            _build_prefix_postings(dense_docs, jaccard, store), jaccard
        )
    )
    if cross_group_pairs.isEmpty():
        return groups
    return connected_components(
        groups.union(_verify_pairs(cross_group_pairs, shingle_sets, jaccard))
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Matching ignores ASCII case, and a text with fewer than ``shingle_words`` words forms a single
    shingle. Every match is verified on the full sets, regardless of text length. Returns one row
    per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and ``kept`` (whether the document has that id).

    Null texts and texts without words never match. Rows are deduplicated by id, rows with a null
    id are dropped, other columns are ignored, and empty input produces empty output.
    """
    jaccard = JaccardThreshold(threshold)
    texts = select_texts_with_id(deduplicate_by_id(docs))
    with workspace(docs.sparkSession) as store:
        sketches = store(
            _compute_sketches(repartition_if_small(texts), shingle_words, forest)
        )
        by_digest = sketches.filter("size > 0").groupBy("digest")
        representatives = store(
            by_digest.agg(
                F.min("doc_id").alias("doc_id"), first("signature").alias("signature")
            )
        )
        groups = _cluster_documents(
            texts, representatives, shingle_words, jaccard, forest, store
        )
        min_ids = groups.groupBy("component").agg(F.min("node").alias("lowest"))
        groups = salted_join(groups, min_ids, ["component"]).select("node", "lowest")
        digest_groups = _with_group(representatives, groups).select("digest", "group")
        labelled = salted_join(sketches.drop("signature"), digest_groups, ["digest"])
        component_id = coalesce("group", "doc_id")
        return materialize(
            labelled.select(
                "doc_id",
                col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                (component_id == col("doc_id")).alias("kept"),
            )
        )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Keep the document with the lowest id in each group from ``find_near_duplicate_groups``.

    Returns all columns and adds or replaces ``group_size``. Rows with a null id are kept.
    """
    docs = deduplicate_by_id(docs)
    groups = find_near_duplicate_groups(docs, shingle_words, threshold, forest)
    group_sizes = groups.groupBy("component_id").count().toDF("doc_id", "group_size")
    deduplicated = join_doc_results(docs, group_sizes).filter(
        "group_size IS NOT NULL OR doc_id IS NULL"
    )
    return deduplicated.withColumn("group_size", coalesce("group_size", lit(1)))
