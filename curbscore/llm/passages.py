"""Passage-level near-duplicate removal using min-hash compact windows.

Based on Peng et al., "Near-Duplicate Sequence Search at Scale for Large Language Model Memorization
Evaluation" (2023). For a given hash function, the Cartesian tree of a text's shingles groups all
subsequences by min-hash: a node's window holds those that contain the node and no smaller value.
Windows are joined on min-hash, and where the intervals of enough hash functions overlap, the two
passages are verified by comparing their words.

The first pass joins each window to the earliest window with the same min-hash, which finds most
duplicates. The second pass searches for the remaining words in all earlier documents with shared
windows, probing only the rarest shingles so that boilerplate does not cause a quadratic join.
Regions that need the same sources are grouped into a block (the ``family`` column), which fetches
each source once; its candidate pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    expr,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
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
from curbscore.llm.shingle_index import ROUNDING_TOLERANCE, ShingleIndex
from curbscore.llm.words import (
    RaggedArray,
    WordSpans,
    chunks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    hash_shingles,
    chunk_texts,
)
from curbscore.operators.joins import salted_join

register_pickle_by_value(__name__)

# An odd multiplier and its inverse modulo 2**32, used to hash positions reversibly.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_PASSAGE_COLUMNS = ["doc_id", "start", "end", "source_id"]
_REGION_KEY = ["doc_id", "start"]
_OURS = [*_REGION_KEY, "end"]
_THEIRS = ["source_id", "source_start", "source_end"]
_PASSAGE_SCHEMA = "doc_id long, start int, end int, source_id long"
_SEEN_SHINGLE_DTYPE = np.dtype(
    [("at", np.int32), ("uses", np.int64), ("source_id", np.int64)]
)
# Large blocks are split into tiles with roughly this many excerpt bytes per side (query and source).
_TILE_BYTES = 1 << 20
# Initial size (and growth factor) of a region's source batches, and the shingle budget per batch.
_FIRST_TRIES, _SHINGLES_AT_ONCE = 8, 1 << 16


@dataclass(frozen=True)
class PassageSearchConfig:
    """Duplicate passage criteria, including how many (``agreeing``) of the ``hashes`` must match."""

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 6
    agreeing: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.agreeing <= self.hashes
        ):
            raise ValueError(
                "shingles must fit into a passage, and agreeing hashes into all"
            )

    @property
    def min_shingles(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def find_compact_windows(hashes: RaggedArray, min_width: int) -> np.ndarray:
    """Return rows ``left``, ``centre``, ``right`` (exclusive) of Cartesian tree nodes.

    Only nodes spanning at least ``min_width`` values are included. The trees for all lists are
    built together, level by level. Ties are broken by hashed position, so even a run of one
    repeated word produces a shallow tree.
    """
    position_hashes = np.arange(len(hashes.values) + 1, dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    keys = np.append(hashes.values, np.uint64(0)) << np.uint64(32) | position_hashes
    spans = np.column_stack([hashes.offsets[:-1], hashes.offsets[1:]])
    levels = [np.empty((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= min_width]):
        min_keys = np.minimum.reduceat(keys[: spans[-1, 1] + 1], spans.ravel())[::2]
        centres = (
            min_keys.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        levels.append(np.stack([spans[:, 0], centres, spans[:, 1]]))
        spans = np.column_stack(
            [spans[:, 0], centres, centres + 1, spans[:, 1]]
        ).reshape(-1, 2)
    nodes = np.concatenate(levels, axis=1)
    return nodes[:, np.argsort(nodes[1])]


def _compute_minhash_windows(
    texts: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return one row per window, with its ``min_hash`` and that shingle's word offset, ``centre``.

    The window's minimum-length passages start between ``centre - before`` and ``centre - after``.
    Every longer passage is a union of minimum-length ones. ``again`` is true if the same min-hash
    occurred earlier in the text.
    """
    min_width = config.min_shingles

    def compute_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            shingles = hash_shingles(
                WordSpans(chunk["text"]).hashes(), config.shingle_words
            )
            doc_idx = shingles.owners
            for seed in range(config.hashes):
                hashes = RaggedArray(mix64(shingles.values, seed), shingles.offsets)
                left, centre, right = find_compact_windows(hashes, min_width)
                columns = {
                    "doc_id": chunk["doc_id"].take(doc_idx[centre]),
                    "min_hash": hashes.values[centre].view(np.int64),
                    "centre": (centre - shingles.offsets[doc_idx[centre]]).astype(
                        np.int32
                    ),
                    "before": np.minimum(centre - left, min_width - 1).astype(np.int32),
                    "after": np.maximum(centre + min_width - right, 0).astype(np.int32),
                    "again": _find_previous_occurrences(
                        hashes.values[centre] ^ mix64(doc_idx[centre])
                    )
                    >= 0,
                }
                yield pa.record_batch(columns)

    schema = (
        "doc_id long, min_hash long, centre int, before int, after int, again boolean"
    )
    return texts.mapInArrow(compute_windows, schema)


def _find_first_sources(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return the keys that occur in multiple documents, with the lowest ``doc_id`` as ``source_id``."""
    id_bounds = F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")
    key_stats = df.groupBy(key).agg(*id_bounds, *extra_aggs)
    return key_stats.filter(col("source_id") < col("last")).drop("last")


def _map_by_document(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete documents, passing the columns as keyword arguments."""

    def flush(buffered: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sum(map(len, buffered)):
            table = pa.Table.from_batches(buffered)
            yield from func(
                **{name: table[name].to_numpy() for name in table.column_names}
            )

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            doc_ids = batch["doc_id"].to_numpy()
            if last_doc_start := int(np.searchsorted(doc_ids, doc_ids[-1])):
                yield from flush([*buffered, batch[:last_doc_start]])
                buffered = []
            buffered.append(batch[last_doc_start:])
        yield from flush(buffered)

    return (
        df.repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(map_partition, schema)
    )


def _find_shared_windows(
    texts: DataFrame, config: PassageSearchConfig, store: Materializer
) -> DataFrame:
    """Return the windows whose min-hash occurs in multiple documents, the earliest as ``source_id``.

    A window's minimum-length passages start at word offsets ``first`` through ``last``; adding
    ``shift`` gives the offsets in the source. Both sides of the join are materialized so that Spark
    can split skewed partitions.
    """
    windows = store(_compute_minhash_windows(repartition_if_small(texts), config))
    source_centre = min_by("centre", "doc_id").alias("origin")
    sources = store(
        _find_first_sources(windows.filter("NOT again"), "min_hash", source_centre)
    )
    offset_exprs = (
        "centre - before AS first",
        "centre - after AS last",
        "origin - centre AS shift",
    )
    shared_windows = windows.join(sources.hint("shuffle_hash"), "min_hash")
    return shared_windows.selectExpr("doc_id", "source_id", *offset_exprs)


def _sessionize(
    df: DataFrame,
    partition_cols: list[str],
    order_col: str,
    is_start: Column,
    output_col: str,
) -> DataFrame:
    """Add a session id that increments on each row where the window expression ``is_start`` is true."""
    window_spec = Window.partitionBy(*partition_cols).orderBy(order_col)
    return df.withColumn(output_col, is_start).withColumn(
        output_col, count_if(output_col).over(window_spec)
    )


def _sweep_window_overlaps(
    group_ids: np.ndarray, windows: np.ndarray, config: PassageSearchConfig
) -> pa.RecordBatch:
    """Return each group's spans where enough windows overlap, with the source spans given by ``shift``.

    A sweep line counts the windows covering each passage start, at most one per hash function.
    """
    doc_id, source_id, first, last, shift = windows
    events = np.concatenate([first, last + 1]) + np.tile(group_ids << 32, 2)
    order = np.argsort(events)
    events = events[order]
    depth = np.cumsum(np.where(order < len(group_ids), 1, -1))
    next_event = np.searchsorted(events, events, "right")
    has_quorum = depth[next_event - 1] >= config.agreeing
    seg_start = events[has_quorum]
    seg_end = events[next_event[has_quorum]]
    window_idx = order[has_quorum] % len(group_ids)
    run_starts = np.flatnonzero(
        seg_start - np.append(-config.min_words, seg_end[:-1]) >= config.min_words
    )
    first_window = window_idx[run_starts]
    start = seg_start[run_starts] - (group_ids[first_window] << 32)
    end = (
        start
        + np.maximum.reduceat(seg_end, run_starts)
        - seg_start[run_starts]
        - 1
        + config.min_words
    )
    source_start = np.maximum(
        start + np.minimum.reduceat(shift[window_idx], run_starts), 0
    )
    source_end = end + np.maximum.reduceat(shift[window_idx], run_starts)
    query_span, source_span = np.array(
        [[start, end], [source_start, source_end]], np.int32
    )
    return pa.record_batch(
        [doc_id[first_window], *query_span, source_id[first_window], *source_span],
        _OURS + _THEIRS,
    )


def _find_candidate_spans(
    shared_windows: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Run the interval join: find spans where enough windows point to the same source location.

    Windows are grouped by source and similar ``shift``. The result also includes regions, marked
    by ``doc_id = source_id``: spans where enough windows overlap, regardless of their source.
    """

    def sweep_windows(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        doc_id, source_id, first, last, shift = windows = np.stack(
            list(columns.values())
        )
        self_matches = np.stack([doc_id, doc_id, first, last, np.zeros_like(shift)])
        yield _sweep_window_overlaps(
            np.searchsorted(doc_id, doc_id), self_matches, config
        )

        order = np.lexsort((shift, source_id, doc_id))
        doc_id, source_id, _, _, shift = cross_matches = windows[
            :, order[(doc_id != source_id)[order]]
        ]
        is_group_start = np.diff(shift, prepend=0) > config.min_words
        is_group_start[find_run_starts(doc_id, source_id)] = True
        yield _sweep_window_overlaps(np.cumsum(is_group_start), cross_matches, config)

    windows = shared_windows.select("doc_id", "source_id", "first", "last", "shift")
    return _map_by_document(
        windows, sweep_windows, f"{_PASSAGE_SCHEMA}, source_start int, source_end int"
    )


def _with_spans(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each text to an array of its distinct ``spans`` from either side of the candidate pairs."""
    is_region = expr("doc_id = source_id AS is_region")
    spans = candidates.select(*_OURS, is_region).union(
        candidates.select(*_THEIRS, is_region)
    )
    spans = (
        spans.repartition("doc_id")
        .groupBy(_OURS)
        .agg(F.max("is_region").alias("is_region"))
    )
    spans_agg = collect_list(struct("start", "end", "is_region")).alias("spans")
    return texts.join(
        spans.groupBy("doc_id").agg(spans_agg).hint("shuffle_hash"), "doc_id"
    )


def _extract_span_hashes(chunk: pa.RecordBatch) -> tuple[pa.RecordBatch, RaggedArray]:
    """Return ``(doc_id, start, end)`` and the word hashes for each span in a chunk of texts."""
    word_hashes = WordSpans(chunk["text"]).hashes()
    spans = pa.RecordBatch.from_struct_array(chunk["spans"].flatten())
    doc_idx = np.repeat(
        np.arange(len(chunk)), chunk["spans"].value_lengths().to_numpy()
    )
    starts = spans["start"].to_numpy()
    lengths = np.maximum(
        np.minimum(spans["end"].to_numpy(), word_hashes.lengths[doc_idx]) - starts, 0
    )
    span_hashes = word_hashes.values[
        concat_ranges(word_hashes.offsets[doc_idx] + starts, lengths)
    ]
    spans = spans.add_column(0, "doc_id", chunk["doc_id"].take(doc_idx))
    return spans, RaggedArray(span_hashes, lengths_to_offsets(lengths))


def _build_excerpts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each distinct span with its ``words`` encoded as 32-bit hashes."""

    def extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans, word_hashes in map(_extract_span_hashes, chunks(batches)):
            encoded = [excerpt.astype(np.uint32).tobytes() for excerpt in word_hashes]
            yield spans.append_column("words", pa.array(encoded, pa.binary()))

    schema = "doc_id long, start int, end int, is_region boolean, words binary"
    return _with_spans(texts, candidates).mapInArrow(extract_excerpts, schema)


def _slice_batches(
    batches: Iterable[pa.RecordBatch], excerpt_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold roughly 1 MB of ``excerpt_col``."""
    return (
        batch[rows] for batch in batches for rows in chunk_texts(batch[excerpt_col])
    )


def _decode_excerpt_shingles(
    config: PassageSearchConfig, *excerpts: bytes
) -> RaggedArray:
    """Decode the binary ``words`` of each excerpt and return its shingle hashes."""
    lengths = np.array([len(excerpt) // 4 for excerpt in excerpts], np.int64)
    word_hashes = RaggedArray(
        np.frombuffer(b"".join(excerpts), np.uint32), lengths_to_offsets(lengths)
    )
    return hash_shingles(word_hashes, config.shingle_words)


def _find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    is_repeat = values[order[1:]] == values[order[:-1]]
    previous = np.full(len(values), -1)
    previous[order[1:][is_repeat]] = order[:-1][is_repeat]
    return previous


def _find_match_starts(
    query: np.ndarray, source: np.ndarray, vocab_size: int, min_width: int
) -> np.ndarray:
    """Return the positions in ``query`` where a maximal run of shingles shared with ``source`` starts.

    Shingle ids must be below ``vocab_size``. In periodic text, a position is skipped if every span
    of at least ``min_width`` has the same shingles when it starts one period earlier.
    """
    absent, ambiguous, no_predecessor = -1, -2, -3
    predecessors = np.append(ambiguous, source[:-1])
    predecessor_by_id = np.full(vocab_size, absent)
    predecessor_by_id[source] = predecessors
    predecessor_by_id[source[predecessor_by_id[source] != predecessors]] = ambiguous
    expected = predecessor_by_id[query]
    is_start = (expected != absent) & (
        expected != np.append(no_predecessor, query[:-1])
    )

    previous = _find_previous_occurrences(query)
    period = np.arange(len(query)) - previous
    repeats = np.flatnonzero(is_start & (previous >= 0) & (period <= min_width))
    period_changes = np.append(find_run_starts(period), len(query))
    is_start[repeats] = (
        period_changes[np.searchsorted(period_changes, repeats, "right")] - repeats
        < period[repeats]
    )
    return np.flatnonzero(is_start)


def _has_similar_span(
    query: np.ndarray, source: np.ndarray, previous: np.ndarray, threshold: float
) -> bool:
    """Check whether a span of ``source`` has both end shingles of ``query`` and meets the Jaccard threshold."""
    query_mask = np.bincount(query, minlength=source.max() + 1) > 0
    query_size = np.count_nonzero(query_mask)
    in_query = query_mask[source]
    prefix_score = np.cumsum(np.where(in_query, 1, -threshold * (previous < 0)))
    upper_bound = np.maximum.accumulate(prefix_score[::-1])[::-1] - prefix_score + 1
    is_start = (
        in_query
        & ~np.append(False, in_query[:-1])
        & (upper_bound + ROUNDING_TOLERANCE >= threshold * query_size)
    )
    for start in np.flatnonzero(is_start):
        head_hits, tail_hits = (
            np.flatnonzero(source[start:] == shingle)
            for shingle in (query[0], query[-1])
        )
        if not (len(head_hits) and len(tail_hits)):
            break
        is_new = previous[start:] < start
        is_shared = in_query[start:]
        similarity = np.cumsum(is_new & is_shared) / (
            query_size + np.cumsum(is_new & ~is_shared)
        )
        if similarity[max(head_hits[0], tail_hits[0]) :].max() >= threshold:
            return True
    return False


def find_similar_spans(
    query: np.ndarray, source: np.ndarray, config: PassageSearchConfig
) -> Iterator[tuple[int, int]]:
    """Yield word ranges that together cover every span of ``query`` similar to a span of ``source``.

    Both inputs are shingle arrays, and spans are compared by Jaccard similarity. A span must start
    and end with shingles that occur in the matching source span. Extending both spans along a
    shared run never lowers their similarity, so only run boundaries are tried, and prefix sums
    prune most start/end pairs.
    """
    vocab_size, shingle_ids = np.unique(
        np.concatenate([query, source]), return_inverse=True
    )
    vocab_size, query, source = (
        len(vocab_size),
        shingle_ids[: len(query)],
        shingle_ids[len(query) :],
    )
    is_shared = np.bincount(source, minlength=vocab_size)[query] > 0
    shared_pos = np.flatnonzero(is_shared)
    if not len(shared_pos) or shared_pos[-1] - shared_pos[0] + 1 < config.min_shingles:
        return
    first_pos = np.full(vocab_size, len(source))
    last_pos = np.full(vocab_size, -1)
    np.minimum.at(first_pos, source, np.arange(len(source)))
    np.maximum.at(last_pos, source, np.arange(len(source)))
    query_previous = _find_previous_occurrences(query)
    source_previous = _find_previous_occurrences(source)
    cum_distinct = lengths_to_offsets(source_previous < 0)
    cum_source_only = lengths_to_offsets(
        (source_previous < 0) & (np.bincount(query, minlength=vocab_size)[source] == 0)
    )
    match_ends = (
        len(query)
        - 1
        - _find_match_starts(query[::-1], source[::-1], vocab_size, config.min_shingles)
    )
    covered_end = 0
    for first in _find_match_starts(
        query, source, vocab_size, config.min_shingles
    ).tolist():
        ends = match_ends[
            (match_ends - first + 1 >= config.min_shingles)
            & (match_ends >= covered_end)
        ]
        if not len(ends):
            return
        is_new = query_previous[first:] < first
        query_size = np.cumsum(is_new)[ends - first]
        overlap = np.cumsum(is_new & is_shared[first:])[ends - first]
        # Any source span that contains both end shingles must cover at least [low, high).
        low = np.minimum(last_pos[query[first]], last_pos[query[ends]])
        high = np.maximum(
            np.maximum(first_pos[query[first]], first_pos[query[ends]]) + 1, low
        )
        min_extra = np.maximum(
            cum_source_only[high] - cum_source_only[low],
            cum_distinct[high] - cum_distinct[low] - overlap,
        )
        for last in ends[
            overlap / (query_size + min_extra) >= config.threshold
        ].tolist():
            if _has_similar_span(
                query[first : last + 1], source, source_previous, config.threshold
            ):
                covered_end = last + 1
                yield first, last + config.shingle_words
                break


def _to_record_batch(passages: Iterable[tuple[int, int, int, int]]) -> pa.RecordBatch:
    """Convert ``(doc_id, start, end, source_id)`` tuples to a record batch."""
    schema = pa.schema(
        zip(_PASSAGE_COLUMNS, [pa.int64(), pa.int32(), pa.int32(), pa.int64()])
    )
    return pa.RecordBatch.from_pylist(
        [dict(zip(_PASSAGE_COLUMNS, row)) for row in passages], schema
    )


def _verify_candidates(
    candidates: DataFrame, excerpts: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return the passages within the candidate spans that meet the similarity threshold."""

    def iter_matches(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int]]:
        for doc_id, start, source_id, query, source in zip(*batch.to_pydict().values()):
            if query == source:
                yield doc_id, start, start + len(query) // 4, source_id
                continue
            for first, end in find_similar_spans(
                *_decode_excerpt_shingles(config, query, source), config
            ):
                yield doc_id, start + first, start + end, source_id

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = _slice_batches(_slice_batches(batches, "words"), "source_words")
        return (_to_record_batch(iter_matches(batch)) for batch in slices)

    excerpts = excerpts.select(*_OURS, "words")
    pairs = salted_join(
        candidates, excerpts.toDF(*_THEIRS, "source_words"), _THEIRS, "inner"
    )
    pairs = pairs.join(excerpts, _OURS).select(
        *_REGION_KEY, "source_id", "words", "source_words"
    )
    return pairs.mapInArrow(verify_partition, _PASSAGE_SCHEMA)


def _merge_passages(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent passages, keeping the lowest ``source_id``."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    has_gap = col("start") > F.max("end").over(preceding_rows)
    merged = _sessionize(matches, ["doc_id"], "start", has_gap, "passage").groupBy(
        "doc_id", "passage"
    )
    merged = merged.agg(F.min("start"), F.max("end"), F.min("source_id")).drop(
        "passage"
    )
    return merged.toDF(*_PASSAGE_COLUMNS)


def _compute_shingle_group_keys(shingle_stats: np.ndarray) -> np.ndarray:
    """Return a group key per shingle, based on its earliest document and log2 frequency bucket."""
    frequency_bucket = np.frexp(shingle_stats["uses"])[1].astype(np.uint64)
    return (mix64(shingle_stats["source_id"]) + frequency_bucket).view(np.int64)


def _find_shared_shingles(
    regions: DataFrame, config: PassageSearchConfig, store: Materializer
) -> DataFrame:
    """Return each region's group keys (``strands``) for shingles shared with other documents' regions.

    If the shingles that occur in earlier documents span enough positions to form a passage,
    ``seen`` lists each one's offset in the region (``at``), total frequency (``uses``) and earliest
    document (``source_id``). Otherwise ``seen`` is null.
    """

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _slice_batches(batches, "words"):
            shingles = _decode_excerpt_shingles(config, *chunk["words"].to_pylist())
            positions = concat_ranges(
                np.zeros_like(shingles.lengths), shingles.lengths
            ).astype(np.int32)
            locations = (
                chunk.select(_REGION_KEY)
                .take(shingles.owners)
                .append_column("at", pa.array(positions))
            )
            yield locations.append_column(
                "shingle", pa.array(shingles.values.view(np.int64))
            )

    def aggregate_by_region(
        doc_id: np.ndarray, start: np.ndarray, **fields: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((start, doc_id))
        shingle_stats = np.empty(len(order), _SEEN_SHINGLE_DTYPE)
        for name, values in fields.items():
            shingle_stats[name] = values[order]
        boundaries = find_run_starts(doc_id[order], start[order])
        doc_id = doc_id[order[boundaries]]
        start = start[order[boundaries]]
        group_keys = []
        seen = []
        for region_doc_id, region_stats in zip(
            doc_id, np.split(shingle_stats, boundaries[1:])
        ):
            seen_earlier = region_stats[region_stats["source_id"] != region_doc_id]
            is_long_enough = (
                len(seen_earlier)
                and np.ptp(seen_earlier["at"]) + 1 >= config.min_shingles
            )
            group_keys.append(np.unique(_compute_shingle_group_keys(region_stats)))
            seen.append(seen_earlier.tobytes() if is_long_enough else None)
        arrays = pa.array(group_keys, pa.list_(pa.int64())), pa.array(seen, pa.binary())
        yield pa.record_batch(
            [doc_id, start, *arrays], [*_REGION_KEY, "strands", "seen"]
        )

    schema = "doc_id long, start int, at int, shingle long"
    postings = regions.select(*_REGION_KEY, "words").mapInArrow(emit_postings, schema)
    first_sources = store(
        _find_first_sources(postings, "shingle", count("*").alias("uses"))
    )
    shared_postings = postings.join(first_sources.hint("shuffle_hash"), "shingle").drop(
        "shingle"
    )
    return _map_by_document(
        shared_postings,
        aggregate_by_region,
        "doc_id long, start int, strands array<long>, seen binary",
    )


def _select_probe_shingles(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    unmatched: np.ndarray,
    config: PassageSearchConfig,
) -> np.ndarray:
    """Return a mask of the probe shingles used for prefix filtering.

    A source must contain at least one probe to match a passage with an ``unmatched`` shingle.
    ``frequencies`` is 0 for shingles that occur in no earlier document. The others are selected
    rarest first, until the remaining shingles cannot form such a passage on their own.
    """
    remaining = frequencies > 0
    previous = _find_previous_occurrences(shingles)
    while remaining.any():
        in_passage = np.zeros_like(remaining)
        last = np.flatnonzero(remaining)[-1]
        for first in np.flatnonzero(
            remaining & ~np.append(False, remaining[:-1])
        ).tolist():
            too_short = last - first + 1 < config.min_shingles
            if too_short or in_passage[last] or not unmatched[first:].any():
                break
            is_new = previous[first:] < first
            containment = np.cumsum(is_new & remaining[first:]) / np.cumsum(is_new)
            width = (
                np.flatnonzero(
                    remaining[first:] & (containment >= config.threshold)
                ).max(initial=0)
                + 1
            )
            if width >= config.min_shingles and unmatched[first : first + width].any():
                in_passage[first : first + width] = True
        in_passage &= remaining
        if not in_passage.any():
            break
        remaining &= ~np.isin(
            shingles,
            shingles[in_passage & (frequencies < 2 * frequencies[in_passage].min())],
        )
    return (frequencies > 0) & ~remaining


def _choose_blocking_key(shingle_stats: np.ndarray, probe_stats: np.ndarray) -> int:
    """Choose the document id to use as a region's blocking key. This only affects performance.

    ``probe_stats`` has one shingle per probe group. If one of them accounts for more than half of
    their total frequency, use its earliest document. Otherwise use the most common ``source_id``
    in the region.
    """
    most_frequent = probe_stats[probe_stats["uses"].argmax()]
    if 2 * most_frequent["uses"] > probe_stats["uses"].sum():
        return int(most_frequent["source_id"])
    source_ids, counts = np.unique(shingle_stats["source_id"], return_counts=True)
    return int(source_ids[counts.argmax()])


def _with_probes(regions: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Keep the regions that may contain more duplicates and add their probe columns.

    ``family`` is the blocking key and ``strands`` holds the probes' group keys. ``unfound`` and
    ``probes`` are masks with one byte per shingle: ``unfound`` marks shingles with a word outside
    the matched ``spans``, and ``probes`` marks the probe shingles.
    """
    passthrough_cols = [*_REGION_KEY, "words"]
    mask_fields = {"unfound": pa.binary(), "probes": pa.binary()}
    probe_type = pa.struct(
        {**mask_fields, "strands": pa.list_(pa.int64()), "family": pa.int64()}
    )

    def compute_probes(
        words: pa.Scalar, encoded_stats: pa.Scalar, spans: pa.Scalar
    ) -> tuple | None:
        (shingles,) = _decode_excerpt_shingles(config, words.as_py())
        shingle_stats = np.frombuffer(encoded_stats.as_py(), _SEEN_SHINGLE_DTYPE)
        dense_stats = np.zeros(len(shingles), _SEEN_SHINGLE_DTYPE)
        unmatched = np.ones(len(shingles), bool)
        dense_stats[shingle_stats["at"]] = shingle_stats
        for span in spans.as_py():
            unmatched[
                span["start"] : max(span["end"] - config.shingle_words + 1, 0)
            ] = False
        probes = _select_probe_shingles(
            shingles, dense_stats["uses"], unmatched, config
        )
        if not probes.any():
            return None
        group_keys, first_idx = np.unique(
            _compute_shingle_group_keys(dense_stats[probes]), return_index=True
        )
        return (
            unmatched.tobytes(),
            probes.tobytes(),
            group_keys,
            _choose_blocking_key(shingle_stats, dense_stats[probes][first_idx]),
        )

    def add_probe_columns(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, "words"):
            rows = pa.array(
                list(
                    map(compute_probes, batch["words"], batch["seen"], batch["spans"])
                ),
                probe_type,
            )
            columns = [*batch.select(passthrough_cols).columns, *rows.flatten()]
            yield pa.record_batch(
                columns, [*passthrough_cols, *probe_type.names]
            ).filter(rows.is_valid())

    schema = "doc_id long, start int, words binary, unfound binary, probes binary"
    return regions.mapInArrow(
        add_probe_columns, f"{schema}, strands array<long>, family long"
    )


def _find_shortest_passage_ends(
    unmatched: np.ndarray, config: PassageSearchConfig
) -> np.ndarray:
    """For each start position, return the last index of the shortest passage with an ``unmatched`` shingle."""
    size = len(unmatched)
    positions = np.arange(len(unmatched))
    next_unmatched = np.minimum.accumulate(np.where(unmatched, positions, size)[::-1])[
        ::-1
    ]
    return np.minimum(
        np.maximum(next_unmatched, positions + config.min_shingles - 1), size
    )


def _prefilter_sources(
    shingles: np.ndarray,
    unmatched: np.ndarray,
    sources: list[np.ndarray],
    config: PassageSearchConfig,
) -> np.ndarray:
    """Return a mask of the sources that could match a passage with an ``unmatched`` shingle.

    Prefix sums give an upper bound on similarity, so there are no false negatives: shared shingles
    count on every occurrence, and all others only once.
    """
    query_side = RaggedArray(
        np.tile(shingles, len(sources)), len(shingles) * np.arange(len(sources) + 1)
    )
    source_side = RaggedArray(
        np.concatenate(sources), lengths_to_offsets(list(map(len, sources)))
    )
    query_len = len(query_side.values)
    keys = np.concatenate(
        [
            side.values + side.owners.astype(np.uint64)
            for side in (query_side, source_side)
        ]
    )
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    query_codes, source_codes = np.split(codes, [query_len])
    penalties = config.threshold * (
        np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    )
    source_penalty = np.cumsum(penalties[query_len:])
    min_penalty = np.full(len(codes), np.inf)
    max_penalty = np.zeros(len(codes))
    np.minimum.at(min_penalty, source_codes, source_penalty)
    np.maximum.at(max_penalty, source_codes, source_penalty)
    is_shared = np.isfinite(min_penalty[query_codes])
    scores = np.where(is_shared, 1 - config.threshold, -penalties[:query_len])
    # Offset each pair far enough below the previous one that no passage gains by crossing into it.
    prefix_score = (
        np.cumsum(scores)
        - (query_side.offsets[:-1] + query_side.offsets[1:])[query_side.owners]
    )
    suffix_max = np.maximum.accumulate(
        np.append(prefix_score - min_penalty[query_codes], -np.inf)[::-1]
    )[::-1]

    min_ends = _find_shortest_passage_ends(np.tile(unmatched, len(sources)), config)
    is_start = is_shared & (
        suffix_max[min_ends] + ROUNDING_TOLERANCE
        >= prefix_score - scores - max_penalty[query_codes]
    )
    return query_side.sums(is_start.astype(np.int32)) > 0


def _iter_growing_batches(
    candidates: np.ndarray, max_batch_size: int
) -> Iterator[np.ndarray]:
    """Yield ``candidates`` in batches that grow exponentially, up to ``max_batch_size``."""
    batch_size = 1
    while len(candidates):
        batch_size = min(batch_size * _FIRST_TRIES, max_batch_size)
        yield candidates[:batch_size]
        candidates = candidates[batch_size:]


def _search_tile(
    tile: pa.Table, config: PassageSearchConfig
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the passages in a tile's query rows (non-null ``probes``) that match an earlier source row.

    Sources are checked earliest first, and only for words that are still unmatched.
    """
    sources = tile.filter(tile["probes"].is_null()).sort_by(
        [(key, "ascending") for key in _REGION_KEY]
    )
    if not 0 < len(sources) < len(tile):
        return
    shingle_lists = _decode_excerpt_shingles(config, *sources["words"].to_pylist())
    index = ShingleIndex(shingle_lists, config.threshold)
    source_ids = sources["doc_id"].to_numpy()
    source_shingles = list(shingle_lists)
    queries = (
        tile.select([*_REGION_KEY, "words", "unfound", "probes"])
        .drop_null()
        .to_pydict()
    )
    queries["words"] = _decode_excerpt_shingles(config, *queries["words"])
    for doc_id, start, query, *masks in zip(*queries.values()):
        unmatched, probes = (np.frombuffer(bytearray(mask), bool) for mask in masks)
        shingle_ids = index.numbers(query)
        previous = _find_previous_occurrences(query)
        candidates = index.holders(
            shingle_ids[probes], np.searchsorted(source_ids, doc_id)
        )
        for batch in _iter_growing_batches(
            candidates, _SHINGLES_AT_ONCE // len(query) + 1
        ):
            if not len(
                batch := index.sieve(
                    batch,
                    shingle_ids,
                    previous,
                    _find_shortest_passage_ends(unmatched, config),
                )
            ):
                continue
            for source_idx in batch[
                _prefilter_sources(
                    query, unmatched, [source_shingles[i] for i in batch], config
                )
            ]:
                for first, end in find_similar_spans(
                    query, source_shingles[source_idx], config
                ):
                    unmatched[first : end - config.shingle_words + 1] = False
                    yield doc_id, start + first, start + end, source_ids[source_idx]


def _assign_tiles(block_members: DataFrame) -> DataFrame:
    """Assign a tile ``row`` and ``column`` to each block member to spread large blocks across tasks.

    A query region (non-null ``probes``) is hashed to one row and replicated across all columns; a
    source is hashed to one column and replicated across all rows. Only blocks with more than one
    tile are included in the broadcast.
    """
    is_query = col("probes").isNotNull()
    sides = {"row": is_query, "column": ~is_query}
    side_bytes = {
        name: F.sum(when(side, length("words"))) for name, side in sides.items()
    }
    split_counts = (
        ceil(size / _TILE_BYTES).alias(name) for name, size in side_bytes.items()
    )
    large_blocks = (
        block_members.groupBy("family").agg(*split_counts).filter(greatest(*sides) > 1)
    )
    tiled = block_members.join(broadcast(large_blocks), "family", "left")
    for name, side in sides.items():
        num_splits = coalesce(name, lit(1))
        hashed_split = array(pmod(xxhash64(*_REGION_KEY), num_splits))
        all_splits = sequence(lit(0), num_splits - 1)
        tiled = tiled.withColumn(
            name, explode(when(side, hashed_split).otherwise(all_splits))
        )
    return tiled


def _find_block_sources(
    queries: DataFrame, shared_shingles: DataFrame, store: Materializer
) -> DataFrame:
    """Return, per block, the regions that share a probe group with a query from a later document."""
    group_key = explode("strands").alias("strand")
    probe_groups = queries.select("family", "doc_id", group_key).groupBy(
        "family", "strand"
    )
    probe_groups = probe_groups.agg(F.max("doc_id").alias("last"))
    candidates = salted_join(
        shared_shingles.select(*_REGION_KEY, group_key),
        probe_groups,
        ["strand"],
        "inner",
    )
    return store(
        candidates.filter(col("doc_id") < col("last"))
        .select("family", *_REGION_KEY)
        .distinct()
    )


def _find_uncovered_regions(regions: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the regions not fully covered by a match, with matched ``spans`` relative to their start."""
    start, end = col("start"), col("end")
    spans_by_doc = matches.groupBy("doc_id").agg(
        collect_list(struct(start, end)).alias("spans")
    )
    regions = regions.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left")
    spans = F.filter(
        coalesce("spans", array()), lambda s: (s.end > start) & (s.start < end)
    )
    regions = regions.filter(
        ~exists(spans, lambda s: (s.start <= start) & (s.end >= end))
    )

    def to_relative_span(span: Column) -> Column:
        relative_start = greatest(span.start - start, lit(0))
        return struct(relative_start.alias("start"), (span.end - start).alias("end"))

    return regions.withColumn("spans", transform(spans, to_relative_span))


def _add_remaining_passages(
    regions: DataFrame,
    verified: DataFrame,
    config: PassageSearchConfig,
    store: Materializer,
) -> DataFrame:
    """Find the passages that match any other earlier document and merge them with ``verified``.

    A passage and its source both lie in regions where enough shared windows overlap. Identical
    regions are deduplicated, keeping the earliest. Each region with unmatched words is compared,
    within its block's tiles, to all earlier regions that contain one of its probe shingles.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(_search_tile(tile, config))])

    digests = regions.select(*_OURS, xxhash64("words").alias("digest"))
    exact_duplicates = salted_join(
        digests, _find_first_sources(digests, "digest"), ["digest"], "inner"
    )
    exact_duplicates = store(
        exact_duplicates.filter("doc_id != source_id").select(_PASSAGE_COLUMNS)
    )
    regions = store(regions.join(exact_duplicates, _REGION_KEY, "left_anti"))
    shared_shingles = store(_find_shared_shingles(regions, config, store))

    matches = store(_merge_passages(verified.union(exact_duplicates)))
    seen_shingles = shared_shingles.select(*_REGION_KEY, "seen").filter(
        col("seen").isNotNull()
    )
    queries = _find_uncovered_regions(regions, matches).join(
        seen_shingles.hint("merge"), _REGION_KEY
    )
    queries = store(_with_probes(queries, config))
    sources = salted_join(
        _find_block_sources(queries, shared_shingles, store),
        regions,
        _REGION_KEY,
        "inner",
    )
    block_members = queries.drop("strands").unionByName(
        sources.drop("end"), allowMissingColumns=True
    )
    # Tiles are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(regions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_key = "family", "row", "column"
    tiles = (
        _assign_tiles(store(block_members))
        .repartition(num_partitions, *tile_key)
        .groupBy(*tile_key)
    )
    return store(
        _merge_passages(matches.union(tiles.applyInArrow(search_tile, _PASSAGE_SCHEMA)))
    )


def find_repeated_passages(
    texts: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return disjoint word ranges ``(doc_id, start, end, source_id)`` that duplicate earlier documents.

    ``texts`` must have unique ids. ``end`` is exclusive, and ``source_id`` is the lowest id among
    the documents that matched part of the range.
    """
    with workspace(texts.sparkSession) as store:
        with workspace(texts.sparkSession) as temp_store:
            candidates = store(
                _find_candidate_spans(
                    _find_shared_windows(texts, config, temp_store), config
                )
            )
        excerpts = store(_build_excerpts(texts, candidates))
        verified = _verify_candidates(
            candidates.filter("doc_id != source_id"), excerpts, config
        )
        regions = excerpts.filter("is_region").drop("is_region")
        return materialize(_add_remaining_passages(regions, verified, config, store))


def _strip_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Remove the given passages and their trailing whitespace from each text."""
    arrays = [pa.array([], pa.string())]
    for rows in chunk_texts(texts):
        words, stripped = WordSpans(texts[rows]), texts[rows].to_pylist()
        for row, to_remove in enumerate(passages[rows].to_pylist()):
            if not to_remove:
                continue
            text_start = words.text_starts[row]
            text_end = words.text_starts[row + 1] - 1
            word_starts = np.append(
                words.starts[words.offsets[row] : words.offsets[row + 1]], text_end
            )
            boundaries = [
                text_start,
                *(
                    word_starts[p[field]]
                    for p in to_remove
                    for field in ("start", "end")
                ),
                text_end,
            ]
            kept_segments = (
                words.data[start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            )
            stripped[row] = b"".join(kept_segments).decode()
        arrays.append(pa.array(stripped, pa.string()))
    return pa.concat_arrays(arrays)


def remove_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove passages that are exact or near duplicates of a passage in a document with a lower id.

    Matching is case-insensitive for ASCII letters. Returns all columns with ``text`` deduplicated,
    and adds or replaces ``removed_words`` and ``removed_passages``, an array of ``start``, ``end``
    and ``source_id`` structs. The earliest document containing a passage keeps it, and duplicates
    within a single document are not removed.

    Null, empty and short texts are unchanged, long texts are searched in full, and a complete
    duplicate becomes empty. Rows are deduplicated by id, rows with a null id pass through
    unchanged, and empty input produces empty output.
    """
    docs = deduplicate_by_id(docs)
    removals = find_repeated_passages(select_texts_with_id(docs), config).groupBy(
        "doc_id"
    )
    removals = removals.agg(
        F.sum(col("end") - col("start")).alias("removed_words"),
        sort_array(collect_list(struct(*_PASSAGE_COLUMNS[1:]))).alias(
            "removed_passages"
        ),
    )
    strip_passages_udf = arrow_udf(_strip_passages, "string")
    return join_doc_results(docs, removals).withColumns(
        {
            "text": strip_passages_udf(col("text").cast("string"), "removed_passages"),
            "removed_words": coalesce("removed_words", lit(0)),
            "removed_passages": coalesce("removed_passages", array()),
        }
    )
