"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes its own documents, so postings are never shuffled. Document frequencies and
lengths are aggregated over all shards, which makes scores comparable and the merge exact. Queries
are broadcast in blocks of bounded size. Shards are searched in waves of increasing size, and each
query's k-th best score so far is its pruning threshold for the next wave.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    desc,
    explode,
    floor,
    inline,
    lit,
    row_number,
    size,
    spark_partition_id,
)

from curbscore.execution import materialize, register_pickle_by_value
from curbscore.llm.corpus import select_texts_with_id, deduplicate_by_id
from curbscore.llm.wand import SCORE_UNIT, ShardSearcher, Shard, select_top_k
from curbscore.llm.words import RaggedArray, WordSpans, chunks
from curbscore.operators.ordered import with_running_aggregates

register_pickle_by_value(__name__)

_SHARD_SCHEMA = (
    "doc_ids array<long>, doc_lengths array<long>, terms array<long>, list_lengths array<int>,"
    " documents array<int>, frequencies array<int>"
)
_HITS_SCHEMA = "query_id long, doc_id long, score double"
_WAVE_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class InvertedIndex:
    """Index shards (one per row), global document frequencies ``(term, holders)`` and corpus size."""

    shards: DataFrame
    dictionary: DataFrame
    documents: int
    words: int
    parts: int


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries encoded as indices into sorted ``terms``, with each term's global ``idf``."""

    ids: np.ndarray
    queries: RaggedArray
    terms: np.ndarray
    idf: np.ndarray


def build_index(docs: DataFrame, shard_postings: int = 1 << 20) -> InvertedIndex:
    """Index every word of every document, in shards of about ``shard_postings`` postings.

    ASCII letters are case-folded. A null or empty text counts as a document but matches nothing.
    Rows are deduplicated by id, rows with a null id are dropped, and other columns are ignored.
    """

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for chunk in chunks(batches):
            terms, frequencies = WordSpans(chunk["text"]).hashes().tally()
            buffer.append((chunk["doc_id"].to_numpy().copy(), terms, frequencies))
            buffer_size += len(frequencies) + len(chunk)
            if buffer_size >= shard_postings:
                yield Shard.build(buffer).to_arrow()
                buffer, buffer_size = [], 0
        if buffer:
            yield Shard.build(buffer).to_arrow()

    shards = select_texts_with_id(deduplicate_by_id(docs)).mapInArrow(
        build_shards, _SHARD_SCHEMA
    )
    shards = materialize(shards.withColumn("part", spark_partition_id()))
    word_count = aggregate(
        "doc_lengths", lit(0).cast("long"), lambda acc, length: acc + length
    )
    totals = shards.agg(
        F.sum(size("doc_ids")), F.sum(word_count), F.max("part") + 1
    ).first()
    shard_doc_freqs = shards.select(inline(arrays_zip("terms", "list_lengths")))
    dictionary = (
        shard_doc_freqs.groupBy("terms").sum("list_lengths").toDF("term", "holders")
    )
    return InvertedIndex(
        shards, materialize(dictionary), *(total or 0 for total in totals)
    )


def _iter_query_blocks(
    index: InvertedIndex, queries: DataFrame, block_terms: int
) -> Iterator[_QueryBlock]:
    """Collect queries in blocks of ``block_terms`` terms, exceeding that by at most one query."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            terms, _ = WordSpans(chunk["text"]).hashes().tally()
            yield pa.record_batch(
                {"query_id": chunk["doc_id"], "terms": terms.to_arrow()}
            )

    texts = select_texts_with_id(
        deduplicate_by_id(queries.selectExpr("query_id AS doc_id", "text"))
    )
    tokenized = materialize(
        texts.mapInArrow(tokenize, "query_id long, terms array<long>")
    )
    term_count = size("terms")
    with_totals = with_running_aggregates(
        tokenized.filter(term_count > 0), ["query_id"], {"upto": (F.sum, term_count)}
    )
    blocks = materialize(
        with_totals.withColumn("block", floor((col("upto") - 1) / block_terms))
    )
    for (block_id,) in sorted(blocks.select("block").distinct().collect()):
        block = blocks.filter(col("block") == block_id)
        distinct_terms = block.select(explode("terms").alias("term")).distinct()
        term_stats = (
            distinct_terms.join(index.dictionary, "term", "left")
            .fillna(0)
            .toArrow()
            .sort_by("term")
        )
        terms, doc_freqs = (
            term_stats["term"].to_numpy(),
            term_stats["holders"].to_numpy(),
        )
        rows = block.select("query_id", "terms").toArrow().sort_by("query_id")
        query_terms = RaggedArray.from_arrow(rows["terms"])
        term_indices = RaggedArray(
            np.searchsorted(terms, query_terms.values).astype(np.int32),
            query_terms.offsets,
        )
        idf = np.log1p((index.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        yield _QueryBlock(rows["query_id"].to_numpy(), term_indices, terms, idf)


def _search_shards(
    shards: DataFrame,
    query_broadcast: Broadcast,
    k: int,
    bm25_params: tuple[float, ...],
) -> DataFrame:
    """Return the top ``k`` hits per partition and query that meet the query's score threshold."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, term_indices, offsets, terms, idf, thresholds = query_broadcast.value
        hits = [(np.empty(0, np.int64), np.empty(0))] * len(query_ids)
        for batch in batches:
            for row in range(len(batch)):
                searcher = ShardSearcher(
                    Shard.from_arrow(batch, row), terms, idf, *bm25_params
                )
                for i, query in enumerate(RaggedArray(term_indices, offsets)):
                    ids, scores = hits[i]
                    threshold = scores[-1] if len(ids) == k else thresholds[i]
                    new_ids, new_scores = searcher.top(query, k, threshold)
                    if len(new_scores):
                        hits[i] = select_top_k(
                            np.append(ids, new_ids), np.append(scores, new_scores), k
                        )
        ids, scores = zip(*hits)
        hit_query_ids = np.repeat(query_ids, list(map(len, ids)))
        columns = [hit_query_ids, np.concatenate(ids), np.concatenate(scores)]
        yield pa.record_batch(columns, names=["query_id", "doc_id", "score"])

    return shards.mapInArrow(search_partition, _HITS_SCHEMA)


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _empty_hits(index: InvertedIndex) -> DataFrame:
    empty_df = index.shards.sparkSession.range(0)
    return empty_df.selectExpr(
        "id query_id", "id doc_id", "double(id) score", "int(id) rank"
    )


def _search_block(
    index: InvertedIndex, block: _QueryBlock, k: int, k1: float, b: float
) -> DataFrame:
    """Return the top ``k`` hits for each query in a block, searching all shards in waves."""
    sc = index.shards.sparkSession.sparkContext
    bm25_params = (index.words / index.documents, k1, b)
    top_hits = _empty_hits(index)
    thresholds = np.ones(len(block.ids))
    wave_start, wave_end = 0, sc.defaultParallelism
    while wave_start < index.parts:
        if wave_start:
            kth_hits = top_hits.filter(col("rank") == k).toArrow()
            query_indices = np.searchsorted(block.ids, kth_hits["query_id"].to_numpy())
            thresholds[query_indices] = kth_hits["score"].to_numpy()
        queries = (block.ids, block.queries.values, block.queries.offsets)
        query_broadcast = sc.broadcast((*queries, block.terms, block.idf, thresholds))
        wave_shards = index.shards.filter(col("part").between(wave_start, wave_end - 1))
        top_hits = materialize(
            _select_top_k(
                top_hits.drop("rank").union(
                    _search_shards(wave_shards, query_broadcast, k, bm25_params)
                ),
                k,
            )
        )
        query_broadcast.unpersist()
        wave_start = wave_end
        wave_end = wave_end * _WAVE_GROWTH_FACTOR
    return top_hits


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` documents by BM25 as ``(query_id, rank, doc_id, score)``.

    ``queries`` has an integer ``query_id`` and a ``text`` of any length, in which each distinct
    term counts once. Each term's score is rounded up to a multiple of 2**-20. Ties go to the lower
    ``doc_id``. Documents that share no term with a query are not returned, so a null or empty
    query, or an empty index, yields no rows. Queries are deduplicated by id, and those with a null
    id are dropped. ``block_terms`` limits the broadcast size and affects only performance.
    """
    if k < 1 or not 0 <= k1 <= 30 or not 0 <= b <= 1:
        raise ValueError("BM25 needs k of 1 or more, k1 from 0 to 30 and b from 0 to 1")
    blocks = _iter_query_blocks(index, queries, block_terms) if index.words else []
    block_hits = (_search_block(index, block, k, k1, b) for block in blocks)
    score = (col("score") * SCORE_UNIT).alias("score")
    hits = reduce(DataFrame.union, block_hits, _empty_hits(index))
    return hits.select("query_id", col("rank").cast("long"), "doc_id", score)
