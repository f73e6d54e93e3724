"""Test BM25 search against brute-force scoring of every document."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from curbscore.llm.search import build_index, search
from curbscore.llm.wand import SCORE_UNIT, ShardSearcher, Shard
from curbscore.llm.words import WordSpans
from tests.llm.corpora import (
    documents,
    generate_words,
    build_edge_case_corpus,
    split_into_words,
)
from tests.support import assert_rows


def brute_force_search(texts, queries, k):
    term_freqs_by_doc = {
        doc_id: Counter(split_into_words(text)) for doc_id, text in texts.items()
    }
    doc_freqs = Counter(
        term for term_freqs in term_freqs_by_doc.values() for term in term_freqs
    )
    avg_doc_length = sum(
        term_freqs.total() for term_freqs in term_freqs_by_doc.values()
    ) / len(term_freqs_by_doc)

    def compute_bm25(term_freqs, query_terms):
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / avg_doc_length)
        total = 0
        for term in query_terms & term_freqs.keys():
            idf = math.log1p(
                (len(term_freqs_by_doc) - doc_freqs[term] + 0.5)
                / (doc_freqs[term] + 0.5)
            )
            total += math.ceil(
                idf
                * 2.2
                * term_freqs[term]
                / (term_freqs[term] + length_norm)
                / SCORE_UNIT
            )
        return total * SCORE_UNIT

    for query_id, text in queries.items():
        query_terms = set(split_into_words(text))
        scores = sorted(
            (-compute_bm25(term_freqs, query_terms), doc_id)
            for doc_id, term_freqs in term_freqs_by_doc.items()
        )
        for rank, (neg_score, doc_id) in enumerate(scores[:k], 1):
            if neg_score:
                yield query_id, rank, doc_id, -neg_score


def generate_texts(count):
    rng = random.Random(0)
    return [" ".join(generate_words(rng, rng.randint(1, 150))) for _ in range(count)]


def test_top_k_is_exact_across_shards_and_query_blocks(spark):
    texts = generate_texts(1500)
    docs_df, texts_by_id = build_edge_case_corpus(spark, texts + texts[:1] * 30)
    index = build_index(docs_df, shard_postings=3000)
    queries = {doc_id: text for doc_id, text in texts_by_id.items() if doc_id < 20} | {
        99: "unheard-of"
    }
    queries_df = documents(spark, [*queries.items(), (-4, "One"), (None, "One")])
    hits_df = search(
        index, queries_df.withColumnRenamed("doc_id", "query_id"), k=5, block_terms=2000
    )
    assert_rows(hits_df, brute_force_search(texts_by_id, queries, 5))


def test_later_partition_batches_keep_hits_tied_with_earlier_scores(spark):
    texts_by_id = dict(enumerate(generate_texts(40) * 20))
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    index = build_index(
        documents(spark, texts_by_id.items()).repartition(num_partitions)
    )
    queries = {doc_id: texts_by_id[doc_id] for doc_id in range(10)}
    queries_df = spark.createDataFrame(queries.items(), "query_id long, text string")
    assert index.parts == num_partitions
    assert_rows(
        search(index, queries_df, k=3), brute_force_search(texts_by_id, queries, 3)
    )


def test_score_threshold_prunes_postings_without_changing_hits():
    terms, frequencies = WordSpans(pa.array(generate_texts(3000))).hashes().tally()
    shard = Shard.build([(np.arange(len(terms)), terms, frequencies)])
    idf = np.log1p((len(terms) - shard.list_lengths + 0.5) / (shard.list_lengths + 0.5))
    baseline_searcher, threshold_searcher = (
        ShardSearcher(shard, shard.terms, idf, 75, 1.2, 0.75) for _ in range(2)
    )
    for doc_terms in list(terms)[:50]:
        query = np.searchsorted(shard.terms, doc_terms.view(np.int64))
        ids, scores = baseline_searcher.top(query, 10, 1)
        np.testing.assert_equal(
            threshold_searcher.top(query, 10, scores[-1]), (ids, scores)
        )
    assert threshold_searcher.postings_walked < baseline_searcher.postings_walked / 2


def test_empty_index_or_queries_return_no_hits(spark):
    non_empty_df = documents(spark, [(1, "word")])
    empty_df = documents(spark, [])
    for docs_df, queries_df in ((non_empty_df, empty_df), (empty_df, non_empty_df)):
        assert search(
            build_index(docs_df), queries_df.withColumnRenamed("doc_id", "query_id")
        ).isEmpty()
