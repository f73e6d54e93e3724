"""Queries that run each operator on a corpus directory with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from curbscore.llm.corpus import Folder, read_table
from curbscore.llm.forest import find_near_duplicate_groups
from curbscore.llm.lines import remove_repeated_lines
from curbscore.llm.mixing import assign_cyclic_weights, plan_mix
from curbscore.llm.packing import pack_documents
from curbscore.llm.passages import remove_repeated_passages
from curbscore.llm.quality import fit_quality, score_quality
from curbscore.llm.search import build_index, search
from curbscore.llm.toxicity import ClassifierChain, fit_toxicity, score_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"


def similar_documents(
    spark: SparkSession, corpus: Folder, every: int = 100
) -> DataFrame:
    """Return the top 10 BM25 matches for each document whose id is a multiple of ``every``."""
    docs = read_table(spark, corpus, "documents")
    queries = docs.filter(col("doc_id") % every == 0).selectExpr(
        "doc_id AS query_id", "text"
    )
    return search(build_index(docs), queries)


def near_duplicates(spark: SparkSession, corpus: Folder) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, corpus, "documents"), shingle_words=4
    )


def deduplicated_passages(spark: SparkSession, corpus: Folder) -> DataFrame:
    """Remove passages that duplicate an earlier document and report their sources."""
    return remove_repeated_passages(
        read_table(spark, corpus, "documents").select("doc_id", "text")
    )


def deduplicated_lines(spark: SparkSession, corpus: Folder) -> DataFrame:
    """Remove lines that duplicate an earlier line and report the removed line numbers."""
    docs = read_table(spark, corpus, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def source_mix(spark: SparkSession, corpus: Folder) -> DataFrame:
    """Compute how many times to use each document, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, corpus, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs))


def quality_scores(
    spark: SparkSession, corpus: Folder, threshold: float = 0.7
) -> DataFrame:
    """Score each document's quality. A quarter of the labels are ``held_out`` for evaluation."""
    docs = read_table(spark, corpus, "documents").select("doc_id", "text")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_quality(docs, read_table(spark, corpus, "labels").filter(~held_out))
    predicted = (col("score") >= threshold).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def train_toxicity_chain(spark: SparkSession, corpus: Folder) -> ClassifierChain:
    """Train a classifier chain for three toxicity subcategories and the corpus's overall label."""
    docs, labels = (read_table(spark, corpus, name) for name in ("documents", "labels"))
    return fit_toxicity(docs, labels, kinds=3)


def toxicity_scores(spark: SparkSession, corpus: Folder) -> DataFrame:
    """Return each document's toxicity score, predicted label and per-category probabilities."""
    docs = read_table(spark, corpus, "documents").select("doc_id", "text")
    return score_toxicity(docs, train_toxicity_chain(spark, corpus)).drop("text")


def packed_pieces(docs: DataFrame, tokenizer_dir: Folder | None = None) -> DataFrame:
    """Return the pieces from ``pack_documents``, each with a CRC32 checksum of its token ids.

    ``tokenizer_dir`` holds the tokenizer file. It defaults to the ``TOKENIZER_DIR`` env variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(docs, tokenizer_path)
    span_cols = ["doc_id", "start", "length"]
    return pieces.select(
        *span_cols, crc32("ids").alias("ids_crc32"), *pieces.drop(*span_cols).columns
    )


def packing_manifest(
    spark: SparkSession, corpus: Folder, tokenizer_dir: Folder | None = None
) -> DataFrame:
    """Return the position of every document piece in the packed sequences."""
    return packed_pieces(read_table(spark, corpus, "documents"), tokenizer_dir).drop(
        "ids"
    )
