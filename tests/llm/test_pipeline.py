"""Test each corpus pipeline stage on the output of the previous stage."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DUPLICATE_AND_NULL_ID_ROWS,
    documents,
    generate_words,
    split_into_words,
)

TOXIC, CLEAN = range(40), range(40, 200)
COPY = 200
REWRAPPED = 201
FOOTER = "all rights are reserved by nobody"


def write_corpus(spark, directory, rows, sources):
    docs_df = documents(spark, rows, sources).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(str(directory / "documents.parquet"))
    is_toxic = col("doc_id").between(TOXIC[0], TOXIC[-1]).cast("int").alias("toxic")
    labels_df = docs_df.filter("doc_id % 4 != 0").select("doc_id", is_toxic)
    labels_df.write.parquet(str(directory / "labels.parquet"))
    return spark.read.parquet(str(directory / "documents.parquet"))


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(generate_words(rng, 120)) + f"\n{FOOTER}" for doc_id in CLEAN
    }
    # Use a nonsense word as a placeholder for toxic language.
    texts |= {
        doc_id: " ".join(generate_words(rng, 100) + ["zorblax"] * 3) for doc_id in TOXIC
    }
    words = texts[CLEAN[1]].split()[:120]
    texts[REWRAPPED] = "\n".join(
        " ".join(words[start : start + 30]) for start in range(0, 120, 30)
    )
    texts[COPY] = texts[CLEAN[0]]
    sources = {doc_id: "a" if doc_id % 5 else "b" for doc_id in texts}
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = write_corpus(
        spark,
        corpus_dir,
        [*(texts | EDGE_CASE_TEXTS).items(), *DUPLICATE_AND_NULL_ID_ROWS],
        sources,
    )
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus_dir).write.parquet(str(corpus_dir / name))
        results[name] = docs_df = spark.read.parquet(str(corpus_dir / name))
    return results


def ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_all_stages_except_last_preserve_input_columns(staged):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert staged[name].dtypes == staged["input"].dtypes
        conflicting_cols = ("toxic", "copy", "removed_lines")
        assert staged[name].select(*conflicting_cols).distinct().collect() == [
            conflicting_cols
        ]


def test_toxicity_filter_drops_only_toxic_documents(staged):
    assert ids(staged["input"]) - ids(staged["toxicity"]) == Counter(TOXIC)


def test_line_dedup_drops_duplicate_lines_and_exact_copies(staged):
    deduped_df = staged["line_dedup"]
    assert ids(staged["toxicity"]).keys() - ids(deduped_df).keys() == {COPY, -3, 2**62}
    assert ids(deduped_df.filter(col("text").contains(FOOTER))) == {CLEAN[0]: 1}
    assert deduped_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()


def test_near_dedup_drops_copy_with_different_line_breaks(staged):
    assert ids(staged["line_dedup"]) - ids(staged["near_dedup"]) == {REWRAPPED: 1}


def test_mixing_upsamples_small_source_and_downsamples_large_source(staged):
    mixed_df = staged["mixing"]
    assert set(ids(mixed_df.filter("source = 'b'")).values()) == {3}
    large_source_df = staged["near_dedup"].filter("source = 'a'")
    assert ids(mixed_df.filter("source = 'a'")).keys() < ids(large_source_df).keys()
    assert all(split_into_words(row.text) for row in mixed_df.collect())


def test_packing_includes_every_document_copy(staged):
    assert ids(staged["packing"].filter("start = 0")) == ids(staged["mixing"])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], {})
    assert corpus_pipeline.run_pipeline(spark, tmp_path).isEmpty()
