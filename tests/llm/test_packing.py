"""Tests for sequence packing, verified by an exact round trip to the tokenizer's token ids."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curbscore.llm.packing import pack_documents
from curbscore.llm.queries import TOKENIZER_FILE
from curbscore.llm.tokenizing import TextEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DUPLICATE_AND_NULL_ID_ROWS,
    documents,
    generate_words,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
FRAGMENTS = [
    *"aZ1' \t\n\x0b\x1c\x85\xa0\u0301Σİ😀.",
    "'s",
    "'ll",
    "<|endoftext|>",
    "word",
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = (TOKENIZER_DIR / request.param).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json, max_words=50), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5)
)
def test_cached_encoding_matches_tokenizer_ids(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder(pa.array(texts, pa.string()))] == expected


@pytest.fixture(scope="module")
def packed(spark):
    rng = random.Random(0)
    texts = (
        " ".join(generate_words(rng, int(rng.lognormvariate(4, 1))))
        for _ in range(1500)
    )
    rows = [*enumerate(texts), *EDGE_CASE_TEXTS.items(), *DUPLICATE_AND_NULL_ID_ROWS]
    chunks = pack_documents(
        documents(spark, rows).repartition(2), TOKENIZER_DIR / TOKENIZER_FILE
    )
    return rows, chunks.toArrow()


def test_every_token_appears_in_exactly_one_chunk(packed):
    rows, chunks = packed
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / TOKENIZER_FILE))
    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    for chunk in chunks.to_pylist():
        ids = np.frombuffer(chunk["ids"], "<u4").tolist()
        assert len(ids) == chunk["length"] > 0
        doc_key = chunk["doc_id"], chunk["doc_tokens"]
        actual.update((*doc_key, *token) for token in enumerate(ids, chunk["start"]))
    assert actual == expected


def test_sequences_are_contiguous_and_full_for_all_context_sizes(packed):
    chunks = packed[1].to_pandas().sort_values(["sequence_id", "offset"])
    by_sequence = chunks.groupby("sequence_id")
    assert (chunks.offset + chunks.length == by_sequence.length.cumsum()).all()
    padding = by_sequence.context_size.max() - by_sequence.length.sum()
    assert padding.min() == 0 and (padding > 0).sum() <= 2
    assert set(chunks.context_size) == {512, 1024, 2048}
    assert (chunks[chunks.context_size == 2048].doc_tokens <= 512).any()
    docs_within_context = chunks[(chunks.doc_tokens <= 2048) & (chunks.start == 0)]
    assert (docs_within_context.length == docs_within_context.doc_tokens).mean() > 0.85


def test_each_step_has_one_context_size_and_balanced_device_load(packed):
    chunks = packed[1].to_pandas().assign(cost=lambda pdf: pdf.length**2)
    assert (chunks.groupby("step_id").context_size.nunique() == 1).all()
    loads = chunks.groupby(["step_id", "device"])[["length", "cost"]].sum()
    by_step = loads.cost.groupby("step_id")
    assert (
        loads.length.max() == 2048 and by_step.mean().sum() > 0.9 * by_step.max().sum()
    )


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(
        documents(spark, []), TOKENIZER_DIR / TOKENIZER_FILE
    ).isEmpty()
