"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, split, transform

from curbscore.llm.corpus import WORD_PATTERN
from curbscore.llm.jaccard import JaccardThreshold
from curbscore.llm.line_sketches import (
    LEVELS_PER_DOUBLING,
    _build_frequency_table,
    _hash_slot,
    arrow_sketches,
)
from curbscore.llm.lines import _filter_candidate_postings, remove_repeated_lines
from curbscore.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_words,
    is_jaccard_similar,
    build_edge_case_corpus,
)
from tests.support import assert_rows


def brute_force_line_dedup(texts):
    seen_word_sets = []
    for doc_id, text in texts.items():
        lines, removed = (text or "").split("\n"), []
        for line_no, line in enumerate(lines):
            words = set(re.findall(WORD_PATTERN, line.lower()))
            if any(is_jaccard_similar(words, other) for other in seen_word_sets):
                removed.append(line_no)
            seen_word_sets.append(words)
        deduplicated_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, deduplicated_text if removed else text, removed, "size"


@pytest.mark.parametrize(
    "native, crowded", [(True, False), (False, False), (True, True)]
)
def test_removes_exactly_the_lines_with_an_earlier_match(
    spark, monkeypatch, native, crowded
):
    if crowded:
        monkeypatch.setattr("curbscore.llm.lines._CROWDED_LEVEL", 10)
    rng = random.Random(0)
    lines = [
        generate_words(rng, rng.choice([1, 2, 5, 9, 30, 120, 500])) for _ in range(400)
    ]
    lines += [
        replace_random_words(rng, line, round(len(line) * rng.uniform(0, 0.2)))
        for line in lines
    ]
    base_line = generate_words(rng, 20)
    lines += [
        replace_random_words(rng, base_line, rng.randint(0, 4)) for _ in range(500)
    ] + [[]] * 20
    for size in (5, 10, 65, 130, 400):
        for prefix, overlap in (("at", size * 4 // 5), ("below", size * 4 // 5 - 1)):
            full_line = [f"{prefix}{size}-{i}" for i in range(size)]
            lines += [full_line, [word.upper() for word in full_line[:overlap]]]
    rng.shuffle(lines)
    raw_lines = [
        rng.choice([" ", "  ", "\t"]).join(line) + rng.choice(["", "\r"])
        for line in lines
    ]
    docs, texts_by_id = build_edge_case_corpus(
        spark, ("\n".join(raw_lines[i::300]) for i in range(300))
    )

    result = remove_repeated_lines(docs, slot_bits=13, native=native)
    null_id_rows = [(None, text, [], "size") for text in ("One", "One", None)]
    assert sorted(result.columns) == sorted(docs.columns)
    assert_rows(
        result.select("doc_id", "text", "removed_lines", "size"),
        [*brute_force_line_dedup(texts_by_id), *null_id_rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " \n")]])
@pytest.mark.parametrize("native", [True, False])
def test_input_without_words_is_unchanged(spark, rows, native):
    result = remove_repeated_lines(documents(spark, rows), native=native)
    assert_rows(result.select("doc_id", "text"), rows)


def test_postings_joins_reuse_a_single_exchange(spark, capsys):
    lines = spark.sql(
        "SELECT id doc_id, 0 line_no, 'a b c d e f g h i ' || id line FROM range(9)"
    )
    postings = _filter_candidate_postings(
        arrow_sketches(lines, 13, JaccardThreshold(0.8)), JaccardThreshold(0.8)
    )
    postings.collect()
    postings.explain()
    final_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert final_plan.count("- Exchange") == 1
    assert final_plan.count("- ReusedExchange") == 2


def test_deduplicates_without_python_udfs(spark, tmp_path, monkeypatch):
    docs = documents(spark, [(1, "a b c d e\nf"), (2, "g\nA b c d")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    def fail_on_pickle(*_):
        pytest.fail("a Python function was prepared for the executors")

    monkeypatch.setattr(
        "pyspark.serializers.CloudPickleSerializer.dumps", fail_on_pickle
    )
    result = deduplicated_lines(spark, tmp_path).select(
        "doc_id", "text", "removed_lines"
    )
    assert_rows(result, [(1, "a b c d e\nf", []), (2, "g", [1])])


@pytest.mark.parametrize("slot_bits", [2, 13])
def test_frequency_table_counts_all_words_and_shuffles_one_row_per_16_slots(
    spark, capsys, slot_bits
):
    words = [f"w{rank}" for rank in range(1, 1500) for _ in range(1 + 300 // rank)]
    lines = spark.range(1, numPartitions=2).select(lit(" ".join(words)).alias("line"))
    slots = transform(split("line", " "), lambda word: _hash_slot(word, slot_bits))
    counts = Counter(lines.select(slots).first()[0])

    frequency_df = _build_frequency_table(lines, slot_bits)
    [(levels,)] = frequency_df.collect()
    assert levels == [
        int(math.log2(counts[slot] or 1) * LEVELS_PER_DOUBLING)
        for slot in range(2**slot_bits)
    ]
    frequency_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) <= math.ceil(2**slot_bits / 16)
