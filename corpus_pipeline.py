"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes the session, the previous stage's output documents, and the corpus directory.
All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from curbscore.execution import new_scratch_dir
from curbscore.llm.corpus import (
    WORD_PATTERN,
    Folder,
    read_table,
    apply_preserving_columns,
    workspace,
)
from curbscore.llm.forest import remove_near_duplicates
from curbscore.llm.lines import remove_repeated_lines
from curbscore.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from curbscore.llm.queries import packed_pieces, train_toxicity_chain
from curbscore.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Drop rows whose own text is flagged by a toxicity chain trained on the corpus labels."""
    chain = train_toxicity_chain(spark, sf_dir)
    return apply_preserving_columns(
        docs, lambda df: score_toxicity(df, chain).filter("NOT toxic")
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update ``n_chars``.

    A document that loses all its words is dropped as a duplicate; one that had no words is kept.
    Rows that share an id count once, and rows with a null id pass through unchanged.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        is_changed = size("removed_lines") > 0
        deduped_df = remove_repeated_lines(df).filter(
            ~is_changed | col("text").rlike(WORD_PATTERN)
        )
        if "n_chars" not in df.columns:
            return deduped_df
        n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
        return deduped_df.withColumn("n_chars", n_chars)

    return apply_preserving_columns(docs, deduplicate_lines)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and all rows with no words or no id."""
    return apply_preserving_columns(docs, remove_near_duplicates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Upsample or downsample documents to match source weights that cycle through 1, 2 and 3.

    Upsampled copies keep their ``doc_id``. Rows with no words or no id are excluded from the mix.
    """
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    return apply_preserving_columns(docs, lambda df: apply_mix(df, plan))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Tokenize and pack every row, including duplicates. Null text is treated as empty."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Run all stages on the corpus documents and return the packed pieces.

    Each stage reads the previous stage's output as Parquet from the shared directory. Only the
    last stage's input is retained, because the returned DataFrame is computed from it lazily.
    """
    *filter_stages, mix_stage, pack_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    mixed_path = new_scratch_dir(spark)
    with workspace(spark) as checkpoint:
        for stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        mix_stage(spark, docs, sf_dir).write.parquet(mixed_path)
    return pack_stage(spark, spark.read.parquet(mixed_path), sf_dir)
