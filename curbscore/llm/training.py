"""Shared text classifier utilities: bounded training samples and distributed scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, forall, isnotnull, xxhash64

from curbscore.execution import register_pickle_by_value
from curbscore.llm.corpus import select_texts_with_id, deduplicate_by_id, workspace
from curbscore.llm.words import RaggedArray, chunks, lengths_to_offsets, chunk_texts
from curbscore.operators.joins import broadcast_if_small

register_pickle_by_value(__name__)

# Maps texts to sparse vectors: each text's sorted feature ids, and one value per id.
Featurizer = Callable[[pa.Array], tuple[RaggedArray, np.ndarray]]


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a training sample's labelled documents and their total feature count."""

    documents: int = 10_000
    features: int = 8_000_000


@dataclass(frozen=True)
class TrainingSample:
    """Labelled documents in a reproducible random order; ``labels`` has a column per category."""

    features: RaggedArray
    values: RaggedArray
    labels: np.ndarray
    dimensions: int

    def folds(self, num_folds: int) -> list[np.ndarray]:
        """Return a boolean mask per cross-validation fold, stratified by label combination."""
        fold_ids = np.empty(len(self.labels), np.int64)
        fold_ids[np.lexsort(self.labels.T)] = np.arange(len(fold_ids)) % num_folds
        return [fold_ids == fold_id for fold_id in range(num_folds)]

    def holders(self, mask: np.ndarray) -> np.ndarray:
        """Return each feature's document frequency among the rows selected by ``mask``."""
        counts = np.zeros(self.dimensions, np.int32)
        for features, is_selected in zip(self.features, mask):
            if is_selected:
                counts[features] += 1
        return counts

    def restricted(self, vocabulary: np.ndarray) -> TrainingSample:
        """Return the sample with only the features in sorted ``vocabulary``, reindexed from 0."""
        id_map = np.full(self.dimensions, -1, np.int32)
        id_map[vocabulary] = np.arange(len(vocabulary))
        reindexed = RaggedArray(id_map[self.features.values], self.features.offsets)
        offsets = lengths_to_offsets([np.count_nonzero(row >= 0) for row in reindexed])
        in_vocabulary = reindexed.values >= 0
        features, values = (
            RaggedArray(array.values[in_vocabulary], offsets)
            for array in (reindexed, self.values)
        )
        return TrainingSample(features, values, self.labels, len(vocabulary))


def draw_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    featurize: Featurizer,
    dimensions: int,
    limits: SampleLimits,
) -> TrainingSample:
    """Randomly sample whole documents up to ``limits`` and collect only their features and labels.

    Any non-zero label is positive, and an id with several labels is positive if any of them is.
    Documents missing a label for any category are skipped, as are labels without a document.
    """
    label_array = F.array(
        *(F.max(col(name).cast("int") != 0) for name in categories)
    ).alias("marks")
    complete_labels = (
        labels.groupBy("doc_id").agg(label_array).filter(forall("marks", isnotnull))
    )
    texts = select_texts_with_id(deduplicate_by_id(docs))
    sort_keys = [xxhash64("doc_id"), col("doc_id")]
    sampled_labels = (
        complete_labels.join(texts, "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(limits.documents)
    )

    def featurize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            features, values = featurize(chunk["text"])
            with_features = chunk.drop_columns("text").append_column(
                "features", features.to_arrow()
            )
            yield with_features.append_column(
                "values", RaggedArray(values, features.offsets).to_arrow()
            )

    schema = (
        "doc_id long, marks array<boolean>, features array<int>, values array<float>"
    )
    with workspace(docs.sparkSession) as store:
        sampled_docs = texts.join(
            broadcast_if_small(sampled_labels, limits.documents), "doc_id"
        )
        featurized = store(sampled_docs.mapInArrow(featurize_partition, schema))
        sizes = sorted(featurized.select(*sort_keys, F.size("features")).collect())
        num_within_limit = np.searchsorted(
            np.cumsum([size for *_, size in sizes]), limits.features, "right"
        )
        if num_within_limit < len(sizes):
            featurized = featurized.filter(sort_keys[0] < sizes[num_within_limit][0])
        rows = featurized.orderBy(*sort_keys).toArrow()
    label_array = RaggedArray.from_arrow(rows["marks"]).values.reshape(
        -1, len(categories)
    )
    features, values = (
        RaggedArray.from_arrow(rows[name]) for name in ("features", "values")
    )
    return TrainingSample(features, values, label_array, dimensions)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, penalty: float) -> np.ndarray:
    """Fit ridge logistic regression by damped Newton steps. Return the weights, then the bias."""
    design_matrix = np.column_stack([inputs, np.ones(len(inputs))])
    l2_penalties = np.append(np.full(inputs.shape[1], penalty), 1e-2)

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + l2_penalties @ weights**2 / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probs = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (probs - labels) + l2_penalties * weights
        weighted_design = design_matrix * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(l2_penalties), gradient
        )
        if gradient @ step < 1e-4:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def score_text_column(
    docs: DataFrame, score_fn: Callable[..., np.ndarray], *model: np.ndarray
) -> Column:
    """Return an array column holding each ``text``'s row of ``score_fn(texts, *model)``.

    The model is broadcast once, so the texts are scored without a shuffle.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [
                score_fn(texts[rows], *model_broadcast.value)
                for rows in chunk_texts(texts)
            ]
        )
        return RaggedArray(
            scores.ravel(), np.arange(len(texts) + 1) * scores.shape[1]
        ).to_arrow()

    return arrow_udf(score_batch, "array<double>")(col("text").cast("string"))
