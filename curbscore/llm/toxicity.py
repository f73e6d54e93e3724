"""Toxicity scoring with a classifier chain (Read et al., 2011).

Each category has a logistic regression over the text features and the probabilities of all earlier
categories. Training uses out-of-fold probabilities, so each classifier learns how reliable its
predecessors are on unseen texts.

Features are the frequencies of words and word prefixes, which serve as language-independent stems.
Each classifier uses only its *markers*: the features strongly associated with its category.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from curbscore.execution import register_pickle_by_value
from curbscore.llm.training import (
    TrainingSample,
    SampleLimits,
    fit_logistic,
    draw_labelled_sample,
    sigmoid,
    score_text_column,
)
from curbscore.llm.words import RaggedArray, WordSpans, mix64, lengths_to_offsets

register_pickle_by_value(__name__)

DIMENSIONS = 1 << 23
_STEM_BYTE_LENGTHS = (4, 5, 6, 7, 8)
_NON_WORD_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Rates are per this many words. The same number is added to each text's length for smoothing.
_RATE_WORDS = 200
_MAX_MARKERS = 200
# Minimum lift (in-category rate over out-of-category rate) and G statistic for a marker.
_MIN_LIFT, _MIN_EVIDENCE = 4.0, 15.0
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. ``weights`` has a column per category and rows for markers, categories, bias."""

    categories: tuple[str, ...]
    markers: np.ndarray
    weights: np.ndarray


def stem_rates(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the hashed words and word prefixes of each full text and their log-scaled rates."""
    words = WordSpans(texts, _NON_WORD_BYTES)
    lengths = words.ends - words.starts
    stem_hashes = [
        mix64(words.hashes().values),
        *(words.hashes(n).values for n in _STEM_BYTE_LENGTHS),
    ]
    has_stem = lengths[:, None] >= np.array([0, *_STEM_BYTE_LENGTHS])
    feature_ids = np.column_stack(
        [hashes.astype(np.int32) & DIMENSIONS - 1 for hashes in stem_hashes]
    )[has_stem]
    features, counts = RaggedArray(
        feature_ids, lengths_to_offsets(has_stem.sum(axis=1))[words.offsets]
    ).tally()
    scale = _RATE_WORDS / (np.diff(words.offsets) + _RATE_WORDS)
    return features, np.log1p(
        counts * np.repeat(scale, features.lengths), dtype=np.float32
    )


def _build_marker_matrix(
    features: RaggedArray, values: np.ndarray, markers: np.ndarray
) -> np.ndarray:
    """Build a dense feature matrix with one column for each of the sorted ``markers``."""
    is_marker = np.zeros(DIMENSIONS, bool)
    is_marker[markers] = True
    positions = np.flatnonzero(is_marker[features.values])
    rates = np.zeros((len(features), len(markers)))
    rows = np.searchsorted(features.offsets, positions, "right") - 1
    rates[rows, np.searchsorted(markers, features.values[positions])] = values[
        positions
    ]
    return rates


def _markers(
    sample: TrainingSample, train_mask: np.ndarray, is_positive: np.ndarray
) -> np.ndarray:
    """Return the sorted features most strongly associated with the positive training documents."""
    pos_counts = sample.holders(train_mask & is_positive)
    features = np.flatnonzero(pos_counts > 1)
    pos_counts = pos_counts[features]
    neg_counts = sample.holders(train_mask & ~is_positive)[features]
    num_pos = np.sum(train_mask & is_positive)
    num_neg = np.sum(train_mask & ~is_positive)
    if not num_pos or not num_neg:
        return features[:0]
    pooled_rate = (pos_counts + neg_counts) / (num_pos + num_neg)
    g_stat = 2 * pos_counts * np.log(pos_counts / (pooled_rate * num_pos))
    g_stat += (
        2 * neg_counts * np.log(np.maximum(neg_counts, 1) / (pooled_rate * num_neg))
    )
    is_significant = (g_stat >= _MIN_EVIDENCE) & (
        pos_counts * num_neg >= _MIN_LIFT * neg_counts * num_pos
    )
    return np.sort(
        features[is_significant][
            np.argsort(-g_stat[is_significant], kind="stable")[:_MAX_MARKERS]
        ]
    )


def _cluster_subcategories(sample: TrainingSample, num_clusters: int) -> np.ndarray:
    """Return one-hot subcategory labels for the last category, by spherical k-means on its markers."""
    is_positive = sample.labels[:, -1]
    markers = _markers(sample, np.ones_like(is_positive), is_positive)
    rates = _build_marker_matrix(sample.features, sample.values.values, markers)
    positive_rows = np.flatnonzero(is_positive & rates.any(axis=1))
    assignments = np.zeros((len(is_positive), num_clusters), bool)
    if not num_clusters or not len(positive_rows):
        return assignments
    points = rates[positive_rows] / np.linalg.norm(
        rates[positive_rows], axis=1, keepdims=True
    )
    centroids = points[[np.argmax(points @ points.sum(axis=0))]]
    while len(centroids) < num_clusters:
        distances = 1 - (points @ centroids.T).max(axis=1)
        seed_index = np.argmax(distances * (points @ (distances @ points)))
        centroids = np.vstack([centroids, points[seed_index]])
    for _ in range(20):
        assignments[positive_rows] = (points @ centroids.T).argmax(axis=1)[
            :, None
        ] == np.arange(num_clusters)
        centroids = assignments[positive_rows].T @ points
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return assignments


def train_chain(
    sample: TrainingSample, categories: Sequence[str], folds: int
) -> ClassifierChain:
    """Fit one classifier per label column of the sample, in column order."""
    all_rows = np.ones(len(sample.labels), bool)
    oof_probs = np.zeros(sample.labels.shape)
    classifiers = []
    for stage, is_positive in enumerate(sample.labels.T):

        def fit_stage(
            train_mask: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            markers = _markers(sample, train_mask, is_positive)
            rates = _build_marker_matrix(sample.features, sample.values.values, markers)
            inputs = np.column_stack([rates, oof_probs[:, :stage]])
            weights = fit_logistic(
                inputs[train_mask], is_positive[train_mask], _L2_PENALTY
            )
            return markers, weights, sigmoid(inputs @ weights[:-1] + weights[-1])

        classifiers.append(fit_stage(all_rows)[:2])
        for held_out in sample.folds(folds) if stage < len(categories) - 1 else []:
            oof_probs[held_out, stage] = fit_stage(~held_out)[2][held_out]

    all_markers = np.unique(np.concatenate([markers for markers, _ in classifiers]))
    weight_matrix = np.zeros(
        (len(all_markers) + len(classifiers) + 1, len(classifiers))
    )
    for stage, (markers, weights) in enumerate(classifiers):
        rows = [
            *np.searchsorted(all_markers, markers),
            *(len(all_markers) + np.arange(stage)),
            -1,
        ]
        weight_matrix[rows, stage] = weights
    return ClassifierChain(tuple(categories), all_markers, weight_matrix)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    kinds: int = 0,
    folds: int = 4,
    bound: SampleLimits = SampleLimits(),
) -> ClassifierChain:
    """Train a chain on the binary ``categories`` columns of ``labels``, using a bounded sample.

    The last category is the overall toxicity label. If the labels have no subcategories, set
    ``kinds`` to derive that many (``kind_1`` and so on) by clustering the toxic documents by
    vocabulary; they are prepended to the chain. Rows with a null label are ignored. With no
    labelled documents every probability is 0.5, and nothing is flagged as toxic.
    """
    sample = draw_labelled_sample(
        docs, labels, categories, stem_rates, DIMENSIONS, bound
    )
    # Only features that occur in multiple positive documents can become markers.
    vocabulary = np.flatnonzero(sample.holders(sample.labels.any(axis=1)) > 1)
    sample = sample.restricted(vocabulary)
    all_labels = np.column_stack([_cluster_subcategories(sample, kinds), sample.labels])
    category_names = [*(f"kind_{i + 1}" for i in range(kinds)), *categories]
    chain = train_chain(replace(sample, labels=all_labels), category_names, folds)
    return replace(chain, markers=vocabulary[chain.markers])


def chain_probabilities(
    texts: pa.Array, markers: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Predict each text's category probabilities, evaluating the classifiers in chain order."""
    text_logits = (
        _build_marker_matrix(*stem_rates(texts), markers) @ weights[: len(markers)]
        + weights[-1]
    )
    probs = np.zeros(text_logits.shape)
    for stage in range(probs.shape[1]):
        probs[:, stage] = sigmoid(
            text_logits[:, stage] + probs @ weights[len(markers) : -1, stage]
        )
    return probs.round(9)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``toxicity``, ``toxic`` (``toxicity > threshold``) and ``categories``.

    ``categories`` is a struct of per-category probabilities, and ``toxicity`` is the last of them.
    Scores depend only on the full text, so duplicate texts and rows score the same and ids may be
    null. A null text is scored as an empty string, using only the biases. Empty input returns no rows.
    """
    probs = score_text_column(docs, chain_probabilities, chain.markers, chain.weights)
    category_cols = (
        probs[stage].alias(name) for stage, name in enumerate(chain.categories)
    )
    toxicity = probs[len(chain.categories) - 1]
    return docs.withColumns(
        {
            "toxicity": toxicity,
            "toxic": toxicity > threshold,
            "categories": struct(*category_cols),
        }
    )
