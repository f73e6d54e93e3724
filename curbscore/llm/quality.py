"""Text quality classifier based on NBSVM, an SVM with naive Bayes features (Wang and Manning, 2012).

Each text is represented by binary word and word-shape n-gram features. Word shapes generalise to
words and languages that were never labelled. Each feature is scaled by its log-count ratio between
the classes, and a linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbscore.execution import register_pickle_by_value
from curbscore.llm.training import (
    TrainingSample,
    SampleLimits,
    fit_logistic,
    draw_labelled_sample,
    sigmoid,
    score_text_column,
)
from curbscore.llm.words import (
    RaggedArray,
    WordSpans,
    lengths_to_offsets,
    concat_ranges,
    hash_shingles,
)

register_pickle_by_value(__name__)

DIMENSIONS = 1 << 21
_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2, 3)
_CALIBRATION_FOLDS = 3
# Map A-Z to "A", digits to "0", and a-z and non-ASCII bytes to "a". Punctuation is unchanged.
_CHARACTER_CLASSES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and SVM weights, and a linear map from margins to log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray


def _extract_word_shapes(words: WordSpans, hashes: RaggedArray) -> RaggedArray:
    """Encode each word's first and last character class and whether it repeats the previous word."""
    char_classes = np.frombuffer(words.data.translate(_CHARACTER_CLASSES), np.uint8)
    is_repeat = np.zeros(len(hashes.values), np.uint64)
    is_repeat[1:] = hashes.values[1:] == hashes.values[:-1]
    is_repeat[hashes.offsets[:-1][hashes.lengths > 0]] = 0
    return RaggedArray(
        (is_repeat << 8 | char_classes[words.starts]) << 8
        | char_classes[words.ends - 1],
        hashes.offsets,
    )


def ngram_indicators(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct hashed n-grams of each full text and their feature values, all 1."""
    words = WordSpans(texts)
    hashes = words.hashes(fold_case=False)
    shapes = _extract_word_shapes(words, hashes)
    ngram_groups = [hash_shingles(hashes, n) for n in _WORD_NGRAM_SIZES] + [
        hash_shingles(shapes, n) for n in _SHAPE_NGRAM_SIZES
    ]
    offsets = lengths_to_offsets(sum(ngrams.lengths for ngrams in ngram_groups))
    feature_ids = np.empty(offsets[-1], np.int32)
    starts = offsets[:-1]
    for ngrams in ngram_groups:
        feature_ids[concat_ranges(starts, ngrams.lengths)] = ngrams.values & np.uint64(
            DIMENSIONS - 1
        )
        starts = starts + ngrams.lengths
    features, _ = RaggedArray(feature_ids, offsets).tally()
    return features, np.ones(len(features.values), np.float32)


def compute_log_count_ratios(
    positive_counts: np.ndarray, negative_counts: np.ndarray, smoothing: float = 1.0
) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in the positive and negative class.

    Smoothing is proportional to the class totals, so an unseen feature has a log ratio of 0.
    """
    totals = np.array([positive_counts.sum(), negative_counts.sum()]) + 1
    positive_prior, negative_prior = smoothing * totals / totals.min()
    return (
        np.log1p(positive_counts / positive_prior)
        - np.log1p(negative_counts / negative_prior)
    ).astype(np.float32)


def fit_linear_svm(
    rows: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    dimensions: int,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 50,
) -> np.ndarray:
    """Minimise ``|w|^2 / 2 + cost * hinge loss`` and return the weights followed by the bias.

    Each step solves exactly for the dual variable of one sparse ``(features, values)`` row.
    """
    weights = np.zeros(dimensions, np.float32)
    duals = [0.0] * len(rows)
    bias = 0.0
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    targets = targets.tolist()
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            features, values = rows[i]
            row_weights = weights.take(features)
            gradient = targets[i] * (float(row_weights @ values) + bias) - 1
            delta = min(max(duals[i] - gradient / hessian_diag[i], 0), cost) - duals[i]
            if delta:
                weights.put(features, row_weights + delta * targets[i] * values)
                bias += delta * targets[i]
                duals[i] += delta
                max_violation = max(max_violation, abs(delta) * hessian_diag[i])
        if max_violation < tolerance:
            break
    return np.append(weights, np.float32(bias))


def _compute_margins(
    features: RaggedArray, ratios: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each text's SVM margin, computed on its scaled and L2-normalised features."""
    margins = [weights.take(row) @ _l2_normalize(ratios.take(row)) for row in features]
    return np.array(margins, np.float64) + weights[-1]


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / (np.sqrt(values @ values) or 1)


def _fit_nbsvm(
    sample: TrainingSample, train_mask: np.ndarray, cost: float
) -> tuple[np.ndarray, np.ndarray]:
    is_positive = sample.labels[:, 0]
    ratios = compute_log_count_ratios(
        *(
            sample.holders(train_mask & class_mask)
            for class_mask in (is_positive, ~is_positive)
        )
    )
    rows = [
        (row, _l2_normalize(ratios.take(row)))
        for row, is_train in zip(sample.features, train_mask)
        if is_train
    ]
    return ratios, fit_linear_svm(
        rows, np.where(is_positive[train_mask], 1, -1), DIMENSIONS, cost
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    cost: float = 1.0,
    bound: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Train on a bounded sample of the documents that ``labels`` marks as good (1) or bad (0).

    Probabilities are calibrated by logistic regression on out-of-fold margins. Null labels are
    ignored. With no labels every text scores 0.5; with one class, all scores skew to that class.
    """
    sample = draw_labelled_sample(
        docs, labels, [label], ngram_indicators, DIMENSIONS, bound
    )
    oof_margins = np.zeros(len(sample.labels))
    for held_out in sample.folds(_CALIBRATION_FOLDS):
        oof_margins[held_out] = _compute_margins(
            sample.features, *_fit_nbsvm(sample, ~held_out, cost)
        )[held_out]
    calibration = fit_logistic(oof_margins[:, None], sample.labels[:, 0], penalty=0.1)
    return QualityModel(
        *_fit_nbsvm(sample, np.ones(len(oof_margins), bool), cost), calibration
    )


def _score_texts(
    texts: pa.Array, ratios: np.ndarray, weights: np.ndarray, calibration: np.ndarray
) -> np.ndarray:
    margins = _compute_margins(ngram_indicators(texts)[0], ratios, weights)
    return sigmoid(calibration[0] * margins + calibration[1])[:, None]


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that a row's full ``text`` is of good quality.

    The score depends only on the text, so duplicate texts and rows score the same and ids may be
    null. A null text is scored as an empty string, using only the bias. Empty input returns no rows.
    """
    scores = score_text_column(
        docs, _score_texts, model.ratios, model.weights, model.calibration
    )
    return docs.withColumn("score", scores[0])
