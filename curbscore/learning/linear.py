"""Least-squares regression using Gram matrices aggregated in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, greatest, least, lit, log, pmod, when

from curbscore.functions.arithmetic import sum_in_order, lookup_literal

_RIDGE = 1e-3
# Clipping to this magnitude keeps exp() finite and positive.
_MAX_LOG = 700.0


def compute_gram_matrices(
    df: DataFrame, terms: Sequence[Column], group_key: Column
) -> dict[int, np.ndarray]:
    """Collect the Gram matrix of ``terms`` for each group. The number of groups must be bounded."""
    names = [f"term{index}" for index in range(len(terms))]
    sum_exprs = [f"sum({a} * {b})" for a, b in combinations_with_replacement(names, 2)]
    grouped = df.select(group_key, *terms).toDF("group", *names).groupBy("group")
    matrices = {}
    for key, values in grouped.agg(expr(f"array({', '.join(sum_exprs)})")).collect():
        upper = np.zeros((len(terms), len(terms)))
        upper[np.triu_indices(len(terms))] = values
        matrices[key] = upper + np.triu(upper, 1).T
    return matrices


def non_negative_least_squares(gram: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares from a Gram matrix whose last term is the target.

    The optimum is the unconstrained solution on some subset of the features, so all subsets are
    searched. This is only practical for a small number of features.
    """
    num_features = len(gram) - 1
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))[:num_features]
    xtx = gram[:num_features, :num_features] / np.outer(scale, scale)
    xty = gram[:num_features, num_features] / scale
    candidates = [np.zeros(num_features)]
    for subset_size in range(1, num_features + 1):
        for subset in map(list, combinations(range(num_features), subset_size)):
            coefs = np.zeros(num_features)
            coefs[subset] = np.linalg.lstsq(xtx[np.ix_(subset, subset)], xty[subset])[0]
            candidates.append(coefs.clip(min=0))
    return (
        min(candidates, key=lambda coefs: coefs @ xtx @ coefs - 2 * coefs @ xty) / scale
    )


def _fit_ridge(gram: np.ndarray, indices: list[int]) -> list[float]:
    """Ridge-regress the last term on those at ``indices``. The intercept (term 0) is unpenalized."""
    penalty = np.diag([_RIDGE if index else 0.0 for index in indices])
    coefficients = np.zeros(len(gram) - 1)
    coefficients[indices] = np.linalg.lstsq(
        gram[np.ix_(indices, indices)] + penalty, gram[indices, -1]
    )[0]
    return coefficients.tolist()


def predict_power_law(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    fold_key: str | None = None,
    num_folds: int = 5,
) -> Column:
    """Predict a positive ``target`` by log-log regression on each row's positive ``features``.

    Rows with a positive target form the training set. Each missingness pattern gets a separate
    model, fitted on all training rows that have at least its features, so missing values are never
    treated as small ones. If ``fold_key`` is set, predictions are out-of-fold.
    """
    is_present = [(col(name) > 0).eqNullSafe(True) for name in features]
    terms = [
        lit(1.0),
        *(when(p, log(n)).otherwise(0.0) for p, n in zip(is_present, features)),
    ]
    num_patterns, num_folds = 1 << len(features), num_folds if fold_key else 1
    fold = pmod(F.hash(fold_key), lit(num_folds)) if fold_key else lit(0)
    group_key = fold * num_patterns + sum_in_order(
        p.cast("int") * (1 << bit) for bit, p in enumerate(is_present)
    )
    grams = compute_gram_matrices(
        df.filter(col(target) > 0), [*terms, log(target)], group_key
    )

    def fit_model(holdout_fold: int, pattern: int) -> list[float]:
        gram = np.zeros((len(terms) + 1, len(terms) + 1))
        for key in sorted(grams):
            is_held_out = fold_key is not None and key // num_patterns == holdout_fold
            if key & pattern == pattern and not is_held_out:
                gram += grams[key]
        feature_indices = [
            bit + 1 for bit in range(len(features)) if pattern >> bit & 1
        ]
        return _fit_ridge(gram, [0, *feature_indices])

    models = [
        fit_model(*divmod(key, num_patterns)) for key in range(num_folds * num_patterns)
    ]
    coefficients = lookup_literal(models, "array<array<double>>")[group_key]
    log_prediction = sum_in_order(
        coefficients[index] * term for index, term in enumerate(terms)
    )
    return exp(greatest(lit(-_MAX_LOG), least(lit(_MAX_LOG), log_prediction)))
