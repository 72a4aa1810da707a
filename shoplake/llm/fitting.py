"""Fitting and calibrating small models on a bounded sample of labelled rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from shoplake.llm.corpus import materialize_join_side
from shoplake.operators.joins import lookup

MAX_NEWTON_STEPS = 50


def collect_stratified_sample(
    df: DataFrame, features: Column, max_rows: int
) -> pa.Table:
    """Collect `label` and `features` for at most `max_rows` rows, with an equal quota per label.

    Rows are sampled by a hash of their `key`, so the sample doesn't depend on partitioning, and
    duplicate rows count once. Features are computed only for the sampled rows.
    """
    label_counts = materialize_join_side(df.groupBy("label").count())
    quota = max_rows / max(label_counts.count(), 1)
    uniform_hash = xxhash64(lit("sample"), "key") / 2.0**64 + 0.5
    return (
        lookup(df, label_counts, ["label"], "inner")
        .filter(uniform_hash * col("count") <= quota)
        .select("key", "label", features.alias("features"))
        .dropDuplicates(["key", "label"])
        .orderBy(xxhash64("key"), "label")
        .limit(max_rows)
        .select("label", "features")
        .toArrow()
    )


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression with damped Newton steps; return weights and intercept."""
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    penalty = np.append(np.full(len(mean), l2_penalty), l2_penalty / 100)

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalty @ weights**2 / 2

    weights = np.zeros(len(penalty))
    for _ in range(MAX_NEWTON_STEPS):
        predicted = probability(design_matrix @ weights)
        gradient = design_matrix.T @ (predicted - labels) + penalty * weights
        hessian = (
            design_matrix.T * (predicted * (1 - predicted))
        ) @ design_matrix + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    coefficients = weights[:-1] / scale
    return coefficients, float(weights[-1] - coefficients @ mean)


def find_precision_threshold(
    scores: np.ndarray, is_correct: np.ndarray, precision: float
) -> float:
    """Return the lowest score threshold that achieves the target `precision`, or 1 if none does."""
    negated_scores, ranks = np.unique(-scores, return_inverse=True)
    num_correct = np.bincount(ranks, is_correct).cumsum()
    num_accepted = np.bincount(ranks).cumsum()
    meets_target = num_correct >= precision * num_accepted
    return float(-negated_scores[meets_target].max()) if meets_target.any() else 1.0
