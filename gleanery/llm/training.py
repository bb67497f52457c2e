"""Shared classifier utilities: bounded sampling of labelled texts and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import sanitize_text
from gleanery.operators.joins import broadcast_if_small

_MAX_NEWTON_STEPS = 25
_MAX_COORDINATE_STEPS = 1000
_TOLERANCE = 1e-4


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id, label, text`` for at most ``max_rows`` ids in ``labels``, sampled by hash.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; other values and null ids are ignored. Rows
    are deduplicated by id, keeping the maximum label and the lexicographically greatest text.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    deduplicated = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels, max_rows), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitize_text()).alias("text"))
    )


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add a ``predicted`` column: 1 if ``score`` is at least 0.5, and 0 if it is lower."""
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def sigmoid_column(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    lasso: float = 0.0,
    ridge: float = 0.0,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the total log loss plus L1 and L2 penalties.

    Row ``i`` represents ``counts[i]`` examples, of which the fraction ``targets[i]`` is positive.
    Each Newton step is solved by greedy coordinate descent, which leaves unneeded weights at
    exactly zero. A backtracking line search then halves the step until it lowers the objective.
    """
    design = np.column_stack(
        (np.ones(len(features), np.float32), features.astype(np.float32))
    )
    l1, l2 = (np.full(design.shape[1], strength) for strength in (lasso, ridge + 1e-3))
    l1[0], l2[0] = 0.0, 1e-3

    def margins(weights: np.ndarray) -> np.ndarray:
        return (design @ weights.astype(np.float32)).astype(np.float64)

    def objective(weights: np.ndarray) -> float:
        losses = np.logaddexp(0, margins(weights)) - targets * margins(weights)
        return counts @ losses + l1 @ np.abs(weights) + l2 @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(margins(weights))
        gradient = (counts * (probs - targets)).astype(
            np.float32
        ) @ design + l2 * weights
        scaled = (
            design * np.sqrt(counts * probs * (1 - probs)).astype(np.float32)[:, None]
        )
        step = (
            _coordinate_descent(weights, gradient, scaled.T @ scaled + np.diag(l2), l1)
            - weights
        )
        previous_loss = objective(weights)
        while (
            objective(weights + step) > previous_loss
            and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
        weights = weights + step
        if previous_loss - objective(weights) <= _TOLERANCE * previous_loss:
            break
    return float(weights[0]), weights[1:]


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l1: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    curvature = np.diag(hessian)
    for _ in range(_MAX_COORDINATE_STEPS):
        unpenalised = weights - gradient / curvature
        updates = (
            np.sign(unpenalised) * np.maximum(np.abs(unpenalised) - l1 / curvature, 0)
            - weights
        )
        best_index = np.argmax(curvature * updates**2)
        if abs(updates[best_index]) < _TOLERANCE:
            break
        weights[best_index] += updates[best_index]
        gradient = gradient + updates[best_index] * hessian[best_index]
    return weights
