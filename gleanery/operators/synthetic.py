"""Reproducible random matrices and regression data for validating methods against ground truth."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.binding import prevent_inlining
from gleanery.functions.draws import uniform
from gleanery.functions.vectors import constant_vector
from gleanery.operators.matrices import Shape, union_matrices
from gleanery.operators.matrix_product import multiply_dense
from gleanery.operators.regression import N_FEATURES, LinearModel, fit, score
from gleanery.session import partitions_for

log = logging.getLogger(__name__)

# Default seeds, and the true model's intercept, weight bound and noise bound.
FEATURE_SEED = 42
TARGET_SEED = 473132
TRUE_INTERCEPT = 1.5
WEIGHT_BOUND = 2.0
NOISE_BOUND = 0.05


@dataclass(frozen=True)
class RandomMatrix:
    """A matrix of independent values drawn uniformly between ``low`` and ``high``."""

    shape: Shape
    low: float = 0.0
    high: float = 1.0
    seed: int = FEATURE_SEED

    def cells(self, spark: SparkSession) -> DataFrame:
        n_cells = self.shape.rows * self.shape.cols
        value = uniform(self.seed, F.col("i"), F.col("j"), low=self.low, high=self.high)
        return (
            spark.range(n_cells, numPartitions=partitions_for(spark, n_cells))
            .selectExpr(
                f"id div {self.shape.cols} as i", f"id % {self.shape.cols} as j"
            )
            .withColumn("v", value)
        )


def random_product(
    spark: SparkSession, left: RandomMatrix, right: RandomMatrix
) -> DataFrame:
    """Return the cells of two random matrices, as ``A`` and ``B``, and of their product ``C``."""
    a, b = left.cells(spark), right.cells(spark)
    return union_matrices(
        {"A": a, "B": b, "C": multiply_dense(a, b, (left.shape, right.shape))}
    )


def random_row(
    row: Column,
    width: int = N_FEATURES,
    low: float = 0.0,
    high: float = 1.0,
    seed: int = FEATURE_SEED,
) -> Column:
    """Return the given row of the ``RandomMatrix`` with these bounds and seed, as an array."""
    zeros = F.array_repeat(F.lit(0), width)
    return F.transform(
        zeros, lambda _, column: uniform(seed, row, column, low=low, high=high)
    )


def generate_true_model(
    width: int = N_FEATURES, seed: int = TARGET_SEED
) -> LinearModel:
    """Generate the ground-truth linear model that ``with_targets`` uses for this seed."""
    slopes = np.random.RandomState(seed).uniform(-WEIGHT_BOUND, WEIGHT_BOUND, width)
    return LinearModel((TRUE_INTERCEPT, *slopes.tolist()), has_intercept=True)


def with_targets(
    features: DataFrame, width: int = N_FEATURES, seed: int = TARGET_SEED
) -> DataFrame:
    """Add the true model's ``signal`` and a noisy ``target`` to rows of ``row_id, x``."""
    noise = uniform(seed, F.col("row_id"), low=-NOISE_BOUND, high=NOISE_BOUND)
    signal = generate_true_model(width, seed).predict(F.col("x"))
    return features.withColumn("signal", signal).withColumn(
        "target", F.col("signal") + noise
    )


def recover_true_weights(
    row_ids: DataFrame,
    width: int = N_FEATURES,
    feature_seed: int = FEATURE_SEED,
    target_seed: int = TARGET_SEED,
) -> DataFrame:
    """Fit a model on one synthetic observation per ``row_id``; return true and fitted weights.

    Also logs the first row's prediction and target.
    """

    def generate_observations(ids: DataFrame) -> DataFrame:
        features = ids.withColumn(
            "x", random_row(F.col("row_id"), width, seed=feature_seed)
        )
        labelled = with_targets(features, width, target_seed)
        return prevent_inlining(labelled.selectExpr("row_id", "x", "target as y"))

    model = fit(generate_observations(row_ids.select("row_id")), width)
    first = score(
        model, generate_observations(row_ids.agg(F.min("row_id").alias("row_id")))
    ).first()
    log.info(
        "row %d: predicted %.6f, target %.6f",
        first.row_id,
        first.predicted,
        first.actual,
    )
    true_weight = constant_vector(generate_true_model(width, target_seed).weights)[
        F.col("j")
    ]
    return model.to_frame(row_ids.sparkSession).select(
        "j", true_weight.alias("planted"), F.col("weight").alias("fitted"), "n_rows"
    )
