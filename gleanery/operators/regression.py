"""Unregularised linear regression on observations ``row_id, x, y``.

An observation is valid if ``x`` has exactly ``width`` finite values and ``y`` is finite.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.vectors import (
    constant_vector,
    dot,
    is_complete,
    is_finite,
    prepend_intercept,
)
from gleanery.operators import least_squares, matrices

# Default number of features.
N_FEATURES = 30


class SingularSystemError(ValueError):
    """Raised when the least-squares problem has no unique solution."""


@dataclass(frozen=True)
class LinearModel:
    """Model weights (intercept first, if present) and the number of training rows."""

    weights: tuple[float, ...]
    has_intercept: bool
    n_rows: int = 0

    @property
    def width(self) -> int:
        return len(self.weights) - self.has_intercept

    def predict(self, x: Column) -> Column:
        """Return the prediction for ``x``, or null if ``x`` is not a valid feature vector."""
        features = prepend_intercept(x) if self.has_intercept else x
        return F.when(
            is_complete(x, self.width), dot(features, constant_vector(self.weights))
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row ``j, weight, n_rows, has_intercept`` per weight."""
        return spark.range(1, numPartitions=1).select(
            F.posexplode(constant_vector(self.weights)).alias("j", "weight"),
            F.lit(self.n_rows).cast("bigint").alias("n_rows"),
            F.lit(self.has_intercept).alias("has_intercept"),
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> LinearModel:
        rows = sorted(df.collect(), key=lambda row: row.j)
        return cls(
            tuple(row.weight for row in rows), rows[0].has_intercept, rows[0].n_rows
        )


def filter_valid_observations(
    observations: DataFrame, width: int = N_FEATURES
) -> DataFrame:
    return observations.filter(is_complete(F.col("x"), width) & is_finite(F.col("y")))


def to_least_squares_problem(
    observations: DataFrame, width: int, intercept: bool = True, group: Column | int = 0
) -> DataFrame:
    """Convert valid observations to a least-squares problem keyed by the integer ``group``."""
    features = prepend_intercept("x") if intercept else F.col("x")
    return filter_valid_observations(observations, width).select(
        F.lit(group).cast("bigint").alias("group"),
        F.lit(1).cast("bigint").alias("n"),
        F.concat(features, F.array("y")).cast("array<double>").alias("z"),
    )


def design_matrices(observations: DataFrame, width: int = N_FEATURES) -> DataFrame:
    """Return the cells of ``X``, with its intercept column, and of the one-column matrix ``y``."""
    valid_rows = filter_valid_observations(observations, width)
    design = matrices.from_rows(valid_rows, "row_id", prepend_intercept("x"))
    labels = matrices.to_column_matrix(valid_rows.selectExpr("row_id as i", "y as v"))
    return matrices.union_matrices({"X": design, "y": labels})


def normal_equations(observations: DataFrame, width: int = N_FEATURES) -> DataFrame:
    """Return the cells of X'X, augmented with X'y as the last column."""
    products = least_squares.cross_products(
        to_least_squares_problem(observations, width)
    )
    return products.filter(F.col("i") <= width)


def fit(
    observations: DataFrame, width: int = N_FEATURES, intercept: bool = True
) -> LinearModel:
    """Fit a model on all valid observations; raise ``SingularSystemError`` if it is not unique."""
    problem = to_least_squares_problem(observations, width, intercept)
    solutions = least_squares.solve(least_squares.compress_blocks(problem)).collect()
    n_rows, weights = (
        (solutions[0].n_rows, solutions[0].weights) if solutions else (0, None)
    )
    if weights is None:
        raise SingularSystemError(
            f"{n_rows} usable rows do not determine {width + intercept} weights:"
            " there are too few, or features depend on each other"
        )
    return LinearModel(tuple(weights), intercept, n_rows)


def explode_weights(solutions: DataFrame, n_weights: int, *keys: str) -> DataFrame:
    """Explode each solution into rows ``j, weight, n_rows``, with null weights if it has none."""
    null_weights = F.array_repeat(F.lit(None).cast("double"), n_weights)
    return solutions.select(
        *keys,
        F.posexplode(F.coalesce("weights", null_weights)).alias("j", "weight"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
    )


def fit_per_group(
    observations: DataFrame, key: str, width: int = N_FEATURES
) -> DataFrame:
    """Fit a model with an intercept for each value of a non-null integer column.

    A group whose fit is not unique is marked ``is_singular`` and does not affect the others.
    """
    problem = to_least_squares_problem(observations, width, group=F.col(key))
    solutions = least_squares.solve(
        least_squares.compress_blocks(problem)
    ).withColumnRenamed("group", key)
    all_groups = observations.select(key).distinct().join(solutions, key, "left")
    weights = explode_weights(all_groups, width + 1, key)
    return weights.withColumn("is_singular", F.col("weight").isNull())


def score(model: LinearModel, observations: DataFrame) -> DataFrame:
    """Return the ``predicted`` and ``actual`` values for each row; either may be null."""
    return observations.select(
        "row_id",
        model.predict(F.col("x")).alias("predicted"),
        F.when(is_finite(F.col("y")), F.col("y")).alias("actual"),
    )


def cross_validate(
    observations: DataFrame, n_folds: int = 5, width: int = N_FEATURES
) -> DataFrame:
    """Run k-fold cross-validation, assigning folds by ``row_id`` modulo ``n_folds``.

    The data is scanned twice regardless of the number of folds: once to compress each fold into
    a block, from which all the models are solved, and once to score.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    fold = F.pmod("row_id", F.lit(n_folds)).cast("int")
    blocks = least_squares.compress_blocks(
        to_least_squares_problem(observations, width, group=fold)
    )
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(n_folds - 1)), F.col("group")
    )
    solutions = least_squares.solve(blocks.withColumn("group", F.explode(other_folds)))
    models = solutions.selectExpr(
        "cast(group as int) as fold", "n_rows as n_train", "weights"
    )

    error = F.col("y") - dot(prepend_intercept("x"), F.col("weights"))
    mse = F.avg(F.col("error") * F.col("error"))
    # The models are safe to broadcast because there is only one per fold.
    test_rows = filter_valid_observations(observations, width).withColumn("fold", fold)
    return (
        test_rows.join(F.broadcast(models), "fold", "left")
        .withColumn("error", error)
        .groupBy("fold")
        .agg(
            F.coalesce(F.max("n_train"), F.lit(0)).alias("n_train"),
            F.count("*").alias("n_test"),
            F.sqrt(mse).alias("rmse"),
            F.avg(F.abs("error")).alias("mae"),
            (1 - F.try_divide(mse, F.var_pop("y"))).alias("r2"),
        )
    )
