"""Queries that fit and apply linear models on ``regression_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.vectors import is_complete
from gleanery.operators import regression, synthetic
from gleanery.sources.tables import read_repartitioned, read_table


def design_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid observations to design matrix and target matrix cells."""
    return regression.design_matrices(_read_observations(spark, data_dir))


def normal_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross products for the least-squares normal equations."""
    return regression.normal_equations(_read_observations(spark, data_dir))


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS model and return its weights, with the intercept at ``j`` = 0."""
    model = regression.fit(_read_observations(spark, data_dir))
    return model.to_frame(spark).drop("has_intercept")


def ols_fit_no_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS model without an intercept and return its weights."""
    model = regression.fit(_read_observations(spark, data_dir), intercept=False)
    return model.to_frame(spark).drop("has_intercept")


def ols_fit_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one OLS model per feed, with null weights where there is no unique solution."""
    return regression.fit_per_group(_read_observations(spark, data_dir), "feed_id")


def ols_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS model and return the prediction and label for each row."""
    observations = _read_observations(spark, data_dir)
    return regression.score(regression.fit(observations), observations)


def ols_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate out-of-sample error with five-fold cross-validation."""
    return regression.cross_validate(_read_observations(spark, data_dir))


def regression_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reproducible targets from a ground-truth model for each complete feature row."""
    complete = _read_observations(spark, data_dir).filter(
        is_complete(F.col("x"), regression.N_FEATURES)
    )
    return synthetic.with_targets(complete).select("row_id", "signal", "target")


def ols_planted_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fitted and true weights on synthetic data with the same row count as the table."""
    return synthetic.recover_true_weights(
        read_repartitioned(spark, data_dir, "regression_rows", "row_id")
    )


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "regression_rows")
