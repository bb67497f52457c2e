"""Incremental least-squares regression over a stream of observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.operators import least_squares
from gleanery.operators.regression import (
    N_FEATURES,
    to_least_squares_problem,
    explode_weights,
)
from gleanery.sources.table_store import Snapshot, TableStore
from gleanery.streaming.batches import start_idempotent_sink

_SCHEMAS = {
    "summary": least_squares.ROWS_SCHEMA,
    "model": "j int, weight double, n_rows bigint",
}


def start_model_training(
    observations: DataFrame,
    store_path: str,
    width: int = N_FEATURES,
    interval: str | None = None,
) -> StreamingQuery:
    """After each batch, publish a model with an intercept, fitted to all observations so far.

    The only state is one triangular block that summarizes the observations. The weights are null
    while there is no unique solution.
    """

    def process_batch(batch: DataFrame, pending: Snapshot) -> None:
        batch_blocks = least_squares.compress_blocks(
            to_least_squares_problem(batch, width)
        )
        merged = least_squares.merge(batch_blocks.unionByName(pending.read("summary")))
        solution = least_squares.solve(pending.replace("summary", merged)).agg(
            F.first("n_rows").alias("n_rows"), F.first("weights").alias("weights")
        )
        pending.replace("model", explode_weights(solution, width + 1))

    return start_idempotent_sink(
        observations.select("x", "y"), store_path, _SCHEMAS, process_batch, interval
    )


def read_model(spark: SparkSession, store_path: str) -> DataFrame:
    return TableStore(spark, store_path, _SCHEMAS).snapshot().read("model")
