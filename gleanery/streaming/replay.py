"""Replay a stored table through a streaming job to backfill or rebuild the job's tables."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.scratch import scratch_path
from gleanery.session import overridden, partitions_for

DEFAULT_BATCHES = 3

StreamingJob = Callable[[DataFrame], StreamingQuery]


def replay(
    df: DataFrame,
    job: StreamingJob,
    n_batches: int = DEFAULT_BATCHES,
    stateful: bool = False,
) -> None:
    """Run a job to completion over ``df``, split arbitrarily into about ``n_batches`` batches.

    A ``stateful`` job cannot use adaptive query execution, so its shuffle partition count is set
    up front from the input size.
    """
    spark = df.sparkSession
    source_dir = scratch_path(spark, "inbox")
    n_rows = df.count()
    n_files = n_batches * partitions_for(spark, n_rows // n_batches)
    df.write.option("maxRecordsPerFile", math.ceil(n_rows / n_files)).parquet(
        source_dir
    )

    n_written = len(spark.read.schema(df.schema).parquet(source_dir).inputFiles())
    reader = spark.readStream.option(
        "maxFilesPerTrigger", max(1, math.ceil(n_written / n_batches))
    )
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": partitions_for(spark, n_rows)}
        if stateful
        else {}
    )
    with overridden(spark, shuffle_conf):
        query = job(reader.schema(df.schema).parquet(source_dir))
    query.awaitTermination()


def replay_in_order(
    df: DataFrame, order_by: str, job: StreamingJob, n_batches: int = DEFAULT_BATCHES
) -> None:
    """Run a job over consecutive ranges of an integer column, resuming it for each range."""
    spark = df.sparkSession
    source_dir = scratch_path(spark, "inbox")
    quantiles = [(i + 1) / n_batches for i in range(n_batches)]
    upper_bounds = df.agg(F.percentile_approx(order_by, quantiles)).first()[0] or []
    remaining = df
    for upper_bound in sorted(set(upper_bounds)):
        remaining.filter(F.col(order_by) <= upper_bound).write.mode("append").parquet(
            source_dir
        )
        job(spark.readStream.schema(df.schema).parquet(source_dir)).awaitTermination()
        remaining = df.filter(F.col(order_by) > upper_bound)
