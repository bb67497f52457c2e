"""SparkSession creation and per-job configuration."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs plan many small queries; these enable codegen reuse and faster Column creation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# By default, shuffle files outlive their query until the JVM garbage-collects its plan.
FREE_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 5_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("gleanery")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, Any]) -> SparkSession:
    """Return a new session with the configuration of ``spark`` and its own isolated overrides."""
    clone = spark.newSession()
    inherited = {
        key: x for key, x in spark.conf.getAll.items() if clone.conf.isModifiable(key)
    }
    for key, value in {**inherited, **settings}.items():
        clone.conf.set(key, value)
    return clone


def rebind_to_session(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Bind a DataFrame's logical plan to another session in the same application."""
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, frame._jdf.logicalPlan()), spark
    )


def partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Choose the partition count for a shuffle of narrow rows that AQE cannot resize.

    All cores are used once each has enough rows to justify a task. Beyond that, the count scales
    with the data so that each partition fits in memory.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_ROWS_PER_TASK)
    )
    return max(1, usable_cores, math.ceil(n_rows / MAX_ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently; wait for all before raising the first failure."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]
