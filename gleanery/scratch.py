"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``.

Nothing is kept only on an executor, so losing one costs a retry and never the job.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
import warnings
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gleanery import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str | None], str] = {}
_run_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def resolve_scratch_root(configured_dir: str | None, master: str) -> str:
    """Return the scratch root directory, falling back to local disk only in local mode."""
    is_local = master.startswith("local")
    if configured_dir:
        if configured_dir.startswith("file:") and not is_local:
            warnings.warn(
                f"{configured_dir} must be one shared mount on all machines",
                stacklevel=2,
            )
        return configured_dir
    if not is_local:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_run_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    key = (sc.applicationId, configured_dir)
    with _run_folders_lock:
        if key not in _run_folders:
            scratch_root = resolve_scratch_root(
                configured_dir or sc.getCheckpointDir(), sc.master
            )
            _run_folders[key] = files.create_temp_folder(spark, scratch_root)
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(_run_folders[key])
        return _run_folders[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared path, valid until the process or enclosing ``scratch_scope`` exits."""
    return f"{_scope_folder.get() or _get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the scratch data created inside the ``with`` block on exit.

    Yields a ``stage`` function for results that must outlive the block.
    """
    stage_in_outer_scope = partial(copy_context().run, stage)
    with files.temporary_folder(spark, _get_run_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield stage_in_outer_scope
        finally:
            _scope_folder.reset(token)


def stage(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table and read it back.

    This truncates the lineage, gives the optimizer accurate size statistics and enables column
    pruning in later scans.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    # Disable dictionary encoding for faster writes and file sizes that better reflect data volume.
    frame.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def stage_with_metrics(
    frame: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage a DataFrame and compute the named aggregate metrics in the same pass."""
    observed, observation = observe(frame, **metrics)
    return stage(observed, label), observation.get


def stage_with_count(frame: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Stage a DataFrame and count its rows in the same pass."""
    staged, metrics = stage_with_metrics(frame, label, n=F.count("*"))
    return staged, metrics["n"]


def checkpoint_measured(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``stage_with_metrics``, but use a reliable checkpoint to preserve partitioning."""
    _get_run_folder(frame.sparkSession)
    observed, observation = observe(frame, **metrics)
    return observed.checkpoint(), observation.get


def observe(frame: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics to a DataFrame.

    Metrics are exact under task retries only if there is no shuffle between here and the action.
    """
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return frame.observe(observation, *metric_columns), observation
