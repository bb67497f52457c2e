"""Date-partitioned data marts of per-game review statistics.

Under a root folder, statistics are staged in ``staging/<mart>/<date>`` and published as CSV in
``marts/<mart>/<date>``. Each output is marked complete as the final step, so a job can be rerun at
any time: it skips completed outputs and recomputes the rest.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery import files
from gleanery.jobs.review_exports import SHORT_STATS_SCHEMA
from gleanery.operators.review_cleaning import review_flags
from gleanery.operators.review_reports import helpful_count_order
from gleanery.operators.review_stats import (
    STATS_SCHEMA,
    any_wins_history,
    any_wins_stats,
    raw_stats,
)
from gleanery.scratch import stage
from gleanery.session import run_concurrently
from gleanery.sources import delimited
from gleanery.sources.outputs import VersionedOutput
from gleanery.sources.review_csv import drop_headers, read_review_files
from gleanery.sources.tables import empty_table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10


@dataclass(frozen=True)
class Mart:
    """A mart's aggregation, staging format and the ``source`` label its consumers rely on."""

    name: str
    source: str
    compute: Callable[[DataFrame], DataFrame]
    stats_schema: str
    write_staged: Callable[[DataFrame, str], None]
    read_staged: Callable[[SparkSession, str, str], DataFrame]

    @property
    def schema(self) -> str:
        return f"{self.stats_schema}, source string, calc_date date"

    def staging(self, spark: SparkSession, root: str, day: dt.date) -> VersionedOutput:
        return VersionedOutput(spark, f"{root}/staging/{self.name}/{day}")

    def output(
        self, spark: SparkSession, root: str, day: dt.date | str
    ) -> VersionedOutput:
        return VersionedOutput(spark, f"{root}/marts/{self.name}/{day}")


RAW = Mart(
    "raw", "Spark", raw_stats, STATS_SCHEMA, delimited.write_csv, delimited.read_csv
)
DEDUP = Mart(
    "dedup",
    "Hadoop",
    lambda reviews_df: any_wins_stats(review_flags(reviews_df)).drop("total_reviews"),
    SHORT_STATS_SCHEMA,
    delimited.write_tsv,
    delimited.read_tsv,
)
MARTS = (RAW, DEDUP)


def build_marts(
    spark: SparkSession,
    input_path: str,
    root: str,
    run_date: dt.date | None = None,
    marts: Sequence[Mart] = MARTS,
    by_header: bool = False,
) -> DataFrame:
    """Publish the marts for ``run_date`` (default: today), log previews and return all rows.

    The input is parsed once for all marts, or skipped if every mart is already staged. If one
    mart fails, the others run to completion before the error is raised.
    """
    day = run_date or dt.date.today()
    unstaged_marts = [
        mart
        for mart in marts
        if not mart.output(spark, root, day).is_complete()
        and not mart.staging(spark, root, day).is_complete()
    ]
    raw_df = (
        read_review_files(spark, input_path, by_header=by_header)
        if unstaged_marts
        else None
    )
    if len(unstaged_marts) > 1:
        raw_df = stage(raw_df, "records")

    def build_mart(mart: Mart) -> DataFrame:
        if mart in unstaged_marts:
            stats_df = mart.compute(drop_headers(raw_df))
            mart.staging(spark, root, day).overwrite(
                partial(mart.write_staged, stats_df)
            )
        published_df = publish_mart(spark, mart, root, day)
        _log_preview(mart, published_df)
        return published_df

    mart_dfs = run_concurrently(spark, *(partial(build_mart, mart) for mart in marts))
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), mart_dfs
    )


def publish_mart(spark: SparkSession, mart: Mart, root: str, day: dt.date) -> DataFrame:
    """Add ``source`` and ``calc_date`` to the staged statistics, then sort and publish them.

    Fails if the mart is not yet published and the staged statistics are missing.
    """

    def write(folder: str) -> None:
        staging_path = mart.staging(spark, root, day).current()
        stats_df = mart.read_staged(spark, staging_path, mart.stats_schema)
        mart_df = stats_df.withColumns(
            {"source": F.lit(mart.source), "calc_date": F.lit(day)}
        )
        delimited.write_csv(mart_df.orderBy(*helpful_count_order()), folder)

    return delimited.read_csv(
        spark, mart.output(spark, root, day).write_once(write), mart.schema
    )


def read_mart(spark: SparkSession, mart: Mart, root: str) -> DataFrame:
    """Read all completed date partitions of the mart."""
    days = files.list_names(spark, f"{root}/marts/{mart.name}")
    outputs = [mart.output(spark, root, day) for day in days]
    folders = [output.current() for output in outputs if output.is_complete()]
    if not folders:
        return empty_table(spark, mart.schema)
    return delimited.read_csv(spark, folders, mart.schema)


def backfill_dedup_mart(reviews_df: DataFrame, root: str) -> DataFrame:
    """Backfill the deduplicated mart for each missing ``load_date`` and return the full mart.

    All missing partitions are computed and written by a single Spark query, then moved into place
    and marked complete one at a time.
    """
    spark = reviews_df.sparkSession
    days = sorted(
        row.load_date for row in reviews_df.select("load_date").distinct().collect()
    )
    missing_days = [
        day for day in days if not DEDUP.output(spark, root, day).is_complete()
    ]
    if missing_days:
        empty_df = empty_table(spark, DEDUP.schema)
        backfill_df = (
            any_wins_history(review_flags(reviews_df), missing_days)
            .withColumn("source", F.lit(DEDUP.source))
            .select(*empty_df.columns, F.col("calc_date").cast("string").alias("day"))
            .orderBy("day", *helpful_count_order())
        )
        staging_path = f"{root}/staging/backfill-{uuid.uuid4().hex}"
        delimited.write_csv(backfill_df, staging_path, partition_by=["day"])
        for day in missing_days:
            partition_path = f"{staging_path}/day={day}"
            DEDUP.output(spark, root, day).overwrite(
                partial(files.move, spark, partition_path)
                if files.exists(spark, partition_path)
                else partial(delimited.write_csv, empty_df)
            )
    return read_mart(spark, DEDUP, root)


def _log_preview(mart: Mart, df: DataFrame) -> None:
    top_rows = df.orderBy(*helpful_count_order()).take(PREVIEW_ROWS)
    log.info("first rows of the %s mart:\n%s", mart.name, "\n".join(map(str, top_rows)))
