"""Report and export jobs for review files. Each job returns the rows it published.

With ``by_header``, columns are resolved by name from each file's header instead of by position.
"""

from __future__ import annotations

import json
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gleanery import files
from gleanery.jobs.ingest import read_typed_reviews
from gleanery.operators.review_cleaning import (
    filter_accepted,
    parse_flag_lines,
    record_counters,
    validate_reviews,
)
from gleanery.operators.review_reports import first_wins_report, leaderboard
from gleanery.operators.review_stats import (
    STATS_SCHEMA,
    any_wins_stats,
    first_wins_stats,
    raw_stats,
)
from gleanery.scratch import observe, stage_with_metrics
from gleanery.session import run_concurrently
from gleanery.sources import delimited
from gleanery.sources.csv_records import read_records
from gleanery.sources.outputs import VersionedOutput, publish_table
from gleanery.sources.review_csv import (
    REVIEW_FIELDS,
    drop_headers,
    parse_by_header,
    read_review_files,
)

log = logging.getLogger(__name__)

FLAGS_SCHEMA = "app_id string, app_name string, review_id string, is_helpful int"
SHORT_STATS_SCHEMA = "app_id string, app_name string, helpful_reviews_count bigint, helpful_percentage double"


def report_first_wins(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    strict: bool = False,
    by_header: bool = False,
) -> DataFrame:
    """Write the first-wins report to ``report/`` and invalid records to ``quarantine/``."""
    typed_df, invalid_df = read_typed_reviews(spark, input_path, strict, by_header)
    report_df, _ = run_concurrently(
        spark,
        lambda: first_wins_report(first_wins_stats(typed_df)),
        lambda: publish_table(invalid_df, f"{output_path}/quarantine"),
    )
    return _publish_report(report_df, output_path)


def report_any_wins(
    spark: SparkSession, input_path: str, output_path: str, by_header: bool = False
) -> DataFrame:
    """Write the any-wins leaderboard to ``report/`` and the record counts to ``counters/``."""
    validated_df = validate_reviews(
        read_review_files(spark, input_path, by_header=by_header)
    )
    staged_df, counters = stage_with_metrics(
        validated_df, "records", **record_counters()
    )
    _publish_counters(spark, counters, output_path)
    report_df = leaderboard(any_wins_stats(filter_accepted(drop_headers(staged_df))))
    return _publish_report(report_df, output_path)


def export_raw_stats(
    spark: SparkSession, input_path: str, output_path: str, by_header: bool = False
) -> DataFrame:
    """Overwrite the output with the raw per-game statistics as CSV."""
    stats_df = raw_stats(
        drop_headers(read_review_files(spark, input_path, by_header=by_header))
    )
    folder = VersionedOutput(spark, output_path).overwrite(
        partial(delimited.write_csv, stats_df)
    )
    return delimited.read_csv(spark, folder, STATS_SCHEMA)


def publish_stats_by_header(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Write raw statistics for files with a valid header to ``stats/``.

    Other files are excluded from the statistics and listed in ``refused/`` with their missing or
    duplicate column names. With ``strict``, an invalid header fails the job instead.
    """
    raw_df, rejected_df = parse_by_header(
        read_records(spark, input_path), REVIEW_FIELDS, strict
    )
    stats_df, _ = run_concurrently(
        spark,
        lambda: publish_table(raw_stats(drop_headers(raw_df)), f"{output_path}/stats"),
        lambda: publish_table(rejected_df, f"{output_path}/refused"),
    )
    return stats_df


def export_flags(
    spark: SparkSession, input_path: str, output_path: str, by_header: bool = False
) -> DataFrame:
    """Write each valid record's helpfulness flag as TSV, and the record counts to ``counters/``."""
    validated_df = validate_reviews(
        read_review_files(spark, input_path, by_header=by_header)
    )
    observed_df, observation = observe(validated_df, **record_counters())
    flags_df = filter_accepted(drop_headers(observed_df)).selectExpr(
        "app_id", "app_name", "review_id", "cast(is_helpful as int) as is_helpful"
    )
    folder = VersionedOutput(spark, output_path).overwrite(
        partial(delimited.write_tsv, flags_df)
    )
    _publish_counters(spark, observation.get, output_path)
    return delimited.read_tsv(spark, folder, FLAGS_SCHEMA)


def export_flag_stats(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Aggregate TSV helpfulness flags into any-wins statistics, written as TSV."""
    flags_df = parse_flag_lines(delimited.read_lines(spark, input_path))
    stats_df = any_wins_stats(flags_df).drop("total_reviews")
    folder = VersionedOutput(spark, output_path).overwrite(
        partial(delimited.write_tsv, stats_df)
    )
    return delimited.read_tsv(spark, folder, SHORT_STATS_SCHEMA)


def _publish_report(report_df: DataFrame, output_path: str) -> DataFrame:
    write = partial(delimited.write_lines, report_df.orderBy("place"), "report_line")
    VersionedOutput(report_df.sparkSession, f"{output_path}/report").overwrite(write)
    return report_df


def _publish_counters(
    spark: SparkSession, counters: dict[str, int], output_path: str
) -> None:
    log.info("records: %s", counters)
    VersionedOutput(spark, f"{output_path}/counters").overwrite(
        lambda folder: files.create_text(
            spark, f"{folder}/part-0.json", json.dumps(counters)
        )
    )
