"""File-based review jobs, run on the exports archived in ``review_csv`` and ``flag_lines``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gleanery.jobs import ingest, marts, review_exports
from gleanery.operators.review_cleaning import count_records, validate_reviews
from gleanery.operators.review_reports import top_games
from gleanery.operators.review_stats import COUNT_COLUMNS, GAME_KEY, raw_stats
from gleanery.scratch import scratch_path
from gleanery.sources.delimited import write_lines
from gleanery.sources.review_csv import (
    drop_headers,
    parse_archive,
    read_review_files,
    restore_files,
)
from gleanery.sources.tables import read_repartitioned, read_table

# Default run date for the marts, since the archive does not record a delivery date.
ARCHIVE_DATE = dt.date(2025, 12, 14)


def csv_ingest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each record's twelve fields as strings, with its file name and record number."""
    return ingest.ingest_text(
        spark, _restore_csv_files(spark, data_dir), scratch_path(spark, "text")
    )


def csv_ingest_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review columns with numeric votes, excluding records with unparseable votes."""
    return ingest.ingest_typed(
        spark, _restore_csv_files(spark, data_dir), scratch_path(spark, "typed")
    )


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail validation and return them with the rejection reason."""
    return ingest.quarantine_rejects(
        _read_parsed_archive(spark, data_dir), scratch_path(spark, "quarantine")
    )


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count header, valid and rejected records per file."""
    return count_records(validate_reviews(_read_parsed_archive(spark, data_dir)))


def review_top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 games by helpful review count, without deduplication."""
    stats = raw_stats(
        drop_headers(read_review_files(spark, _restore_csv_files(spark, data_dir)))
    )
    return top_games(stats).select(
        "place", *GAME_KEY, "helpful_reviews_count", "helpful_percentage"
    )


def review_report_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the text report, deduplicating reviews by keeping the first occurrence."""
    output_path = scratch_path(spark, "report")
    return review_exports.report_first_wins(
        spark, _restore_csv_files(spark, data_dir), output_path
    )


def review_report_any_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leaderboard, counting a review as helpful if any of its occurrences is helpful."""
    output_path = scratch_path(spark, "report")
    return review_exports.report_any_wins(
        spark, _restore_csv_files(spark, data_dir), output_path
    )


def review_stats_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw per-game statistics to CSV and read them back."""
    output_path = scratch_path(spark, "stats")
    return review_exports.export_raw_stats(
        spark, _restore_csv_files(spark, data_dir), output_path
    )


def review_stats_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw per-game statistics for files whose header contains the review columns."""
    output_path = scratch_path(spark, "stats")
    return review_exports.publish_stats_by_header(
        spark, _restore_csv_files(spark, data_dir), output_path
    )


def review_flags_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one cleaned helpful flag per valid record to TSV and read the result back."""
    output_path = scratch_path(spark, "flags")
    return review_exports.export_flags(
        spark, _restore_csv_files(spark, data_dir), output_path
    )


def flag_stats_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export any-wins statistics for the archived flag lines and read them back."""
    lines_path = scratch_path(spark, "flag-lines")
    write_lines(
        read_table(spark, data_dir, "flag_lines").orderBy("line_no"),
        "line_text",
        lines_path,
    )
    return review_exports.export_flag_stats(
        spark, lines_path, scratch_path(spark, "stats")
    )


def mart_raw(
    spark: SparkSession, data_dir: str, run_date: dt.date = ARCHIVE_DATE
) -> DataFrame:
    """Publish and return the review statistics mart without deduplication."""
    root = scratch_path(spark, "marts")
    return marts.build_marts(
        spark, _restore_csv_files(spark, data_dir), root, run_date, [marts.RAW]
    )


def mart_dedup(
    spark: SparkSession, data_dir: str, run_date: dt.date = ARCHIVE_DATE
) -> DataFrame:
    """Publish and return the statistics mart for cleaned, deduplicated reviews."""
    root = scratch_path(spark, "marts")
    return marts.build_marts(
        spark, _restore_csv_files(spark, data_dir), root, run_date, [marts.DEDUP]
    )


def marts_all(
    spark: SparkSession, data_dir: str, run_date: dt.date = ARCHIVE_DATE
) -> DataFrame:
    """Publish and return both marts; ``total_reviews`` is null for the deduplicated mart."""
    root = scratch_path(spark, "marts")
    all_marts = marts.build_marts(
        spark, _restore_csv_files(spark, data_dir), root, run_date
    )
    return all_marts.select(
        "source", *GAME_KEY, *COUNT_COLUMNS, "helpful_percentage", "calc_date"
    )


def _read_parsed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_archive(read_repartitioned(spark, data_dir, "review_csv", "record_no"))


def _restore_csv_files(spark: SparkSession, data_dir: str) -> str:
    csv_dir = scratch_path(spark, "exports")
    restore_files(read_table(spark, data_dir, "review_csv"), csv_dir)
    return csv_dir
