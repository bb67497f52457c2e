"""Queries on the ingested ``reviews`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.jobs.marts import backfill_dedup_mart
from gleanery.operators import review_dedup, review_stats
from gleanery.operators.review_cleaning import (
    compare_vote_parsing,
    review_flags,
    cast_votes,
)
from gleanery.operators.review_reports import helpful_count_order
from gleanery.scratch import scratch_path
from gleanery.sources.review_csv import REVIEW_FIELDS
from gleanery.sources.tables import read_table


def review_stats_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count helpful reviews per game without deduplication, highest count first."""
    return review_stats.raw_stats(_read_reviews(spark, data_dir)).orderBy(
        *helpful_count_order()
    )


def review_stats_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count helpful reviews per game, using only the first occurrence of each review."""
    return review_stats.first_wins_stats(
        cast_votes(_read_reviews(spark, data_dir))
    ).drop("first_seq")


def review_stats_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count helpful reviews per game, treating a review as helpful if any occurrence is."""
    return review_stats.any_wins_stats(review_flags(_read_reviews(spark, data_dir)))


def review_variants_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw, first-wins and any-wins counts for each game id."""
    return review_stats.compare_variants(_read_reviews(spark, data_dir))


def review_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct and helpful review counts per game as a cheap preview."""
    return review_stats.estimate_stats(review_flags(_read_reviews(spark, data_dir)))


def vote_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of votes per game."""
    return review_stats.vote_quantiles(_read_reviews(spark, data_dir))


def vote_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strict and lenient parsing of each raw vote string."""
    return compare_vote_parsing(_read_reviews(spark, data_dir))


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by review id, keeping the first row."""
    return review_dedup.deduplicate_first_wins(_read_reviews(spark, data_dir))


def dedup_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per game and review, marked helpful if any occurrence is."""
    deduplicated = review_dedup.deduplicate_any_wins(
        review_flags(_read_reviews(spark, data_dir))
    )
    return deduplicated.select("app_id", "review_id", "is_helpful", "n_copies")


def review_copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews whose duplicates have conflicting game ids or helpful flags."""
    return review_dedup.find_conflicting_duplicates(
        review_flags(_read_reviews(spark, data_dir))
    )


def new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from the latest load whose review id is absent from earlier loads."""
    reviews = _read_reviews(spark, data_dir)
    # Use a literal so the date filter is pushed down and prunes the scan.
    latest_load_date = F.lit(reviews.agg(F.max("load_date")).first()[0]).cast("date")
    batch = reviews.filter(F.col("load_date") == latest_load_date).select(
        "seq", *REVIEW_FIELDS
    )
    return review_dedup.filter_new_reviews(
        batch, reviews.filter(F.col("load_date") < latest_load_date)
    )


def last_name_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's latest name and number of distinct names."""
    return review_dedup.get_latest_names(review_flags(_read_reviews(spark, data_dir)))


def mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the deduplicated mart with a snapshot as of each load date."""
    published = backfill_dedup_mart(
        _read_reviews(spark, data_dir), scratch_path(spark, "marts")
    )
    return published.select("calc_date", *published.columns[:-1])


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")
