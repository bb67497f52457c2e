"""Ranking and report formatting for per-game statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.ordering import with_row_number, top_rows

# Report line formats (name, id, helpful count, percentage) and the placeholder for nulls.
FIRST_WINS_LINE_FORMAT = "%s (ID: %s) - %d (%s%%)"
LEADERBOARD_LINE_FORMAT = "%s (ID%s) - %d (%s%%)"
NULL_PLACEHOLDER = "<NA>"


def helpful_count_order() -> list[Column]:
    """Return the sort order: helpful count descending, with ties broken by game id and name."""
    return [F.desc("helpful_reviews_count"), F.asc("app_id"), F.asc("app_name")]


def top_games(stats: DataFrame, limit: int = 20) -> DataFrame:
    """Return the games with the most helpful reviews, with their rank in ``place``."""
    return top_rows(stats, helpful_count_order(), limit)


def first_wins_report(stats: DataFrame) -> DataFrame:
    """Add ``place`` and ``report_line``, ranking by helpful count, then first appearance."""
    line = F.format_string(
        FIRST_WINS_LINE_FORMAT,
        F.coalesce("app_name", F.lit(NULL_PLACEHOLDER)),
        F.coalesce("app_id", F.lit(NULL_PLACEHOLDER)),
        "helpful_reviews_count",
        F.col("helpful_percentage").cast("string"),
    )
    ranked = with_row_number(
        stats, [F.desc("helpful_reviews_count"), "first_seq"], "place"
    )
    return ranked.drop("first_seq").withColumn("report_line", line)


def leaderboard(stats: DataFrame) -> DataFrame:
    """Add ``place`` and ``report_line``, ranking by helpful count, then percentage, then name."""
    pct = F.regexp_replace(F.col("helpful_percentage").cast("string"), r"\.0$", "")
    line = F.format_string(
        LEADERBOARD_LINE_FORMAT, "app_name", "app_id", "helpful_reviews_count", pct
    )
    order = [
        F.desc("helpful_reviews_count"),
        F.desc("helpful_percentage"),
        "app_name",
        "app_id",
    ]
    return with_row_number(stats, order, "place").withColumn("report_line", line)
