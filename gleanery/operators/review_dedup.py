"""Merging the copies of a review.

``seq`` gives the order of arrival: a number, or for rows from files a struct that ends in one. All
merging is done by aggregates, which combine copies before the shuffle, so a placeholder id shared
by millions of rows reaches its task as one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.scratch import stage


def deduplicate_first_wins(reviews: DataFrame) -> DataFrame:
    """Keep the earliest row of each review id across all games, and count its copies."""
    row = F.struct("app_id", "app_name", "votes_helpful")
    return (
        reviews.filter(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(
            F.min("seq").alias("seq"),
            F.min_by(row, "seq").alias("first"),
            F.count("*").alias("n_copies"),
        )
        .select("review_id", "seq", "first.*", "n_copies")
    )


def deduplicate_any_wins(flags: DataFrame) -> DataFrame:
    """Keep one row per game and review, helpful if any copy is, and count its copies."""
    return flags.groupBy("app_id", "review_id").agg(
        F.bool_or("is_helpful").alias("is_helpful"), F.count("*").alias("n_copies")
    )


def find_conflicting_duplicates(flags: DataFrame) -> DataFrame:
    """Describe each review id whose copies disagree on the game or on being helpful."""
    per_game = flags.groupBy("review_id", "app_id").agg(
        F.count("*").alias("n_copies"),
        F.count_if("is_helpful").alias("n_helpful"),
        F.min("seq").alias("seq"),
        F.min_by("is_helpful", "seq").alias("is_helpful"),
    )
    merged = per_game.groupBy("review_id").agg(
        F.sum("n_copies").alias("n_copies"),
        F.count("*").alias("n_games"),
        F.sum("n_helpful").alias("n_helpful"),
        F.min("seq").alias("first_seq"),
        F.min_by("app_id", "seq").alias("first_app_id"),
        F.min_by("is_helpful", "seq").alias("first_is_helpful"),
    )
    return merged.filter("n_games > 1 or n_helpful between 1 and n_copies - 1")


def filter_new_reviews(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Keep the rows of ``batch`` that have a review id which occurs nowhere in ``history``."""
    sightings = batch.select("review_id", F.lit(False).alias("seen")).unionByName(
        history.select("review_id", F.lit(True).alias("seen"))
    )
    unseen = (
        sightings.groupBy("review_id")
        .agg(F.bool_or("seen").alias("seen"))
        .filter("not seen")
    )
    # Staged, the ids are broadcast if few, and otherwise the join of a frequent id can be split.
    return batch.join(stage(unseen.drop("seen"), "ids"), "review_id").select(
        *batch.columns
    )


def get_latest_names(flags: DataFrame) -> DataFrame:
    """Give each game its most recent name and the number of names it has had."""
    return (
        flags.groupBy("app_id", "app_name")
        .agg(F.max("seq").alias("seq"))
        .groupBy("app_id")
        .agg(
            F.max_by("app_name", "seq").alias("app_name"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("n_names"),
        )
    )
