"""Total and helpful review counts per game.

There are three counting strategies, which give different results on dirty data:

* raw: every row counts, per exact game id and name;
* first wins: only the first occurrence of a review id counts, per exact game id and name;
* any wins: a review counts once per cleaned game id and is helpful if any of its duplicates is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.functions.votes import (
    HELPFUL_VOTES_THRESHOLD,
    Rounding,
    is_helpful,
    parse_integer,
    percentage,
)
from gleanery.operators.review_cleaning import review_flags, cast_votes
from gleanery.operators.review_dedup import deduplicate_first_wins

GAME_KEY = ("app_id", "app_name")
COUNT_COLUMNS = ("total_reviews", "helpful_reviews_count")
STATS_SCHEMA = (
    "app_id string, app_name string, total_reviews bigint, helpful_reviews_count bigint,"
    " helpful_percentage double"
)


def review_counts(helpful: Column) -> list[Column]:
    """Return the aggregates ``total_reviews`` and ``helpful_reviews_count``."""
    return [
        F.count("*").alias("total_reviews"),
        F.count_if(helpful).alias("helpful_reviews_count"),
    ]


def with_helpful_percentage(counts: DataFrame, rounding: Rounding) -> DataFrame:
    pct = percentage("helpful_reviews_count", "total_reviews", rounding)
    return counts.withColumn("helpful_percentage", pct)


def raw_stats(
    reviews: DataFrame,
    keys: Sequence[str] = GAME_KEY,
    threshold: int = HELPFUL_VOTES_THRESHOLD,
) -> DataFrame:
    """Count all rows per key; a row can only be helpful if its votes parse as a 32-bit integer."""
    helpful = is_helpful(parse_integer("votes_helpful"), threshold)
    return with_helpful_percentage(
        reviews.groupBy(*keys).agg(*review_counts(helpful)), "half_up"
    )


def first_wins_stats(
    typed_reviews: DataFrame, threshold: int = HELPFUL_VOTES_THRESHOLD
) -> DataFrame:
    """Count each review's first occurrence; ``first_seq`` is the game's earliest counted row."""
    counts = review_counts(is_helpful(F.col("votes_helpful"), threshold))
    games = (
        deduplicate_first_wins(typed_reviews)
        .groupBy(*GAME_KEY)
        .agg(*counts, F.min("seq").alias("first_seq"))
    )
    return with_helpful_percentage(games, "half_even")


def any_wins_stats(flags: DataFrame) -> DataFrame:
    """Count distinct reviews per game id, labelled with the game's latest name.

    Grouping sets aggregate by review and by name in one pass. All strings are then grouping keys,
    so Spark can aggregate without sorting, and the name is not shuffled with every review.
    """
    file, position = _split_seq(flags)
    is_review = F.col("review_id").isNotNull()
    games = (
        flags.withColumn("file", file)
        .groupingSets(
            [["app_id", "review_id"], [*GAME_KEY, "file"]],
            *GAME_KEY,
            "file",
            "review_id",
        )
        .agg(
            F.bool_or("is_helpful").alias("is_helpful"), F.max(position).alias("place")
        )
        .groupBy(*GAME_KEY, "file")
        .agg(
            F.count_if(is_review).alias("total_reviews"),
            F.count_if(is_review & F.col("is_helpful")).alias("helpful_reviews_count"),
            F.max("place").alias("place"),
        )
        .groupBy("app_id")
        .agg(
            # The row that holds the counts has a null file, so it sorts before every name row.
            F.max_by("app_name", F.struct("file", "place")).alias("app_name"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        )
    )
    return with_helpful_percentage(games, "half_even")


def any_wins_history(flags: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Return the any-wins statistics as of each ``calc_date`` in ``dates``.

    A review changes its game's counts on at most two days: when it is first loaded, and when it
    first becomes helpful. Running sums of those deltas cover all dates in one pass over the
    reviews, and each game's window partition holds at most one row per day.
    """
    daily_changes = _daily_changes(flags.filter(F.col("load_date") <= max(dates)))
    window = Window.partitionBy("app_id").orderBy("load_date")
    snapshots = daily_changes.withColumns(
        {
            "app_name": F.max("latest").over(window)["app_name"],
            "total_reviews": F.sum("seen").over(window),
            "helpful_reviews_count": F.sum("helpful").over(window),
            "next_change": F.lead("load_date").over(window),
        }
    )
    effective_dates = F.filter(
        F.lit(list(dates)),
        lambda day: (day >= F.col("load_date"))
        & (F.col("next_change").isNull() | (day < F.col("next_change"))),
    )
    return with_helpful_percentage(snapshots, "half_even").select(
        F.explode(effective_dates).alias("calc_date"),
        *GAME_KEY,
        *COUNT_COLUMNS,
        "helpful_percentage",
    )


def compare_variants(
    reviews: DataFrame, threshold: int = HELPFUL_VOTES_THRESHOLD
) -> DataFrame:
    """Compare the raw, first-wins and any-wins counts for each game id, ignoring names."""
    reviews = reviews.withColumn("app_name", F.lit(""))
    variants = {
        "raw": raw_stats(reviews, ["app_id"], threshold),
        "first": first_wins_stats(cast_votes(reviews), threshold),
        "any": any_wins_stats(review_flags(reviews, threshold)),
    }
    raw, first_wins, any_wins = (
        stats.select(
            "app_id",
            F.col("total_reviews").alias(f"{variant}_total"),
            F.col("helpful_reviews_count").alias(f"{variant}_helpful"),
        )
        for variant, stats in variants.items()
    )
    combined = raw.unionByName(first_wins, True).unionByName(any_wins, True)
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in combined.columns[1:]
    ]
    return combined.groupBy("app_id").agg(*totals)


def estimate_stats(flags: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Estimate the any-wins counts with HyperLogLog sketches, without shuffling review ids.

    The standard error is about ``1.04 / 2 ** (precision_bits / 2)``. Counts are exact for games
    with few reviews.
    """

    def approx_distinct(ids: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(ids, precision_bits))

    total = approx_distinct(F.col("review_id"))
    helpful = approx_distinct(F.when(F.col("is_helpful"), F.col("review_id")))
    return flags.groupBy("app_id").agg(
        F.count("*").alias("n_rows"),
        F.least(total, F.count("*")).alias("total_estimate"),
        F.least(helpful, total, F.count_if("is_helpful")).alias("helpful_estimate"),
    )


def vote_quantiles(
    reviews: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of each game's integer votes using mergeable quantile sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        reviews.select("app_id", parse_integer("votes_helpful").alias("votes"))
        .groupBy("app_id")
        .agg(
            F.count("votes").alias("n_votes"),
            F.percentile_approx("votes", fractions, round(1 / rank_error)).alias(
                "found"
            ),
        )
        .filter(F.col("n_votes") > 0)
        .select(
            "app_id",
            "n_votes",
            *(
                F.col("found")[i].alias(f"p{value}")
                for i, value in enumerate(percentiles)
            ),
        )
    )


def _split_seq(df: DataFrame) -> tuple[Column, Column]:
    """Split ``seq`` into a file key (0 if ``seq`` is not a struct) and a numeric position."""
    seq = F.col("seq")
    seq_type = df.schema["seq"].dataType
    if isinstance(seq_type, StructType):
        return seq.dropFields(seq_type.names[-1]), seq[seq_type.names[-1]]
    return F.lit(0), seq


def _daily_changes(flags: DataFrame) -> DataFrame:
    """Count newly ``seen`` and ``helpful`` reviews per game and day, with the ``latest`` name."""
    day = F.col("load_date")
    reviews_and_names = (
        flags.withColumn("day", day)
        .groupingSets(
            [["app_id", "review_id"], [*GAME_KEY, "day"]], *GAME_KEY, "day", "review_id"
        )
        .agg(
            F.min(day).alias("seen_on"),
            F.min(F.when(F.col("is_helpful"), day)).alias("helpful_on"),
            F.max("seq").alias("seq"),
        )
    )
    # Unpivot each review into rows for its first-seen and first-helpful dates. Name rows do not
    # affect the counts, and only they keep their seq, so only they can supply the latest name.
    changes = reviews_and_names.withColumn(
        "is_review", F.isnotnull("review_id")
    ).selectExpr(
        *GAME_KEY,
        "if(is_review, null, seq) as seq",
        "stack(2, seen_on, is_review, false, helpful_on, false, is_review)"
        " as (load_date, seen, helpful)",
    )
    return (
        changes.filter(day.isNotNull())
        .groupBy(*GAME_KEY, "load_date")
        .agg(
            F.max("seq").alias("seq"),
            *(F.count_if(n).alias(n) for n in ("seen", "helpful")),
        )
        .groupBy("app_id", "load_date")
        .agg(
            F.max(F.struct("seq", "app_name")).alias("latest"),
            *(F.sum(name).alias(name) for name in ("seen", "helpful")),
        )
    )
