"""Review validation and cleaning.

A review row has the string columns ``app_id``, ``app_name``, ``review_id`` and ``votes_helpful``.
There are two policies. The typed policy leaves ids unchanged and requires integer votes. The
lenient policy cleans every field, tolerates malformed votes and rejects only rows that cannot be
counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import prevent_inlining
from gleanery.functions.text import clean_field, is_blank, strip
from gleanery.functions.votes import (
    HELPFUL_VOTES_THRESHOLD,
    is_helpful,
    is_infinite,
    is_integer,
    coerce_votes,
    parse_integer,
    parse_number,
)

# Votes are the tenth field of the standard export, so a shorter record is truncated.
MIN_FIELDS = 10


def has_invalid_votes() -> Column:
    """Return a predicate for non-null votes that cannot be parsed as a 64-bit integer."""
    return (
        F.col("votes_helpful").isNotNull()
        & parse_integer("votes_helpful", "bigint").isNull()
    )


def cast_votes(reviews: DataFrame) -> DataFrame:
    """Cast ``votes_helpful`` to bigint, dropping rows with invalid votes but keeping nulls."""
    valid_reviews = reviews.filter(~has_invalid_votes())
    return valid_reviews.withColumn(
        "votes_helpful", parse_integer("votes_helpful", "bigint")
    )


def validate_reviews(
    reviews: DataFrame, threshold: int = HELPFUL_VOTES_THRESHOLD
) -> DataFrame:
    """Clean the fields and add ``is_helpful`` and ``reject_reason`` (null for valid rows).

    Rows from CSV files include ``n_fields`` and are also checked for a minimum field count.
    """
    votes = parse_number(clean_field(F.col("votes_helpful")))
    min_fields = F.col("min_fields") if "min_fields" in reviews.columns else MIN_FIELDS
    is_short = (
        F.col("n_fields") < min_fields
        if "n_fields" in reviews.columns
        else F.lit(False)
    )
    reason = (
        F.when(is_short, "short_record")
        .when(is_blank("app_id"), "blank_app_id")
        .when(is_blank("review_id"), "blank_review_id")
        .when(is_infinite(votes), "infinite_votes")
    )
    cleaned = {
        name: clean_field(F.col(name)) for name in ("app_id", "app_name", "review_id")
    }
    return reviews.withColumns(
        {**cleaned, "is_helpful": is_helpful(votes, threshold), "reject_reason": reason}
    ).drop("votes_helpful")


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def review_flags(
    reviews: DataFrame, threshold: int = HELPFUL_VOTES_THRESHOLD
) -> DataFrame:
    """Return the cleaned, valid rows with ``is_helpful`` in place of ``votes_helpful``."""
    return filter_accepted(validate_reviews(reviews, threshold))


def record_counters() -> dict[str, Column]:
    """Return aggregates that count validated CSV records in total and by disjoint outcome."""
    is_data = ~F.col("is_header")
    return {
        "processed": F.count("*"),
        "headers": F.count_if("is_header"),
        "emitted": F.count_if(is_data & F.col("reject_reason").isNull()),
        "rejected": F.count_if(is_data & F.col("reject_reason").isNotNull()),
    }


def count_records(validated: DataFrame) -> DataFrame:
    """Count the processed, header, emitted and rejected records of each file."""
    counters = [counter.alias(name) for name, counter in record_counters().items()]
    return validated.groupBy("file_name").agg(*counters)


def parse_flag_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` as tab-separated game id, name, review id and flag.

    Lines with too few fields or a non-integer flag are skipped. Only a flag of 1 means helpful.
    """
    fields = F.split(strip(F.make_valid_utf8("line")), "\t", 5)
    flag = F.get("fields", 3)
    return (
        prevent_inlining(lines.select("seq", fields.alias("fields")))
        .filter(is_integer(flag))
        .select(
            "seq",
            F.get("fields", 0).alias("app_id"),
            F.get("fields", 1).alias("app_name"),
            F.get("fields", 2).alias("review_id"),
            flag.try_cast("int").eqNullSafe(1).alias("is_helpful"),
        )
    )


def compare_vote_parsing(
    reviews: DataFrame, threshold: int = HELPFUL_VOTES_THRESHOLD
) -> DataFrame:
    """Parse each distinct vote string strictly and leniently, and flag helpfulness mismatches."""
    strict = F.col("strict_votes")
    lenient = F.col("lenient_votes")
    return (
        reviews.groupBy("votes_helpful")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("strict_votes", parse_integer("votes_helpful"))
        .withColumn("lenient_votes", coerce_votes(parse_number(strip("votes_helpful"))))
        .withColumn(
            "disagree", is_helpful(strict, threshold) != is_helpful(lenient, threshold)
        )
    )
