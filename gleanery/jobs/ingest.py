"""Jobs that ingest review CSV files into tables and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.review_cleaning import (
    has_invalid_votes,
    cast_votes,
    validate_reviews,
)
from gleanery.scratch import stage_with_metrics
from gleanery.session import run_concurrently
from gleanery.sources.outputs import publish_table
from gleanery.sources.review_csv import (
    ALL_FIELDS,
    REVIEW_FIELDS,
    drop_headers,
    read_review_files,
)

LINEAGE_COLUMNS = ("file_name", "record_no")
MERGED_FIELDS = (
    "seq",
    "app_id",
    "app_name",
    "review_id",
    "review_text",
    "votes_helpful",
)


class InvalidVotesError(ValueError):
    """Raised in strict mode when a vote count is not a valid integer."""


def ingest_text(
    spark: SparkSession, input_path: str, output_path: str, by_header: bool = False
) -> DataFrame:
    """Convert the files once into a splittable table of string fields, keeping every record."""
    records_df = drop_headers(
        read_review_files(spark, input_path, ALL_FIELDS, by_header=by_header)
    )
    return publish_table(records_df.select(*LINEAGE_COLUMNS, *ALL_FIELDS), output_path)


def merge_exports(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Merge exports whose headers contain the ``MERGED_FIELDS``, in any order, into one table.

    Values are preserved as is, except for ``seq``, which is cast to bigint. If a header is
    missing a column, the job fails before anything is written.
    """
    records_df = read_review_files(spark, input_path, MERGED_FIELDS, by_header=True)
    merged_df = records_df.filter(~F.col("is_header")).select(*MERGED_FIELDS)
    return publish_table(
        merged_df.withColumn("seq", F.col("seq").cast("bigint")), output_path
    )


def ingest_typed(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    strict: bool = False,
    by_header: bool = False,
) -> DataFrame:
    """Load typed reviews into ``reviews/`` and records with invalid votes into ``quarantine/``."""
    typed_df, invalid_df = read_typed_reviews(spark, input_path, strict, by_header)
    published_df, _ = run_concurrently(
        spark,
        lambda: publish_table(typed_df.drop("seq"), f"{output_path}/reviews"),
        lambda: publish_table(invalid_df, f"{output_path}/quarantine"),
    )
    return published_df


def read_typed_reviews(
    spark: SparkSession, input_path: str, strict: bool, by_header: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse the files once and return the typed reviews and the records with invalid votes.

    With ``strict``, raise ``InvalidVotesError`` if any record has invalid votes.
    """
    parsed_df = read_review_files(spark, input_path, by_header=by_header)
    raw_df = drop_headers(parsed_df).select(*LINEAGE_COLUMNS, *REVIEW_FIELDS)
    staged_df, metrics = stage_with_metrics(
        raw_df, "records", bad=F.count_if(has_invalid_votes())
    )
    invalid_df = staged_df.filter(has_invalid_votes())
    if strict and metrics["bad"]:
        first_row = invalid_df.orderBy(*LINEAGE_COLUMNS).first()
        raise InvalidVotesError(
            f"{metrics['bad']} records have unreadable votes; the first is record"
            f" {first_row.record_no} of {first_row.file_name}: {first_row.votes_helpful!r}"
        )
    return (
        cast_votes(staged_df).withColumn("seq", F.struct(*LINEAGE_COLUMNS)),
        invalid_df,
    )


def quarantine_rejects(df: DataFrame, output_path: str) -> DataFrame:
    """Publish each rejected record's location and rejection reason so it can be fixed upstream."""
    rejects_df = validate_reviews(drop_headers(df)).filter(
        F.col("reject_reason").isNotNull()
    )
    return publish_table(
        rejects_df.select(*LINEAGE_COLUMNS, "reject_reason", "n_fields"), output_path
    )
