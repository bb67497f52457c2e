"""Readers for review exports: multi-line CSV files and the archive table of their raw records.

The readers return one row per record, regardless of its field count: ``file_name``, ``record_no``
(1-based), ``is_header``, ``n_fields`` and the requested fields as strings. Empty and missing fields
are null, and invalid UTF-8 is replaced with U+FFFD.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.scratch import stage_with_metrics
from gleanery.sources.csv_records import (
    MAX_UNSPLIT_BYTES,
    unquote_field,
    split_raw_fields,
    read_records,
)

# The columns of the standard export, in file order.
ALL_FIELDS = (
    "row_no",
    "app_id",
    "app_name",
    "review_id",
    "lang",
    "review_text",
    "posted",
    "edited",
    "liked",
    "votes_helpful",
    "replies",
    "player_no",
)
REVIEW_FIELDS = ("app_id", "app_name", "review_id", "votes_helpful")

MIN_RECORDS_PER_PART = 5_000
MAX_RECORDS_PER_PART = 500_000


class HeaderError(ValueError):
    """A required column is missing or duplicated in a file's header."""


def read_review_files(
    spark: SparkSession,
    path: str,
    fields: Sequence[str] = REVIEW_FIELDS,
    *,
    by_header: bool = False,
    only: Sequence[str] | None = None,
    max_unsplit_bytes: int = MAX_UNSPLIT_BYTES,
) -> DataFrame:
    """Read the CSV files at or below ``path``, optionally restricted to those listed in ``only``.

    Fields are resolved by their position in ``ALL_FIELDS``. With ``by_header``, they are resolved
    by name from each file's first record, and a missing or duplicate name raises ``HeaderError``.
    """
    records = read_records(spark, path, only, max_unsplit_bytes)
    if by_header:
        return parse_by_header(records, fields, strict=True)[0]
    return _parse_by_position(records, fields)


def parse_archive(
    archive: DataFrame, fields: Sequence[str] = REVIEW_FIELDS
) -> DataFrame:
    """Parse fields directly from a table of raw records: ``file_name, record_no, record_bytes``."""
    records = archive.withColumn("record", F.col("record_bytes").cast("string"))
    return _parse_by_position(records, fields)


def parse_by_header(
    records: DataFrame, fields: Sequence[str], strict: bool
) -> tuple[DataFrame, DataFrame]:
    """Parse files whose header contains each of ``fields`` exactly once, ignoring case and order.

    Returns two DataFrames: the parsed rows, with ``min_fields`` (the field count a record needs to
    cover all requested fields), and the rejected files, with their ``missing`` and ``repeated``
    column names. With ``strict``, any rejected file raises ``HeaderError``.
    """

    def count_occurrences(name: Column) -> Column:
        return F.size(F.filter("names", lambda header_name: header_name == name))

    required_fields = F.lit(list(fields))
    is_rejected = F.size(F.concat("missing", "repeated")) > 0
    header_names = F.transform(
        split_raw_fields("record"), lambda raw: F.lower(unquote_field(raw))
    )
    layouts, metrics = stage_with_metrics(
        records.filter(F.col("record_no") == 1)
        .withColumn("names", header_names)
        .select(
            "file_name",
            F.transform(
                required_fields, lambda x: F.array_position("names", x).cast("int")
            ).alias("places"),
            F.filter(required_fields, lambda name: count_occurrences(name) == 0).alias(
                "missing"
            ),
            F.filter(required_fields, lambda name: count_occurrences(name) > 1).alias(
                "repeated"
            ),
        ),
        "layouts",
        n_refused=F.count_if(is_rejected),
    )
    rejected_files = layouts.filter(is_rejected).drop("places")
    if strict and metrics["n_refused"]:
        file_name, missing, duplicated = rejected_files.orderBy("file_name").first()
        raise HeaderError(
            f"{metrics['n_refused']} files refused; {file_name} lacks {missing} and repeats {duplicated}"
        )
    accepted = records.join(
        layouts.filter(~is_rejected).select("file_name", "places"), "file_name"
    )
    positions = {name: F.col("places")[i] - 1 for i, name in enumerate(fields)}
    min_fields = F.array_max("places").alias("min_fields")
    return _parse_records(accepted, positions, F.lit(True), min_fields), rejected_files


def restore_files(archive: DataFrame, output_dir: str) -> None:
    """Write a table of raw records out as CSV files, byte for byte.

    Each export is partitioned as ``file_name=<name>/first_record=<n>/`` so that large exports can
    be written and read in parallel. ``read_review_files`` treats these partitions as one file.
    """
    parallelism = archive.sparkSession.sparkContext.defaultParallelism
    records_per_part = min(
        max(archive.count() // (2 * parallelism), MIN_RECORDS_PER_PART),
        MAX_RECORDS_PER_PART,
    )
    partition_cols = ["file_name", "first_record"]
    (
        archive.withColumn(
            "first_record",
            F.col("record_no") - (F.col("record_no") - 1) % records_per_part,
        )
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "record_no")
        .select(*partition_cols, F.col("record_bytes").cast("string"))
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .text(output_dir, lineSep="\n")
    )


def drop_headers(records: DataFrame) -> DataFrame:
    """Drop header rows and add ``seq``, a sort key of file name and record number."""
    return (
        records.filter(~F.col("is_header"))
        .drop("is_header")
        .withColumn("seq", F.struct("file_name", "record_no"))
    )


def _parse_by_position(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    matches_header = (
        F.get("fields", ALL_FIELDS.index("app_id")).rlike("(?i)app_id").eqNullSafe(True)
    )
    return _parse_records(
        records, {name: ALL_FIELDS.index(name) for name in fields}, matches_header
    )


def _parse_records(
    records: DataFrame,
    positions: dict[str, Column | int],
    matches_header: Column,
    *extra_cols: Column,
) -> DataFrame:
    # Use a generator (explode) so that downstream filters do not each split the record again.
    return records.withColumn(
        "fields", F.explode(F.array(split_raw_fields("record")))
    ).select(
        "file_name",
        "record_no",
        ((F.col("record_no") == 1) & matches_header).alias("is_header"),
        F.size("fields").alias("n_fields"),
        *(
            unquote_field(F.get("fields", pos)).alias(name)
            for name, pos in positions.items()
        ),
        *extra_cols,
    )
