"""Schemas and readers for the Parquet input tables of the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleanery import files

SCHEMAS = {
    "reviews": (
        "seq bigint, app_id string, app_name string, review_id string, review_text string,"
        " posted_at timestamp_ltz, votes_helpful string, load_date date"
    ),
    "review_csv": "file_name string, record_no bigint, record_bytes binary",
    "flag_lines": "line_no bigint, line_text string",
    "documents": "doc_id bigint, text string",
    "registry": "doc_id bigint, url string",
    "vocabulary": "word_id bigint, word string",
    "postings": "doc_id bigint, word_id bigint, tf bigint",
    "doc_links": "link_id bigint, from_doc_id bigint, to_url string",
    "page_fetches": (
        "fetch_id bigint, url string, fetched_at timestamp_ltz, http_status int, html string"
    ),
    "index_requests": "request_id bigint, request_kind string, argument string",
    "search_requests": "query_id bigint, query_text string, max_hits int",
    "matrix_cells": "matrix_name string, i bigint, j bigint, v double",
    "regression_rows": "row_id bigint, feed_id bigint, x array<double>, y double",
}

MIN_BYTES_PER_TASK = 256 << 10
ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, key: str
) -> DataFrame:
    """Read a table, repartitioning it if needed to parallelize expensive per-row work.

    A table with less than one row group per core is hash-partitioned by ``key``, which must not
    be skewed. Larger tables are read without a shuffle.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = files.total_bytes(spark, table_path(data_dir, name))
    n_partitions = min(parallelism, size_bytes // MIN_BYTES_PER_TASK)
    if n_partitions < 2 or size_bytes >= parallelism * ROW_GROUP_BYTES:
        return df
    return df.repartition(n_partitions, key)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .selectExpr(f"inline(cast(null as array<struct<{schema}>>))")
        .limit(0)
    )
