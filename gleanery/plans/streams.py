"""Queries that replay a stored table through a streaming job and return its final output."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from gleanery.scratch import scratch_path
from gleanery.sources.index_store import read_index
from gleanery.sources.review_csv import REVIEW_FIELDS, restore_files
from gleanery.sources.tables import read_table
from gleanery.streaming import first_wins, registry, regression, reviews, search
from gleanery.streaming.replay import DEFAULT_BATCHES, replay, replay_in_order


def review_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate first-wins statistics per game across micro-batches."""
    store_path = scratch_path(spark, "first-wins")
    reviews_df = read_table(spark, data_dir, "reviews").select("seq", *REVIEW_FIELDS)
    replay(
        reviews_df,
        lambda stream: first_wins.start_first_wins(stream, store_path),
        stateful=True,
    )
    return first_wins.read_first_wins(spark, store_path)


def review_stats_any_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate any-wins statistics per game across micro-batches."""
    store_path = scratch_path(spark, "any-wins")
    reviews_df = read_table(spark, data_dir, "reviews").select("seq", *REVIEW_FIELDS)
    replay(
        reviews_df,
        lambda stream: reviews.start_any_wins(stream, store_path),
        stateful=True,
    )
    return reviews.LEADERBOARD.open(spark, store_path)


def review_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw statistics by game and posting date, including late-arriving reviews."""
    store_path = scratch_path(spark, "daily")
    reviews_df = read_table(spark, data_dir, "reviews").select(
        "app_id", "posted_at", "votes_helpful"
    )
    replay(
        reviews_df,
        lambda stream: reviews.start_daily_stats(stream, store_path),
        stateful=True,
    )
    return reviews.DAILY_STATS.open(spark, store_path)


def review_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw statistics per game by streaming the archived CSV files."""
    input_dir = scratch_path(spark, "exports")
    store_path = scratch_path(spark, "csv-watch")
    restore_files(read_table(spark, data_dir, "review_csv"), input_dir)
    n_files = len(spark.read.text(input_dir, recursiveFileLookup=True).inputFiles())
    files_per_batch = max(1, math.ceil(n_files / DEFAULT_BATCHES))
    reviews.start_csv_watch(
        spark, input_dir, store_path, files_per_batch
    ).awaitTermination()
    return reviews.read_raw_stats(spark, store_path)


def postings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term frequencies for each registered document's latest page."""
    store_path = scratch_path(spark, "postings")
    documents = read_table(spark, data_dir, "registry")
    fetches = read_table(spark, data_dir, "page_fetches")
    replay(fetches, lambda stream: search.start_postings(stream, documents, store_path))
    return search.read_postings(spark, store_path)


def registry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry after applying all register and unregister requests in order."""
    store_path = scratch_path(spark, "registry")
    registry.seed_registry(read_table(spark, data_dir, "registry"), store_path)
    requests = read_table(spark, data_dir, "index_requests")
    replay_in_order(
        requests,
        "request_id",
        lambda stream: registry.start_registry(stream, store_path),
    )
    return registry.read_registry(spark, store_path)


def search_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process search requests in micro-batches and return all hits."""
    store_path = scratch_path(spark, "hits")
    index = read_index(spark, data_dir)
    requests = read_table(spark, data_dir, "search_requests")
    replay(requests, lambda stream: search.start_search(stream, index, store_path))
    return search.read_hits(spark, store_path)


def ols_fit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares model published after the final micro-batch of observations."""
    store_path = scratch_path(spark, "model")
    training_df = read_table(spark, data_dir, "regression_rows").select("x", "y")
    replay(
        training_df, lambda stream: regression.start_model_training(stream, store_path)
    )
    return regression.read_model(spark, store_path)
