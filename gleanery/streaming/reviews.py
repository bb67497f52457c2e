"""Streaming jobs that maintain per-game review statistics.

No job uses a watermark, so duplicates and late reviews are handled correctly after any delay.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.operators.review_cleaning import review_flags
from gleanery.operators.review_stats import (
    GAME_KEY,
    STATS_SCHEMA,
    raw_stats,
    with_helpful_percentage,
)
from gleanery.shipping import register_pickle_by_value
from gleanery.sources.review_csv import drop_headers, read_review_files
from gleanery.sources.table_store import Snapshot
from gleanery.streaming.batches import start_idempotent_sink
from gleanery.streaming.keyed import UpsertTable, AdditiveTable

register_pickle_by_value(__name__)

SECONDS_PER_DAY = 86_400

_COUNTS_SCHEMA = "total_reviews bigint, helpful_reviews_count bigint"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)

GAME_COUNTS = AdditiveTable(
    "game_counts", f"app_id string, app_name string, {_COUNTS_SCHEMA}", GAME_KEY
)
LEADERBOARD = UpsertTable("leaderboard", STATS_SCHEMA, ("app_id",))
DAILY_STATS = UpsertTable(
    "daily_stats",
    f"app_id string, posted_day date, {_COUNTS_SCHEMA}, helpful_percentage double",
    ("app_id", "posted_day"),
)


def start_any_wins(
    reviews: DataFrame, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``LEADERBOARD``, allowing later duplicates to mark reviews helpful or rename games.

    Each review emits one event for the total count and, if helpful, one for the helpful count.
    Stateful deduplication emits each event once, so counts only increase and need no retractions.
    """
    flags = review_flags(reviews)
    event_types = F.when(F.col("is_helpful"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    events = flags.select(
        "app_id", "review_id", F.explode(event_types).alias("says_helpful")
    )
    unique_events = events.mapInArrow(
        _deduplicate_batches, events.schema
    ).dropDuplicates()
    stats = (
        unique_events.unionByName(
            flags.select(*GAME_KEY, "seq"), allowMissingColumns=True
        )
        .groupBy("app_id")
        .agg(
            F.max_by("app_name", "seq").alias("app_name"),
            F.count_if(~F.col("says_helpful")).alias("total_reviews"),
            F.count_if("says_helpful").alias("helpful_reviews_count"),
        )
    )
    return _start_upsert_stream(
        with_helpful_percentage(stats, "half_even"), LEADERBOARD, store_path, interval
    )


def start_daily_stats(
    reviews: DataFrame, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_STATS``, the raw statistics per game and UTC posting date."""
    utc_day = F.floor(F.unix_seconds("posted_at") / SECONDS_PER_DAY).cast("int")
    dated_reviews = reviews.withColumn("posted_day", F.date_from_unix_date(utc_day))
    return _start_upsert_stream(
        raw_stats(dated_reviews, DAILY_STATS.key), DAILY_STATS, store_path, interval
    )


def start_csv_watch(
    spark: SparkSession,
    source_dir: str,
    store_path: str,
    files_per_batch: int = 1000,
    interval: str | None = None,
    by_header: bool = False,
) -> StreamingQuery:
    """Ingest each new CSV file in a directory into the raw statistics, exactly once.

    The stream contains only the paths of new files. The batch CSV reader then loads them, so
    headers are detected and oversized files are split.
    """

    def process_batch(batch: DataFrame, pending: Snapshot) -> None:
        if paths := [row.path for row in batch.collect()]:
            records = read_review_files(
                batch.sparkSession, source_dir, only=paths, by_header=by_header
            )
            GAME_COUNTS.upsert(
                pending, raw_stats(drop_headers(records)).drop("helpful_percentage")
            )

    new_files = (
        spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )
        .load(source_dir, "binaryFile", _FILE_LISTING_SCHEMA)
        .select("path")
    )
    return start_idempotent_sink(
        new_files, store_path, GAME_COUNTS.schemas, process_batch, interval
    )


def read_raw_stats(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the statistics maintained by ``start_csv_watch``."""
    return with_helpful_percentage(GAME_COUNTS.open(spark, store_path), "half_up")


def _start_upsert_stream(
    updates: DataFrame, table: UpsertTable, store_path: str, interval: str | None
) -> StreamingQuery:
    def process_batch(batch: DataFrame, pending: Snapshot) -> None:
        table.upsert(pending, batch)

    return start_idempotent_sink(
        updates, store_path, table.schemas, process_batch, interval
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, which streaming deduplication does not."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()
