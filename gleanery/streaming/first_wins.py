"""Streaming review statistics with first-wins deduplication of out-of-order input.

Spark's state store holds the record with the lowest ``seq`` for each review id. There is no
watermark, because duplicates can arrive arbitrarily late. Each batch appends to a decision log:

* ``first``: the review id is new, and the row is counted;
* ``earlier``: the row precedes the record counted so far, which is retracted from its game's counts;
* ``unreadable``: the vote count is not an integer, and the row is quarantined.

The log is read only to find the records that ``earlier`` rows supersede. In-order input has none,
so the cost of a batch is independent of the history size. The log is sorted by review id, so
lookups for a few late records read only the Parquet pages that contain their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.votes import is_helpful, parse_integer
from gleanery.operators.joins import prefilter_by_keys
from gleanery.operators.review_cleaning import has_invalid_votes
from gleanery.operators.review_dedup import deduplicate_first_wins
from gleanery.operators.review_stats import GAME_KEY, with_helpful_percentage
from gleanery.sources.review_csv import REVIEW_FIELDS
from gleanery.sources.table_store import Snapshot, TableStore
from gleanery.streaming.batches import start_idempotent_sink
from gleanery.streaming.reviews import GAME_COUNTS

_SCHEMAS = GAME_COUNTS.schemas | {
    "decisions": "seq bigint, app_id string, app_name string, review_id string,"
    " votes_helpful string, decision string"
}
_SORTED_BY = {"decisions": ["review_id"]}


def start_first_wins(
    reviews: DataFrame, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Count the record with the lowest ``seq`` for each review id, regardless of arrival order."""
    records = reviews.select("seq", *REVIEW_FIELDS)
    quarantined = records.filter(has_invalid_votes()).withColumn(
        "decision", F.lit("unreadable")
    )
    valid_reviews = records.filter(
        ~has_invalid_votes() & F.col("review_id").isNotNull()
    )
    decisions = quarantined.unionByName(_keep_earliest_reviews(valid_reviews))
    return start_idempotent_sink(
        decisions, store_path, _SCHEMAS, _apply_decisions, interval, _SORTED_BY
    )


def read_first_wins(spark: SparkSession, store_path: str) -> DataFrame:
    counts = GAME_COUNTS.open(spark, store_path).filter(F.col("total_reviews") > 0)
    return with_helpful_percentage(counts, "half_even")


def read_quarantine(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the rows quarantined for invalid vote counts."""
    decisions = TableStore(spark, store_path, _SCHEMAS).snapshot().read("decisions")
    return decisions.filter(F.col("decision") == "unreadable").drop("decision")


def _keep_earliest_reviews(reviews: DataFrame) -> DataFrame:
    """Emit the rows of each batch that have the lowest ``seq`` seen so far for their review id."""
    # In a stream this is the batch timestamp. It is stable on replay, so it identifies the batch.
    batch_timestamp = F.current_timestamp()
    candidate = F.struct("seq", *GAME_KEY, "votes_helpful", "batch")
    return (
        reviews.withColumn("batch", batch_timestamp)
        .groupBy("review_id")
        .agg(
            F.min(candidate).alias("winner"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
        .filter(F.col("winner.batch") == batch_timestamp)
        .selectExpr(
            "review_id", "winner.*", "if(is_new, 'first', 'earlier') as decision"
        )
        .drop("batch")
    )


def _apply_decisions(batch: DataFrame, pending: Snapshot) -> None:
    is_counted = F.col("decision") != "unreadable"
    history = pending.read("decisions").filter(is_counted)
    decisions = pending.append("decisions", batch)
    deltas = decisions.filter(is_counted).select(
        *GAME_KEY, "votes_helpful", F.lit(1).alias("sign")
    )

    late_records = decisions.filter(F.col("decision") == "earlier")
    if not late_records.isEmpty():
        previously_counted = deduplicate_first_wins(
            prefilter_by_keys(history, late_records, "review_id")
        )
        retractions = previously_counted.join(late_records, "review_id", "left_semi")
        deltas = deltas.union(retractions.select(*GAME_KEY, "votes_helpful", F.lit(-1)))

    helpful_flag = is_helpful(parse_integer("votes_helpful", "bigint")).cast("int")
    game_deltas = deltas.groupBy(*GAME_KEY).agg(
        F.sum("sign").alias("total_reviews"),
        F.sum(F.col("sign") * helpful_flag).alias("helpful_reviews_count"),
    )
    GAME_COUNTS.upsert(pending, game_deltas)
