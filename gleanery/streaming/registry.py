"""Incremental document registry updates from a stream of register and unregister requests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from gleanery.operators.ordering import with_row_number
from gleanery.scratch import observe, stage, stage_with_metrics
from gleanery.sources.table_store import Snapshot, TableStore
from gleanery.streaming.batches import start_idempotent_sink
from gleanery.streaming.keyed import UpsertTable

# A row with a null ``doc_id`` is a tombstone. ``last_request`` is the URL's highest request id.
_DOCUMENTS = UpsertTable(
    "registry", "doc_id bigint, url string, last_request bigint", ("url",)
)
_SORTED_BY = {_DOCUMENTS.name: _DOCUMENTS.key}


def seed_registry(registry: DataFrame, store_path: str) -> None:
    """Load the initial documents into a new store. Do nothing if it is already initialized."""
    store = TableStore(
        registry.sparkSession, store_path, _DOCUMENTS.schemas, _SORTED_BY
    )
    with store.transaction() as pending:
        if not pending.notes:
            observed, metrics = observe(
                registry.select("doc_id", "url"), highest=F.max("doc_id")
            )
            _DOCUMENTS.upsert(pending, observed)
            pending.notes["highest_id"] = metrics.get["highest"] or 0


def read_registry(spark: SparkSession, store_path: str) -> DataFrame:
    return (
        _DOCUMENTS.open(spark, store_path)
        .select("doc_id", "url")
        .dropna(subset="doc_id")
    )


def _apply_requests(batch: DataFrame, pending: Snapshot) -> None:
    id_span = F.max("request_id") - F.min("request_id")
    batch, batch_metrics = stage_with_metrics(
        batch.distinct(), "requests", span=id_span
    )
    if batch_metrics["span"] is None:
        return
    existing = stage(
        _DOCUMENTS.read(pending, needed_for=batch).join(batch, "url", "left_semi"),
        "held",
    )
    is_newer = F.coalesce(F.col("request_id") > F.col("last_request"), F.lit(True))
    requests = (
        batch.join(existing, "url", "left").filter(is_newer).select(*batch.columns)
    )

    changes = _drop_noop_requests(
        requests, existing, math.isqrt(batch_metrics["span"]) + 1
    )
    high_water_mark = pending.notes.get("highest_id", 0)
    # Inserts sort first so they get the next ids; the row numbers of deletes are unused.
    numbered = with_row_number(
        changes, [F.desc("wanted"), "request_id"], "number", high_water_mark + 1
    )
    new_id = F.when(F.col("wanted"), F.col("number"))
    assigned_ids = numbered.groupBy("url").agg(F.max(new_id).alias("issued"))
    latest_requests = requests.groupBy("url").agg(
        F.max("request_id").alias("last_request"),
        F.max_by("wanted", "request_id").alias("wanted"),
    )
    updates = latest_requests.join(assigned_ids, "url", "left").join(
        existing.drop("last_request"), "url", "left"
    )
    updates, update_metrics = observe(
        updates, highest=F.greatest(F.max("issued"), F.lit(high_water_mark))
    )
    doc_id = F.when(F.col("wanted"), F.coalesce("issued", "doc_id")).alias("doc_id")
    _DOCUMENTS.upsert(pending, updates.select(doc_id, "url", "last_request"))
    pending.notes["highest_id"] = update_metrics.get["highest"]


def _drop_noop_requests(
    requests: DataFrame, existing: DataFrame, bucket_size: int
) -> DataFrame:
    """Keep only the requests that change their URL's registration state.

    Each request is compared with the previous one for its URL, or with the stored state if it is
    the first. To avoid skewed window partitions on hot URLs, requests are bucketed by id range and
    each bucket is joined with its initial state.
    """
    bucketed = requests.withColumn("stretch", F.expr(f"request_id div {bucket_size}"))
    prev_bucket_state = F.lag("ends_present").over(
        Window.partitionBy("url").orderBy("stretch")
    )
    initial_states = (
        bucketed.groupBy("url", "stretch")
        .agg(F.max_by("wanted", "request_id").alias("ends_present"))
        .join(existing, "url", "left")
        .select(
            "url",
            "stretch",
            F.coalesce(prev_bucket_state, F.isnotnull("doc_id")).alias("start"),
        )
    )
    prev_state = F.lag("wanted").over(
        Window.partitionBy("url", "stretch").orderBy("request_id")
    )
    return (
        bucketed.join(initial_states, ["url", "stretch"])
        .withColumn("present", F.coalesce(prev_state, "start"))
        .filter(F.col("wanted") != F.col("present"))
        .select(*requests.columns)
    )
