"""Streaming jobs that maintain word counts from page fetches and process search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.text import word_counts
from gleanery.operators.crawl import current_pages, page_words
from gleanery.operators.index import SearchIndex
from gleanery.operators.search import prepare_search
from gleanery.sources.table_store import Snapshot, TableStore
from gleanery.streaming.batches import start_idempotent_sink
from gleanery.streaming.keyed import UpsertTable

_PAGES = UpsertTable(
    "pages",
    "doc_id bigint, fetch_id bigint, fetched_at timestamp_ltz,"
    " terms array<struct<word: string, tf: bigint>>",
    key=("doc_id",),
    newest_by=("fetched_at", "fetch_id"),
)
_HITS_SCHEMAS = {
    "hits": "query_id bigint, doc_id bigint, place int, score double, url string"
}


def start_postings(
    fetches: DataFrame,
    registry: DataFrame,
    store_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the word counts of each registered document's latest page.

    A page's counts are stored as one row, and the latest fetch wins regardless of write order. A
    newer fetch therefore replaces all of the document's terms, a stale fetch that arrives late has
    no effect, and batches never need to read the existing table.
    """

    def process_batch(batch: DataFrame, pending: Snapshot) -> None:
        terms = word_counts(page_words("html")).alias("terms")
        pages = current_pages(registry, batch)
        _PAGES.upsert(pending, pages.select("doc_id", "fetch_id", "fetched_at", terms))

    return start_idempotent_sink(
        fetches, store_path, _PAGES.schemas, process_batch, interval
    )


def read_postings(spark: SparkSession, store_path: str) -> DataFrame:
    return _PAGES.open(spark, store_path).select(
        "doc_id", F.inline("terms"), "fetch_id"
    )


def start_search(
    requests: DataFrame,
    index: SearchIndex,
    store_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the hits for each incoming search request to a stored table, exactly once."""
    run_search = prepare_search(index)

    def process_batch(batch: DataFrame, pending: Snapshot) -> None:
        pending.append("hits", run_search(batch))

    return start_idempotent_sink(
        requests, store_path, _HITS_SCHEMAS, process_batch, interval
    )


def read_hits(spark: SparkSession, store_path: str) -> DataFrame:
    return TableStore(spark, store_path, _HITS_SCHEMAS).snapshot().read("hits")
