"""End-to-end search engine pipeline that is safe to restart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gleanery.jobs.indexing import index_crawl, register_documents
from gleanery.operators.graph import resolve_edges
from gleanery.operators.pagerank import pagerank, rank_documents
from gleanery.operators.search import search, with_page_ranks, with_urls
from gleanery.sources.index_store import IndexStore, index_from_snapshot
from gleanery.sources.outputs import VersionedOutput, publish_table

RANKS_SCHEMA = "doc_id bigint, url string, page_rank double, place bigint"


def refresh(
    store: IndexStore,
    requests: DataFrame,
    fetches: DataFrame,
    queries: DataFrame,
    output_path: str,
) -> DataFrame:
    """Register URLs, index the crawl, rank all documents, and publish the search results.

    Each step commits before the next starts, and a rerun skips completed index updates and
    ranking. Returns the hits: ``query_id, doc_id, place, score, url, page_rank``.
    """
    register_documents(store, requests)
    index_crawl(store, fetches, drop_stale=True)
    index = store.open()
    hits = with_urls(search(index, queries), index.registry)
    return publish_table(
        with_page_ranks(hits, get_or_compute_ranks(store)), output_path
    )


def get_or_compute_ranks(store: IndexStore) -> DataFrame:
    """Return PageRank scores for the latest index version, computing and saving them if missing."""
    snapshot = store.snapshot()
    index = index_from_snapshot(snapshot)

    def write_ranks(path: str) -> None:
        ranks = pagerank(index.registry, resolve_edges(index.registry, index.doc_links))
        rank_documents(ranks, index.registry).write.parquet(path)

    output = VersionedOutput(store.spark, f"{store.path}/ranks/{snapshot.version:08d}")
    return store.spark.read.schema(RANKS_SCHEMA).parquet(output.write_once(write_ranks))
