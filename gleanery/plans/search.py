"""Queries that run the searches in ``search_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleanery.jobs.search_engine import refresh
from gleanery.operators import index_changes, search
from gleanery.operators.corpus import term_frequencies
from gleanery.operators.crawl import current_pages, page_words
from gleanery.operators.graph import resolve_edges
from gleanery.operators.pagerank import pagerank
from gleanery.scratch import scratch_path, stage
from gleanery.sources.index_store import INDEX_TABLES, read_index, create_scratch_store
from gleanery.sources.tables import read_table


def search_taat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term-at-a-time search hits, scoring every occurrence of a query term."""
    index = read_index(spark, data_dir)
    hits = search.search(index, _read_search_requests(spark, data_dir), "taat")
    return search.with_urls(hits, index.registry)


def search_daat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document-at-a-time search hits, scoring each distinct query term once."""
    index = read_index(spark, data_dir)
    hits = search.search(index, _read_search_requests(spark, data_dir), "daat")
    return search.with_urls(hits, index.registry)


def search_variants_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hit's rank under the two scoring variants."""
    return search.compare_variants(
        read_index(spark, data_dir), _read_search_requests(spark, data_dir)
    )


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each query's unknown terms and the documents matching any or all of its terms."""
    return search.match_counts(
        read_index(spark, data_dir), _read_search_requests(spark, data_dir)
    )


def search_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each hit's score by matched term."""
    return search.explain_hits(
        read_index(spark, data_dir), _read_search_requests(spark, data_dir)
    )


def search_with_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search hits with their PageRank scores."""
    index = read_index(spark, data_dir)
    ranks = pagerank(index.registry, resolve_edges(index.registry, index.doc_links))
    return search.with_page_ranks(
        search.search(index, _read_search_requests(spark, data_dir)), ranks
    )


def search_after_unregister(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search hits after applying all requested deletions."""
    index = read_index(spark, data_dir)
    requests = read_table(spark, data_dir, "index_requests")
    doc_ids = stage(index_changes.documents_to_remove(index.registry, requests), "ids")
    word_ids = stage(index_changes.words_to_remove(index.vocabulary, requests), "ids")
    filtered_index = index_changes.without_documents(index, doc_ids)
    filtered_index = index_changes.without_words(filtered_index, word_ids)
    hits = search.search(filtered_index, _read_search_requests(spark, data_dir))
    return search.with_urls(hits, filtered_index.registry)


def crawl_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the latest fetched pages without building an index."""
    registry = read_table(spark, data_dir, "registry")
    pages = current_pages(registry, read_table(spark, data_dir, "page_fetches"))
    term_counts = term_frequencies(pages, page_words("html"))
    hits = search.search_word_counts(
        term_counts, registry, _read_search_requests(spark, data_dir)
    )
    return search.with_urls(hits, registry)


def search_engine_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full index refresh and return search hits with URL and PageRank."""
    return refresh(
        create_scratch_store(spark, data_dir, *INDEX_TABLES),
        read_table(spark, data_dir, "index_requests"),
        read_table(spark, data_dir, "page_fetches"),
        _read_search_requests(spark, data_dir),
        scratch_path(spark, "hits"),
    )


def _read_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")
