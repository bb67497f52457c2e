"""Queries on fetched pages and plain-text documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.markup import raw_hrefs, visible_text
from gleanery.functions.text import tokenize
from gleanery.operators import corpus, crawl
from gleanery.sources.tables import read_repartitioned, read_table


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful fetch of each registered document, or null if it has none."""
    registry = read_table(spark, data_dir, "registry")
    return crawl.fetch_overview(registry, read_table(spark, data_dir, "page_fetches"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from each successful fetch."""
    pages = crawl.fetched_pages(read_table(spark, data_dir, "page_fetches"))
    return pages.select("fetch_id", "url", visible_text("html").alias("visible_text"))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links from each successful fetch as absolute URLs, numbered in page order."""
    pages = crawl.fetched_pages(read_table(spark, data_dir, "page_fetches"))
    return crawl.absolute_links(crawl.anchors(pages, "fetch_id", raw_hrefs("html")))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linked HTTP(S) URLs that are not yet registered, with their inbound link counts."""
    registry = read_table(spark, data_dir, "registry")
    return crawl.frontier(registry, read_table(spark, data_dir, "doc_links"))


def dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links from registered documents to pages whose latest fetch failed."""
    tables = ("registry", "doc_links", "page_fetches")
    return crawl.dead_links(*(read_table(spark, data_dir, name) for name in tables))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies for each document in ``documents``."""
    documents = read_repartitioned(spark, data_dir, "documents", "doc_id")
    return corpus.term_frequencies(documents, tokenize("text"))


def doc_frequency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate document frequency and IDF for words found in at least 2% of ``documents``."""
    return corpus.widespread_words(
        read_repartitioned(spark, data_dir, "documents", "doc_id")
    )
