"""Queries that inspect the search index, or modify a scratch copy and return the result."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.jobs import indexing
from gleanery.operators.corpus import term_frequencies
from gleanery.operators.index import (
    audit_integrity,
    document_totals,
    posting_lists,
    top_terms,
    join_vocabulary,
    word_totals,
    word_weights,
)
from gleanery.operators.index_changes import (
    REGISTER_DOCUMENT,
    UNREGISTER_DOCUMENT,
    compare_postings,
    look_up_documents,
    requests_of,
)
from gleanery.scratch import scratch_path
from gleanery.sources.index_store import (
    INDEX_TABLES,
    QUARANTINE_TABLES,
    IndexStore,
    read_index,
    create_scratch_store,
)
from gleanery.sources.outputs import publish_table
from gleanery.sources.tables import read_table


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each word's posting list in sorted order and return the exported table."""
    return publish_table(
        posting_lists(read_index(spark, data_dir)), scratch_path(spark, "lists")
    )


def inverse_doc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of each word that has a posting."""
    return word_weights(read_index(spark, data_dir))


def document_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms by TF-IDF for each registered document."""
    return top_terms(read_index(spark, data_dir))


def index_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report references to missing IDs and unreferenced index entries."""
    return audit_integrity(read_index(spark, data_dir))


def index_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove orphaned rows and return remaining and removed counts per document and word."""
    store = create_scratch_store(spark, data_dir, *INDEX_TABLES)
    indexing.repair(store)
    index = store.open()
    quarantined = store.snapshot().read(QUARANTINE_TABLES["postings"])

    def summarize_entries(
        totals: DataFrame, kind: str, join_key: str, tf_expr: str, links_expr: str
    ) -> DataFrame:
        return totals.join(
            quarantined.groupBy(join_key).count(), join_key, "left"
        ).selectExpr(
            f"'{kind}' as entry_kind",
            f"{join_key} as entry_id",
            "n_postings",
            f"{tf_expr} as total_tf",
            "coalesce(count, 0) as n_removed",
            f"{links_expr} as n_links",
        )

    documents = summarize_entries(
        document_totals(index), "document", "doc_id", "n_tokens", "n_links"
    )
    return documents.union(
        summarize_entries(word_totals(index), "word", "word_id", "total_tf", "null")
    )


def index_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the index, then return word and link counts per registered document."""
    path = scratch_path(spark, "index")
    IndexStore(spark, path).save(read_index(spark, data_dir))
    index = IndexStore(spark, path).open()
    totals = document_totals(
        replace(index, postings=join_vocabulary(index.postings, index.vocabulary))
    )
    return _filter_registered(totals).selectExpr(
        "doc_id", "url", "n_postings as n_words", "n_links"
    )


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new index from the crawl and return its postings."""
    store = create_scratch_store(spark, data_dir, "registry")
    indexing.index_crawl(store, _read_fetches(spark, data_dir))
    index = store.open()
    return join_vocabulary(index.postings, index.vocabulary).select(
        "doc_id", "word_id", "word", "tf"
    )


def update_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the crawl into the existing index and return per-document totals."""
    store = create_scratch_store(spark, data_dir, *INDEX_TABLES)
    pages = indexing.index_crawl(store, _read_fetches(spark, data_dir)).select(
        "doc_id", "fetch_id"
    )
    totals = _filter_registered(document_totals(store.open())).join(
        pages, "doc_id", "left"
    )
    refreshed_expr = "fetch_id is not null as refreshed"
    return totals.selectExpr(
        "doc_id", refreshed_expr, "n_postings as n_words", "n_tokens", "n_links"
    )


def reindex_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the postings of crawled documents and return the term frequencies that changed."""
    store = create_scratch_store(spark, data_dir, *INDEX_TABLES)
    before = store.open()
    indexing.index_crawl(store, _read_fetches(spark, data_dir), drop_stale=True)
    compared = compare_postings(before, store.open())
    return compared.filter(~F.col("old_tf").eqNullSafe(F.col("new_tf")))


def upsert_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawl's term frequencies and return all postings with their upsert outcome."""
    store = create_scratch_store(spark, data_dir, "registry", "vocabulary", "postings")
    before = store.open()
    pages = indexing.index_crawl(
        store, _read_fetches(spark, data_dir), tables=["postings"]
    )
    crawled_terms = term_frequencies(pages, "words").selectExpr(
        "doc_id", "word", "true as on_page"
    )
    outcome = (
        F.when(F.col("on_page").isNull(), "kept")
        .when(F.col("old_tf").isNull(), "inserted")
        .otherwise("replaced")
    )
    compared = compare_postings(before, store.open()).join(
        crawled_terms, ["doc_id", "word"], "left"
    )
    return compared.select(
        "doc_id", "word", F.col("new_tf").alias("tf"), outcome.alias("outcome")
    )


def append_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the crawl's links and return the updated links table."""
    store = create_scratch_store(spark, data_dir, "registry", "doc_links")
    indexing.index_crawl(store, _read_fetches(spark, data_dir), tables=["doc_links"])
    return store.open().doc_links


def register_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new words from the crawl and return the updated vocabulary."""
    store = create_scratch_store(spark, data_dir, "registry", "vocabulary")
    before = store.open()
    indexing.index_crawl(store, _read_fetches(spark, data_dir), tables=["vocabulary"])
    return _with_is_new(store.open().vocabulary, before.vocabulary, "word_id")


def register_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the requested URLs and return the updated registry."""
    store = create_scratch_store(spark, data_dir, "registry")
    before = store.open()
    indexing.register_documents(store, _read_requests(spark, data_dir))
    return _with_is_new(store.open().registry, before.registry, "doc_id")


def known_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the registration status and document ID of each requested URL."""
    requests = requests_of(
        _read_requests(spark, data_dir), REGISTER_DOCUMENT, UNREGISTER_DOCUMENT
    )
    urls = requests.withColumnRenamed("argument", "url")
    return look_up_documents(read_table(spark, data_dir, "registry"), urls)


def unregister_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested documents and return totals for each remaining document ID."""
    store = create_scratch_store(spark, data_dir, "registry", "postings", "doc_links")
    indexing.unregister_documents(store, _read_requests(spark, data_dir))
    return document_totals(store.open()).drop("n_tokens")


def unregister_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested words and return totals for each remaining word ID."""
    store = create_scratch_store(spark, data_dir, "vocabulary", "postings")
    indexing.unregister_words(store, _read_requests(spark, data_dir))
    return word_totals(store.open())


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_fetches")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_requests")


def _filter_registered(totals: DataFrame) -> DataFrame:
    return totals.filter(F.col("url").isNotNull())


def _with_is_new(after: DataFrame, before: DataFrame, id_column: str) -> DataFrame:
    previous_max_id = before.agg(F.max(id_column)).scalar()
    return after.withColumn(
        "is_new", F.coalesce(F.col(id_column) > previous_max_id, F.lit(True))
    )
