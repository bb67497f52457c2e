"""Queries on the graph of links between registered documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.markup import raw_hrefs
from gleanery.operators import graph, reachability
from gleanery.operators import pagerank as ranks
from gleanery.operators.crawl import absolute_links, anchors, current_pages
from gleanery.operators.vertex_program import run_program, min_label_propagation
from gleanery.scratch import stage
from gleanery.sources.index_store import read_index
from gleanery.sources.tables import read_table

LABEL_SUPERSTEPS = 20


def resolve_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve stored links to edges between registered documents."""
    return _load_graph(spark, data_dir)[1]


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-neighbours, out-degree and in-degree of each document."""
    return graph.adjacency_lists(*_load_graph(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents using 20 PageRank iterations."""
    registry, edges = _load_graph(spark, data_dir)
    return ranks.rank_documents(ranks.pagerank(registry, edges), registry)


def pagerank_vertex_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents using 20 message-passing supersteps (19 PageRank iterations)."""
    registry, edges = _load_graph(spark, data_dir)
    return ranks.rank_documents(ranks.pagerank_by_messages(registry, edges), registry)


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's PageRank to within 0.1% of its converged value."""
    registry, edges = _load_graph(spark, data_dir)
    return registry.join(ranks.pagerank_until_converged(registry, edges), "doc_id")


def pagerank_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return convergence metrics for each of the 20 PageRank iterations."""
    return ranks.pagerank_trace(*_load_graph(spark, data_dir))


def crawl_to_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's PageRank from the links in the latest successful fetches."""
    registry = read_table(spark, data_dir, "registry")
    pages = current_pages(registry, read_table(spark, data_dir, "page_fetches"))
    links = absolute_links(anchors(pages, "doc_id", raw_hrefs("html")))
    edges = graph.resolve_edges(
        registry, links.selectExpr("doc_id as from_doc_id", "to_url")
    )
    return registry.join(ranks.pagerank(registry, edges), "doc_id")


def propagate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run min-label propagation and return each vertex's label at halt and its change count."""
    with graph.resident_graph(*_load_graph(spark, data_dir)) as link_graph:
        return run_program(link_graph, min_label_propagation(), LABEL_SUPERSTEPS)


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its weakly connected component."""
    return reachability.connected_components(*_load_graph(spark, data_dir))


def link_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path distances to the most linked document, or null if unreachable."""
    registry, edges = _load_graph(spark, data_dir)
    edges = stage(edges.select("src", "dst"), "edges")
    hub_id = reachability.find_most_linked_document(registry, edges)
    documents = registry.select("doc_id", F.lit(hub_id).cast("bigint").alias("hub_id"))
    return documents.join(reachability.distances_to(hub_id, edges), "doc_id", "left")


def _load_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    index = read_index(spark, data_dir)
    return index.registry, graph.resolve_edges(index.registry, index.doc_links)
