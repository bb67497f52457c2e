"""The link graph: a vertex per registered document and an edge per link between two of them."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.scratch import stage, stage_with_metrics
from gleanery.session import (
    MIN_ROWS_PER_TASK,
    rebind_to_session,
    partitions_for,
    clone_session,
)

LINK_IDS_PER_STRETCH = 1 << 20


def resolve_edges(registry: DataFrame, links: DataFrame) -> DataFrame:
    """Resolve ``from_doc_id, to_url`` to ``src, dst`` where both endpoints are in the registry.

    URLs must match exactly. Duplicate links, self-links and other columns are preserved.
    """
    sources = registry.select(F.col("doc_id").alias("src"))
    targets = registry.select(
        F.col("url").alias("to_url"), F.col("doc_id").alias("dst")
    )
    other_columns = [
        name for name in links.columns if name not in ("from_doc_id", "to_url")
    ]
    return (
        links.withColumnRenamed("from_doc_id", "src")
        .join(sources, "src", "left_semi")
        .join(targets, "to_url")
        .select(*other_columns, "src", "dst")
    )


def adjacency_lists(registry: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each document's ``neighbours`` in ``link_id`` order, with its in- and out-degree.

    Long lists are collected and sorted in bounded chunks across many tasks, so the final task
    only has to concatenate the chunks.
    """
    edges = stage(edges, "edges")
    chunk_id = F.expr(f"link_id div {LINK_IDS_PER_STRETCH}").alias("stretch")
    chunks = edges.groupBy(F.col("src").alias("doc_id"), chunk_id).agg(
        F.sort_array(F.collect_list(F.struct("link_id", "dst")))["dst"].alias("targets")
    )
    neighbours = F.flatten(
        F.sort_array(F.collect_list(F.struct("stretch", "targets")))["targets"]
    )
    out_neighbours = chunks.groupBy("doc_id").agg(neighbours.alias("neighbours"))
    in_degrees = edges.groupBy(F.col("dst").alias("doc_id")).agg(
        F.count("*").alias("in_degree")
    )
    vertices = registry.join(out_neighbours, "doc_id", "left").join(
        in_degrees, "doc_id", "left"
    )
    return vertices.select(
        "doc_id",
        F.coalesce("neighbours", F.array()).alias("neighbours"),
        F.array_size("neighbours").cast("bigint").alias("out_degree"),
        "in_degree",
    ).fillna(0)


@dataclass(frozen=True)
class PartitionedGraph:
    """A graph partitioned once so that each iteration shuffles only messages, never edges.

    ``vertices`` has ``doc_id`` and ``out_degree``. ``edges`` has one row per ``doc_id, dst`` pair,
    with its ``n_links``. ``hubs`` lists the skewed sources that have too many targets for one
    task; their edges are salted into ``n_slices`` slices.
    """

    vertices: DataFrame
    edges: DataFrame
    n_vertices: int
    hubs: list[int]
    n_slices: int
    caller: SparkSession

    def hand_back(self, result: DataFrame) -> DataFrame:
        """Rebind a result from the graph's session to the caller's session."""
        return rebind_to_session(self.caller, result)

    def along_edges(self, senders: DataFrame) -> DataFrame:
        """Join each sender's row to its outgoing edges, adding ``dst`` and ``n_links``."""
        join_keys = ["doc_id"]
        if self.hubs:
            max_salt = F.when(
                F.col("doc_id").isin(self.hubs), self.n_slices - 1
            ).otherwise(0)
            senders = senders.withColumn(
                "slice", F.explode(F.sequence(F.lit(0), max_salt))
            )
            join_keys.append("slice")
        return self.edges.join(senders.hint("shuffle_hash"), join_keys)


@contextmanager
def resident_graph(registry: DataFrame, edges: DataFrame) -> Iterator[PartitionedGraph]:
    """Partition and cache a graph for the duration of the ``with`` block.

    Both endpoints of each edge must be in the registry, as ``resolve_edges`` ensures. The cache is
    loaded from scratch tables, which are also used to recompute lost partitions. The graph uses a
    separate session whose shuffle partition count matches its own, so each iteration's result is
    co-partitioned with the edges.
    """
    spark = registry.sparkSession
    weighted_edges = stage(
        edges.groupBy("src", "dst").count().toDF("doc_id", "dst", "n_links"), "edges"
    )
    degrees = weighted_edges.groupBy("doc_id").agg(
        F.sum("n_links").alias("out_degree"), F.count("*").alias("n_targets")
    )
    vertices, metrics = stage_with_metrics(
        registry.select("doc_id").join(degrees, "doc_id", "left").fillna(0),
        "vertices",
        n_vertices=F.count("*"),
        n_edges=F.coalesce(F.sum("n_targets"), F.lit(0)),
        most_targets=F.coalesce(F.max("n_targets"), F.lit(0)),
    )
    n_partitions = partitions_for(spark, metrics["n_edges"] + metrics["n_vertices"])

    # A hub has more than a quarter of a partition's edges, so there are few enough to collect.
    slice_size = max(metrics["n_edges"] // n_partitions, MIN_ROWS_PER_TASK) // 4
    n_slices = math.ceil(metrics["most_targets"] / slice_size)
    hubs, partition_keys = [], ["doc_id"]
    if n_slices > 1:
        hubs = [
            row.doc_id
            for row in vertices.filter(F.col("n_targets") > slice_size).collect()
        ]
        salt = F.when(
            F.col("doc_id").isin(hubs), F.pmod(F.hash("dst"), F.lit(n_slices))
        )
        weighted_edges = weighted_edges.withColumn("slice", salt.otherwise(0))
        partition_keys = ["doc_id", "slice"]

    fixed_partitioning_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": n_partitions,
        # Size estimates grow with every iteration and must not trigger a reshuffle of the edges.
        "spark.sql.maxSinglePartitionBytes": sys.maxsize,
        # Rendering the full query plan would add noticeable overhead to short iterations.
        "spark.sql.ui.explainMode": "simple",
    }
    graph_session = clone_session(spark, fixed_partitioning_conf)
    graph = PartitionedGraph(
        rebind_to_session(graph_session, vertices.drop("n_targets"))
        .repartition("doc_id")
        .persist(),
        rebind_to_session(graph_session, weighted_edges)
        .repartition(*partition_keys)
        .persist(),
        metrics["n_vertices"],
        hubs,
        n_slices,
        spark,
    )
    try:
        yield graph
    finally:
        graph.edges.unpersist()
        graph.vertices.unpersist()
