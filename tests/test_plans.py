"""Tests for physical plan properties that determine query scalability."""

import json
import re

import pytest
from pyspark.sql import functions as F

from gleanery.functions.text import tokenize
from gleanery.operators import (
    graph,
    joins,
    pagerank,
    search,
    vertex_program,
)
from gleanery.plans import matrices, reviews
from gleanery.scratch import checkpoint_measured
from gleanery.session import overridden
from gleanery.sources.index_store import read_index
from gleanery.sources.tables import read_table

# Make Spark treat a few thousand rows as too large to broadcast or process in a single task.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def get_physical_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def test_review_stats_prune_review_text_column(spark, data_dir):
    assert "review_text" not in get_physical_plan(
        reviews.review_variants_compare(spark, data_dir)
    )


def test_search_pushes_down_filter_and_limits_before_shuffle(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(search, "partitions_for", lambda spark, n_rows: 3)
    index = read_index(spark, data_dir)
    request = search.create_request(
        spark, " ".join(row.word for row in index.vocabulary.take(3))
    )
    plan = get_physical_plan(search.search(index, request))
    assert re.search(r"PushedFilters: \[.*In\(word_id", plan)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_matching_rows_are_partially_aggregated_before_first_shuffle(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    input_df = spark.range(0, 3000, 1, 4).selectExpr("if(id < 1000, 0, id) key")
    keys_df = spark.range(0, 4000, 1000).toDF("key")
    with overridden(spark, LARGE_INPUT_CONF):
        counts_df = joins.aggregate_matching_keys(
            input_df, keys_df, lambda df: df.groupBy("key").count()
        )
        assert dict(counts_df.collect()) == {0: 1000, 1000: 1, 2000: 1}
    first_stage = (
        get_physical_plan(counts_df).partition("Range (")[0].rpartition("Exchange")[2]
    )
    assert "partial_count" in first_stage


def test_matrix_shape_uses_equi_join(spark, data_dir):
    assert not re.search(
        "Cartesian|NestedLoop",
        get_physical_plan(matrices.matrix_shape(spark, data_dir)),
    )


@pytest.mark.parametrize("rank", [pagerank.pagerank, pagerank.pagerank_by_messages])
def test_pagerank_iteration_shuffles_only_aggregated_contributions(
    spark, data_dir, monkeypatch, rank
):
    plans = []

    def capture_plan(state_df, **metrics):
        plans.append(state_df._jdf.queryExecution().executedPlan().toJSON())
        return checkpoint_measured(state_df, **metrics)

    monkeypatch.setattr(pagerank, "checkpoint_measured", capture_plan)
    monkeypatch.setattr(vertex_program, "checkpoint_measured", capture_plan)
    monkeypatch.setattr(graph, "partitions_for", lambda spark, n_rows: 3)
    index = read_index(spark, data_dir)
    rank(index.registry, graph.resolve_edges(index.registry, index.doc_links), 3)
    shuffles = [
        node for node in json.loads(plans[-1]) if "ShuffleExchange" in node["class"]
    ]
    assert len(shuffles) == 1 and "UnionExec" not in plans[-1]


@pytest.mark.parametrize(("operator", "n_joins"), [(graph.resolve_edges, 2)])
def test_high_degree_pages_trigger_skew_join_optimization(spark, operator, n_joins):
    registry_df = spark.range(60_000).selectExpr(
        "id as doc_id", "'http://' || id as url"
    )
    links_df = spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) as link_id",
        "if(id % 3 = 0, 1, id) as from_doc_id",
        "'http://' || if(id % 3 = 1, 2, id) as to_url",
    )
    with overridden(spark, LARGE_INPUT_CONF):
        result_df = operator(registry_df, links_df).agg(F.sum(F.hash("*")))
        result_df.collect()
    assert get_physical_plan(result_df).count("skew=true") == n_joins
