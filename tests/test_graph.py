import random
from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanery.operators import graph, pagerank, reachability
from gleanery.operators.vertex_program import (
    VertexProgram,
    run_program,
    min_label_propagation,
)
from gleanery.plans import links, links_sql
from gleanery.scratch import checkpoint_measured
from tests.support import assert_rows, create_df, collect_sorted_rows, run_sql


def create_graph_dfs(spark, vertices, edges):
    registry_df = create_df(
        spark, "registry", [(vertex, f"u{vertex}") for vertex in vertices]
    )
    return registry_df, create_df(spark, "src bigint, dst bigint", edges)


def compute_dense_pagerank(n, edges, n_iterations, damping=0.85):
    transition_matrix = np.zeros((n, n))
    for source, target in edges:
        transition_matrix[target, source] += 1
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    ranks = np.full(n, 1 / n)
    for _ in range(n_iterations):
        ranks = (1 - damping) / n + damping * transition_matrix @ ranks
    return list(enumerate(ranks.tolist()))


def compute_bfs_distances(start, edges):
    adjacency = {}
    for source, target in edges:
        adjacency.setdefault(source, []).append(target)
    distances, queue = {start: 0}, deque([start])
    while queue:
        vertex = queue.popleft()
        for neighbour in adjacency.get(vertex, []):
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances


def test_message_passing_pagerank_runs_one_fewer_update(spark):
    edges = [(0, 1), (1, 0), (2, 0), (2, 0), (2, 2), (2, 3)]
    graph_dfs = create_graph_dfs(spark, range(5), edges)
    assert_rows(
        pagerank.pagerank(*graph_dfs, updates=4, damping=0.9),
        compute_dense_pagerank(5, edges, 4, 0.9),
    )
    assert_rows(
        pagerank.pagerank_by_messages(*graph_dfs, 4, 0.9),
        compute_dense_pagerank(5, edges, 3, 0.9),
    )
    assert_rows(
        pagerank.pagerank(*graph_dfs, updates=0), compute_dense_pagerank(5, edges, 0)
    )


def test_splitting_hub_vertex_preserves_ranks(spark, monkeypatch):
    monkeypatch.setattr(graph, "MIN_ROWS_PER_TASK", 4)
    edges = [(0, n) for n in range(200)] + [(n, n // 7) for n in range(1, 150)]
    with graph.resident_graph(
        *create_graph_dfs(spark, range(200), edges)
    ) as resident_graph:
        assert resident_graph.hubs == [0] and resident_graph.n_slices > 1
    assert_rows(
        pagerank.pagerank(*create_graph_dfs(spark, range(200), edges), 3),
        compute_dense_pagerank(200, edges, 3),
    )


def test_pagerank_recovers_from_cache_and_shuffle_loss_after_each_update(
    spark, monkeypatch
):
    def checkpoint_and_simulate_executor_loss(state_df, **metrics):
        result = checkpoint_measured(state_df, **metrics)
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return result

    monkeypatch.setattr(
        pagerank, "checkpoint_measured", checkpoint_and_simulate_executor_loss
    )
    monkeypatch.setattr(graph, "partitions_for", lambda spark, n_rows: 3)
    edges = [(n, n * n % 20) for n in range(15)]
    assert_rows(
        pagerank.pagerank(*create_graph_dfs(spark, range(20), edges), 3),
        compute_dense_pagerank(20, edges, 3),
    )


def test_pagerank_converges_within_tolerance(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(50), int(60 * rng.random() ** 3)) for _ in range(150)]
    edges += [(0, 60), (60, 61), (61, 60), (1, 62), (62, 63), (63, 64), (64, 62)]
    ranks_df = pagerank.pagerank_until_converged(
        *create_graph_dfs(spark, range(66), edges), tolerance=1e-3
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        dict(compute_dense_pagerank(66, edges, 500)), rel=1e-3
    )


def test_pagerank_converges_on_sample_data(spark, data_dir):
    ids = [
        row[0] for row in run_sql("SELECT doc_id FROM registry ORDER BY 1", data_dir)[1]
    ]
    edges = [
        map(ids.index, row[1:]) for row in run_sql(links_sql.RESOLVE_EDGES, data_dir)[1]
    ]
    expected = {
        ids[i]: rank for i, rank in compute_dense_pagerank(len(ids), edges, 500)
    }
    ranks_df = links.pagerank_converged(spark, data_dir).select("doc_id", "page_rank")
    assert dict(ranks_df.collect()) == pytest.approx(expected, rel=1e-3)


def test_pagerank_raises_if_not_converged_after_max_updates(spark):
    with pytest.raises(RuntimeError, match="after 2 updates"):
        pagerank.pagerank_until_converged(
            *create_graph_dfs(spark, range(3), [(0, 1), (1, 2)]), max_updates=2
        )


def test_extrapolation_overshoot_is_not_treated_as_convergence(spark):
    sparse_graph_dfs = create_graph_dfs(spark, range(10), [(0, 0), (1, 1), (2, 2)])
    with pytest.raises(RuntimeError, match="after 7 updates"):
        pagerank.pagerank_until_converged(
            *sparse_graph_dfs, damping=0.99, max_updates=7
        )


def test_halted_vertex_ignores_later_messages(spark):
    with graph.resident_graph(
        *create_graph_dfs(spark, [1, 2, 8, 9], [(1, 8), (8, 9), (8, 2)])
    ) as resident_graph:
        labels_df = run_program(resident_graph, min_label_propagation(), 20)
    assert collect_sorted_rows(labels_df) == [
        (1, 1, 0),
        (2, 2, 0),
        (8, 1, 1),
        (9, 1, 2),
    ]


def test_custom_vertex_program_stops_at_superstep_limit(spark):
    count_walks = VertexProgram(
        start={"walks": F.lit(1).cast("bigint"), "note": F.lit(None).cast("string")},
        message=F.col("walks") * F.col("n_links"),
        combine=F.sum,
        update={"walks": F.coalesce("message", F.lit(0))},
    )
    with graph.resident_graph(
        *create_graph_dfs(spark, [1, 2], [(1, 1), (1, 1), (1, 2)])
    ) as resident_graph:
        assert collect_sorted_rows(run_program(resident_graph, count_walks, 3)) == [
            (1, 8, None),
            (2, 4, None),
        ]


@pytest.fixture(scope="module")
def tangle():
    """Build a graph with sparse ids, random edges, a 150-edge chain, a bidirectional chain and isolated vertices."""
    rng = random.Random(5)
    ids = rng.sample(range(-(10**12), 10**12), 500)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(260)]
    edges += [(200, 0), (351, 0)] + [(n + 1, n) for n in range(200, 350)]
    edges += [pair for n in range(351, 400) for pair in ((n, n + 1), (n + 1, n))]
    return ids, [(ids[source], ids[target]) for source, target in edges]


def test_connected_components_match_bfs_from_every_vertex(spark, tangle):
    ids, edges = tangle
    undirected_edges = edges + [edge[::-1] for edge in edges]
    component_by_vertex = {
        vertex: compute_bfs_distances(vertex, undirected_edges) for vertex in ids
    }
    expected = [
        (vertex, min(component), len(component))
        for vertex, component in component_by_vertex.items()
    ]
    assert_rows(
        reachability.connected_components(*create_graph_dfs(spark, ids, edges)),
        expected,
    )


def test_distances_to_traverses_long_chains_in_few_iterations(spark, tangle):
    ids, edges = tangle
    distances_df = reachability.distances_to(
        ids[0], create_graph_dfs(spark, ids, edges)[1]
    )
    assert dict(distances_df.collect()) == compute_bfs_distances(
        ids[0], [edge[::-1] for edge in edges]
    )
    assert len({path.rpartition("/")[0] for path in distances_df.inputFiles()}) < 15


def test_dense_component_does_not_slow_chain_traversal(spark):
    clique_edges = [(a, b) for a in range(1000, 1060) for b in range(1000, 1060)]
    edges_df = create_graph_dfs(
        spark, [], [(n + 1, n) for n in range(150)] + clique_edges
    )[1]
    distances_df = reachability.distances_to(0, edges_df)
    assert dict(distances_df.collect()) == {n: n for n in range(151)}
    assert len({path.rpartition("/")[0] for path in distances_df.inputFiles()}) < 14


def test_graph_iteration_does_not_modify_caller_session(spark):
    original_conf = spark.conf.getAll
    with graph.resident_graph(
        *create_graph_dfs(spark, [1, 2], [(1, 2)])
    ) as resident_graph:
        labels_df = run_program(resident_graph, min_label_propagation(), 2)
        assert spark.conf.getAll == original_conf
    assert labels_df.sparkSession is spark
