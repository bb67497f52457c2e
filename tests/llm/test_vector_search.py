import math

import numpy as np
import pytest

from gleanery.llm import exact_search, queries
from gleanery.llm import nearest_neighbours as approximate
from gleanery.llm.exact_search import exact_top_k
from gleanery.llm.nearest_neighbours import nearest_neighbours
from tests.llm.corpus import read_table_rows
from tests.support import assert_rows, create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTOR_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [math.inf]),
    (None, [1.0]),
]


def brute_force_knn(rows, query_ids, k):
    ids = np.array([x for x, _ in rows])
    width = max(len(vector) for _, vector in rows)
    matrix = np.array([[*vector, *[0] * (width - len(vector))] for _, vector in rows])
    hits = []
    for query_idx in np.flatnonzero(np.isin(ids, list(query_ids))):
        scores = np.cumsum(matrix * matrix[query_idx], axis=1)[:, -1]
        top_indices = [x for x in np.lexsort((ids, -scores)) if x != query_idx][:k]
        hits += [
            (ids[query_idx], rank, ids[x], scores[x])
            for rank, x in enumerate(top_indices, 1)
        ]
    return [tuple(np.asarray(value).item() for value in hit) for hit in hits]


def generate_vectors(n_rows, width, norm_sigma):
    """Generate random vectors with varying norms, where every third vector duplicates the first."""
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(n_rows, width)) * rng.lognormal(
        0, norm_sigma, (n_rows, 1)
    )
    matrix[::3] = matrix[0]
    return matrix


def compute_recall(result, expected):
    retrieved_pairs = set(collect_sorted_rows(result, "query_id", "vec_id"))
    return np.mean(
        [
            (query_id, neighbour_id) in retrieved_pairs
            for query_id, _, neighbour_id, _ in expected
        ]
    )


@pytest.mark.parametrize("width, kind", [(3, "bigint"), (24, "double")])
def test_exact_search_matches_brute_force_across_shards(
    spark, width, kind, monkeypatch
):
    monkeypatch.setattr("gleanery.llm.vectors.BLOCK_ROWS", 50)
    monkeypatch.setattr(exact_search, "MAX_LENGTH_MARKS", 3)
    matrix = 20 * generate_vectors(800, width, 1.0)
    matrix = matrix.astype(int) if kind == "bigint" else matrix
    matrix[[7, 8]] = 0
    rows = list(enumerate(matrix.tolist()))
    vectors_df = create_df(spark, f"vec_id bigint, embedding array<{kind}>", rows)
    result = exact_top_k(
        vectors_df, vectors_df.filter("vec_id % 7 = 0"), 5, shard_rows=150
    )
    assert dict(result.dtypes)["score"] == kind
    assert_rows(result, brute_force_knn(rows, range(0, 800, 7), 5))


def test_coordinate_bounds_prune_without_false_negatives():
    points = np.random.default_rng(2).normal(size=(400, 4))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cosines = np.full(400, 0.9)
    feasible = exact_search.within_coordinate_bounds(points, cosines, points)
    assert feasible[points @ points.T >= 0.9].all() and feasible.mean() < 0.2
    assert exact_search.should_prune_by_coordinates(points, cosines).all()
    assert not exact_search.should_prune_by_coordinates(points, -cosines).any()


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark, search):
    nonzero_rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [3.0, 0.0]),
        (3, [-1.0, -1.0, 5.0]),
    ]
    zero_rows = [(4, [0.0, 0.0]), (5, [])]
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        nonzero_rows + zero_rows + INVALID_VECTOR_ROWS + [nonzero_rows[0], (1, [2.0])],
    )
    vectors_df = vectors_df.selectExpr(
        "*", "1 as shard", "'x' as score", "null as norm"
    )
    eligible_rows = nonzero_rows + zero_rows if search is exact_top_k else nonzero_rows
    assert_rows(
        search(vectors_df, vectors_df, 20), brute_force_knn(eligible_rows, range(6), 20)
    )


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_empty_input_returns_no_rows(spark, search):
    vectors_df = create_df(spark, VECTORS_SCHEMA, [(1, [1.0]), (2, [2.0])])
    assert (
        search(vectors_df.limit(0), vectors_df, 3).count()
        == search(vectors_df, vectors_df.limit(0), 3).count()
        == 0
    )


def test_approximate_search_recall_across_shards_with_varying_norms(spark):
    rows = list(enumerate(generate_vectors(1500, 40, 0.3).tolist()))
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    index = approximate.build_index(vectors_df, sample_rows=400)
    query_vectors = approximate.stage_nonzero_vectors(
        vectors_df.filter("vec_id % 20 = 0")
    )
    n_probes = approximate.estimate_n_probes(index, query_vectors, 10, 0.97)
    assert index.list_sizes.sum() == 1500 and n_probes < len(index.list_sizes)
    result = approximate.search(index, query_vectors, 10, n_probes, shard_rows=200)
    assert compute_recall(result, brute_force_knn(rows, range(0, 1500, 20), 10)) >= 0.95


def test_adaptive_scan_prunes_on_partial_distances_with_few_false_negatives():
    points = np.random.default_rng(3).normal(size=(300, 64)).astype(np.float32)
    distances = ((points[:, None] - points) ** 2).sum(axis=2)
    radii = np.full_like(distances, 95)
    critical_ratios = approximate.critical_distance_ratios(64)
    candidate_mask = np.zeros(distances.shape, bool)
    candidate_mask[
        approximate.adaptive_scan(points, points.T, radii, critical_ratios)
    ] = True
    assert (
        candidate_mask[distances < 94.9].mean() > 0.995
        and not candidate_mask[distances > 95.1].any()
    )
    partial_scan_candidates = approximate.adaptive_scan(
        points, points.T[:48], radii, critical_ratios
    )
    assert len(partial_scan_candidates[0]) < 0.5 * distances.size


def test_neighbour_queries_on_sample_embeddings(spark, data_dir):
    rows = read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
    approximate_df = queries.approximate_neighbours(spark, data_dir)
    assert (
        compute_recall(
            approximate_df, brute_force_knn(rows, range(0, len(rows), 20), 20)
        )
        >= 0.9
    )
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    expected = brute_force_knn(quantized_rows, range(0, len(rows), 50), 5)
    assert_rows(queries.exact_neighbours(spark, data_dir), expected)
