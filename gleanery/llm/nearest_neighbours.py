"""Approximate nearest neighbour search by inner product, with adaptive dimension sampling.

Uses an inverted file (IVF) index: each vector is assigned to the list of its nearest centroid, and
a query probes its nearest lists. Unit vectors are stored under a random rotation, so any subset of
dimensions gives an unbiased sample of a distance. Each list is scanned one block of columns at a
time, and after each block a hypothesis test prunes candidates whose partial distance is already too
large (ADSampling: Gao and Long, SIGMOD 2023; the block layout is PDX: Kuffo, Krippner and Boncz,
SIGMOD 2025).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import sizes_to_offsets
from gleanery.llm.exact_search import search_staged_top_k
from gleanery.llm.vectors import (
    SHARD_ROWS,
    TopKCandidates,
    VectorTable,
    as_matrix,
    merge_top_k_hits,
    scan_tiles,
    stage_vectors,
)
from gleanery.scratch import stage

SAMPLE_ROWS = 32_768
SAMPLE_ROWS_PER_LIST = 16
CLUSTERING_PASSES = 10
CALIBRATION_QUERIES = 256
BLOCK_COLUMNS = 16
PAGE_ROWS = 512
SIGNIFICANCE = 1e-3
# Below this fraction of unpruned pairs, reading just their columns is cheaper than a dense product.
_SPARSE_FRACTION = 0.05
# Tolerance for float32 rounding error in similarities and squared distances.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantizer:
    """IVF coarse quantizer: a rotation matrix and unit-norm centroids in the rotated space."""

    rotation: np.ndarray
    centroids: np.ndarray

    @classmethod
    def fit(cls, sample: pa.Array, width: int, n_lists: int, seed: int) -> Quantizer:
        """Generate a random rotation and cluster the normalized sample with spherical k-means."""
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(width, width))
        )
        points = _normalize_and_rotate(sample, rotation)
        centroids = (
            points[:n_lists] if len(points) else np.zeros((1, width), np.float32)
        )
        for _ in range(CLUSTERING_PASSES):
            cluster_sums = _TOLERANCE * centroids
            np.add.at(cluster_sums, _nearest_centroids(points, centroids), points)
            centroids = _normalize(cluster_sums)
        return cls(rotation, centroids)

    def directions(self, vectors: pa.Array) -> np.ndarray:
        return _normalize_and_rotate(vectors, self.rotation)

    def similarities(self, vectors: pa.Array) -> np.ndarray:
        return self.directions(vectors) @ self.centroids.T


@dataclass(frozen=True)
class VectorIndex:
    """IVF index of vectors with their ``list_id`` and rotated ``direction``, plus list sizes."""

    rows: DataFrame
    quantizer: Quantizer
    list_sizes: np.ndarray


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as ``query_id, rank, vec_id, score``.

    The search is approximate: the number of probed lists is calibrated so that a sample of the
    queries reaches ``recall`` against an exact search. Scores are exact, in double precision. Ties
    are broken by ascending ``vec_id``. A query never matches its own id, and returns all candidates
    if there are fewer than ``k``.

    Rows with a null id, a null or zero vector, or a null or non-finite component are ignored.
    Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded.
    Either input may be empty.
    """
    index = build_index(vectors)
    staged_queries = stage_nonzero_vectors(queries)
    return search(
        index, staged_queries, k, estimate_n_probes(index, staged_queries, k, recall)
    )


def stage_nonzero_vectors(vectors: DataFrame) -> VectorTable:
    """Stage the vectors that have at least one nonzero component."""
    return stage_vectors(vectors.filter(F.exists("embedding", lambda x: x != 0)))


def build_index(
    vectors: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0
) -> VectorIndex:
    """Fit about sqrt(n) centroids on at most ``sample_rows`` vectors, then index every vector."""
    staged_vectors = stage_nonzero_vectors(vectors)
    sample = _sample_by_hash(staged_vectors.rows, sample_rows).toArrow()["embedding"]
    n_lists = max(
        1, min(math.isqrt(staged_vectors.n_rows), len(sample) // SAMPLE_ROWS_PER_LIST)
    )
    quantizer = Quantizer.fit(sample, staged_vectors.width, n_lists, seed)

    def assign_to_lists(embeddings: pa.Array) -> pa.Array:
        points = quantizer.directions(embeddings)
        offsets = np.arange(len(points) + 1) * points.shape[1]
        list_ids = _nearest_centroids(points, quantizer.centroids).astype(np.int32)
        fields = [pa.array(list_ids), pa.ListArray.from_arrays(offsets, points.ravel())]
        return pa.StructArray.from_arrays(fields, ["list_id", "direction"])

    entry = F.arrow_udf(assign_to_lists, "list_id int, direction array<float>")(
        "embedding"
    )
    indexed_vectors = staged_vectors.rows.withColumn("entry", entry).select(
        "vec_id", "embedding", "entry.*"
    )
    rows = stage(indexed_vectors, "index")
    list_sizes = np.zeros(n_lists, np.int64)
    for list_id, size in rows.groupBy("list_id").count().collect():
        list_sizes[list_id] = size
    return VectorIndex(rows, quantizer, list_sizes)


def estimate_n_probes(
    index: VectorIndex, queries: VectorTable, k: int, recall: float
) -> int:
    """Estimate how many lists must be probed to reach ``recall``, using a sample of the queries."""
    sample = stage(
        _sample_by_hash(queries.rows, CALIBRATION_QUERIES), "sampled-queries"
    )
    sample_table = sample.toArrow().sort_by("vec_id")
    indexed_vectors = index.rows.select(
        "vec_id", F.col("embedding").cast("array<double>")
    )
    ground_truth = search_staged_top_k(
        VectorTable(
            indexed_vectors, int(index.list_sizes.sum()), len(index.quantizer.rotation)
        ),
        VectorTable(sample, len(sample_table), queries.width),
        k,
        SHARD_ROWS,
    )
    # Collects at most CALIBRATION_QUERIES * k rows to the driver.
    neighbour_lists = (
        index.rows.join(F.broadcast(ground_truth), "vec_id")
        .select("query_id", "list_id")
        .toArrow()
    )
    if not len(neighbour_lists):
        return 1
    list_ranks = np.argsort(
        np.argsort(-index.quantizer.similarities(sample_table["embedding"]))
    )
    query_indices = np.searchsorted(
        sample_table["vec_id"].to_numpy(), neighbour_lists["query_id"].to_numpy()
    )
    return 1 + int(
        np.quantile(
            list_ranks[query_indices, neighbour_lists["list_id"].to_numpy()],
            recall,
            method="higher",
        )
    )


def search(
    index: VectorIndex,
    queries: VectorTable,
    k: int,
    n_probes: int,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Scan each query's ``n_probes`` nearest lists, or more if they contain too few candidates.

    The lists are concatenated and split into shards, so small lists share a task and large ones
    span several. Each query is routed only to the shards that contain a list it probes.
    """
    quantizer = index.quantizer
    list_sizes = index.list_sizes
    offsets = sizes_to_offsets(list_sizes)
    list_id = F.col("list_id")
    offset_in_list = F.pmod(F.xxhash64("vec_id"), F.lit(list_sizes)[list_id])
    shards = index.rows.withColumn(
        "shard", F.floor((F.lit(offsets)[list_id] + offset_in_list) / shard_rows)
    )
    shard_ranges = [
        range(start // shard_rows, (stop - 1) // shard_rows + 1)
        for start, stop in zip(offsets, offsets[1:])
    ]

    def plan_route(embeddings: pa.Array) -> pa.Array:
        routes = []
        for similarities in quantizer.similarities(embeddings):
            order = np.argsort(-similarities)
            min_probes = 1 + np.searchsorted(np.cumsum(list_sizes[order]), k + 1)
            probed_lists = order[: max(n_probes, min_probes)]
            target_shards = {
                shard for probe in probed_lists for shard in shard_ranges[probe]
            }
            routes.append(
                (float(similarities[probed_lists[-1]]), sorted(target_shards))
            )
        return pa.array(
            routes, pa.struct({"cutoff": pa.float64(), "shards": pa.list_(pa.int64())})
        )

    route = F.arrow_udf(plan_route, "cutoff double, shards array<bigint>")("embedding")
    routed_queries = queries.rows.withColumn("route", route).select(
        "vec_id",
        "embedding",
        "route.cutoff",
        F.explode_outer("route.shards").alias("shard"),
    )
    hits = scan_tiles(
        shards,
        routed_queries,
        partial(_scan, quantizer=quantizer, k=k),
        n_shards=math.ceil(offsets[-1] / shard_rows),
        n_queries=queries.n_rows,
        score_type="double",
    )
    return merge_top_k_hits(hits, k)


def _scan(
    candidates: pa.Table, queries: pa.Table, quantizer: Quantizer, k: int
) -> pa.Table:
    width = len(quantizer.rotation)
    candidates = candidates.sort_by([("list_id", "ascending"), ("vec_id", "ascending")])
    top_k = TopKCandidates(queries, candidates, width, k, np.float64)
    columns = as_matrix(candidates["direction"], width, np.float32).T
    query_directions = quantizer.directions(queries["embedding"])
    cutoffs = queries["cutoff"].to_numpy()
    norms = _safe_norms(top_k.vectors)
    query_norms = _safe_norms(top_k.queries)
    critical_ratios = critical_distance_ratios(width)

    for list_id, page in _iter_pages(candidates["list_id"].to_numpy()):
        probing_queries = np.flatnonzero(
            query_directions @ quantizer.centroids[list_id] >= cutoffs - _TOLERANCE
        )
        # Convert the top-k score threshold to a maximum squared distance between unit vectors.
        min_cosines = (top_k.floors[probing_queries] / query_norms[probing_queries])[
            :, None
        ] / norms[page]
        radii = (2 + _TOLERANCE - 2 * min_cosines).astype(np.float32)
        query_indices, candidate_indices = adaptive_scan(
            query_directions[probing_queries],
            columns[:, page].copy(),
            radii,
            critical_ratios,
        )
        top_k.offer(probing_queries[query_indices], page.start + candidate_indices)
    return top_k.hits()


def adaptive_scan(
    queries: np.ndarray,
    columns: np.ndarray,
    radii: np.ndarray,
    critical_ratios: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of (query, candidate) pairs whose squared distance may be within ``radii``.

    ``columns`` stores the candidates in dimension-major order. Blocks use a dense matrix product
    until most pairs are pruned; after that, only the remaining pairs are evaluated.
    """
    block_starts = range(0, len(columns), BLOCK_COLUMNS)
    blocks = zip(
        (slice(start, start + BLOCK_COLUMNS) for start in block_starts),
        critical_ratios.tolist(),
    )
    distances = np.zeros_like(radii)
    is_active = np.ones(radii.shape, bool)
    for block, ratio in blocks:
        left, right = queries[:, block], columns[block]
        distances += (
            (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=0) - 2 * left @ right
        )
        is_active &= distances <= ratio * radii
        if np.count_nonzero(is_active) < _SPARSE_FRACTION * is_active.size:
            break
    (query_indices, candidate_indices), distances = (
        np.nonzero(is_active),
        distances[is_active],
    )
    for block, ratio in blocks:
        distances += (
            (queries[query_indices, block] - columns[block, candidate_indices].T) ** 2
        ).sum(axis=1)
        is_active = distances <= ratio * radii[query_indices, candidate_indices]
        query_indices = query_indices[is_active]
        candidate_indices = candidate_indices[is_active]
        distances = distances[is_active]
    return query_indices, candidate_indices


def critical_distance_ratios(
    width: int, significance: float = SIGNIFICANCE
) -> np.ndarray:
    """Return the upper critical value of the partial-to-full squared distance ratio per block.

    Under a random rotation, the ratio for the first d of D dimensions is Beta(d/2, (D - d)/2).
    """
    grid = np.linspace(0, 1, 4097)
    midpoints, ratios = (grid[1:] + grid[:-1]) / 2, []
    for n_dims in range(BLOCK_COLUMNS, width, BLOCK_COLUMNS):
        log_density = (n_dims / 2 - 1) * np.log(midpoints) + (
            (width - n_dims) / 2 - 1
        ) * np.log1p(-midpoints)
        cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
        ratios.append(
            grid[
                1
                + np.searchsorted(
                    cumulative_mass, (1 - significance) * cumulative_mass[-1]
                )
            ]
        )
    return np.array([*ratios, 1.0])


def _iter_pages(list_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    for list_id, offset, size in zip(
        *np.unique(list_ids, return_index=True, return_counts=True)
    ):
        for start in range(offset, offset + size, PAGE_ROWS):
            yield list_id, slice(start, min(start + PAGE_ROWS, offset + size))


def _sample_by_hash(df: DataFrame, n_rows: int) -> DataFrame:
    return df.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_rows)


def _normalize_and_rotate(vectors: pa.Array, rotation: np.ndarray) -> np.ndarray:
    return (_normalize(as_matrix(vectors, len(rotation))) @ rotation).astype(np.float32)


def _safe_norms(points: np.ndarray) -> np.ndarray:
    """Return row-wise L2 norms, substituting 1 for zero vectors to avoid division by zero."""
    norms = np.hypot.reduce(np.abs(points), axis=1)
    return np.where(norms, norms, 1)


def _normalize(points: np.ndarray) -> np.ndarray:
    return points / _safe_norms(points)[:, None]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, 1 + len(points) // 4096)
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])
