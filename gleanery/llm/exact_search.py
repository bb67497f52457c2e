"""Exact top-k inner product search over vectors bucketed by norm.

Implements LEMP (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015). Buckets are scanned in descending
norm order. A query's current k-th best score, divided by its own norm and the bucket's, gives the
minimum cosine similarity for a vector in that bucket. This local threshold selects the strategy:
above 1 the bucket is skipped, when high it is pruned by coordinates, and otherwise by norm.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gleanery.llm.vectors import (
    SHARD_ROWS,
    TopKCandidates,
    VectorTable,
    merge_top_k_hits,
    scan_tiles,
    stage_vectors,
)
from gleanery.operators.ordering import with_row_number
from gleanery.scratch import stage

BUCKET_ROWS = 512
MIN_BUCKET_ROWS = 32
BUCKET_LENGTH_RATIO = 0.9
FOCUS_COORDINATES = 3
MAX_LENGTH_MARKS = 256
# Cosine tolerance for the pruning bounds, well above any floating-point rounding error.
_SLACK = 1e-7
# Above this fraction of a bucket, one matrix product is cheaper than verifying each pair.
_DENSE_SHARE = 0.02


def exact_top_k(
    vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` largest inner products.

    Scores are longs if both tables hold integers, and doubles otherwise. Integer vectors whose
    scores could overflow a long raise an error. Ties go to the smaller ``vec_id``. A query never
    matches its own id, and returns all candidates if there are fewer than ``k``.

    Rows with a null id, a null vector or a null or non-finite component are ignored. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded, and zero
    vectors score 0. Either table may be empty.
    """
    vector_table = stage_vectors(vectors)
    query_table = stage_vectors(queries)
    return search_staged_top_k(vector_table, query_table, k, shard_rows)


def search_staged_top_k(
    vector_table: VectorTable, query_table: VectorTable, k: int, shard_rows: int
) -> DataFrame:
    """Search the highest-norm shard first, then only the shards that can improve the top k."""
    element_types = [
        table.rows.schema["embedding"].dataType.elementType
        for table in (vector_table, query_table)
    ]
    integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    scan = partial(
        _scan, width=vector_table.width, k=k, dtype=np.int64 if integral else np.float64
    )
    search = partial(
        scan_tiles,
        scan=scan,
        n_queries=query_table.n_rows,
        score_type="bigint" if integral else "double",
    )
    candidates, queries = (
        table.rows.withColumn("norm", _embedding_norm())
        for table in (vector_table, query_table)
    )
    initial_probes = queries.withColumns({"shard": F.lit(0), "floor": F.lit(-math.inf)})
    n_shards = math.ceil(vector_table.n_rows / shard_rows)
    if n_shards <= 1:
        single_shard = candidates.withColumn("shard", F.lit(0))
        return merge_top_k_hits(search(single_shard, initial_probes, n_shards=1), k)

    ranked = with_row_number(candidates, [F.desc("norm"), "vec_id"], "place", start=0)
    shards = ranked.withColumn("shard", F.floor(F.col("place") / shard_rows)).drop(
        "place"
    )
    initial_hits = stage(
        search(shards.filter("shard = 0"), initial_probes, n_shards=1), "early-hits"
    )
    score_thresholds = initial_hits.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score").cast("double")).alias("floor")
    )

    stride = math.ceil(n_shards / MAX_LENGTH_MARKS)
    boundaries = (
        ranked.filter(F.col("place") % (stride * shard_rows) == 0)
        .select("norm")
        .collect()
    )
    feasible_norms = F.filter(
        F.lit([boundary.norm * (1 + _SLACK) for boundary in boundaries]),
        lambda max_norm: max_norm * F.col("norm") >= F.col("floor"),
    )
    remaining_probes = (
        queries.join(score_thresholds, "vec_id", "left")
        .fillna({"floor": -math.inf})
        .withColumn(
            "last", F.least(F.size(feasible_norms) * stride, F.lit(n_shards)) - 1
        )
        .filter("last >= 1")
        .withColumn("shard", F.explode(F.sequence(F.lit(1), "last")))
    )
    remaining_hits = search(
        shards.filter("shard > 0"), remaining_probes, n_shards=n_shards - 1
    )
    return merge_top_k_hits(initial_hits.union(remaining_hits), k)


def _embedding_norm() -> Column:
    return F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))


def _scan(
    candidates: pa.Table, queries: pa.Table, width: int, k: int, dtype
) -> pa.Table:
    candidates = candidates.sort_by([("norm", "descending"), ("vec_id", "ascending")])
    norms = candidates["norm"].to_numpy()
    query_norms = queries["norm"].to_numpy()
    if (
        dtype is np.int64
        and norms.max(initial=0) * query_norms.max(initial=0) >= 2.0**63
    ):
        raise OverflowError("these vectors are too long for 64-bit inner products")
    top_k = TopKCandidates(queries, candidates, width, k, dtype)
    top_k.floors[:] = queries["floor"].to_numpy()
    unit_vectors = top_k.vectors / np.where(norms, norms, 1)[:, None]
    unit_queries = top_k.queries / np.where(query_norms, query_norms, 1)[:, None]

    for bucket in bucket_by_norm(norms):
        local_thresholds = _min_required_cosine(
            top_k.floors, query_norms * norms[bucket.start]
        )
        active = np.flatnonzero(local_thresholds <= 1)
        if not len(active):
            break
        active_queries = unit_queries[active]
        bucket_vectors = unit_vectors[bucket]
        min_cosines = _min_required_cosine(
            top_k.floors[active, None], np.outer(query_norms[active], norms[bucket])
        )
        candidate_mask = min_cosines <= 1
        prune_by_coords = should_prune_by_coordinates(
            active_queries, local_thresholds[active]
        )
        candidate_mask[prune_by_coords] = within_coordinate_bounds(
            active_queries[prune_by_coords],
            local_thresholds[active][prune_by_coords],
            bucket_vectors,
        )
        if candidate_mask.mean() > _DENSE_SHARE:
            candidate_mask &= active_queries @ bucket_vectors.T >= min_cosines
        rows, columns = np.nonzero(candidate_mask)
        top_k.offer(active[rows], bucket.start + columns)
    return top_k.hits()


def bucket_by_norm(norms: np.ndarray) -> Iterator[slice]:
    """Split descending norms into small buckets within ``BUCKET_LENGTH_RATIO`` of their maximum."""
    start, negated_norms = 0, -norms
    while start < len(norms):
        end = np.searchsorted(
            negated_norms, -BUCKET_LENGTH_RATIO * norms[start], side="right"
        )
        # Keep early buckets small, because almost all of their vectors have to be verified.
        size = np.clip(
            end - start, MIN_BUCKET_ROWS, min(BUCKET_ROWS, MIN_BUCKET_ROWS + start)
        )
        yield slice(start, start + size)
        start += size


def _min_required_cosine(
    score_thresholds: np.ndarray, norm_products: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity needed to reach each score threshold, given the norm product."""
    with np.errstate(over="ignore"):
        return (
            score_thresholds / np.maximum(norm_products, np.finfo(float).tiny) - _SLACK
        )


def should_prune_by_coordinates(
    unit_queries: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Choose coordinate pruning where the largest coordinate alone rules out the opposite sign."""
    return (cosines > 0) & (
        np.abs(unit_queries).max(axis=1) ** 2 + np.maximum(cosines, 0) ** 2 > 1
    )


def within_coordinate_bounds(
    unit_queries: np.ndarray, cosines: np.ndarray, unit_vectors: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``unit_vectors`` that could meet each query's cosine threshold.

    Checks each query's largest coordinates. If a vector is within some angle of a query, their
    angles to any axis differ by at most that angle.
    """
    max_angle = np.arccos(cosines)[:, None]
    feasible = np.ones((len(unit_queries), len(unit_vectors)), bool)
    for axes in np.argsort(-np.abs(unit_queries), axis=1).T[:FOCUS_COORDINATES]:
        axis_angle = np.arccos(
            np.take_along_axis(unit_queries, axes[:, None], axis=1).clip(-1, 1)
        )
        coordinates = unit_vectors.T[axes]
        feasible &= (
            coordinates >= np.cos(np.minimum(axis_angle + max_angle, np.pi)) - _SLACK
        )
        feasible &= (
            coordinates <= np.cos(np.maximum(axis_angle - max_angle, 0)) + _SLACK
        )
    return feasible
