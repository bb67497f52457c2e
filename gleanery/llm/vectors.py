"""Shared vector search utilities: input cleaning, bounded-size tiling and running top-k results.

Neither the queries nor the candidates are broadcast, since both grow with the data. Candidates are
partitioned into shards and queries into blocks. Each task scans one tile, a (shard, block) pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.ordering import top_per_group
from gleanery.scratch import stage_with_metrics

SHARD_ROWS = 16_384
BLOCK_ROWS = 4_096
MAX_TASKS = 200_000
_VALUES_PER_STEP = 1 << 20


class VectorTable(NamedTuple):
    """Staged ``vec_id`` and ``embedding`` rows, with the row count and maximum dimension."""

    rows: DataFrame
    n_rows: int
    width: int


def is_finite(embedding: Column | str = "embedding") -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    return F.coalesce(F.forall(embedding, lambda x: F.abs(x) < math.inf), F.lit(False))


def stage_vectors(vectors: DataFrame) -> VectorTable:
    """Stage finite vectors with non-null ids, deduplicated to the greatest array per id."""
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite())
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    staged, metrics = stage_with_metrics(
        by_id.agg(F.max("embedding").alias("embedding")),
        "vectors",
        n_rows=F.count("*"),
        width=F.max(F.size("embedding")),
    )
    return VectorTable(staged, metrics["n_rows"], metrics["width"] or 1)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype=np.float64
) -> np.ndarray:
    """Stack vectors into a matrix with ``width`` columns, zero-padding or truncating as needed."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def scan_tiles(
    shards: DataFrame,
    visits: DataFrame,
    scan: Callable[[pa.Table, pa.Table], pa.Table],
    *,
    n_shards: int,
    n_queries: int,
    score_type: str,
) -> DataFrame:
    """Call ``scan(candidates, queries)`` for each shard and each block of queries routed to it.

    Both DataFrames have ``vec_id`` and ``shard``. The task count is based on the number of tiles,
    because their size in bytes is a poor estimate of compute cost.
    """
    n_blocks = max(1, math.ceil(n_queries / BLOCK_ROWS))
    n_tasks = min(MAX_TASKS, max(1, 2 * n_shards * n_blocks))

    def group_by_tile(df: DataFrame, block: Column):
        keyed = df.withColumn("block", block).withColumn(
            "shard", F.col("shard").cast("bigint")
        )
        return keyed.repartition(n_tasks, "shard", "block").groupBy("shard", "block")

    def scan_tile(candidates, queries):
        return scan(candidates, queries)

    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    query_block = F.pmod(F.hash("vec_id"), F.lit(n_blocks))
    cogrouped = group_by_tile(shards, all_blocks).cogroup(
        group_by_tile(visits, query_block)
    )
    return cogrouped.applyInArrow(
        scan_tile, f"query_id bigint, vec_id bigint, score {score_type}"
    )


def merge_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge per-tile hits into the top ``k`` for each query, breaking ties by ascending id."""
    top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


class TopKCandidates:
    """Tracks the top ``k`` candidates for each query in a tile, by exact inner product.

    ``floors`` holds the minimum score needed to enter each query's top ``k``. Products are summed
    from left to right, so that a score does not depend on the tile that computed it.
    """

    def __init__(
        self, queries: pa.Table, candidates: pa.Table, width: int, k: int, dtype
    ):
        self.query_ids = queries["vec_id"].to_numpy()
        self.ids = candidates["vec_id"].to_numpy()
        self.queries = as_matrix(queries["embedding"], width, dtype)
        self.vectors = as_matrix(candidates["embedding"], width, dtype)
        self.floors = np.full(len(queries), -np.inf)
        self._k = k
        self._kept = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype))

    def offer(self, query_rows: np.ndarray, candidate_rows: np.ndarray) -> None:
        """Score pairs of row indices exactly and update the top ``k``, excluding self-matches."""
        if not len(query_rows):
            return
        batch_size = max(1, _VALUES_PER_STEP // self.vectors.shape[1])
        verified = [
            self._verify(
                query_rows[start : start + batch_size],
                candidate_rows[start : start + batch_size],
            )
            for start in range(0, len(query_rows), batch_size)
        ]
        rows, ids, scores = map(np.concatenate, zip(self._kept, *verified))
        order = np.lexsort((ids, -scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self.floors[rows[kth]] = scores[kth]
        self._kept = rows[top_k], ids[top_k], scores[top_k]

    def hits(self) -> pa.Table:
        rows, ids, scores = self._kept
        return pa.table(
            {"query_id": self.query_ids[rows], "vec_id": ids, "score": scores}
        )

    def _verify(
        self, query_rows: np.ndarray, candidate_rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        scores = np.cumsum(
            self.queries[query_rows] * self.vectors[candidate_rows], axis=1
        )[:, -1]
        ids = self.ids[candidate_rows]
        is_eligible = (scores >= self.floors[query_rows]) & (
            ids != self.query_ids[query_rows]
        )
        return query_rows[is_eligible], ids[is_eligible], scores[is_eligible]
