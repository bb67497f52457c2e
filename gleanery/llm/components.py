"""Connected components for sparse graphs of near-duplicate pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.reachability import (
    contract_graph,
    resolve_roots,
    to_undirected_edges,
)
from gleanery.scratch import stage, stage_with_count

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``vertex, root`` for each endpoint in ``src, dst``; connected vertices share a root.

    The graph is contracted with joins, in a logarithmic number of passes, until the remaining
    edges fit in a single task.
    """
    root_mappings = []
    pairs, n_pairs = stage_with_count(to_undirected_edges(edges), "pairs")
    while n_pairs > edges_per_task:
        mapping, pairs, n_pairs = contract_graph(pairs, seed=len(root_mappings))
        root_mappings.append(mapping)
    root_mappings.append(
        stage(
            pairs.coalesce(1).mapInArrow(
                _compute_partition_roots, "vertex long, root long"
            ),
            "roots",
        )
    )
    return resolve_roots(root_mappings)


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vertices of an edge list and the smallest vertex id in each one's component."""
    vertices, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    roots = np.arange(len(vertices))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return vertices, vertices[roots]


def _compute_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        vertices, roots = local_connected_components(
            edges["src"].to_numpy(), edges["dst"].to_numpy()
        )
        yield pa.record_batch({"vertex": vertices, "root": roots})
