"""Distributed least squares using tall-and-skinny QR (Demmel et al., 2012).

The input has columns ``group``, ``z`` (the features followed by the label) and ``n`` (the number of
observations the row represents). Any block of a group's rows can be replaced by the R factor of its
QR decomposition without changing the solution. R has at most as many rows as ``z`` has elements, so
it acts as a partial aggregate: tasks reduce their rows locally, and a group of any size is shuffled
as a few small blocks. Unlike the normal equations, this does not square the condition number, so
linearly dependent features can be distinguished from merely correlated ones.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ROWS_SCHEMA = "group bigint, n bigint, z array<double>"
SOLUTION_SCHEMA = "group bigint, n_rows bigint, weights array<double>"

# With columns scaled to unit norm, a singular value ratio below this counts as rank deficiency.
RANK_TOLERANCE = 1e-11
MAX_FAN_IN = 256


def compress_blocks(rows: DataFrame) -> DataFrame:
    """Compress the input to at most a few hundred blocks per group.

    If there are too many input partitions for that, their blocks are merged by tree reduction.
    """
    compressed = rows.select("group", "n", "z").mapInArrow(
        _compress_partition, ROWS_SCHEMA
    )
    n_blocks = n_tasks = rows.rdd.getNumPartitions()
    while n_blocks > MAX_FAN_IN:
        n_blocks = math.ceil(n_blocks / MAX_FAN_IN)
        salted = compressed.withColumn("salt", F.spark_partition_id() % n_blocks)
        shuffled = salted.repartition(n_tasks, "group", "salt").sortWithinPartitions(
            "group"
        )
        compressed = shuffled.mapInArrow(_compress_partition, ROWS_SCHEMA)
    return compressed


def merge(compressed: DataFrame) -> DataFrame:
    """Merge each group's compressed blocks into a single block."""
    return _partition_by_group(compressed).mapInArrow(_compress_partition, ROWS_SCHEMA)


def solve(compressed: DataFrame) -> DataFrame:
    """Return each group's ``n_rows`` and ``weights`` (null if there is no unique solution)."""
    return _partition_by_group(compressed).mapInArrow(_solve_partition, SOLUTION_SCHEMA)


def cross_products(rows: DataFrame) -> DataFrame:
    """Return the Gram matrix, the sum of ``z[i] * z[j]`` over all rows, as ``i, j, v`` entries."""
    partial_sums = rows.select("z").mapInArrow(
        _sum_products, "i int, sums array<double>"
    )
    entries = partial_sums.select("i", F.posexplode("sums").alias("j", "v"))
    return entries.groupBy("i", "j").agg(F.sum("v").alias("v"))


def _partition_by_group(rows: DataFrame) -> DataFrame:
    return rows.repartition("group").sortWithinPartitions("group")


def _as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["z"].flatten().to_numpy().reshape(len(batch), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _compress_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sort by group and replace each group that has more rows than columns with its R factor."""
    batch = batch.sort_by("group")
    groups = batch["group"].to_numpy()
    counts = np.array(batch["n"])
    z = _as_matrix(batch).copy()
    width = z.shape[1]
    mask = np.ones(len(batch), bool)
    _, starts, sizes = np.unique(groups, return_index=True, return_counts=True)
    for start, size in zip(starts[sizes > width], sizes[sizes > width]):
        end = start + size
        z[start : start + width] = np.linalg.qr(z[start:end], mode="r")
        counts[start], counts[start + 1 : end] = counts[start:end].sum(), 0
        mask[start + width : end] = False
    return pa.record_batch(
        [groups[mask], counts[mask], _to_list_array(z[mask])], ["group", "n", "z"]
    )


def _compress_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress batches into a buffer, flushing it when large; small groups pass through."""
    buffer = []
    for batch in filter(len, batches):
        buffer = [_compress_batch(pa.concat_batches([*buffer, _compress_batch(batch)]))]
        if len(buffer[0]) > 4 * len(batch):
            yield buffer.pop()
    yield from buffer


def _solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve sorted groups, deferring each batch's last group as it may span the next batch."""
    pending = []
    for batch in filter(len, batches):
        rows = _compress_batch(pa.concat_batches([*pending, _compress_batch(batch)]))
        groups = rows["group"].to_numpy()
        last_group_start = np.searchsorted(groups, groups[-1])
        pending = [rows.slice(last_group_start)]
        if last_group_start:
            yield _solve_batch(rows.slice(0, last_group_start))
    yield from map(_solve_batch, pending)


def _solve_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    groups, starts = np.unique(rows["group"].to_numpy(), return_index=True)
    weights = [
        _solve_if_full_rank(block) for block in np.split(_as_matrix(rows), starts[1:])
    ]
    return pa.record_batch(
        {
            "group": groups,
            "n_rows": np.add.reduceat(rows["n"].to_numpy(), starts),
            "weights": pa.array(weights, pa.list_(pa.float64())),
        }
    )


def _solve_if_full_rank(block: np.ndarray) -> np.ndarray | None:
    features, labels = block[:, :-1], block[:, -1]
    norms = np.linalg.norm(features, axis=0)
    if not (norms.all() and np.isfinite(norms).all() and np.isfinite(labels).all()):
        return None
    scaled_weights, _, rank, _ = np.linalg.lstsq(
        features / norms, labels, rcond=RANK_TOLERANCE
    )
    return scaled_weights / norms if rank == len(norms) else None


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gram = sum(z.T @ z for z in map(_as_matrix, filter(len, batches)))
    if isinstance(gram, np.ndarray):
        row_indices = np.arange(len(gram), dtype=np.int32)
        yield pa.record_batch({"i": row_indices, "sums": _to_list_array(gram)})
