"""Joins that measure their input to decide whether to broadcast or salt it.

Many-to-one lookups do not need these helpers: adaptive query execution (AQE) splits their skewed
partitions. However, AQE considers only input bytes, so it misses keys whose output explodes in a
many-to-many join. Use ``skew_join`` for those.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.scratch import stage_with_count, stage_with_metrics
from gleanery.session import partitions_for

MAX_BROADCAST_BYTES = 64 << 20
MAX_LITERAL_KEYS = 256
CELLS_PER_TASK = 8
_SHORT_LIST = 10
_ROW_OVERHEAD_BYTES = 96


def estimate_hash_table_bytes(text: str) -> Column:
    """Return an aggregate bounding the hash table size for narrow rows with column ``text``."""
    return F.coalesce(F.sum(F.octet_length(text) + _ROW_OVERHEAD_BYTES), F.lit(0))


def fits_broadcast(n_rows: int) -> bool:
    """Return whether ``n_rows`` rows of a few numeric columns fit the broadcast limit."""
    return n_rows * _ROW_OVERHEAD_BYTES <= MAX_BROADCAST_BYTES


def broadcast_if_small(narrow_df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a table of a few numeric columns if ``n_rows`` fits the limit."""
    return F.broadcast(narrow_df) if fits_broadcast(n_rows) else narrow_df


def stage_lookup(narrow_df: DataFrame, label: str) -> DataFrame:
    """Stage a lookup table for later joins, adding a broadcast hint if it is small enough."""
    return broadcast_if_small(*stage_with_count(narrow_df, label))


def aggregate_matching_keys(
    df: DataFrame, keys: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate the rows matching ``keys``; ``aggregate`` must group by at least the key columns.

    A small key set is broadcast to filter rows before the shuffle. A large one is joined after
    aggregating: an earlier shuffle join would send every row of a hot key to one task, and AQE
    does not split a join whose partitioning the next step reuses.
    """
    keys, n_keys = stage_with_count(keys, "wanted")
    if fits_broadcast(n_keys):
        return aggregate(df.join(F.broadcast(keys), keys.columns, "left_semi"))
    return aggregate(df).join(keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove the rows that match a row of ``keys`` on all of its columns."""
    return df.join(keys, keys.columns, "left_anti").select(*df.columns)


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to the ``key`` values in ``batch`` to reduce a downstream shuffle.

    The strategy depends on the size of the batch's keys. A few are pushed down as literals, which
    enables data skipping on a table sorted by the key. Larger sets use a broadcast semi-join. Above
    the broadcast limit the table is returned unfiltered, so callers must handle unmatched rows.
    """
    n_bytes, n_keys = batch.agg(estimate_hash_table_bytes(key), F.count(key)).first()
    if n_bytes > MAX_BROADCAST_BYTES:
        return table
    if n_keys > MAX_LITERAL_KEYS:
        return table.join(F.broadcast(batch.select(key)), key, "left_semi")
    keys = sorted({row[0] for row in batch.select(key).dropna().collect()})
    return table.filter(_pushdown_isin(F.col(key), keys) if keys else F.lit(False))


def _pushdown_isin(column: Column, values: list) -> Column:
    """Build an OR of short IN lists; for a long list, Parquet skips pages only by its range."""
    if len(values) <= _SHORT_LIST:
        return column.isin(values)
    middle = len(values) // 2
    return _pushdown_isin(column, values[:middle]) | _pushdown_isin(
        column, values[middle:]
    )


def skew_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join on ``key``, balancing the output across tasks.

    Both sides are counted per key first. A key with too many input and output rows is salted over
    a 2D grid: its left records are hashed to grid rows and replicated across the columns, and vice
    versa for its right records, so each match is produced in exactly one cell.
    """
    cost = (F.col("n_left") + 1.0) * (F.col("n_right") + 1.0)
    key_counts, metrics = stage_with_metrics(
        left.select(key, F.lit(True).alias("is_left"))
        .union(right.select(key, F.lit(False)))
        .groupBy(key)
        .agg(
            F.count_if("is_left").alias("n_left"),
            F.count_if(~F.col("is_left")).alias("n_right"),
        ),
        "key-counts",
        in_all=F.coalesce(F.sum(cost), F.lit(0)),
        most=F.max(cost),
    )
    n_tasks = partitions_for(left.sparkSession, int(metrics["in_all"]))
    cost_per_cell = metrics["in_all"] / (CELLS_PER_TASK * n_tasks)
    if n_tasks == 1 or metrics["most"] <= cost_per_cell:
        return left.repartition(n_tasks, key).join(right.repartition(n_tasks, key), key)

    # Each hot key costs more than one cell, so the cell count bounds the number of hot keys.
    hot_keys = key_counts.filter(cost > cost_per_cell)
    n_cells = F.ceil(cost / cost_per_cell)
    height = F.least(
        n_cells,
        F.ceil(F.sqrt(n_cells * (F.col("n_left") + 1) / (F.col("n_right") + 1))),
    )
    grids = F.broadcast(
        hot_keys.select(key, height, F.ceil(n_cells / height)).toDF(
            key, "_row", "_column"
        )
    )
    join_keys = [key, "_row", "_column"]
    salted_left = _salt_and_replicate(left, grids, key, "_row", "_column").repartition(
        n_tasks, *join_keys
    )
    salted_right = _salt_and_replicate(
        right, grids, key, "_column", "_row"
    ).repartition(n_tasks, *join_keys)
    return salted_left.join(salted_right, join_keys).drop("_row", "_column")


def _salt_and_replicate(
    df: DataFrame, grids: DataFrame, key: str, salt_col: str, replica_col: str
) -> DataFrame:
    def bucket_count(col_name: str) -> Column:
        return F.coalesce(col_name, F.lit(1))

    return df.join(grids, key, "left").select(
        *df.columns,
        F.pmod(F.xxhash64(*df.columns), bucket_count(salt_col)).alias(salt_col),
        F.explode(F.sequence(F.lit(0), bucket_count(replica_col) - 1)).alias(
            replica_col
        ),
    )
