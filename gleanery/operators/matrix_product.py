"""Matrix multiplication: tiled for dense operands and join-based for sparse ones."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import skew_join
from gleanery.operators.matrices import Shape, get_shape, transpose
from gleanery.session import run_concurrently
from gleanery.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_TILE = 256
MAX_TILE = 1024
TILES_PER_PANEL = 16
MAX_TASKS = 100_000


class ShapeMismatchError(ValueError):
    """The left operand's column count does not match the right operand's row count."""


def multiply_dense(
    left: DataFrame,
    right: DataFrame,
    shapes: tuple[Shape, Shape] | None = None,
    tile: int | None = None,
) -> DataFrame:
    """Return a product entry for every non-empty row of ``left`` and column of ``right``.

    Joining entries would create a row per scalar multiplication. Instead, both operands are packed
    into square tiles, which are replicated to the output tiles that need them and multiplied with
    BLAS. A long inner dimension is split into panels whose partial products are summed, so task
    memory is bounded for any shape. Passing ``shapes`` saves a pass over the operands.
    """
    spark = left.sparkSession
    left_shape, right_shape = shapes or run_concurrently(
        spark, lambda: get_shape(left), lambda: get_shape(right)
    )
    if left_shape.cols != right_shape.rows:
        raise ShapeMismatchError(
            f"cannot multiply a {left_shape} by a {right_shape} matrix"
        )

    n_cores = spark.sparkContext.defaultParallelism
    target_tile_size = math.isqrt(left_shape.rows * right_shape.cols // n_cores)
    tile = tile or min(max(target_tile_size, MIN_TILE), MAX_TILE)
    n_tile_rows = math.ceil(left_shape.rows / tile)
    n_tile_cols = math.ceil(right_shape.cols / tile)
    n_panels = math.ceil(left_shape.cols / (tile * TILES_PER_PANEL))
    n_tasks = min(max(n_tile_rows * n_tile_cols * n_panels, 1), MAX_TASKS)

    def replicate_tiles(matrix: DataFrame, is_left: bool) -> DataFrame:
        index_col, replica_col = (
            ("tile_row", "tile_col") if is_left else ("tile_col", "tile_row")
        )
        entries = matrix.select("i", "j", "v")
        if n_panels > 1:
            # Add zeros to the first panel so row/column pairs with no shared panel are emitted.
            entries = entries.union(entries.selectExpr("i", "0L", "0D").distinct())
        return _pack_tiles(entries, tile).selectExpr(
            f"band as {index_col}",
            f"explode(sequence(0L, {(n_tile_cols if is_left else n_tile_rows) - 1}L)) as {replica_col}",
            f"step div {TILES_PER_PANEL} as panel",
            f"{is_left} as is_left",
            "step",
            "offsets",
            "values",
        )

    def multiply_panel(tiles: pa.Table) -> pa.Table:
        return _multiply_tiles(tiles, tile)

    # Panels are few and equally costly, so assign them round-robin rather than by hash.
    task_expr = (
        f"((tile_row * {n_tile_cols} + tile_col) * {n_panels} + panel) % {n_tasks}"
    )
    products = (
        replicate_tiles(left, True)
        .unionByName(replicate_tiles(transpose(right), False))
        .withColumn("task", F.expr(task_expr).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "tile_row", "tile_col", "panel")
        .applyInArrow(multiply_panel, "i bigint, j bigint, v double")
    )
    return (
        products
        if n_panels <= 1
        else products.groupBy("i", "j").agg(F.sum("v").alias("v"))
    )


def multiply_sparse(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return only the product entries to which a pair of stored entries contributes."""
    pairs = skew_join(
        left.selectExpr("i", "j as k", "v as left_v"),
        right.selectExpr("i as k", "j", "v as right_v"),
        "k",
    )
    return pairs.groupBy("i", "j").agg(
        F.sum(F.col("left_v") * F.col("right_v")).alias("v")
    )


def _pack_tiles(matrix: DataFrame, tile: int) -> DataFrame:
    """Group entries by tile; ``band`` is the tile's row index and ``step`` its column index."""
    indexed = matrix.selectExpr(
        f"i div {tile} as band",
        f"j div {tile} as step",
        f"cast(i % {tile} * {tile} + j % {tile} as int) as offset",
        "coalesce(v, 0D) as v",
    )
    return indexed.groupBy("band", "step").agg(
        F.collect_list("offset").alias("offsets"), F.collect_list("v").alias("values")
    )


def _multiply_tiles(tiles: pa.Table, tile: int) -> pa.Table:
    """Sum the products of the left and transposed right tiles with the same ``step``."""
    dense = {}
    row_masks = {True: np.zeros(tile, bool), False: np.zeros(tile, bool)}
    for row, key in enumerate(
        zip(tiles["is_left"].to_pylist(), tiles["step"].to_pylist())
    ):
        offsets = tiles["offsets"][row].values.to_numpy()
        values = tiles["values"][row].values.to_numpy()
        dense[key] = np.bincount(offsets, values, tile * tile).reshape(tile, tile)
        row_masks[key[0]][offsets // tile] = True

    product = np.zeros((tile, tile))
    for is_left, step in dense:
        if is_left and (False, step) in dense:
            product += dense[True, step] @ dense[False, step].T

    rows, cols = np.nonzero(np.outer(row_masks[True], row_masks[False]))
    row_start = tiles["tile_row"][0].as_py() * tile
    col_start = tiles["tile_col"][0].as_py() * tile
    return pa.table(
        {"i": row_start + rows, "j": col_start + cols, "v": product[rows, cols]}
    )
