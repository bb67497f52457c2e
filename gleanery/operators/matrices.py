"""Matrices in coordinate (COO) format ``i, j, v``. Indices are 0-based; missing entries are 0."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import bind_once
from gleanery.operators.ordering import with_row_number


class Shape(NamedTuple):
    rows: int
    cols: int

    def __str__(self) -> str:
        return f"{self.rows}x{self.cols}"


def select_matrix(entries: DataFrame, name: str) -> DataFrame:
    """Select one matrix by ``matrix_name`` from a table that holds several."""
    return entries.filter(F.col("matrix_name") == name).select("i", "j", "v")


def get_shape(matrix: DataFrame) -> Shape:
    """Infer the shape as the maximum row and column indices plus 1."""
    return Shape(*(dim or 0 for dim in matrix.agg(*_shape_aggregates()).first()))


def compare_shapes(entries: DataFrame) -> DataFrame:
    """Return both shapes and ``can_multiply`` for each ordered pair of named matrices.

    Entries are first aggregated to one numbered row per matrix. Pairs are then generated by
    exploding each row over all row numbers and self-joining.
    """
    shapes = with_row_number(
        entries.groupBy("matrix_name").agg(*_shape_aggregates()),
        ["matrix_name"],
        "number",
    )

    def prefix_columns(prefix: str) -> DataFrame:
        return shapes.toDF(
            f"{prefix}_name", f"{prefix}_rows", f"{prefix}_cols", "number"
        )

    row_numbers = F.explode(F.sequence(F.lit(1), F.lit(shapes.count())))
    pairs = (
        prefix_columns("left")
        .withColumn("number", row_numbers)
        .join(prefix_columns("right"), "number")
    )
    return pairs.select(
        "left_name",
        "right_name",
        "left_rows",
        "left_cols",
        "right_rows",
        "right_cols",
        (F.col("left_cols") == F.col("right_rows")).alias("can_multiply"),
    )


def transpose(matrix: DataFrame) -> DataFrame:
    return matrix.withColumns({"i": F.col("j"), "j": F.col("i")})


def to_rows(matrix: DataFrame) -> DataFrame:
    """Convert each non-empty row to a dense ``row_values`` array, padded to the matrix width."""

    def zeros(count: Column) -> Column:
        return F.array_repeat(F.lit(0.0), count.cast("int"))

    def fill_gaps(entries: Column) -> Column:
        def pad_entry(entry: Column, index: Column) -> Column:
            previous_j = F.coalesce(F.get(entries, index - 1)["j"], F.lit(-1))
            return F.concat(zeros(entry["j"] - previous_j - 1), F.array(entry["v"]))

        return F.flatten(F.transform(entries, pad_entry))

    rows = matrix.groupBy("i").agg(
        bind_once(F.sort_array(F.collect_list(F.struct("j", "v"))), fill_gaps).alias(
            "leading"
        )
    )
    width = matrix.agg(F.max("j") + 1).scalar()
    values = F.concat("leading", zeros(width - F.array_size("leading")))
    return rows.select("i", values.alias("row_values"))


def from_rows(df: DataFrame, index_col: str, values: Column | str) -> DataFrame:
    """Explode one array per row into ``i, j, v`` entries."""
    entries = df.select(
        F.col(index_col).alias("i"), F.posexplode(values).alias("j", "v")
    )
    return entries.withColumn("j", F.col("j").cast("bigint"))


def to_column_matrix(vector: DataFrame) -> DataFrame:
    """Convert a vector ``i, v`` to a single-column matrix."""
    return vector.select("i", F.lit(0).cast("bigint").alias("j"), "v")


def to_vector(matrix: DataFrame) -> DataFrame:
    """Convert a single-column matrix to a vector; an entry in any other column fails the job."""
    shape_error = F.raise_error("a vector needs a matrix of exactly one column")
    return matrix.select(
        "i", F.when(F.col("j") == 0, F.col("v")).otherwise(shape_error).alias("v")
    )


def union_matrices(matrices: Mapping[str, DataFrame]) -> DataFrame:
    """Union several matrices into one table, labelling each with its ``matrix_name``."""
    labelled = (
        df.select(F.lit(name).alias("matrix_name"), "*")
        for name, df in matrices.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def _shape_aggregates() -> list[Column]:
    return [(F.max("i") + 1).alias("rows"), (F.max("j") + 1).alias("cols")]
