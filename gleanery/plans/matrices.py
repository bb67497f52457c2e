"""Queries on the matrices in ``matrix_cells``: the dense ``A`` and ``B`` and the sparse ``S``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators import matrices
from gleanery.operators.matrices import Shape
from gleanery.operators.matrix_product import multiply_dense, multiply_sparse
from gleanery.operators.synthetic import RandomMatrix, random_product, random_row
from gleanery.sources.tables import read_repartitioned, read_table

# The bounds and seeds of the two random operands.
LEFT_DRAWS = {"low": 0.0, "high": 10.0, "seed": 92133}
RIGHT_DRAWS = {"low": -2.0, "high": 2.0, "seed": 23921}


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shapes of each ordered pair of matrices and whether they can be multiplied."""
    return matrices.compare_shapes(_read_cells(spark, data_dir))


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matrix, transposed."""
    return matrices.transpose(_read_cells(spark, data_dir))


def matrix_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the dense matrices to one array per row."""
    return matrices.union_matrices(
        {name: matrices.to_rows(_read_matrix(spark, data_dir, name)) for name in "AB"}
    )


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the matrix product of ``A`` and ``B``."""
    return multiply_dense(
        _read_matrix(spark, data_dir, "A"), _read_matrix(spark, data_dir, "B")
    )


def sparse_matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply ``S`` by itself and return a sparse result."""
    return multiply_sparse(
        _read_matrix(spark, data_dir, "S"), _read_matrix(spark, data_dir, "S")
    )


def seeded_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate seeded random matrices shaped like ``A`` and ``B``, and their product ``C``."""

    def count_distinct_indices(name: str, index_column: str) -> Column:
        return F.count_distinct(
            F.when(F.col("matrix_name") == name, F.col(index_column))
        )

    dense = _read_cells(spark, data_dir).filter(F.col("matrix_name").isin("A", "B"))
    m, n, p = dense.agg(
        count_distinct_indices("A", "i"),
        count_distinct_indices("A", "j"),
        count_distinct_indices("B", "j"),
    ).first()
    left = RandomMatrix(Shape(m, n), **LEFT_DRAWS)
    right = RandomMatrix(Shape(n, p), **RIGHT_DRAWS)
    return random_product(spark, left, right)


def matrix_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible random feature matrix with one row per ``regression_rows`` row."""
    rows = read_repartitioned(spark, data_dir, "regression_rows", "row_id")
    return matrices.from_rows(rows, "row_id", random_row(F.col("row_id")))


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_cells")


def _read_matrix(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return matrices.select_matrix(_read_cells(spark, data_dir), name)
