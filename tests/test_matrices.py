import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gleanery.operators import matrices, synthetic
from gleanery.operators.matrices import Shape
from gleanery.operators.matrix_product import (
    ShapeMismatchError,
    multiply_dense,
    multiply_sparse,
)
from gleanery.plans import matrices as plans
from tests.support import assert_rows, create_df, collect_sorted_rows

CELLS_SCHEMA = "i bigint, j bigint, v double"


def array_to_cells(array):
    return [(int(i), int(j), float(array[i, j])) for i, j in zip(*np.nonzero(array))]


def cells_to_array(cells_df):
    return cells_df.toPandas().pivot(index="i", columns="j", values="v").to_numpy()


@pytest.mark.parametrize(("inner", "tile"), [(23, None), (23, 4), (150, 3)])
def test_dense_product_matches_numpy_for_any_tiling(spark, inner, tile):
    rng = np.random.default_rng(6)
    left = rng.normal(size=(10, inner))
    right = rng.normal(size=(inner, 7))
    left[rng.random(left.shape) < 0.1] = 0
    operands = (
        create_df(spark, CELLS_SCHEMA, array_to_cells(array)) for array in (left, right)
    )
    assert_rows(multiply_dense(*operands, tile=tile), array_to_cells(left @ right))


@pytest.mark.parametrize("tile", [None, 2])
def test_dense_product_keeps_zeros_and_skips_empty_rows(spark, tile):
    left_df = create_df(spark, CELLS_SCHEMA, [(0, 0, 2.0), (5, 99, 3.0)])
    right_df = create_df(spark, CELLS_SCHEMA, [(0, 1, 4.0), (99, 6, 5.0), (50, 3, 0.0)])
    expected = [
        (0, 1, 8.0),
        (0, 3, 0.0),
        (0, 6, 0.0),
        (5, 1, 0.0),
        (5, 3, 0.0),
        (5, 6, 15.0),
    ]
    assert collect_sorted_rows(multiply_dense(left_df, right_df, tile=tile)) == expected


def test_shape_mismatch_error_reports_both_shapes(spark):
    matrix_df = create_df(spark, CELLS_SCHEMA, [(1, 2, 1.0)])
    with pytest.raises(ShapeMismatchError, match="2x3 by a 2x3"):
        multiply_dense(matrix_df, matrix_df)


def test_sparse_product_keeps_explicit_zero_when_terms_cancel(spark):
    left_df = create_df(
        spark, CELLS_SCHEMA, [(0, 1, 1.0), (0, 10**12, -1.0), (3, 4, 1.0)]
    )
    right_df = create_df(spark, CELLS_SCHEMA, [(1, 7, 2.0), (10**12, 7, 2.0)])
    assert collect_sorted_rows(multiply_sparse(left_df, right_df)) == [(0, 7, 0.0)]


def test_rows_are_zero_padded_and_round_trip_to_cells(spark):
    cells = [(0, 1, 2.0), (0, 3, 4.0), (2, 0, 1.0)]
    rows_df = matrices.to_rows(create_df(spark, CELLS_SCHEMA, cells))
    assert collect_sorted_rows(rows_df) == [
        (0, [0.0, 2.0, 0.0, 4.0]),
        (2, [1.0, 0.0, 0.0, 0.0]),
    ]
    assert (
        collect_sorted_rows(
            matrices.from_rows(rows_df, "i", "row_values").where("v != 0")
        )
        == cells
    )


def test_to_vector_requires_single_column_matrix(spark):
    vector_df = create_df(spark, "i bigint, v double", [(0, 1.5), (1, 2.5)])
    column_matrix_df = matrices.to_column_matrix(vector_df)
    assert collect_sorted_rows(
        matrices.to_vector(column_matrix_df)
    ) == collect_sorted_rows(vector_df)
    with pytest.raises(PySparkException, match="exactly one column"):
        matrices.to_vector(matrices.transpose(column_matrix_df)).collect()


def test_random_values_depend_on_seed_not_partitioning(spark):
    expected = collect_sorted_rows(
        synthetic.RandomMatrix(Shape(20, 3), -1.0, 5.0, seed=7).cells(spark)
    )
    ids_df = spark.range(20).repartition(5)
    row_exprs = (
        synthetic.random_row(F.col("id"), 3, -1.0, 5.0, seed) for seed in (7, 8)
    )
    same_seed_cells, other_seed_cells = (
        collect_sorted_rows(matrices.from_rows(ids_df, "id", expr))
        for expr in row_exprs
    )
    assert same_seed_cells == expected
    assert not {cell[2] for cell in other_seed_cells} & {cell[2] for cell in expected}


def test_generated_values_are_uniform_and_independent(spark, data_dir):
    values = cells_to_array(plans.matrix_generate(spark, data_dir))
    sampling_error = len(values) ** -0.5
    assert values.shape[1] == 30
    assert abs(values.mean(axis=0) - 0.5).max() < 1.5 * sampling_error
    assert (
        abs(np.histogram(values, 10, (0, 1))[0] / values.size - 0.1).max()
        < 0.3 * sampling_error
    )
    assert abs(np.corrcoef(values.T) - np.eye(30)).max() < 6 * sampling_error


def test_seeded_matrix_product_matches_numpy(spark, data_dir):
    cells_df = plans.seeded_matrix_product(spark, data_dir)
    a, b, c = (cells_to_array(matrices.select_matrix(cells_df, name)) for name in "ABC")
    np.testing.assert_allclose(c, a @ b, atol=1e-9)
    for values, low, high in ((a, 0, 10), (b, -2, 2)):
        assert low <= values.min() and values.max() < high
        assert (
            abs(values.mean() - (low + high) / 2)
            < 1.5 * (high - low) / values.size**0.5
        )
