"""Helpers for building small test tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.sources.tables import SCHEMAS


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples; ``schema`` is a table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def apply_column_function(spark, function, texts):
    """Apply a column function to each text and return the results keyed by input text."""
    df = create_df(spark, "value string", [(text,) for text in texts])
    return dict(df.select("value", function(df["value"])).collect())


def write_tables(data_dir, **tables):
    """Write every table in ``SCHEMAS`` as Parquet; those not in ``tables`` are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def read_part_files(directory):
    """Concatenate a directory's part files in filename order and decode them as text."""
    return b"".join(
        part.read_bytes() for part in sorted(Path(directory).glob("part-*"))
    ).decode()


def run_sql(sql, data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    cursor = connection.execute(sql)
    return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows(df, expected)


def assert_rows(df, expected):
    """Assert that rows match as multisets, with a tolerance for floating-point summation order."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def _sort_key(row):
    non_float_values = [value for value in row if not isinstance(value, float)]
    return [
        (type(value).__name__, 0 if value is None else value)
        for value in (*non_float_values, *row)
    ]
