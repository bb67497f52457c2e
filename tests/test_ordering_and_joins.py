from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gleanery import session
from gleanery.operators import ordering
from gleanery.operators.joins import skew_join
from gleanery.operators.ordering import (
    with_row_number,
    with_group_row_number,
    top_per_group,
)
from gleanery.session import overridden
from tests.support import collect_sorted_rows


@pytest.fixture
def skewed(spark, monkeypatch):
    """Yield a DataFrame where two hot keys each hold a third of the rows, exceeding the per-task limit."""
    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", 400)
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_TASK", 1)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        key_expr = "if(id % 3 > 0, -id % 3, id % 97) as key"
        yield spark.range(3000).selectExpr(key_expr, "hash(id) as value")


def add_row_numbers_by_key(df):
    return with_group_row_number(df, df.groupBy("key").count(), ["value"], "n")


def test_row_numbers_are_consecutive_across_range_partitions(skewed):
    numbered_df = with_row_number(skewed, [F.desc("value")], "n", start=5_000_000_000)
    values = sorted((row.value for row in skewed.collect()), reverse=True)
    assert collect_sorted_rows(numbered_df, "n", "value") == list(
        enumerate(values, 5_000_000_000)
    )


def test_row_number_handles_empty_input(skewed):
    assert with_row_number(skewed.filter("key = 1000"), ["value"], "n").collect() == []


def test_group_row_number_matches_window_function(skewed):
    window = Window.partitionBy("key")
    row_number = F.row_number().over(window.orderBy("value"))
    expected_df = skewed.select("*", row_number, F.count("*").over(window))
    assert collect_sorted_rows(add_row_numbers_by_key(skewed)) == collect_sorted_rows(
        expected_df
    )


def test_numbered_groups_are_written_in_order(skewed, tmp_path):
    add_row_numbers_by_key(skewed).write.parquet(f"{tmp_path}/out")
    part_files = sorted((tmp_path / "out").glob("part-*"))
    rows = [row for path in part_files for row in pq.read_table(path).to_pylist()]
    for _, group in groupby(rows, lambda row: row["key"]):
        group_rows = list(group)
        assert [row["n"] for row in group_rows] == list(
            range(1, group_rows[0]["count"] + 1)
        )


def test_top_per_group_fallback_matches_window_strategy(spark, skewed):
    window_rows = collect_sorted_rows(top_per_group(skewed, ["key"], ["value"], 25))
    with overridden(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 10}):
        assert (
            collect_sorted_rows(top_per_group(skewed, ["key"], ["value"], 25))
            == window_rows
        )


def test_skew_join_matches_inner_join_and_balances_key_skewed_on_both_sides(spark):
    left_df = spark.range(3000).selectExpr("if(id < 1000, 0, id % 500) as k", "id as a")
    right_df = spark.range(2000).selectExpr(
        "if(id < 700, 0, nullif(id % 600, 7)) as k", "id as b"
    )
    joined_df = skew_join(left_df, right_df, "k")

    checksum_exprs = [F.count("*"), F.sum(F.hash("k", "a", "b"))]
    assert (
        joined_df.agg(*checksum_exprs).first()
        == left_df.join(right_df, "k").agg(*checksum_exprs).first()
    )
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        spark.sparkContext.defaultParallelism < 4
        or max(partition_sizes) < sum(partition_sizes) / 2
    )
