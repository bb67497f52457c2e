"""Row numbers, prefix sums and top-N without sending a table or large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.scratch import stage, stage_with_metrics
from gleanery.session import MIN_ROWS_PER_TASK, partitions_for

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def partition_row_index() -> Column:
    """Return the 0-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def with_row_number(
    df: DataFrame, order_by: SortOrder, name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` in the given order, which must have no ties.

    Each range partition is numbered locally, and only the partition sizes are collected. Range
    boundaries are sampled, so the rows are staged to keep the partitioning stable across passes.
    """
    position_cols = {"_range": F.spark_partition_id(), "_row": partition_row_index()}
    sorted_df = df.orderBy(*order_by).withColumns(position_cols)
    sorted_df, metrics = stage_with_metrics(
        sorted_df, "sorted", last_range=F.max("_range")
    )
    last_range = metrics["last_range"] or 0
    sizes = dict(sorted_df.groupBy("_range").count().collect()) if last_range else {}
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(last_range)), initial=start
    )
    row_number = F.lit(list(offsets))[F.col("_range")] + F.col("_row")
    return sorted_df.select(*df.columns, row_number.alias(name))


def with_prefix_sum(
    df: DataFrame, order_by: SortOrder, value_col: str, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col``, collecting only one sum per partition."""
    sorted_df = df.orderBy(*order_by).withColumn("_range", F.spark_partition_id())
    sorted_df, metrics = stage_with_metrics(
        sorted_df, "sorted", last_range=F.max("_range")
    )
    last_range = metrics["last_range"] or 0
    sums = (
        dict(sorted_df.groupBy("_range").sum(value_col).collect()) if last_range else {}
    )
    offsets = accumulate((sums.get(index, 0) for index in range(last_range)), initial=0)
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(*order_by)
    ) - F.col(value_col)
    prefix_sum = F.lit(list(offsets))[F.col("_range")] + local_sum
    return sorted_df.select(*df.columns, prefix_sum.alias(name))


def with_group_row_number(
    df: DataFrame, sizes: DataFrame, order_by: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number within each group, and the group size.

    ``sizes`` has one row per group of ``df``: its non-null keys followed by its size. Groups that
    fit in one task are numbered with a window function, and larger ones with a range-partitioned
    sort across tasks. In both cases the output is sorted within each group.
    """
    *keys, size_col = sizes.columns

    def number_with_window(input_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        row_number = F.row_number().over(window).cast("bigint")
        numbered = input_df.withColumns(
            {name: row_number, size_col: F.count("*").over(full_window)}
        )
        return numbered.sortWithinPartitions(*keys, *order_by)

    size = F.col(size_col)
    sizes, metrics = stage_with_metrics(
        sizes, "sizes", n_rows=F.sum(size), largest=F.max(size)
    )
    n_rows = metrics["n_rows"] or 0
    threshold = max(
        n_rows // (2 * partitions_for(df.sparkSession, n_rows)), MIN_ROWS_PER_TASK
    )
    if not n_rows or metrics["largest"] <= threshold:
        return number_with_window(df)

    # Each large group exceeds half a task's rows, which bounds this window and the broadcasts.
    group_offset = F.sum(size).over(Window.orderBy(*keys)) - size
    large_groups = F.broadcast(
        sizes.filter(size > threshold).withColumn("_before", group_offset)
    )
    range_numbered = (
        with_row_number(
            df.join(large_groups, keys, "left_semi"), [*keys, *order_by], "_number"
        )
        .join(large_groups, keys)
        .orderBy("_number")
        .select(
            *df.columns, (F.col("_number") - F.col("_before")).alias(name), size_col
        )
    )
    return range_numbered.unionByName(
        number_with_window(df.join(large_groups, keys, "left_anti"))
    )


def top_rows(df: DataFrame, order_by: SortOrder, count: int) -> DataFrame:
    """Return the top ``count`` rows, ranked in ``place``; each task emits only its local top-N."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, ranked in ``place``.

    Spark applies the group limit before the shuffle only for counts up to a configured threshold.
    Above it a window would receive entire groups, so large groups use a range sort instead.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if count <= int(threshold):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("place", row_number).filter(F.col("place") <= count)
    staged = stage(df, "groups")
    numbered = with_group_row_number(
        staged, staged.groupBy(*keys).count(), order_by, "place"
    )
    top_df = numbered.filter(F.col("place") <= count)
    return top_df.select(*df.columns, F.col("place").cast("int"))
