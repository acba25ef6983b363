"""Lags and running totals over groups that may be too large for one task.

A plain window sends a whole group to one task. Here rows are range-partitioned by the group and
sort keys, which splits a large group across partitions regardless of its value distribution. Each
partition is scanned independently, then combined with the group's carry from earlier partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanetally.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A value with its window function, per-partition aggregate and pairwise merge function."""

    value: Column
    along: Callable[[Column], Column]
    of_slice: Column
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, F.sum(value), lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_max(value: Column) -> RunningAggregate:
    """Take the maximum ``value`` over the preceding rows; null for the first row."""
    return RunningAggregate(value, F.max, F.max(value), F.greatest)


def previous(value: Column, order_by: Sequence[str]) -> RunningAggregate:
    """Lag a non-null ``value`` by one row in ascending ``order_by``; null for the first row."""
    last_value = F.max_by(value, F.struct(*order_by))
    return RunningAggregate(
        value, F.last, last_value, lambda earlier, later: F.coalesce(later, earlier)
    )


def assign_range_partitions(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``df`` and add the partition ID as ``_slice`` for ``add_running_aggregates``.

    Range bounds are sampled, so the result is materialized to give all consumers the same IDs.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by)
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))


def assign_batches(
    df: DataFrame, order_by: str, batch_size: int, weight: Column
) -> DataFrame:
    """Add a zero-based ``batch`` number that increments every ``batch_size`` of total weight."""
    partitioned = assign_range_partitions(
        df.withColumn("_all", F.lit(0)), ["_all"], [order_by]
    )
    with_offsets = add_running_aggregates(
        partitioned, ["_all"], [order_by], _before=running_sum(weight)
    )
    return with_offsets.select(
        *df.columns, F.expr(f"_before DIV {batch_size}").alias("batch")
    )


def add_running_aggregates(
    partitioned: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows of each row's group."""
    df = partitioned.withColumn("_group", F.struct(*group_by))
    local_window = _preceding_rows_frame(
        Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    )
    carry = F.broadcast(_compute_partition_carry(df, aggregates))
    result_columns = {
        name: agg.merge(
            F.col("_carried")[name], agg.along(agg.value).over(local_window)
        )
        for name, agg in aggregates.items()
    }
    joined = df.join(carry, ["_slice", "_group"], "left")
    return joined.withColumns(result_columns).drop("_group", "_carried")


def _compute_partition_carry(
    df: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the aggregates that each group carries over from earlier partitions.

    Only a partition's first and last groups can span partitions, so the result has at most two
    rows per shuffle partition and is safe to broadcast.
    """
    boundary_groups = df.groupBy("_slice").agg(
        F.array(F.min("_group"), F.max("_group")).alias("groups")
    )
    boundary_groups = boundary_groups.select(
        "_slice", F.explode("groups").alias("_group")
    )
    partial_aggregates = (
        df.join(F.broadcast(boundary_groups), ["_slice", "_group"], "left_semi")
        .groupBy("_slice", "_group")
        .agg(*(agg.of_slice.alias(name) for name, agg in aggregates.items()))
    )
    carry_window = _preceding_rows_frame(Window.partitionBy("_group").orderBy("_slice"))
    carry_columns = (
        agg.along(F.col(name)).over(carry_window).alias(name)
        for name, agg in aggregates.items()
    )
    return partial_aggregates.select(
        "_slice", "_group", F.struct(*carry_columns).alias("_carried")
    )


def _preceding_rows_frame(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)
