"""Distributed ranks, running sums and medians for groups that are too large for one task.

A window function sends an entire group to a single task. These operators instead range-partition the rows
into evenly sized partitions by sort order. Each partition is processed independently, and its results are
combined with single-row summaries of the preceding and following partitions.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marginbook.functions.columns import ColumnOrName
from marginbook.functions.money import add, total
from marginbook.operators.joins import join_lookup
from marginbook.sources.workspace import materialize


class RunningMeasure(NamedTuple):
    """A measure that depends on a row's position within its group.

    Attributes:
        within: Computes the measure within the row's own partition.
        summary: The per-partition aggregate shared with other partitions.
        carry: Computes a partition's carry-over value from the group's partition summaries.
        combine: Merges `within` and `carry` into the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[str, WindowSpec], Column]
    combine: Callable[[str, str], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def rank() -> RunningMeasure:
    """Build a rank measure: one plus the number of rows that sort strictly before the current row."""
    return RunningMeasure(
        F.rank().over,
        F.count("*"),
        lambda name, w: F.sum(name).over(_preceding_frame(w)),
        add,
    )


def sum_before(value_col: str, result_type: str) -> RunningMeasure:
    """Build a running sum that excludes the current row and is 0 for the first row."""

    def sum_over(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(_preceding_frame(window)).cast(result_type)

    return RunningMeasure(partial(sum_over, value_col), total(value_col), sum_over, add)


def group_sum(value_col: str, result_type: str) -> RunningMeasure:
    """Build a measure that sums a column over the row's entire group."""

    def sum_over(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(_unbounded_frame(window)).cast(result_type)

    return RunningMeasure(
        partial(sum_over, value_col),
        total(value_col),
        sum_over,
        lambda local, carry: F.coalesce(carry, local),
    )


def lag_value(value_col: str) -> RunningMeasure:
    """Build a measure for the previous row's value. The group must be sorted ascending by `value_col`."""
    return RunningMeasure(
        F.lag(value_col).over,
        F.max(value_col),
        lambda name, w: F.lag(name).over(w),
        F.coalesce,
    )


def lead_value(value_col: str) -> RunningMeasure:
    """Build a measure for the next row's value. The group must be sorted ascending by `value_col`."""
    return RunningMeasure(
        F.lead(value_col).over,
        F.min(value_col),
        lambda name, w: F.lead(name).over(w),
        F.coalesce,
    )


def with_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: RunningMeasure,
) -> DataFrame:
    """Add running measures per group of `keys`, or over all rows if `keys` is empty. Null is a valid key.

    Range boundaries come from sampling, so the partitions are materialized before use: a task retried after
    executor loss must see the same partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_all": F.lit(0), "_slice": F.spark_partition_id()}
        )
    )
    group_keys = list(keys) or ["_all"]
    local_window = Window.partitionBy("_slice", *group_keys).orderBy(*order_by)
    summary_window = Window.partitionBy(*group_keys).orderBy("_slice")
    carry_cols = {name: f"_carried_{name}" for name in measures}

    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    carry_df = (
        partitioned_df.groupBy("_slice", *group_keys)
        .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
        .select(
            "_slice",
            *group_keys,
            *(
                measure.carry(name, summary_window).alias(carry_cols[name])
                for name, measure in measures.items()
            ),
            F.count("*").over(_unbounded_frame(summary_window)).alias("_slices"),
        )
        .filter(F.col("_slices") > 1)
        .drop("_slices")
    )
    # Hash partitioning on `_slice` would assign several range partitions to some tasks and none to others.
    local_df = partitioned_df.repartitionById(
        len(partitioned_df.inputFiles()), "_slice"
    ).withColumns(
        {name: measure.within(local_window) for name, measure in measures.items()}
    )
    return join_lookup(
        local_df, F.broadcast(carry_df), ["_slice", *group_keys], null_keys_match=True
    ).select(
        *df.columns,
        *(
            measure.combine(name, carry_cols[name]).alias(name)
            for name, measure in measures.items()
        ),
    )


def exact_median(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    min_rows: int = 1,
) -> DataFrame:
    """Compute the exact median of a decimal column per group, weighting each value by `row_count`.

    An even count yields the mean of the two middle values, so the result has one more decimal place than the input.
    Groups with fewer than `min_rows` values are excluded.
    """
    cumulative_df = with_running_measures(
        counts.select(*keys, value_col, "row_count"),
        keys,
        [value_col],
        before=sum_before("row_count", "bigint"),
        size=group_sum("row_count", "bigint"),
    )
    spans_midpoint = F.col("size").between(
        F.col("before") * 2, (F.col("before") + F.col("row_count")) * 2
    )
    median = (F.min(value_col) + F.max(value_col)) * F.expr("0.5")
    return (
        cumulative_df.filter(spans_midpoint & (F.col("size") >= min_rows))
        .groupBy(*keys)
        .agg(median.alias(output_col))
    )
