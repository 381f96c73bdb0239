"""Exact window functions over groups that may be too large for one task.

``Window.partitionBy(group)`` processes each group in a single task, which works for one employee's
months but not for all branches of the company. This module range-partitions rows into evenly sized
slices and evaluates the window per slice. Only a slice's first and last groups can span a slice
boundary, so cross-slice corrections need at most two rows per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    first,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from coverledger.functions.columns import ColumnOrName, as_column
from coverledger.functions.money import add_known
from coverledger.operators.sizing import shuffle_partitions
from coverledger.storage import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class SlicedFunction:
    """A window function decomposed for per-slice evaluation."""

    within_slice: Callable[[WindowSpec], Column]
    """Computes the local result, as if the slice contained the entire group."""
    summary: Callable[[WindowSpec], Column]
    """Computes the group's partial aggregate in this slice, for use by other slices."""
    carried: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over value from the summaries of the group's slices."""
    combine: Callable[[Column, Column], Column]
    """Merges the local result and the carry-over value (null if none) into the final result."""


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: ColumnOrName) -> SlicedFunction:
    """Sum from the group's first row through the current row."""
    return SlicedFunction(
        within_slice=lambda window: F.sum(value).over(_running_frame(window)),
        summary=lambda window: F.sum(value).over(_unbounded_frame(window)),
        carried=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=add_known,
    )


def group_sum(value: ColumnOrName) -> SlicedFunction:
    """Sum over the whole group."""
    return SlicedFunction(
        within_slice=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda window: F.sum(value).over(_unbounded_frame(window)),
        carried=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda local, carried: coalesce(carried, local),
    )


def row_number() -> SlicedFunction:
    """Compute the 1-based row number within the group as a 64-bit integer."""
    return running_sum(lit(1))


def group_size() -> SlicedFunction:
    """Count the rows in the group."""
    return group_sum(lit(1))


def previous(value: ColumnOrName) -> SlicedFunction:
    """Compute ``lag``: the previous row's value, or null for the group's first row."""
    return _offset_function(value, lag, last)


def following(value: ColumnOrName) -> SlicedFunction:
    """Compute ``lead``: the next row's value, or null for the group's last row."""
    return _offset_function(value, lead, first)


def _offset_function(
    value: ColumnOrName,
    offset_fn: Callable[[Column], Column],
    boundary_fn: Callable[[Column], Column],
) -> SlicedFunction:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = struct(as_column(value).alias("value"))
    return SlicedFunction(
        within_slice=lambda window: offset_fn(wrapped).over(window),
        summary=lambda window: boundary_fn(wrapped).over(_unbounded_frame(window)),
        carried=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carried: coalesce(local, carried)["value"],
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window's grouping and sort order. Distinct rows in a group must not tie in that order."""

    group: Sequence[str]
    order: Sequence[ColumnOrName]

    def apply(self, df: DataFrame, **functions: SlicedFunction) -> DataFrame:
        """Add one column for each named function."""
        return self.apply_to_slices(self.slice(df), **functions).drop(_SLICE)

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition by the group and order columns, and tag each row with its slice ID.

        Slices remain valid after filtering, so they can be reused across multiple passes.
        """
        partitioned = df.repartitionByRange(*self.group, *self.order)
        return partitioned.withColumn(_SLICE, spark_partition_id())

    def apply_to_slices(
        self, sliced: DataFrame, **functions: SlicedFunction
    ) -> DataFrame:
        """Like ``apply``, but for a DataFrame already processed by ``slice``."""
        window = Window.partitionBy(_SLICE, *self.group).orderBy(*self.order)
        summary = struct(
            *(fn.summary(window).alias(name) for name, fn in functions.items())
        )
        # Hash partitioning would assign several slices to some tasks and leave others empty.
        partitioned = sliced.repartitionById(shuffle_partitions(sliced), _SLICE)
        # Range bounds are resampled on each execution, so materialize to keep the slices stable.
        partial_results = materialize(
            partitioned.select(
                "*",
                *(
                    fn.within_slice(window).alias(name)
                    for name, fn in functions.items()
                ),
                when(F.row_number().over(window) == 1, summary).alias("_summary"),
            )
        ).withColumn("_group", struct(lit(0).alias("_all"), *self.group))

        corrections = broadcast(self._corrections(partial_results, functions))
        combined = {
            name: fn.combine(col(name), col(f"_carried.{name}"))
            for name, fn in functions.items()
        }
        return (
            partial_results.join(corrections, [_SLICE, "_group"], "left")
            .withColumns(combined)
            .drop("_group", "_summary", "_carried")
        )

    @staticmethod
    def _corrections(
        partial_results: DataFrame, functions: dict[str, SlicedFunction]
    ) -> DataFrame:
        """Return carry-over values for each slice's boundary groups, at most two rows per slice."""
        group_summary = struct("_group", "_summary")
        boundary_groups = (
            partial_results.filter(isnotnull("_summary"))
            .groupBy(_SLICE)
            .agg(
                array_distinct(array(F.min(group_summary), F.max(group_summary))).alias(
                    "ends"
                )
            )
            .select(_SLICE, inline("ends"))
        )
        window = Window.partitionBy("_group").orderBy(_SLICE)
        carried = (
            fn.carried(col(f"_summary.{name}"), window).alias(name)
            for name, fn in functions.items()
        )
        return boundary_groups.select(
            _SLICE, "_group", struct(*carried).alias("_carried")
        )
