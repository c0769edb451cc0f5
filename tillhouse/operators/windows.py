"""Skew-tolerant window functions for partitions that may be too large for one task.

A standard window sends all rows of a key to one task. Here the window is evaluated within each slice of a key.
One summary row per hot-key slice then supplies the values needed from other slices, such as the preceding row
or the running total. Without hot keys, the query plan reduces to a standard window.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_on
from tillhouse.operators.slices import SlicePlan
from tillhouse.sources.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into steps so that it can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Compute the local value within the row's own slice."""
    summary: Callable[[Column], Column]
    """Aggregate one slice, given each row's sort position."""
    across: Callable[[Column, WindowSpec], Column]
    """Compute the cross-slice value using a window over the slice summaries."""
    combine: Callable[[Column, Column], Column]
    """Combine the local and cross-slice values; the latter is null for an unsliced key."""


def lag(value: Column) -> WindowFunction:
    """Return the value from the previous row; null for a key's first row."""
    return _offset_function(value, F.lag, F.max_by)


def lead(value: Column) -> WindowFunction:
    """Return the value from the next row; null for a key's last row."""
    return _offset_function(value, F.lead, F.min_by)


def running_sum(value: Column) -> WindowFunction:
    """Return the cumulative sum up to and including the current row, treating nulls as 0."""
    return WindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(value),
        across=lambda slice_sum, window: F.sum(slice_sum).over(
            _preceding_frame(window)
        ),
        combine=lambda local, cross_slice: F.coalesce(local, F.lit(0))
        + F.coalesce(cross_slice, F.lit(0)),
    )


def row_number() -> WindowFunction:
    """Return the 1-based row number within the key, as a bigint."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> WindowFunction:
    """Return the sum over all rows of the key."""
    return WindowFunction(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda _: F.sum(value),
        across=lambda slice_sum, window: F.sum(slice_sum).over(
            _unbounded_frame(window)
        ),
        combine=lambda local, total: F.coalesce(total, local),
    )


def group_min(value: Column) -> WindowFunction:
    """Return the minimum over all rows of the key."""
    return WindowFunction(
        within=lambda window: F.min(value).over(_unbounded_frame(window)),
        summary=lambda _: F.min(value),
        across=lambda slice_min, window: F.min(slice_min).over(
            _unbounded_frame(window)
        ),
        combine=F.least,
    )


def last_non_null(value: Column) -> WindowFunction:
    """Return the last non-null value at or before the current row (forward fill)."""
    return WindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda position: F.max_by(value, F.when(value.isNotNull(), position)),
        across=lambda slice_last, window: F.last(slice_last, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=F.coalesce,
    )


def preceding_max(value: Column) -> WindowFunction:
    """Return the maximum over all preceding rows; null for a key's first row."""
    return WindowFunction(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda _: F.max(value),
        across=lambda slice_max, window: F.max(slice_max).over(
            _preceding_frame(window)
        ),
        combine=F.greatest,
    )


@dataclass(frozen=True, eq=False)
class OrderedRows:
    """A DataFrame divided into slices. Chained steps share one shuffle::

    order_by_slices(df, slice_plan).add(prev_price=lag(price)).where(price != col("prev_price")).result()
    """

    _rows: DataFrame
    _slices: SlicePlan

    def add(self, **functions: WindowFunction) -> "OrderedRows":
        """Add one column per function. As in any window, the order of tied rows is nondeterministic."""
        df, slice_plan = self._rows, self._slices
        partition_columns = [*slice_plan.keys, _SLICE]
        window = Window.partitionBy(*partition_columns).orderBy(*slice_plan.order)
        result_df = df.withColumns(
            {name: function.within(window) for name, function in functions.items()}
        )
        if slice_plan.has_hot_keys:
            # One row per hot-key slice: at most twice the number of boundaries, regardless of data volume.
            cross_slice_df = F.broadcast(self._contributions(functions))
            result_df = join_on(
                result_df, cross_slice_df, partition_columns, "left", nulls_match=True
            )
            cross_slice = {name: F.col("_others")[name] for name in functions}
        else:
            cross_slice = dict.fromkeys(functions, F.lit(None))
        combined = {
            name: function.combine(F.col(name), cross_slice[name])
            for name, function in functions.items()
        }
        return OrderedRows(result_df.withColumns(combined).drop("_others"), slice_plan)

    def where(self, condition: Column) -> "OrderedRows":
        return OrderedRows(self._rows.where(condition), self._slices)

    def settled(self) -> "OrderedRows":
        """Materialize the rows if there are hot keys, so the next step does not compute earlier steps twice."""
        return (
            OrderedRows(materialize(self._rows), self._slices)
            if self._slices.has_hot_keys
            else self
        )

    def result(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    def _contributions(self, functions: Mapping[str, WindowFunction]) -> DataFrame:
        keys = self._slices.keys
        position = F.struct(*self._slices.order)
        summaries_df = (
            self._rows.where(self._slices.is_hot())
            .groupBy(*keys, _SLICE)
            .agg(
                *[
                    function.summary(position).alias(name)
                    for name, function in functions.items()
                ]
            )
        )
        window = Window.partitionBy(*keys).orderBy(_SLICE)
        cross_slice = [
            function.across(F.col(name), window).alias(name)
            for name, function in functions.items()
        ]
        return summaries_df.select(
            *keys, _SLICE, F.struct(*cross_slice).alias("_others")
        )


def order_by_slices(df: DataFrame, slice_plan: SlicePlan) -> OrderedRows:
    """Start a chain of window functions over the keys and sort order of ``slice_plan``."""
    return OrderedRows(slice_plan.numbered(df, _SLICE), slice_plan)


def _offset_function(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> WindowFunction:
    # Wrap the value in a struct to distinguish an adjacent row with a null value from one in another slice.
    wrapped = F.struct(value.alias("value"))
    return WindowFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda position: boundary_agg(wrapped, position),
        across=lambda boundary_value, window: offset_fn(boundary_value).over(window),
        combine=lambda local, cross_slice: F.coalesce(local, cross_slice)["value"],
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
