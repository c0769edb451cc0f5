"""Exact quantiles and dense ranks without moving a whole column to a single partition.

Spark's exact percentile merges all values in one task, and a ranking window sorts each group in one task.
Both results depend only on value counts. The frequency table is pre-aggregated before the shuffle, is
usually much smaller than the data, and is itself processed in slices.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.slices import SlicePlan, plan_slices
from tillhouse.operators.windows import (
    group_sum,
    order_by_slices,
    row_number,
    running_sum,
)
from tillhouse.sources.scratch import Scratch


@dataclass(frozen=True, eq=False)
class Distribution:
    """A frequency table: ``counts`` holds the ``row_count`` for each ``by`` group and value of ``column``."""

    counts: DataFrame
    column: str
    by: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        column: str,
        by: Sequence[str] = (),
        scratch: Scratch | None = None,
    ) -> "Distribution":
        """Compute value counts in one pass and materialize them. Null is counted as a value."""
        counts = df.groupBy(*by, column).agg(F.count("*").alias("row_count"))
        return cls(
            (scratch or Scratch(df.sparkSession)).store(counts), column, tuple(by)
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Find, per group and probability (``share``), the smallest value whose cumulative fraction reaches it.

        Returns the value as ``threshold``, with ``rows_below``, ``rows_equal`` and ``rows_above``. Nulls are
        ignored, and a group with only nulls produces no rows.
        """
        counts = filter_not_null(self.counts, self.column)
        return _compute_quantiles(
            counts,
            plan_slices(counts, self.by, [self.column]),
            _to_decimals(probabilities),
        )

    def overall_quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Compute ``quantiles`` across all groups combined.

        Only slices containing a target rank are sorted. Every other slice is collapsed to a single value.
        """
        counts = filter_not_null(self.counts, self.column)
        slices = plan_slices(counts, (), [self.column])
        value = F.col(self.column)
        sliced_counts = slices.numbered(counts, "_range")
        if slices.has_hot_keys:
            slice_ids, slice_sizes = zip(
                *sorted(sliced_counts.groupBy("_range").sum("row_count").collect()),
                strict=True,
            )
            cumulative = list(accumulate(slice_sizes))
            target_slices = [
                slice_ids[bisect_left(cumulative, p * cumulative[-1])]
                for p in _to_decimals(probabilities)
            ]
            value = F.when(F.col("_range").isin(target_slices), value)
        collapsed = sliced_counts.groupBy("_range", value.alias("_value")).agg(
            F.max(self.column).alias(self.column), F.sum("row_count").alias("row_count")
        )
        return _compute_quantiles(collapsed, slices, _to_decimals(probabilities))

    def cutoffs(self, probabilities: Sequence[float]) -> list:
        """Collect one exact quantile per probability across all groups. Each is ``None`` if there are no values."""
        thresholds = dict(
            self.overall_quantiles(probabilities).select("share", "threshold").collect()
        )
        return [thresholds.get(p) for p in probabilities]

    def cutoffs_by_group(
        self, probabilities: Sequence[float], groups: Sequence
    ) -> dict:
        """Collect ``cutoffs`` for each of ``groups``. Requires exactly one grouping column."""
        (group_column,) = self.by
        quantiles = self.quantiles(probabilities).where(
            F.col(group_column).isin(list(groups))
        )
        thresholds = {
            (row[group_column], row["share"]): row["threshold"]
            for row in quantiles.collect()
        }
        return {
            group: [thresholds.get((group, p)) for p in probabilities]
            for group in groups
        }

    def descending_ranks(self, output_column: str) -> DataFrame:
        """Return each value's 1-based dense rank within its group, in descending order with nulls last."""
        ordered = order_by_slices(
            self.counts, plan_slices(self.counts, self.by, [self.column])
        )
        ranked = ordered.add(_place=row_number(), _values=group_sum(F.lit(1))).result()
        rank = F.col("_values") - F.col("_place") + 1
        return ranked.select(
            *self.by, self.column, rank.cast("int").alias(output_column)
        )


def _to_decimals(probabilities: Sequence[float]) -> list[Decimal]:
    """Validate probabilities and convert them to decimals, because 0.07 * 100 exceeds 7 in floating point."""
    if not all(0 < p <= 1 for p in probabilities):
        raise ValueError(
            f"Shares must be above 0 and at most 1, got {list(probabilities)}"
        )
    return [Decimal(str(p)) for p in probabilities]


def _compute_quantiles(
    counts: DataFrame, slices: SlicePlan, probabilities: Sequence[Decimal]
) -> DataFrame:
    (column,) = slices.order
    row_count = F.col("row_count")
    cumulative = F.col("_through")
    total = F.col("_total")
    target_rank = total * F.col("share")
    return (
        order_by_slices(counts, slices)
        .add(_through=running_sum(row_count), _total=group_sum(row_count))
        .result()
        .withColumn("share", F.explode(F.array(*map(F.lit, probabilities))))
        .where((cumulative - row_count < target_rank) & (target_rank <= cumulative))
        .select(
            *slices.keys,
            F.col("share").cast("double"),
            F.col(column).alias("threshold"),
            (cumulative - row_count).alias("rows_below"),
            row_count.alias("rows_equal"),
            (total - cumulative).alias("rows_above"),
        )
    )
