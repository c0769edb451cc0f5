"""Sliced windows and the operators built on them, compared with native Spark windows and sorting in Python."""

import math
import random
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_sorted
from tillhouse.operators import windows
from tillhouse.operators.dedup import (
    deduplicate_ordered,
    earliest_per_key,
    latest_per_key,
)
from tillhouse.operators.distribution import Distribution
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.operators.segments import band, cutoffs, reaches
from tillhouse.operators.slices import plan_slices
from tillhouse.sources.schemas import create_local_df


@pytest.fixture(scope="module")
def skewed(strained):
    """Return 3,000 rows with long runs of null values. A hot key and the null key each hold about a third."""
    rng = random.Random(3)
    keys = [rng.choice(["hot", None, f"key{rng.randrange(300)}"]) for _ in range(3000)]
    rows = [
        (key, time, None if time % 900 < 500 else rng.randrange(50))
        for time, key in enumerate(keys)
    ]
    return create_local_df(strained, rows, "key string, time int, value bigint")


def test_sliced_functions_match_native_window_functions(skewed):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("time")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pairs = {
        "before": (windows.lag(value), F.lag(value).over(window)),
        "after": (windows.lead(value), F.lead(value).over(window)),
        "place": (windows.row_number(), F.row_number().over(window)),
        "so_far": (
            windows.running_sum(value),
            F.coalesce(F.sum(value).over(window), F.lit(0)),
        ),
        "total": (windows.group_sum(value), F.sum(value).over(unbounded_window)),
        "least": (windows.group_min(value), F.min(value).over(unbounded_window)),
        "known": (windows.last_non_null(value), F.last(value, True).over(window)),
        "best": (
            windows.preceding_max(value),
            F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        ),
    }
    slices = plan_slices(skewed, ["key"], ["time"])
    actual_df = (
        windows.order_by_slices(skewed, slices)
        .add(**{name: pair[0] for name, pair in pairs.items()})
        .result()
    )
    assert slices.has_hot_keys
    assert collect_sorted(actual_df) == collect_sorted(
        skewed.withColumns({name: pair[1] for name, pair in pairs.items()})
    )


def test_lead_skips_slices_emptied_by_filter(skewed):
    predicate = F.col("time") % 700 < 5
    sliced = windows.order_by_slices(
        skewed, plan_slices(skewed, ["key"], ["time"])
    ).where(predicate)
    expected_df = skewed.where(predicate).withColumn(
        "next", F.lead("time").over(Window.partitionBy("key").orderBy("time"))
    )
    assert collect_sorted(
        sliced.add(next=windows.lead(F.col("time"))).result()
    ) == collect_sorted(expected_df)


def test_hot_key_slice_sizes_are_bounded(skewed):
    slice_sizes = (
        plan_slices(skewed, ["key"], ["time"])
        .numbered(skewed, "slice")
        .groupBy("key", "slice")
        .count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 3000 / 8


def test_slice_boundary_count_does_not_grow_with_row_count(strained):
    assert len(plan_slices(strained.range(2_000_000), [], ["id"]).cuts) < 5 * 8


def test_plan_uses_single_native_window_without_hot_keys(strained):
    df = strained.range(3000).withColumn("key", F.col("id") % 1000)
    plan = get_physical_plan(
        windows.order_by_slices(df, plan_slices(df, ["key"], ["id"]))
        .add(n=windows.row_number())
        .result()
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_consecutive_regardless_of_partitioning(
    strained, partitions
):
    ids = strained.range(0, 1500, 3).repartition(partitions)
    assert collect_sorted(assign_surrogate_keys(ids, "key", ["id"], above=2**40)) == [
        (3 * n, 2**40 + n + 1) for n in range(500)
    ]


@given(values=st.lists(st.none() | st.integers(-200, 200), min_size=60, max_size=150))
@example(values=list(range(1, 101)))
@example(values=[5])
@example(values=[None])
def test_quantiles_match_nearest_rank_method(strained, values):
    probabilities = [0.07, 0.33, 0.66, 0.75, 1.0]
    sorted_values = sorted(value for value in values if value is not None)
    ranks = [
        math.ceil(Fraction(str(probability)) * len(sorted_values))
        for probability in probabilities
    ]
    df = create_local_df(strained, [(value,) for value in values], "value int")
    assert cutoffs(df, "value", probabilities) == [
        sorted_values[rank - 1] if sorted_values else None for rank in ranks
    ]


def test_rejects_probabilities_outside_zero_to_one(spark):
    with pytest.raises(ValueError, match="Shares"):
        cutoffs(spark.range(3), "id", [33])


def test_descending_ranks_match_dense_rank_with_nulls_last(skewed):
    rank = F.dense_rank().over(
        Window.partitionBy("key").orderBy(F.desc_nulls_last("value"))
    )
    expected_df = skewed.select("key", "value", rank).distinct()
    assert collect_sorted(
        Distribution.of(skewed, "value", by=["key"]).descending_ranks("rank")
    ) == collect_sorted(expected_df)


def test_value_equal_to_cutoff_gets_higher_label(spark):
    value = F.col("value")
    df = create_local_df(spark, [(None,), (1,), (2,), (3,)], "value int")
    assert collect_sorted(
        df.select(
            value,
            band(value, 2, 3),
            band(value, 2, 3, null_label=None),
            reaches(value, 3),
        )
    ) == [
        (None, "High", None, "No"),
        (1, "Low", "Low", "No"),
        (2, "Medium", "Medium", "No"),
        (3, "High", "High", "Yes"),
    ]


def test_deduplication_by_key_preserves_nulls_and_breaks_ties_by_value(spark):
    df = create_local_df(
        spark,
        [(1, 1, "old"), (1, 2, None), (2, 1, "a"), (2, 1, "b")],
        "key int, time int, text string",
    )
    assert collect_sorted(latest_per_key(df, ["key"], ["time"])) == [
        (1, 2, None),
        (2, 1, "b"),
    ]
    assert collect_sorted(earliest_per_key(df, ["key"], ["time"])) == [
        (1, 1, "old"),
        (2, 1, "a"),
    ]


def test_deduplication_collapses_duplicates_into_one_row_with_count(strained):
    df = create_local_df(strained, [(1, 1)] * 500 + [(1, 2)], "key int, time int")
    assert collect_sorted(deduplicate_ordered(df, ["key"], ["time"]).result()) == [
        (1, 1, 500),
        (1, 2, 1),
    ]
