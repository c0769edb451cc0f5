"""Tests for lookups, as-of joins and diffs, checked against plain joins and brute-force results."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    sort_rows,
    get_physical_plan,
    collect_sorted,
    session_with_conf,
)
from tillhouse.operators.as_of import AsOfJoin
from tillhouse.operators.columns import rename
from tillhouse.operators.joins import join_on, lookup, with_matched_key
from tillhouse.operators.merge import diff_by_key, filter_matching_keys, filter_new_rows
from tillhouse.operators.sizes import is_broadcastable, is_small_load
from tillhouse.sources.schemas import create_local_df
from tillhouse.sources.scratch import Scratch

TIMELINE = AsOfJoin("key", event_time="time", event_id="id", mark_time="since")


def create_skewed_facts(spark):
    """Create a skewed DataFrame where a third of the rows are identical and a sixth have a null key."""
    rows = (
        [(1, 0)] * 1000
        + [(None, n) for n in range(500)]
        + [(n % 400, n) for n in range(1500)]
    )
    return create_local_df(
        spark, random.Random(1).sample(rows, len(rows)), "key bigint, value int"
    )


@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_matches_left_join_with_narrower_key_type(any_session, nulls_match):
    facts = create_skewed_facts(any_session)
    dimension = create_local_df(
        any_session,
        [(key, f"name {key}") for key in [None, *range(300)]],
        "key int, name string",
    )
    result = lookup(facts, dimension, ["key"], nulls_match=nulls_match)
    assert collect_sorted(result) == collect_sorted(
        join_on(facts, dimension, ["key"], "left", nulls_match)
    )


def test_lookup_distributes_duplicate_rows_across_partitions(spark, strain):
    parallelism_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.leafNodeDefaultParallelism": "8",
    }
    session = session_with_conf(spark, strain | parallelism_conf)
    result = lookup(
        create_skewed_facts(session),
        session.range(300).selectExpr("id AS key", "id AS name"),
        ["key"],
    )
    partition_ids = {
        pid
        for key, _, _, pid in result.select("*", F.spark_partition_id()).collect()
        if key == 1
    }
    assert "SortMergeJoin [key" in get_physical_plan(result) and len(partition_ids) >= 3


@pytest.mark.parametrize(
    ("limit", "fits"), [("1MB", True), ("8000", True), ("7k", False), ("-1", False)]
)
def test_dimension_is_broadcast_only_within_threshold(spark, limit, fits):
    session = session_with_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": limit})
    dimension = session.range(1000).toDF("key")
    assert is_broadcastable(dimension) is fits
    assert (
        "BroadcastHashJoin"
        in get_physical_plan(lookup(create_skewed_facts(session), dimension, ["key"]))
    ) is fits


def test_is_small_load_uses_file_size_rather_than_projected_size(spark):
    session = session_with_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"})
    wide_df = Scratch(session).store(
        session.range(50_000).withColumns({f"text_{n}": F.lit("") for n in range(10)})
    )
    assert is_broadcastable(wide_df.select("id")) and not is_small_load(
        wide_df.select("id")
    )


def test_with_matched_key_keeps_matched_keys_and_nulls_unmatched(any_session):
    facts = create_skewed_facts(any_session)
    dimension = any_session.range(2, 300).toDF("key")
    expected = facts.withColumn(
        "known", F.when(F.col("key").between(2, 299), F.col("key"))
    )
    assert collect_sorted(
        with_matched_key(facts, dimension, "key", "known", Scratch(any_session))
    ) == collect_sorted(expected)


def test_large_tables_are_not_shuffled_when_few_keys_are_unmatched_or_shared(spark):
    session = session_with_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"})
    df = session.range(50_000).toDF("key")
    scratch = Scratch(session)
    keyed_df = with_matched_key(
        df, session.range(5, 50_000).toDF("key"), "key", "known", scratch
    )
    matched_df = filter_matching_keys(
        df, session.range(49_998, 90_000).toDF("key"), ["key"], scratch
    )
    assert "hashpartitioning" not in get_physical_plan(keyed_df) + get_physical_plan(
        matched_df
    )
    assert keyed_df.where("known IS NULL").count() == 5
    assert collect_sorted(matched_df) == [(49_998,), (49_999,)]


@pytest.fixture
def events_and_marks(any_session):
    rng = random.Random(5)
    keys = [1, 1, 1, 2, 3, None]
    times = [None, *range(60)]
    events = [
        (rng.choice([*keys, 4]), rng.choice(times), n, rng.choice([None, 1, 5]))
        for n in range(600)
    ]
    events += [(1, 30, n, 1) for n in range(600, 900)]
    version_keys = sort_rows(
        {(rng.choice(keys), rng.choice(times)) for _ in range(80)} | {(1, 30)}
    )
    versions = [(key, since, rng.choice([None, 10, 20])) for key, since in version_keys]
    dfs = (
        create_local_df(any_session, events, "key int, time int, id int, units bigint"),
        create_local_df(any_session, versions, "key int, since int, price int"),
    )
    return dfs, events, [version for version in versions if None not in version[:2]]


def test_as_of_join_returns_latest_version_at_or_before_each_event(events_and_marks):
    dfs, events, versions = events_and_marks

    def get_latest_version(key, time):
        candidates = [
            row[1:]
            for row in versions
            if row[0] == key and time is not None and row[1] <= time
        ]
        return max(candidates, default=(None, None))

    expected = [(*event, *get_latest_version(*event[:2])) for event in events]
    assert collect_sorted(TIMELINE.latest_mark(*dfs, ["since", "price"])) == sort_rows(
        expected
    )


def test_totals_before_sums_events_strictly_before_each_version(events_and_marks):
    dfs, events, versions = events_and_marks

    def sum_units_before(key, since):
        return sum(
            units or 0
            for event_key, time, _, units in events
            if event_key == key and time is not None and time < since
        )

    assert collect_sorted(TIMELINE.totals_before(*dfs, ["units"])) == [
        (*row, sum_units_before(*row[:2])) for row in versions
    ]


def test_diff_by_key_lists_changed_columns_using_null_safe_comparison(spark):
    schema = "key int, a int, b int"
    old_df = create_local_df(spark, [(1, None, 1), (2, None, 1), (3, 1, 1)], schema)
    new_df = create_local_df(spark, [(1, None, 1), (2, 1, None), (4, 1, 1)], schema)
    diff_df = diff_by_key(old_df, new_df, ["key"], ["b", "a"])
    assert collect_sorted(
        diff_df.selectExpr("key", "old IS NULL", "new IS NULL", "changed_columns")
    ) == [
        (1, False, False, None),
        (2, False, False, "a,b"),
        (3, False, True, None),
        (4, True, False, None),
    ]
    assert collect_sorted(filter_new_rows(new_df, old_df, ["key"])) == [(4, 1, 1)]


def test_rename_raises_on_missing_column(spark):
    with pytest.raises(KeyError, match="created_date"):
        rename(spark.range(1), created_date="create_date")
