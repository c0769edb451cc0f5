"""Test SCD Type 1 and Type 2 dimensions across multiple loads. All addresses are synthetic test data."""

from dataclasses import replace
from itertools import groupby, pairwise

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import day, delivered, failing_commit, sort_rows, collect_sorted
from tillhouse.operators.history import valid_at
from tillhouse.plans import customers
from tillhouse.plans.customers import CUSTOMER_KEY, CustomerLoadMode
from tillhouse.plans.dimensions import Type2Dimension
from tillhouse.plans.facts import load_categories
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.schemas import create_local_df
from tillhouse.sources.versioned_table import Batch


def load(warehouse, load_day, mode, *rows):
    source_df = create_local_df(
        warehouse.spark, rows, "customer_id bigint, city string"
    )
    customers.load_customer_dimension(warehouse, day(load_day), mode, source_df)
    return collect_sorted(customers.customer_dimension(warehouse).table.read())


def test_merge_preserves_existing_keys_and_missing_members_and_assigns_sequential_keys(
    warehouse,
):
    warehouse = replace(warehouse, key_span=10, key_parts=3)
    load(warehouse, 1, CustomerLoadMode.MERGE, (30, "Ash"), (20, "Elm"), (40, "Oak"))
    for _ in range(2):
        assert load(
            warehouse, 2, CustomerLoadMode.MERGE, (20, None), (30, "Ash"), (10, "Yew")
        ) == [
            (1, 20, None, day(1), day(2)),
            (2, 30, "Ash", day(1), day(2)),
            (3, 40, "Oak", day(1), day(1)),
            (4, 10, "Yew", day(2), day(2)),
        ]


def test_changes_mode_sets_update_date_only_for_changed_rows(warehouse):
    load(warehouse, 1, CustomerLoadMode.CHANGES, (1, None), (2, "Elm"))
    for load_day in (2, 3):
        assert load(
            warehouse, load_day, CustomerLoadMode.CHANGES, (1, None), (2, None)
        ) == [
            (1, 1, None, day(1), day(1), 0),
            (2, 2, None, day(1), day(2), 1),
        ]


def test_refresh_deletes_missing_members_without_reusing_surrogate_keys(warehouse):
    load(warehouse, 1, CustomerLoadMode.REFRESH, (1, "Ash"), (2, "Elm"))
    assert load(warehouse, 2, CustomerLoadMode.REFRESH) == []
    assert load(warehouse, 3, CustomerLoadMode.MERGE, (3, "Oak")) == [
        (3, 3, "Oak", day(3), day(3))
    ]


def test_new_surrogate_keys_start_above_max_legacy_key(spark, warehouse):
    schema = f"{CUSTOMER_KEY} bigint, customer_id bigint"
    legacy_df = create_local_df(spark, [(5, 1), (9, 1), (2**40, None)], schema)
    retired_keys = customers.repair_keys(warehouse, legacy_df)
    assert collect_sorted(retired_keys.read()) == [
        (9, 1, 5, "duplicate"),
        (2**40, None, None, "null_id"),
    ]
    assert [
        row[:2] for row in load(warehouse, 1, CustomerLoadMode.MERGE, (2, "Ash"))
    ] == [(5, 1), (2**40 + 1, 2)]


def test_inferred_member_keeps_surrogate_key_when_customer_arrives(spark, warehouse):
    dimension = customers.customer_dimension(warehouse)
    orders_df = delivered(spark, "orders", "customer_id", (7,), (7,), (None,))
    for run_no, email in enumerate(["not valid", "Seven@Shop.example", None], 1):
        customers_df = delivered(spark, "customers", "customer_id email", (7, email))
        customers.load_with_inferred_members(dimension, orders_df, customers_df, run_no)
    assert collect_sorted(dimension.table.read(1)) == [(1, 7, None, True, 1, None)]
    assert collect_sorted(dimension.table.read()) == [
        (1, 7, "seven@shop.example", False, 1, 2)
    ]


def test_category_keys_are_stable_and_null_label_gets_a_member(spark, warehouse):
    for labels in (["Medium", "Low", "Low"], ["High", None, "Low"], ["High"]):
        categories_df = load_categories(
            warehouse, create_local_df(spark, zip(labels), "order_category string")
        )
    assert collect_sorted(categories_df) == [
        (1, "Low"),
        (2, "Medium"),
        (3, "0"),
        (4, "High"),
    ]


def create_price_dimension(warehouse):
    warehouse = replace(warehouse, key_span=2)
    table = warehouse.gold("prices", warehouse.versions_by_key("key"))
    return Type2Dimension(
        table,
        warehouse.state("prices", warehouse.by_key("key")),
        "key",
        "time",
        ["record"],
    )


def states(spark, *rows):
    return create_local_df(spark, rows, "key int, time int, record int, price int")


def compute_expected_versions(rows):
    prices = {
        (key, time): price
        for key, time, _, price in sort_rows(rows)
        if None not in (key, time)
    }
    runs = groupby(prices.items(), lambda item: (item[0][0], item[1]))
    version_starts = [(*next(run)[0], price) for (_, price), run in runs]
    return sort_rows(
        (
            key,
            price,
            time,
            next_version[1] if next_version[0] == key else None,
            next_version[0] != key,
        )
        for (key, time, price), next_version in pairwise(
            [*version_starts, (None, None)]
        )
    )


KEYS = st.sampled_from([1, 1, 2, None])
PRICES = st.sampled_from([None, 1, 2])
STATE_STRATEGY = st.tuples(KEYS, st.integers(0, 15), st.integers(0, 3), PRICES)


@given(
    batches=st.lists(
        st.lists(STATE_STRATEGY, min_size=8, max_size=14), min_size=3, max_size=3
    )
)
@example(
    batches=[
        [
            (1, 1, 0, 5),
            (1, 9, 0, 5),
            (2, 1, 0, 5),
            (2, 4, 0, 6),
            (3, 4, 0, 5),
            (4, 1, 0, None),
            (5, None, 0, 1),
        ],
        # Late updates: turn a resent record into a version, remove a version by tie-break, backfill, replace a null.
        [(1, 4, 0, 6), (2, 4, 1, 5), (3, 1, 0, 5), (4, 2, 0, 1)],
    ]
)
def test_scd2_history_is_independent_of_arrival_order(spark, batches):
    dimension = create_price_dimension(Warehouse.scratch(spark))
    for rows in batches:
        dimension.merge(states(spark, *rows))
    assert collect_sorted(dimension.table.read()) == compute_expected_versions(
        sum(batches, [])
    )


def test_scd2_update_does_not_rewrite_closed_versions(spark, warehouse):
    dimension = create_price_dimension(warehouse)
    dimension.merge(states(spark, (1, 1, 0, 10), (1, 3, 0, 20)))
    dimension.merge(states(spark, (1, 12, 0, 30)))
    before_df, after_df = dimension.table.read_changed_parts(1, 2)
    assert collect_sorted(before_df) == [(1, 20, 3, None, True)]
    assert collect_sorted(after_df) == [(1, 20, 3, 12, False), (1, 30, 12, None, True)]
    prices = [
        collect_sorted(valid_at(dimension.table.read(), F.lit(time)), "price")
        for time in (0, 2, 3, 99)
    ]
    assert prices == [[], [(10,)], [(20,)], [(30,)]]


def test_replaying_failed_merge_is_idempotent(spark, warehouse):
    dimension = create_price_dimension(warehouse)
    updates_df = states(spark, (1, 2, 0, 20))
    dimension.merge(states(spark, (1, 1, 0, 10)), Batch("feed", 0))
    with failing_commit(dimension.table):
        dimension.merge(updates_df, Batch("feed", 1))
    for _ in range(2):
        dimension.merge(updates_df, Batch("feed", 1))
    assert collect_sorted(dimension.table.read()) == [
        (1, 10, 1, 2, False),
        (1, 20, 2, None, True),
    ]
    assert (dimension.states.row_count(), dimension.table.version().number) == (2, 2)


def test_merge_with_replace_rejects_update_condition(spark, warehouse):
    with pytest.raises(ValueError, match="no update condition"):
        customers.customer_dimension(warehouse).merge(
            spark.range(1), update_when=F.lit(True), replace=True
        )
