"""Tests for building and maintaining the order fact table and its summary tables."""

import re
from dataclasses import replace
from datetime import date

import pytest

from tests.support import (
    at,
    day,
    delivered,
    failing_commit,
    get_physical_plan,
    collect_sorted,
)
from tillhouse.plans import facts, silver
from tillhouse.plans.summaries import daily_region_sales
from tillhouse.sources.schemas import create_local_df
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.versioned_table import Batch


def test_build_fact_replaces_ids_with_dimension_keys_without_fan_out(any_session):
    spark = any_session
    columns = "order_id customer_id product_id"
    orders = delivered(
        spark,
        "orders",
        columns,
        (1, 9, 9),
        (1, 5, 7),
        (2, 9, 9),
        (3, None, None),
        (None, 5, 7),
    )
    fact = facts.build_fact(
        silver.refine_orders(orders),
        create_local_df(
            spark, [(5, 50)], "customer_id bigint, dim_customer_key bigint"
        ),
        create_local_df(
            spark,
            [(7, False), (7, False), (7, True)],
            "product_id bigint, is_current boolean",
        ),
        create_local_df(
            spark, [(3, "High")], "dim_category_key bigint, order_category string"
        ),
        Scratch(spark),
    )
    assert collect_sorted(fact, *fact.columns[:4]) == [
        (1, 50, 7, 3),
        (2, None, None, 3),
        (3, None, None, 3),
    ]
    assert not {
        "customer_id",
        "product_id",
        "order_category",
        "year",
        "order_value_rank_year",
    } & set(fact.columns)


def test_upsert_overwrites_matched_orders_and_preserves_others(spark, warehouse):
    fact = facts.fact_table(warehouse)
    columns = "order_id order_date quantity"
    facts.upsert_order_load(
        fact, delivered(spark, "orders", columns, (1, day(1), 5), (2, day(1), 6)), 1
    )
    for _ in range(2):
        facts.upsert_order_load(
            fact,
            delivered(spark, "orders", columns, (1, None, None), (3, day(2), 7)),
            2,
        )
    assert collect_sorted(fact.read(), *columns.split(), "first_load", "last_load") == [
        (1, None, None, 1, 2),
        (2, day(1), 6, 1, 1),
        (3, day(2), 7, 2, 2),
    ]


def create_dated_orders(spark, *rows):
    dated_rows = [
        (order_id, at(f"{year}-06-01"), amount) for order_id, year, amount in rows
    ]
    return create_local_df(
        spark,
        dated_rows,
        "order_id bigint, order_date timestamp_ntz, total_amount double",
    )


def test_backfill_moves_orders_across_years_without_rewriting_unaffected_years(
    spark, warehouse
):
    fact = facts.fact_table(warehouse)
    fact.create(
        create_dated_orders(spark, (1, 2022, 1.0), (2, 2023, 1.0), (3, 2024, 1.0))
    )
    updates = create_dated_orders(
        spark,
        (1, 2022, 2.0),
        (2, 2024, 2.0),
        (3, 2025, 2.0),
        (4, 2024, 2.0),
        (5, 2025, 2.0),
    )
    expected = create_dated_orders(
        spark, (1, 2022, 1.0), (2, 2024, 2.0), (3, 2025, 2.0), (4, 2024, 2.0)
    )
    for _ in range(2):
        facts.backfill_year(fact, updates, 2024)
        assert collect_sorted(fact.read()) == collect_sorted(expected)
    assert collect_sorted(fact.read_changed_parts(1, 2)[0], "order_id") == [(2,), (3,)]
    assert set(fact.version(3).folders) == set(fact.version(2).folders)


def test_year_and_period_filters_prune_partitions(spark, warehouse):
    fact = facts.fact_table(warehouse)
    timestamps = [
        "2023-12-31 23:59:59",
        "2024-01-01",
        "2024-12-31 23:59:59",
        "2025-01-01",
    ]
    fact.create(
        delivered(
            spark,
            "orders",
            "order_id order_date",
            *enumerate(map(at, timestamps)),
            (9, None),
        )
    )
    year_df = facts.read_year(fact, 2024)
    assert (
        collect_sorted(year_df, "order_id") == [(1,), (2,)]
        and len(year_df.inputFiles()) == 2
    )
    period_df = spark.sql(
        f"SELECT order_id FROM {fact.name} WHERE order_period = '2024-12-01'"
    )
    assert collect_sorted(period_df) == [(2,)] and re.search(
        r"PartitionFilters: \[[^]]*2024-12-01", get_physical_plan(period_df)
    )


def test_finer_partition_granularity_applies_on_rewrite(spark, warehouse):
    orders = delivered(
        spark, "orders", "order_id order_date", (1, day(1)), (2, day(2)), (3, day(3))
    )
    facts.fact_table(warehouse).create(orders)
    daily_fact = facts.fact_table(replace(warehouse, period="day"))
    for _ in range(2):
        daily_fact.upsert(orders.where("order_id = 2"), ["order_id"])
    assert [
        daily_fact.read_changed_parts(version, version + 1)[0].count()
        for version in (1, 2)
    ] == [3, 1]
    assert collect_sorted(daily_fact.read()) == collect_sorted(orders)


def test_diff_versions_reports_inserts_updates_and_deletes(spark, warehouse):
    fact = facts.fact_table(warehouse)
    fact.create(
        create_dated_orders(spark, (1, 2024, 1.0), (2, 2024, 1.0), (3, 2024, 1.0))
    )
    fact.overwrite(
        create_dated_orders(spark, (1, 2024, 1.0), (2, 2025, None), (4, 2024, 4.0))
    )
    assert collect_sorted(facts.diff_versions(fact, 1, 2)) == [
        (2, "update", "order_date,total_amount", 1.0, None),
        (3, "delete", None, 1.0, None),
        (4, "insert", None, None, 4.0),
    ]


def apply_load(summary, batch_id, *rows):
    columns = "order_id region_id total_amount landed_at order_date quantity"
    orders = delivered(
        summary.table.spark, "orders", columns, *[(*row, day(1), 1) for row in rows]
    )
    summary.apply(orders, Batch("orders", batch_id))


def test_summary_retracts_corrected_orders_and_ignores_stale_rows(warehouse):
    summary = daily_region_sales(warehouse)
    apply_load(
        summary,
        1,
        (1, 1, 0.1, day(5)),
        (2, None, 0.2, day(5)),
        (3, 3, 3.0, day(5)),
        (4, 4, 4.0, day(5)),
    )
    summary.counted.compact()
    apply_load(
        summary, 2, (1, None, 0.1, day(6)), (3, 9, 9.0, day(4)), (4, 4, 4.0, day(6))
    )
    assert collect_sorted(summary.read()) == [
        (date(2024, 1, 1), None, 2, 2, 0.3, 2),
        (date(2024, 1, 1), 3, 1, 1, 3.0, 1),
        (date(2024, 1, 1), 4, 1, 1, 4.0, 1),
    ]


@pytest.mark.parametrize("failing", ["counted", "table"])
def test_summary_applies_batch_exactly_once_after_commit_failure(warehouse, failing):
    summary = daily_region_sales(warehouse)
    batch_rows = [(1, 1, 2.0, day(2)), (2, 1, 5.0, day(2))]
    apply_load(summary, 1, (1, 1, 1.0, day(1)))
    with failing_commit(getattr(summary, failing)):
        apply_load(summary, 2, *batch_rows)
    if failing == "counted":
        with pytest.raises(RuntimeError, match="unfinished load"):
            apply_load(summary, 3, *batch_rows)
    for _ in range(2):
        apply_load(summary, 2, *batch_rows)
    assert collect_sorted(summary.read(), "order_count", "revenue") == [(2, 7.0)]
