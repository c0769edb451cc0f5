"""Check that physical plans retain the optimisations needed to scale."""

import re

from tests.support import get_physical_plan
from tillhouse.queries import customers, history, products, sales
from tillhouse.queries.schedule import THREE_LOAD_SCHEDULE
from tillhouse.retail import get_current_orders
from tillhouse.sources.exports import read_raw


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def get_pushed_filters(plan):
    return " ".join(re.findall(r"PushedFilters: \[(.*?)\]", plan))


def test_report_prunes_unused_columns(spark, small_exports):
    assert get_scanned_columns(
        get_physical_plan(sales.sales_calendar_rollup(spark, small_exports))
    ) == [
        {"record_id", "order_id", "landed_at", "order_date", "quantity", "total_amount"}
    ]


def test_rule_as_of_and_delivery_filters_are_pushed_down(spark, small_exports):
    filters = get_pushed_filters(
        get_physical_plan(history.product_catalog_as_of(spark, small_exports))
    )
    assert (
        "IsNotNull(product_name)" in filters and "LessThanOrEqual(updated_at" in filters
    )
    delivery_df = THREE_LOAD_SCHEDULE[1].new_rows(
        read_raw(spark, small_exports, "orders")
    )
    assert "GreaterThanOrEqual(landed_at" in get_pushed_filters(
        get_physical_plan(delivery_df)
    )


def test_order_deduplication_partially_aggregates_before_single_shuffle(
    spark, small_exports
):
    plan = get_physical_plan(
        get_current_orders(read_raw(spark, small_exports, "orders"), "quantity")
    )
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_max"
    )


def test_top_n_queries_limit_rows_per_partition(strained, small_exports):
    assert "TakeOrderedAndProject" in get_physical_plan(
        customers.top_customers(strained, small_exports)
    )
    per_group_plan = get_physical_plan(
        products.top_products_per_region_quarter(strained, small_exports)
    )
    assert re.search(r"WindowGroupLimit .* Partial", per_group_plan)
