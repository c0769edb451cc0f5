"""Test the silver layer jobs on handwritten rows. All names and addresses are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    day,
    delivered,
    get_physical_plan,
    collect_sorted,
    scans_of,
    session_with_conf,
)
from tillhouse.plans import silver
from tillhouse.reports.sales import build_calendar_rollup
from tillhouse.sources.scratch import Scratch


def test_customers_are_cleaned_without_falling_back_to_older_valid_records(
    spark, warehouse
):
    bronze_df = delivered(
        spark,
        "customers",
        "customer_id first_name last_name email updated_at",
        (1, "mARY-ann", "d'ORVESK  jr", "Mary@Shop.example", day(2)),
        (1, "old", "state", "old@shop.example", day(1)),
        (2, "was", "valid", "valid@shop.example", day(1)),
        (2, "now", "broken", "broken.example", day(1)),
        (3, None, "", "a@", day(1)),
        (None, "no", "id", "none@shop.example", day(1)),
    )
    for _ in range(2):
        report = silver.load_customers(warehouse, bronze_df)
    assert collect_sorted(
        spark.table(f"{warehouse.namespace}_silver.customers").drop("city", "state")
    ) == [
        (
            1,
            "Mary-ann",
            "D'orvesk  Jr",
            "Mary-ann D'orvesk  Jr",
            "mary@shop.example",
            "shop.example",
        ),
        (3, None, "", None, "a@", ""),
    ]
    assert (report.row_count, report.input_profile.non_null_counts["customer_id"]) == (
        2,
        5,
    )


@pytest.mark.parametrize(
    ("rows", "id_counts", "email_counts"),
    [
        (
            [
                (1, "a@b.example"),
                (1, "a@b.example"),
                (2, "a@"),
                (2, ""),
                (3, None),
                (None, "a@"),
            ],
            (6, 1),
            (3, 2),
        ),
        ([(1, None)], (1, 0), (1, 1)),
        ([(None, "a@"), (None, None)], (2, 2), (0, 0)),
        ([], (0, 0), (0, 0)),
    ],
)
def test_email_rule_metrics_are_collected_during_write(
    spark, warehouse, rows, id_counts, email_counts
):
    bronze_table = warehouse.state("delivered")
    bronze_table.create(delivered(spark, "customers", "customer_id email", *rows))
    with scans_of(bronze_table) as scans:
        report = silver.load_customers(warehouse, bronze_table.read())
    assert report.rules == [
        ("customers", "customer_id", *id_counts),
        ("customers", "email", *email_counts),
    ]
    assert len(scans) == (2 if rows else 0)


def create_skewed_orders(spark):
    """Return orders where half share the same amount and some have a null date or amount."""
    return spark.range(0, 3000, numPartitions=4).selectExpr(
        "id AS record_id",
        "nullif(id % 2000, 7) AS order_id",
        "if(id % 11 = 0, NULL, timestamp_ntz'2024-06-01') AS order_date",
        "1 AS quantity",
        "double(if(id % 2 = 0, 10, nullif(id % 401, 3))) AS total_amount",
    )


def test_skewed_amount_is_spread_across_partitions_without_rescanning_orders(
    spark, strain, warehouse
):
    session = session_with_conf(spark, strain | {"spark.sql.adaptive.enabled": "false"})
    bronze_table = replace(warehouse, spark=session).state("delivered")
    bronze_table.create(create_skewed_orders(session))
    with scans_of(bronze_table) as scans:
        refined_df = silver.refine_orders(bronze_table.read())
    assert len(scans) == 1
    with_partition_id_df = Scratch(session).store(
        refined_df.withColumn("task", F.spark_partition_id())
    )
    assert (
        with_partition_id_df.where("total_amount = 10 AND year = 2024")
        .select("task")
        .distinct()
        .count()
        >= 3
    )
    rank_expr = (
        "dense_rank() OVER (PARTITION BY year(order_date) ORDER BY total_amount DESC)"
    )
    expected_df = bronze_table.read().selectExpr("record_id", rank_expr)
    assert collect_sorted(
        with_partition_id_df, "record_id", "order_value_rank_year"
    ) == collect_sorted(expected_df)
    assert (
        collect_sorted(silver.refine_orders(bronze_table.read().where("record_id < 0")))
        == []
    )


def test_orders_are_categorised_globally_and_ranked_per_year(spark):
    order_dates = [at("2023-06-01")] * 4 + [at("2024-06-01"), None]
    rows = zip(
        order_dates,
        [2, 0, 1, 1, 3, 1],
        [10.0, 30.0, 30.0, None, 20.0, 5.0],
        strict=True,
    )
    refined_df = silver.refine_orders(
        delivered(spark, "orders", "order_date quantity total_amount", *rows)
    )
    assert collect_sorted(
        refined_df, "record_id", "unit_price", "order_category", "order_value_rank_year"
    ) == [
        (1, 5.0, "Medium", 2),
        (2, None, "High", 1),
        (3, 30.0, "High", 1),
        (4, None, "High", 3),
        (5, 6.67, "Medium", 1),
        (6, 5.0, "Low", 1),
    ]
    assert "_rescued_data" not in refined_df.columns
    assert "Window" not in get_physical_plan(
        refined_df
    ) and "hashpartitioning" not in get_physical_plan(refined_df)


def test_extreme_amounts_do_not_fail_load_or_report(spark, warehouse):
    bronze_df = delivered(
        spark,
        "orders",
        "order_id quantity total_amount",
        (1, 4, 1e17),
        (2, 1, 1e17),
        (3, 1, 1e300),
    )
    silver.load_orders(warehouse, bronze_df)
    assert collect_sorted(warehouse.silver("orders").read(), "unit_price") == [
        (2.5e16,),
        (1e17,),
        (1e300,),
    ]
    assert collect_sorted(
        build_calendar_rollup(bronze_df).where("level = 'total'"),
        "order_count",
        "revenue",
    ) == [(3, 2e17)]


def test_empty_input_creates_empty_orders_table(spark, warehouse):
    assert (
        silver.load_orders(warehouse, delivered(spark, "orders", "order_id")).row_count
        == 0
    )


@pytest.mark.parametrize(
    ("track_changes", "changed"), [(False, []), (True, [(1, 2, 40.0)])]
)
def test_product_load_is_idempotent_and_appends_changes_only_if_tracked(
    spark, warehouse, track_changes, changed
):
    initial_rows = [(1, 10.0), (2, None), (None, 20.0)]
    updated_rows = [*initial_rows, (1, 40.0), (2, None), (3, 1.0), (3, 5.0)]
    for run_no, rows in ((1, initial_rows), (2, updated_rows), (3, updated_rows)):
        silver.load_products(
            warehouse,
            delivered(spark, "products", "product_id price", *rows),
            run_no,
            track_changes,
        )
    stored_rows = collect_sorted(
        warehouse.silver_log("products").read(), "product_id", "run_no", "price"
    )
    assert stored_rows == [(1, 1, 10.0), *changed, (2, 1, None), (3, 2, 5.0)]


def test_restarted_run_detects_changes_against_last_appended_row(spark, warehouse):
    table = warehouse.silver_log("products")
    for updated_day, price in ((1, 9.0), (2, 5.0), (3, 9.0)):
        product_df = delivered(
            spark,
            "products",
            "product_id price updated_at",
            (1, price, day(updated_day)),
        )
        silver.append_changed_products(table, product_df.selectExpr("*", "1 AS run_no"))
    assert collect_sorted(table.read(), "updated_at", "price") == [
        (day(1), 9.0),
        (day(2), 5.0),
        (day(3), 9.0),
    ]
