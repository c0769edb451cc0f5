"""Test that approximate queries stay within their stated error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, connect_duckdb
from tillhouse.queries import estimates
from tillhouse.queries import sql_terms as sql
from tillhouse.reports.estimates import find_heavy_hitters


def assert_within_rank_error(threshold, values, quantile, error):
    lower_rank = bisect_left(values, threshold)
    upper_rank = bisect_right(values, threshold)
    assert lower_rank < upper_rank
    assert (
        lower_rank <= (quantile + error) * len(values) + 1
        and upper_rank >= (quantile - error) * len(values) - 1
    )


def test_yearly_thresholds_are_within_rank_error(spark, any_exports):
    query = """SELECT year(order_date), list(total_amount ORDER BY total_amount) FROM raw_orders
        WHERE total_amount IS NOT NULL GROUP BY ALL"""
    amounts = dict(connect_duckdb(any_exports).sql(query).fetchall())
    rows = estimates.approx_segment_thresholds(spark, any_exports).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(year, percentile) for year in amounts for percentile in (33, 66, 75)],
    )
    for year, percentile, count, threshold in rows:
        assert count == len(amounts[year])
        assert_within_rank_error(threshold, amounts[year], percentile / 100, 0.001)


def test_all_orders_are_segmented_with_same_approximate_thresholds(spark, any_exports):
    rows = estimates.approx_order_segments(spark, any_exports).collect()
    ((low, high),) = {(row["low_cut"], row["high_cut"]) for row in rows}
    amounts = sorted(
        row["total_amount"] for row in rows if row["total_amount"] is not None
    )
    assert_within_rank_error(low, amounts, 0.33, 0.01)
    assert_within_rank_error(high, amounts, 0.66, 0.01)
    query = f"""SELECT record_id, order_id, total_amount, {low}::DOUBLE AS low_cut, {high}::DOUBLE AS high_cut,
        {sql.band("total_amount")} FROM raw_orders"""
    assert_same_rows(rows, connect_duckdb(any_exports).sql(query).fetchall())


def test_distinct_buyer_rollups_do_not_double_count_across_months(spark, any_exports):
    query = f"""SELECT (region_id, period), (count(*), count(DISTINCT customer_id))
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
            FROM {sql.ORDERS} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
        GROUP BY region_id, period"""
    exact_counts = dict(connect_duckdb(any_exports).sql(query).fetchall())
    rows = estimates.approx_distinct_buyers(spark, any_exports).collect()
    assert_same_rows([row[:2] for row in rows], exact_counts)
    for region, period, order_count, buyer_count in rows:
        assert order_count == exact_counts[region, period][0]
        assert buyer_count >= 1 and buyer_count == pytest.approx(
            exact_counts[region, period][1], rel=0.05, abs=2
        )


def test_heavy_hitters_include_all_frequent_ids_and_exclude_rare_ids(
    spark, any_exports
):
    orders = (
        connect_duckdb(any_exports)
        .sql("SELECT customer_id, product_id FROM raw_orders")
        .fetchall()
    )
    key_counts = Counter(
        key
        for row in orders
        for key in zip(("customer_id", "product_id"), row, strict=True)
    )
    frequencies = {
        key: count / len(orders)
        for key, count in key_counts.items()
        if key[1] is not None
    }
    rows = estimates.approx_heavy_keys(spark, any_exports).collect()
    assert {key for key in frequencies if frequencies[key] >= 0.01} <= {
        row[:2] for row in rows
    }
    for column, value, estimate, total in rows:
        assert frequencies[column, value] >= 0.005 and total == len(orders)
        assert abs(estimate - key_counts[column, value]) <= 0.002 * total + 1


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    ids = (
        F.when(row_id % 100 == 0, -1)
        .when(row_id % 250 == 1, -2)
        .when(row_id % 3 == 2, None)
        .otherwise(row_id)
    )
    df = spark.range(500_000).select(ids.alias("a"))
    ((_, value, estimate, total),) = find_heavy_hitters(
        df, ["a"], 0.01, 0.001
    ).collect()
    assert (value, total) == (-1, 500_000) and estimate == pytest.approx(5000, abs=500)
