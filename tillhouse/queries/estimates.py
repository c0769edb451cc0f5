"""Approximate queries with error bounds. Results can vary, so tests check the bounds rather than exact values."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.warehouse import Warehouse
from tillhouse.reports import estimates
from tillhouse.sources.exports import read_raw


def approx_segment_thresholds(
    spark: SparkSession, folder: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate yearly segment thresholds for order amounts, within ``rank_error``."""
    return estimates.estimate_yearly_thresholds(
        read_raw(spark, folder, "orders"), rank_error
    )


def approx_order_segments(
    spark: SparkSession, folder: str, rank_error: float = 0.01
) -> DataFrame:
    """Segment all order rows using approximate quantiles (the fast mode of the silver segmentation)."""
    return estimates.estimate_order_segments(
        read_raw(spark, folder, "orders"), rank_error
    )


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per region by month, by year and overall from persisted monthly sketches."""
    sketch_table = Warehouse.scratch(spark).gold("monthly_buyer_sketches")
    sketch_table.overwrite(
        estimates.build_monthly_buyer_sketches(read_raw(spark, folder, "orders"))
    )
    return estimates.estimate_distinct_buyers(sketch_table.read())


def approx_heavy_keys(
    spark: SparkSession, folder: str, min_share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find heavy hitters: customers and products estimated to account for at least ``min_share`` of order rows."""
    return estimates.find_heavy_hitters(
        read_raw(spark, folder, "orders"),
        ["customer_id", "product_id"],
        min_share,
        error,
    )
