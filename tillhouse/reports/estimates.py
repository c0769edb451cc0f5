"""Approximate reports using bounded-size sketches, for when an exact result is not worth the shuffle cost."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.segments import (
    BAND_QUANTILES,
    EXPENSIVE_QUANTILE,
    band,
    cutoffs,
    approx_quantiles,
)
from tillhouse.retail import get_current_orders

# 2^15 registers: at most 32 KB per sketch, for a standard error of about 0.6%.
_HLL_BITS = 15
# A frequent-items sketch that tracks k items has a maximum error of 3.5 / k of the total row count.
_ITEMS_PER_INVERSE_ERROR = 4
_MERGE_GROUPS = 256


def estimate_yearly_thresholds(orders: DataFrame, rank_error: float) -> DataFrame:
    """Estimate yearly segment thresholds for order amounts, each within ``rank_error`` of its true rank."""
    probabilities = (*BAND_QUANTILES, EXPENSIVE_QUANTILE)
    percentiles = F.lit([round(probability * 100) for probability in probabilities])
    return (
        filter_not_null(orders, "total_amount")
        .groupBy(F.year("order_date").alias("year"))
        .agg(
            F.count("*").alias("value_count"),
            approx_quantiles(F.col("total_amount"), probabilities, rank_error).alias(
                "thresholds"
            ),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(percentiles, "thresholds")).alias(
                "percentile", "threshold"
            ),
        )
        .select("year", "percentile", "value_count", "threshold")
    )


def estimate_order_segments(orders: DataFrame, rank_error: float) -> DataFrame:
    """Segment every order row by approximate thresholds, using two scans and no shuffle of rows or values."""
    low, high = cutoffs(orders, "total_amount", BAND_QUANTILES, rank_error)
    return orders.select(
        "record_id",
        "order_id",
        "total_amount",
        F.lit(low).cast("double").alias("low_cut"),
        F.lit(high).cast("double").alias("high_cut"),
        band(F.col("total_amount"), low, high).alias("order_category"),
    )


def build_monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a persistable HyperLogLog sketch of buyers for each region and month."""
    return (
        filter_not_null(
            get_current_orders(orders, "region_id", "customer_id", "order_date"),
            "customer_id",
            "order_date",
        )
        .groupBy("region_id", month_start(F.col("order_date")).alias("month_start"))
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("customer_id", _HLL_BITS).alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per region and ``period`` (a month, a year or ``all``) using only the sketches."""
    month = F.col("month_start")
    periods = F.array(
        F.date_format(month, "yyyy-MM"), F.date_format(month, "yyyy"), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("region_id", "period")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyer_estimate"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float, max_error: float
) -> DataFrame:
    """Find the most frequent IDs in each column in a single pass, without keeping a counter per ID.

    Returns every ID with at least ``min_share`` of the rows, and none with less than ``min_share - 2 * max_error``.
    Each ``row_estimate`` is within ``max_error * total_rows`` of the true count.
    """
    max_items_tracked = math.ceil(_ITEMS_PER_INVERSE_ERROR / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error)) + 1
    sketches = (
        df.select(
            *columns,
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group"),
        )
        .unpivot("merge_group", list(columns), "column_name", "id")
        # Merge in two stages so that no single task receives a sketch from every input partition.
        .groupBy("column_name", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(id, {max_items_tracked})").alias("sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    return (
        sketches.select(
            "column_name",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")),
            "total_rows",
        )
        .toDF("column_name", "id_value", "row_estimate", "total_rows")
        .where(
            F.isnotnull("id_value")
            & (F.col("row_estimate") >= F.col("total_rows") * (min_share - max_error))
        )
    )
