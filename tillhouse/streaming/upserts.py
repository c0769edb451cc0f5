"""Streaming upserts into dimension, fact and summary tables. A late-arriving older row never overwrites a newer one."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import is_newer_than_target
from tillhouse.plans.dimensions import Type1Dimension
from tillhouse.plans.summaries import SalesSummary
from tillhouse.retail import (
    CUSTOMERS,
    ORDERS,
    get_current_orders,
    normalize_casing,
    filter_valid_customers,
)
from tillhouse.sources.versioned_table import Batch, VersionedTable
from tillhouse.streaming.runner import StreamRunner


def stream_customers(
    dimension: Type1Dimension, customers: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Upsert each customer's latest valid record into an SCD type 1 dimension, dropping invalid rows first."""

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        latest_df = normalize_casing(
            CUSTOMERS.latest(batch_df, *CUSTOMERS.values, *CUSTOMERS.order)
        )
        dimension.merge(
            latest_df, update_when=is_newer_than_target(CUSTOMERS.order), batch=batch
        )

    valid_df = filter_valid_customers(customers).select(
        CUSTOMERS.key, *CUSTOMERS.values, *CUSTOMERS.order
    )
    return runner.each_batch(valid_df, upsert_batch)


def stream_orders(
    fact: VersionedTable,
    products: VersionedTable,
    regions: VersionedTable,
    orders: DataFrame,
    runner: StreamRunner,
) -> StreamingQuery:
    """Upsert each order's latest record into a fact table, enriched with its brand and region name.

    Both dimensions must have one row per ID. Each micro-batch joins its orders to the dimensions' latest versions.
    """

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        with fact.matching(
            get_current_orders(batch_df, *batch_df.columns), [ORDERS.key]
        ) as match:
            latest_df = get_current_orders(
                batch_df.unionByName(match.rows.select(*batch_df.columns)),
                *batch_df.columns
            )
            for dimension, join_key, attribute in (
                (products, "product_id", "brand"),
                (regions, "region_id", "region_name"),
            ):
                latest_df = lookup(
                    latest_df,
                    dimension.read().select(join_key, attribute),
                    [join_key],
                    estimate_from=batch_df,
                )
            fact.replace(
                match,
                latest_df.select(*batch_df.columns, "brand", "region_name"),
                batch=batch,
            )

    return runner.each_batch(_select_order_columns(orders), upsert_batch)


def stream_sales(
    summary: SalesSummary, orders: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Incrementally update a sales summary, retracting an order's previous values when it is corrected."""
    return runner.each_batch(_select_order_columns(orders), summary.apply)


def _select_order_columns(orders: DataFrame) -> DataFrame:
    """Select the required columns up front, because Spark cannot prune columns through ``foreachBatch``."""
    return orders.select(ORDERS.key, *ORDERS.values, *ORDERS.order)
