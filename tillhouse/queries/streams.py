"""Streaming jobs, each replayed over three deliveries and restarted between deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.customers import customer_dimension
from tillhouse.plans.facts import fact_table
from tillhouse.plans.summaries import daily_region_sales
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries import sql_terms as sql
from tillhouse.queries.schedule import THREE_LOAD_SCHEDULE
from tillhouse.retail import ORDERS, PRODUCTS, get_current_products, get_current_regions
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import read_raw
from tillhouse.streaming import upserts
from tillhouse.streaming.dedup import stream_order_contents
from tillhouse.streaming.monitors import PriceJumpMonitor, monitor_product_rules
from tillhouse.streaming.order_gate import OrderCustomerJoiner
from tillhouse.streaming.runner import replay


def stream_dim_customers_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the customer stream into the SCD Type 1 customer dimension."""
    dimension = customer_dimension(Warehouse.scratch(spark))
    replay(
        partial(upserts.stream_customers, dimension),
        [read_raw(spark, folder, "customers")],
        THREE_LOAD_SCHEDULE,
    )
    return dimension.table.read().drop("record_id")


STREAM_DIM_CUSTOMERS_UPSERT_SQL = f"""
WITH arrivals AS (SELECT customer_id, min({sql.ROW_LOAD_NUMBER}) AS first_load FROM {sql.VALID_CUSTOMERS} GROUP BY ALL)
SELECT row_number() OVER (ORDER BY first_load, customer_id) AS dim_customer_key, customer_id,
    first_name, last_name, email, city, state, updated_at
FROM {sql.latest(sql.VALID_CUSTOMERS, "customer_id", "updated_at")} JOIN arrivals USING (customer_id)
"""


def stream_fact_orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the order stream into the fact table, enriching each order with its brand and region name."""
    warehouse = Warehouse.scratch(spark)
    fact = fact_table(warehouse)
    products = warehouse.gold("product_brands")
    regions = warehouse.gold("dim_regions")
    run_concurrently(
        spark,
        lambda: products.create(
            get_current_products(read_raw(spark, folder, "products"), "brand")
        ),
        lambda: regions.create(get_current_regions(read_raw(spark, folder, "regions"))),
    )
    replay(
        partial(upserts.stream_orders, fact, products, regions),
        [read_raw(spark, folder, "orders")],
        THREE_LOAD_SCHEDULE,
    )
    return fact.read().drop(*ORDERS.order)


STREAM_FACT_ORDERS_UPSERT_SQL = f"""
SELECT order_id, {sql.ORDER_VALUE_COLUMNS}, brand, region_name
FROM {sql.ORDERS} LEFT JOIN {sql.PRODUCTS} USING (product_id) LEFT JOIN {sql.REGIONS} USING (region_id)
"""


def stream_order_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the order stream, dropping redeliveries and keeping corrections."""
    warehouse = Warehouse.scratch(spark)
    output = warehouse.silver("order_contents", warehouse.by_period())
    replay(
        partial(stream_order_contents, output),
        [read_raw(spark, folder, "orders")],
        THREE_LOAD_SCHEDULE,
    )
    return output.read()


STREAM_ORDER_DEDUP_SQL = f"SELECT DISTINCT order_id, {sql.ORDER_VALUE_COLUMNS} FROM raw_orders WHERE order_id IS NOT NULL"


def stream_daily_region_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily sales per region from a stream. A correction can move an order to another day or region."""
    summary = daily_region_sales(Warehouse.scratch(spark))
    replay(
        partial(upserts.stream_sales, summary),
        [read_raw(spark, folder, "orders")],
        THREE_LOAD_SCHEDULE,
    )
    return summary.read().drop("changed_load")


STREAM_DAILY_REGION_SALES_SQL = f"""
SELECT order_date::DATE AS sales_date, region_id, count(*) AS order_count, {sql.UNITS} AS units,
    {sql.REVENUE} AS revenue
FROM {sql.ORDERS} GROUP BY ALL
"""


def stream_product_rule_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count product rule violations in sliding seven-day windows, alerting when more than 5% of rows fail."""
    metrics = Warehouse.scratch(spark).gold("product_rule_windows")
    replay(
        partial(monitor_product_rules, metrics),
        [read_raw(spark, folder, "products")],
        THREE_LOAD_SCHEDULE,
    )
    return metrics.read()


STREAM_PRODUCT_RULE_MONITOR_SQL = """
SELECT window_start, count(*) AS row_count, count(*) FILTER (product_id IS NULL) AS null_id_count,
    count(*) FILTER (product_name IS NULL) AS null_name_count,
    count(*) FILTER (product_id IS NULL OR product_name IS NULL) AS dropped_count,
    20 * dropped_count > row_count AS alert
FROM (SELECT *, (landed_at::DATE - unnest(range(7))::INTEGER)::TIMESTAMP AS window_start FROM raw_products)
GROUP BY window_start
"""


def stream_price_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for streamed prices that differ from the last accepted price by 20% or more."""
    warehouse = Warehouse.scratch(spark)
    monitor = PriceJumpMonitor(
        warehouse.gold("price_alerts"),
        warehouse.state("last_prices", warehouse.by_key(PRODUCTS.key)),
    )
    replay(monitor.start, [read_raw(spark, folder, "products")], THREE_LOAD_SCHEDULE)
    return monitor.alerts.read()


STREAM_PRICE_JUMP_ALERTS_SQL = f"""
WITH accepted AS (
    FROM (SELECT DISTINCT * FROM raw_products WHERE product_id IS NOT NULL AND price > 0)
    QUALIFY (updated_at, record_id)
        = max((updated_at, record_id)) OVER (PARTITION BY product_id ORDER BY landed_at, record_id))
SELECT record_id, product_id, updated_at,
    lag(price) OVER (PARTITION BY product_id ORDER BY landed_at, record_id) AS old_price, price AS new_price
FROM accepted QUALIFY 5 * abs({sql.cents("new_price")} - {sql.cents("old_price")}) >= {sql.cents("old_price")}
"""


def stream_orders_await_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each order record once its customer arrives on a second stream, or after a seven-day timeout."""
    warehouse = Warehouse.scratch(spark)
    joiner = OrderCustomerJoiner(
        warehouse.silver("released_orders"),
        warehouse.state("held_orders"),
        warehouse.state("arrivals"),
    )
    replay(
        joiner.start,
        [read_raw(spark, folder, "orders"), read_raw(spark, folder, "customers")],
        THREE_LOAD_SCHEDULE,
    )
    joiner.finish()
    return joiner.released.read()


STREAM_ORDERS_AWAIT_CUSTOMER_SQL = """
SELECT DISTINCT record_id, order_id, customer_id,
    CASE WHEN arrived_at <= landed_at THEN 'ready' WHEN arrived_at <= landed_at + INTERVAL 7 DAY THEN 'waited'
        ELSE 'timed_out' END AS status,
    CASE status WHEN 'ready' THEN landed_at WHEN 'waited' THEN arrived_at
        ELSE landed_at + INTERVAL 7 DAY END AS released_at
FROM raw_orders
LEFT JOIN (SELECT customer_id, min(landed_at) AS arrived_at FROM raw_customers GROUP BY ALL) USING (customer_id)
"""
