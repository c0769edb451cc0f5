"""Queries that load and maintain the order fact table and its summary table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import customers, facts, products, silver
from tillhouse.plans.star import read_star
from tillhouse.plans.summaries import product_month_sales
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries import sql_terms as sql
from tillhouse.queries.schedule import (
    EARLY_LOAD,
    LAST_LOAD_TIME,
    LATE_LOAD,
    THREE_LOAD_SCHEDULE,
)
from tillhouse.reports.sales import compare_to_list_price
from tillhouse.retail import ORDERS, get_current_orders, filter_valid_products
from tillhouse.session import map_concurrently
from tillhouse.sources.exports import read_raw
from tillhouse.sources.versioned_table import Batch

_EARLY_ORDERS_SQL = sql.latest(
    "raw_orders", "order_id", "landed_at", "landed_at < '2025-01-01'"
)


def gold_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Create the fact table from early orders, upsert all orders, then join the customer and category dimensions."""
    warehouse = _prepare_fact_warehouse(
        spark, folder, "orders", "customers", "products"
    )
    facts.load_fact(
        warehouse,
        EARLY_LOAD.new_rows(warehouse.read_by_name(warehouse.silver("orders"))),
    )
    facts.load_fact(warehouse)
    foreign_keys = (customers.CUSTOMER_KEY, facts.PRODUCT_KEY, facts.CATEGORY_KEY)
    fact_columns = (
        "region_id",
        "order_date",
        "month_name",
        "quantity",
        "total_amount",
        "unit_price",
    )
    return read_star(
        warehouse,
        ORDERS.key,
        *foreign_keys,
        *fact_columns,
        "customer_id",
        "order_category",
    )


GOLD_FACT_ORDERS_SQL = f"""
WITH labelled AS (SELECT *, {sql.ORDER_CATEGORY} AS order_category FROM raw_orders),
categories AS (
    SELECT order_category,
        row_number() OVER (ORDER BY min(landed_at) >= '2025-01-01', order_category) AS dim_category_key
    FROM labelled GROUP BY order_category),
customers AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS dim_customer_key FROM {sql.CUSTOMERS})
SELECT order_id, dim_customer_key, products.product_id AS dim_product_key, dim_category_key, region_id, order_date,
    strftime(order_date, '%b') AS month_name, quantity, total_amount, {sql.UNIT_CENTS} / 100 AS unit_price,
    customers.customer_id, order_category
FROM {sql.latest("labelled", "order_id", "landed_at")} JOIN categories USING (order_category)
LEFT JOIN customers USING (customer_id) LEFT JOIN {sql.PRODUCTS} products USING (product_id)
"""


def gold_sales_at_list_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compare revenue to order-time list prices by brand and year, using the fact table and product history."""
    warehouse = _prepare_fact_warehouse(spark, folder, "orders", "products")
    facts.load_fact(warehouse)
    columns = ("order_date", "quantity", "total_amount", "brand", "price")
    return compare_to_list_price(
        read_star(warehouse, *columns, products_as_ordered=True)
    )


GOLD_SALES_AT_LIST_PRICE_SQL = f"""
SELECT brand, year(order_date)::INTEGER AS year, count(*) AS order_count, {sql.REVENUE} AS revenue,
    sum(quantity * {sql.cents("price")}) / 100 AS list_value,
    if(list_value > 0, revenue / list_value, NULL) AS realised_share
FROM {sql.ORDERS} orders JOIN {sql.PRODUCT_VERSIONS} versions
    ON orders.product_id = versions.product_id AND {sql.VALID_AT_ORDER}
WHERE price IS NOT NULL AND quantity IS NOT NULL AND total_amount IS NOT NULL GROUP BY brand, year
"""


def fact_orders_delta_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order fact table over three incremental loads, each upserting only its newly arrived rows."""
    fact_table = facts.fact_table(Warehouse.scratch(spark))
    raw_df = read_raw(spark, folder, "orders")
    for load in THREE_LOAD_SCHEDULE:
        facts.upsert_order_load(fact_table, load.new_rows(raw_df), load.number)
    return fact_table.read()


FACT_ORDERS_DELTA_UPSERT_SQL = f"""
SELECT order_id, {sql.ORDER_VALUE_COLUMNS}, first_load, {sql.ROW_LOAD_NUMBER} AS last_load
FROM {sql.ORDERS}
JOIN (SELECT order_id, min({sql.ROW_LOAD_NUMBER}) AS first_load FROM raw_orders GROUP BY order_id) USING (order_id)
"""


def fact_orders_backfill_year(
    spark: SparkSession, folder: str, year: int = 2024
) -> DataFrame:
    """Create a year-partitioned fact table from early orders, then backfill one year from the full export."""
    fact_table = facts.fact_table(Warehouse.scratch(spark, period="year"))
    raw_df = read_raw(spark, folder, "orders")
    columns = ("record_id", "order_date", "quantity", "total_amount")
    fact_table.create(get_current_orders(EARLY_LOAD.new_rows(raw_df), *columns))
    facts.backfill_year(fact_table, get_current_orders(raw_df, *columns), year)
    return fact_table.read()


FACT_ORDERS_BACKFILL_YEAR_SQL = f"""
WITH old AS {_EARLY_ORDERS_SQL},
reloaded AS (
    FROM {sql.ORDERS}
    WHERE year(order_date) = 2024 OR order_id IN (SELECT order_id FROM old WHERE year(order_date) = 2024))
SELECT order_id, record_id, order_date, quantity, total_amount
FROM (FROM reloaded UNION ALL FROM old ANTI JOIN reloaded USING (order_id))
"""


def fact_orders_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the fact table versions from before and after upserting the late load."""
    fact_table = facts.fact_table(Warehouse.scratch(spark))
    raw_df = read_raw(spark, folder, "orders")
    for load in (EARLY_LOAD, LATE_LOAD):
        fact_table.upsert(
            get_current_orders(load.new_rows(raw_df), *ORDERS.values), [ORDERS.key]
        )
    return facts.diff_versions(fact_table, 1, 2)


FACT_ORDERS_VERSION_DIFF_SQL = f"""
SELECT order_id, if(old.record_id IS NULL, 'insert', 'update') AS change_type,
    if(old.record_id IS NULL, NULL,
        {sql.matching_condition_names(**{name: f"old.{name} IS DISTINCT FROM new.{name}" for name in ORDERS.values})})
        AS changed_columns,
    old.total_amount AS old_amount, new.total_amount AS new_amount
FROM {sql.ORDERS} new LEFT JOIN {_EARLY_ORDERS_SQL} old USING (order_id)
WHERE change_type = 'insert' OR changed_columns IS NOT NULL
"""


def product_month_sales_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh monthly product sales over three loads of new, late-arriving and corrected orders."""
    summary = product_month_sales(Warehouse.scratch(spark))
    raw_df = read_raw(spark, folder, "orders")
    for load in THREE_LOAD_SCHEDULE:
        summary.apply(load.new_rows(raw_df), Batch("orders", load.number))
    return summary.read()


PRODUCT_MONTH_SALES_REFRESH_SQL = f"""
WITH summaries AS (
    SELECT run_no, product_id, {sql.MONTH_START} AS month_start, count(*) AS order_count, {sql.UNITS} AS units,
        {sql.REVENUE} AS revenue
    FROM (
        FROM raw_orders JOIN {sql.LOADS} ON landed_at < landed_before WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_no, order_id ORDER BY landed_at DESC, record_id DESC) = 1)
    GROUP BY ALL),
marked AS (
    SELECT *, (run_no - 1, order_count, units, revenue) IS DISTINCT FROM lag((run_no, order_count, units, revenue))
        OVER (PARTITION BY product_id, month_start ORDER BY run_no) AS is_changed
    FROM summaries)
SELECT product_id, month_start, order_count, units, revenue,
    max(run_no) FILTER (is_changed) OVER (PARTITION BY product_id, month_start) AS changed_load
FROM marked QUALIFY run_no = 3
"""


def _prepare_fact_warehouse(
    spark: SparkSession, folder: str, *datasets: str
) -> Warehouse:
    """Create a scratch warehouse with the fact load's input for each dataset: silver orders or a full dimension."""
    warehouse = Warehouse.scratch(spark)

    def load_dataset(dataset: str) -> None:
        raw_df = read_raw(spark, folder, dataset)
        match dataset:
            case "orders":
                silver.load_orders(warehouse, raw_df)
            case "customers":
                customers.load_customer_dimension(
                    warehouse, LAST_LOAD_TIME, customers=silver.refine_customers(raw_df)
                )
            case "products":
                products.product_dimension(warehouse).merge(
                    filter_valid_products(raw_df)
                )

    map_concurrently(spark, datasets, load_dataset)
    return warehouse
