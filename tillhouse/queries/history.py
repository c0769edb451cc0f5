"""Point-in-time and audit reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import sql_terms as sql
from tillhouse.queries.schedule import LAST_LOAD_TIME
from tillhouse.reports import history
from tillhouse.sources.exports import read_raw


def product_catalog_as_of(
    spark: SparkSession, folder: str, at: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Return the product catalog as of ``at``, alongside the prices that had been ingested by then."""
    return history.get_catalogue_as_of(read_raw(spark, folder, "products"), at)


PRODUCT_CATALOG_AS_OF_SQL = f"""
WITH saved AS (FROM {sql.VALID_PRODUCTS} WHERE updated_at <= '2024-07-01')
SELECT product_id, actual.product_name, actual.brand, actual.price, known.record_id IS NOT NULL AS was_known,
    known.price AS known_price
FROM {sql.latest("saved", "product_id", "updated_at")} actual
LEFT JOIN {sql.latest("saved", "product_id", "updated_at", "landed_at <= '2024-07-01'")} known USING (product_id)
"""


def catalog_monthly_snapshots(
    spark: SparkSession,
    folder: str,
    first_month: date = date(2022, 2, 1),
    last_month: date = date(2026, 1, 1),
) -> DataFrame:
    """Compute product counts and price statistics per brand as of the start of each month."""
    return history.summarize_catalogue_by_month(
        read_raw(spark, folder, "products"), first_month, last_month
    )


CATALOG_MONTHLY_SNAPSHOTS_SQL = f"""
SELECT taken::DATE AS snapshot_date, brand, count(*) AS product_count, min(price) AS min_price,
    max(price) AS max_price, avg(price) AS avg_price
FROM (
    FROM generate_series(TIMESTAMP '2022-02-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) months(taken)
    JOIN {sql.VALID_PRODUCTS} ON updated_at <= taken
    QUALIFY row_number() OVER (PARTITION BY taken, product_id ORDER BY updated_at DESC, record_id DESC) = 1)
GROUP BY ALL
"""


def product_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product audit trail, with one row per attribute change."""
    return history.build_product_change_log(read_raw(spark, folder, "products"))


PRODUCT_CHANGE_LOG_SQL = sql.union_all(
    f"""SELECT product_id, valid_from AS changed_at, '{name}' AS attribute,
        lag({expr}) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_value, {expr} AS new_value
    FROM {sql.PRODUCT_VERSIONS} QUALIFY version_no > 1 AND old_value IS DISTINCT FROM new_value"""
    for name, expr in {
        "product_name": "product_name",
        "brand": "brand",
        "price": "price::DECIMAL(20, 2)::TEXT",
    }.items()
)


def product_price_history_summary(
    spark: SparkSession, folder: str, until: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Compute each product's version count, price range and time-weighted average price."""
    return history.summarize_price_history(read_raw(spark, folder, "products"), until)


PRODUCT_PRICE_HISTORY_SUMMARY_SQL = f"""
SELECT product_id, count(*) AS version_count, min(valid_from) AS first_seen, max(valid_from) AS last_changed,
    min(price) AS min_price, max(price) AS max_price,
    sum(price * lasted) / nullif(sum(lasted) FILTER (price IS NOT NULL), 0) AS avg_price
FROM (
    SELECT *, greatest(epoch_us(least(valid_to, {sql.LAST_LOAD})) - epoch_us(valid_from), 0) AS lasted
    FROM {sql.PRODUCT_VERSIONS})
GROUP BY product_id
"""


def fact_orders_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order to the product version valid at order time (point-in-time join)."""
    return history.join_orders_to_product_versions(
        read_raw(spark, folder, "orders"), read_raw(spark, folder, "products")
    )


FACT_ORDERS_AS_OF_SQL = f"""
SELECT order_id, orders.product_id, order_date, total_amount, valid_from, product_name, brand, price AS list_price
FROM {sql.ORDERS} orders LEFT JOIN {sql.PRODUCT_VERSIONS} versions
    ON orders.product_id = versions.product_id AND {sql.VALID_AT_ORDER}
"""


def price_change_sales_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a product's sales in the 28 days before and after each price change."""
    return history.compute_price_change_effect(
        read_raw(spark, folder, "orders"), read_raw(spark, folder, "products")
    )


PRICE_CHANGE_SALES_EFFECT_SQL = f"""
WITH changes AS (
    SELECT product_id, valid_from AS changed_at,
        lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price, price AS new_price
    FROM {sql.versions(f"(FROM {sql.VALID_PRODUCTS} WHERE price IS NOT NULL)", "product_id", "price")}
    QUALIFY version_no > 1)
SELECT changes.*, coalesce(sum(quantity) FILTER (order_date < changed_at), 0)::BIGINT AS units_before,
    coalesce(sum(quantity) FILTER (order_date >= changed_at), 0)::BIGINT AS units_after,
    {sql.money_sum(where="order_date < changed_at")} AS revenue_before,
    {sql.money_sum(where="order_date >= changed_at")} AS revenue_after
FROM changes LEFT JOIN {sql.ORDERS} orders ON orders.product_id = changes.product_id
    AND order_date >= changed_at - INTERVAL 28 DAY AND order_date < changed_at + INTERVAL 28 DAY
GROUP BY ALL
"""


def sales_by_state_then_and_now(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sales by the customer's state at order time with sales by their current state."""
    return history.compare_sales_by_historical_and_current_state(
        read_raw(spark, folder, "orders"), read_raw(spark, folder, "customers")
    )


SALES_BY_STATE_THEN_AND_NOW_SQL = f"""
WITH orders AS {sql.ORDERS}, homes AS {sql.versions(sql.VALID_CUSTOMERS, "customer_id", "state")}
SELECT state, count(*) FILTER (NOT is_now) AS orders_then, count(*) FILTER (is_now) AS orders_now,
    {sql.money_sum(where="NOT is_now")} AS revenue_then, {sql.money_sum(where="is_now")} AS revenue_now
FROM (
    SELECT state, total_amount, false AS is_now
    FROM orders LEFT JOIN homes ON orders.customer_id = homes.customer_id AND {sql.VALID_AT_ORDER}
    UNION ALL
    SELECT state, total_amount, true FROM orders LEFT JOIN (FROM homes WHERE is_current) USING (customer_id))
GROUP BY state
"""


def customer_state_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Count customer moves between states per year."""
    return history.count_state_moves(read_raw(spark, folder, "customers"))


_CUSTOMERS_WITH_STATE_SQL = f"(SELECT * REPLACE ({sql.title_case('state')} AS state) FROM raw_customers WHERE state <> '')"

CUSTOMER_STATE_MOVES_SQL = f"""
SELECT year(valid_from)::INTEGER AS year, from_state, state AS to_state, count(*) AS move_count,
    count(DISTINCT customer_id) AS customer_count
FROM (
    SELECT *, lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from) AS from_state
    FROM {sql.versions(_CUSTOMERS_WITH_STATE_SQL, "customer_id", "state")})
WHERE version_no > 1 GROUP BY ALL
"""
