"""Audit queries that check how the source feeds were processed across the layers."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.columns import union_with_label
from tillhouse.queries import sql_terms as sql
from tillhouse.queries.schedule import THREE_LOAD_SCHEDULE
from tillhouse.reports import audits
from tillhouse.retail import DATASETS
from tillhouse.session import map_concurrently
from tillhouse.sources.exports import read_raw, read_raw_datasets

_DATASET_BY_MEASURE = {"total_amount": "orders", "price": "products"}


def segment_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact thresholds used for the order segments, price segments and expensive flag."""

    def compute_thresholds(measure: str) -> DataFrame:
        return audits.compute_segment_thresholds(
            read_raw(spark, folder, _DATASET_BY_MEASURE[measure]), measure
        )

    return union_with_label(
        map_concurrently(spark, _DATASET_BY_MEASURE, compute_thresholds), "measure"
    )


SEGMENT_THRESHOLDS_SQL = sql.union_all(
    f"""SELECT '{measure}' AS measure, {percentile} AS percentile, threshold,
        (SELECT count(*) FROM raw_{dataset} WHERE {measure} < threshold) AS rows_below,
        (SELECT count(*) FROM raw_{dataset} WHERE {measure} = threshold) AS rows_equal,
        (SELECT count(*) FROM raw_{dataset} WHERE {measure} > threshold) AS rows_above
    FROM (SELECT {sql.quantile(measure, percentile)} AS threshold FROM raw_{dataset})"""
    for measure, dataset in _DATASET_BY_MEASURE.items()
    for percentile in (33, 66, 75)
)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile bronze order row counts and amounts with the fact table by month, accounting for dropped rows."""
    return audits.reconcile_orders(read_raw(spark, folder, "orders"))


LAYER_RECONCILIATION_SQL = f"""
SELECT {sql.MONTH_START} AS month_start, count(*) AS bronze_rows, count(*) FILTER (fate = 'null_id') AS null_id_rows,
    count(*) FILTER (fate = 'repeat') AS repeat_rows, count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'fact') AS fact_rows, {sql.REVENUE} AS bronze_amount,
    {sql.money_sum(where="fate = 'fact'")} AS fact_amount, {sql.money_sum(where="fate <> 'fact'")} AS removed_amount
FROM (
    SELECT *, CASE WHEN order_id IS NULL THEN 'null_id'
        WHEN row_number() OVER (PARTITION BY record_id) > 1 THEN 'repeat'
        WHEN record_id IN (SELECT record_id FROM {sql.ORDERS}) THEN 'fact' ELSE 'superseded' END AS fate
    FROM raw_orders)
GROUP BY ALL
"""


def fact_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer, product and region ids that are referenced by orders but missing from the dimensions."""
    return audits.find_orphan_keys(**read_raw_datasets(spark, folder, DATASETS))


FACT_ORPHAN_KEYS_SQL = sql.union_all(
    f"""SELECT '{name}' AS dimension, {name}_id AS missing_id, count(*) AS order_count, {sql.REVENUE} AS revenue,
        min(order_date) AS first_order_date
    FROM {sql.ORDERS} ANTI JOIN {dimension_sql} USING ({name}_id) GROUP BY {name}_id"""
    for name, dimension_sql in {
        "customer": sql.CUSTOMERS,
        "product": sql.PRODUCTS,
        "region": sql.REGIONS,
    }.items()
)


def order_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each order back to its source records and deliveries."""
    return audits.order_lineage(read_raw(spark, folder, "orders"))


ORDER_LINEAGE_SQL = f"""
SELECT order_id, first(record_id ORDER BY landed_at, record_id) AS first_record_id, min(landed_at) AS first_landed,
    last(record_id ORDER BY landed_at, record_id) AS current_record_id, max(landed_at) AS last_landed,
    count(*) AS row_count, count(DISTINCT record_id) AS record_count, count(DISTINCT landed_at) AS delivery_count,
    count(*) FILTER (is_revision) AS revision_count
FROM (
    SELECT *, row_number() OVER by_arrival > 1
        AND row({sql.ORDER_VALUE_COLUMNS}) IS DISTINCT FROM lag(row({sql.ORDER_VALUE_COLUMNS})) OVER by_arrival AS is_revision
    FROM raw_orders WHERE order_id IS NOT NULL
    WINDOW by_arrival AS (PARTITION BY order_id ORDER BY landed_at, record_id))
GROUP BY order_id
"""


def order_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the lag between order date and first arrival, per order month."""
    return audits.compute_arrival_lag(read_raw(spark, folder, "orders"))


ORDER_ARRIVAL_LAG_SQL = f"""
SELECT {sql.MONTH_START} AS month_start, count(*) AS order_count, count(*) FILTER (days > 7) AS late_count,
    {sql.quantile("days", 50)} AS median_lag, {sql.quantile("days", 99)} AS p99_lag, max(days) AS max_lag
FROM (
    SELECT order_date, (landed_at::DATE - order_date::DATE)::INTEGER AS days FROM raw_orders
    WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, record_id) = 1)
WHERE order_date IS NOT NULL GROUP BY month_start
"""


def order_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose unit price is over three times, or under a third of, their product's median."""
    return audits.find_price_outliers(read_raw(spark, folder, "orders"))


ORDER_PRICE_OUTLIERS_SQL = f"""
WITH priced AS (
    SELECT order_id, product_id, {sql.UNIT_CENTS} AS unit FROM {sql.ORDERS} WHERE quantity > 0 AND total_amount > 0)
SELECT order_id, product_id, unit / 100 AS unit_price, usual / 100 AS median_price
FROM priced JOIN (SELECT product_id, {sql.quantile("unit", 50)} AS usual FROM priced GROUP BY product_id)
    USING (product_id)
WHERE unit > 3 * usual OR 3 * unit < usual
"""


def price_label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find products whose price segment in silver no longer matches the current price and thresholds."""
    return audits.find_price_label_drift(
        read_raw(spark, folder, "products"), THREE_LOAD_SCHEDULE
    )


PRICE_LABEL_DRIFT_SQL = f"""
WITH labelled AS (SELECT product_id, run_no, price, price_category AS category FROM {sql.LABELLED_PRODUCTS_PER_LOAD})
SELECT product_id, frozen.price AS stored_price, frozen.category AS stored_category,
    today.price AS current_price, today.category AS current_category
FROM (FROM labelled QUALIFY run_no = min(run_no) OVER (PARTITION BY product_id)) frozen
JOIN (FROM labelled WHERE run_no = 3) today USING (product_id)
WHERE frozen.category <> today.category
"""
