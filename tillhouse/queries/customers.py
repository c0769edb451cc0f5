"""Customer analytics queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import sql_terms as sql
from tillhouse.reports import customers
from tillhouse.sources.exports import read_raw


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 customers by revenue."""
    return customers.get_top_customers_by_revenue(
        read_raw(spark, folder, "orders"), read_raw(spark, folder, "customers")
    )


TOP_CUSTOMERS_SQL = f"""
SELECT row_number() OVER (ORDER BY revenue DESC, customer_id)::INTEGER AS rank_no, *
FROM (
    SELECT customer_id, email, count(*) AS order_count, {sql.REVENUE} AS revenue, max(order_date) AS last_order_date
    FROM {sql.ORDERS} JOIN {sql.CUSTOMERS} USING (customer_id) GROUP BY ALL)
QUALIFY rank_no <= 100
"""


def sales_by_email_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate customer counts, buyer counts and revenue by email domain."""
    return customers.summarize_by_email_domain(
        read_raw(spark, folder, "orders"), read_raw(spark, folder, "customers")
    )


SALES_BY_EMAIL_DOMAIN_SQL = f"""
SELECT domains, count(DISTINCT customers.customer_id) AS customer_count,
    count(DISTINCT orders.customer_id) AS buyer_count, count(order_id) AS order_count, {sql.REVENUE} AS revenue
FROM {sql.CUSTOMERS} customers LEFT JOIN {sql.ORDERS} orders USING (customer_id) GROUP BY domains
"""


def customer_rfm_segments(
    spark: SparkSession, folder: str, report_date: date = date(2026, 1, 1)
) -> DataFrame:
    """Segment buyers into low, medium or high bands by recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_segments(
        read_raw(spark, folder, "orders"), report_date
    )


CUSTOMER_RFM_SEGMENTS_SQL = f"""
WITH buyers AS (
    SELECT customer_id, (DATE '2026-01-01' - max(order_date)::DATE)::INTEGER AS recency_days,
        count(*) AS order_count, {sql.REVENUE} AS revenue
    FROM {sql.ORDERS} WHERE customer_id IS NOT NULL AND order_date < '2026-01-01' GROUP BY customer_id)
SELECT *, {sql.quantile_band("recency_days", "buyers")} AS recency_band,
    {sql.quantile_band("order_count", "buyers")} AS frequency_band, {sql.quantile_band("revenue", "buyers")} AS spend_band
FROM buyers
"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.compute_cohort_retention(read_raw(spark, folder, "orders"))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH dated AS (
    SELECT *, min({sql.MONTH_START}) OVER (PARTITION BY customer_id) AS cohort_month
    FROM {sql.ORDERS} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, {sql.MONTH_START})::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    {sql.REVENUE} AS revenue
FROM dated JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""


def customer_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Number each customer's orders chronologically, adding days since the previous order and running revenue."""
    return customers.build_order_sequence(read_raw(spark, folder, "orders"))


CUSTOMER_ORDER_SEQUENCE_SQL = f"""
SELECT order_id, customer_id, order_date, row_number() OVER in_time AS order_no,
    (order_date::DATE - lag(order_date::DATE) OVER in_time)::INTEGER AS days_since_previous,
    coalesce(sum({sql.cents("total_amount")}) OVER in_time, 0) / 100 AS running_revenue
FROM {sql.ORDERS} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that are transitively linked by a shared current or historical email address."""
    return customers.find_linked_accounts(read_raw(spark, folder, "customers"))


CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address FROM raw_customers
    WHERE customer_id IS NOT NULL AND regexp_full_match(trim(email, ' '), '[^@]+@[^@]+')),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM raw_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT reached.customer_id, theirs.customer_id
    FROM reached JOIN held mine ON mine.customer_id = reached.other JOIN held theirs USING (address))
SELECT customer_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reached GROUP BY customer_id
"""
