"""Sales reports by region, period and order value."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries import sql_terms as sql
from tillhouse.reports import sales
from tillhouse.sources.exports import read_raw, read_raw_datasets


def sales_by_region_year(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, buyers, units and revenue by region and year, with a year-over-year revenue ratio."""
    return sales.summarize_by_region_and_year(
        read_raw(spark, folder, "orders"), read_raw(spark, folder, "regions")
    )


SALES_BY_REGION_YEAR_SQL = f"""
WITH totals AS (
    SELECT regions.region_id, region_name, year(order_date)::INTEGER AS year, count(*) AS order_count,
        count(DISTINCT customer_id) AS buyer_count, {sql.UNITS} AS units, {sql.REVENUE} AS revenue
    FROM {sql.ORDERS} LEFT JOIN {sql.REGIONS} regions USING (region_id) GROUP BY ALL)
SELECT totals.*, totals.revenue / earlier.revenue AS prior_year_ratio
FROM totals LEFT JOIN totals earlier ON earlier.region_id IS NOT DISTINCT FROM totals.region_id
    AND earlier.year = totals.year - 1 AND earlier.revenue > 0
"""


def sales_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly sales with quarterly, yearly and grand totals."""
    return sales.build_calendar_rollup(read_raw(spark, folder, "orders"))


SALES_CALENDAR_ROLLUP_SQL = f"""
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
        ELSE 'total' END AS level,
    year, quarter, month, count(*) AS order_count, {sql.UNITS} AS units, {sql.REVENUE} AS revenue,
    avg(total_amount) AS avg_amount
FROM (
    SELECT *, year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter,
        month(order_date)::INTEGER AS month
    FROM {sql.ORDERS})
GROUP BY ROLLUP (year, quarter, month) HAVING count(*) > 0
"""


def sales_by_order_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly order counts and revenue for low, medium and high value orders."""
    return sales.summarize_by_order_category(read_raw(spark, folder, "orders"))


SALES_BY_ORDER_CATEGORY_SQL = f"""
SELECT month_start, order_category, count(*) AS order_count, {sql.REVENUE} AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS order_share
FROM (SELECT {sql.MONTH_START} AS month_start, {sql.ORDER_CATEGORY} AS order_category, total_amount FROM {sql.ORDERS})
GROUP BY month_start, order_category
"""


def sales_star_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return a cube of sales and distinct buyers by region, brand and year."""
    cube_table = Warehouse.scratch(spark).gold("sales_cube")
    cube_table.overwrite(
        sales.build_sales_cube(
            **read_raw_datasets(spark, folder, ["orders", "products", "regions"])
        )
    )
    return cube_table.read()


SALES_STAR_CUBE_SQL = f"""
SELECT grouping(region_name, brand, year)::INTEGER AS totalled, region_name, brand, year, count(*) AS order_count,
    count(DISTINCT customer_id) AS buyer_count, {sql.REVENUE} AS revenue
FROM (SELECT *, year(order_date)::INTEGER AS year FROM {sql.ORDERS})
LEFT JOIN {sql.PRODUCTS} USING (product_id) LEFT JOIN {sql.REGIONS} USING (region_id)
GROUP BY CUBE (region_name, brand, year) HAVING count(*) > 0
"""


def top_orders_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders with the ten highest amounts in each year, including ties."""
    return sales.get_top_orders_per_year(read_raw(spark, folder, "orders"))


TOP_ORDERS_PER_YEAR_SQL = f"""
SELECT order_id, year(order_date)::INTEGER AS year,
    dense_rank() OVER (PARTITION BY year(order_date) ORDER BY total_amount DESC)::INTEGER AS order_value_rank_year,
    customer_id, product_id, total_amount
FROM {sql.ORDERS} WHERE order_date IS NOT NULL AND total_amount IS NOT NULL QUALIFY order_value_rank_year <= 10
"""


def daily_sales_trend(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2022, 1, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Return a gap-filled daily revenue series per region with rolling and year-to-date totals."""
    return sales.compute_daily_trend(
        read_raw(spark, folder, "orders"), first_day, last_day
    )


DAILY_SALES_TREND_SQL = f"""
WITH sold AS (
    SELECT region_id, order_date::DATE AS sales_date, total_amount, order_id FROM {sql.ORDERS}
    WHERE region_id IS NOT NULL AND sales_date BETWEEN '2022-01-01' AND '2025-12-31'),
calendar AS (
    SELECT region_id, unnest(generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS sales_date
    FROM (SELECT DISTINCT region_id FROM sold)),
days AS (
    SELECT region_id, sales_date, count(order_id) AS order_count, coalesce(sum({sql.cents("total_amount")}), 0) AS cents
    FROM calendar LEFT JOIN sold USING (region_id, sales_date) GROUP BY ALL)
SELECT region_id, sales_date, order_count, cents / 100 AS revenue,
    sum(cents) OVER (PARTITION BY region_id ORDER BY sales_date ROWS 6 PRECEDING) / 100 AS revenue_7d,
    sum(cents) OVER (PARTITION BY region_id ORDER BY sales_date ROWS 27 PRECEDING) / 100 AS revenue_28d,
    sum(cents) OVER (PARTITION BY region_id, year(sales_date) ORDER BY sales_date) / 100 AS revenue_ytd
FROM days
"""
