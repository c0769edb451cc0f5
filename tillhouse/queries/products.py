"""Product catalogue reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import sql_terms as sql
from tillhouse.reports import products
from tillhouse.sources.exports import read_raw, read_raw_datasets

_INPUTS = ("orders", "products")


def sales_by_brand_price_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by current brand and price category."""
    return products.summarize_by_brand_and_price_category(
        **read_raw_datasets(spark, folder, _INPUTS)
    )


SALES_BY_BRAND_PRICE_CATEGORY_SQL = f"""
WITH catalogue AS {sql.PRODUCTS},
labelled AS (SELECT product_id, brand, {sql.quantile_band("price", "catalogue")} AS price_category FROM catalogue)
SELECT brand, price_category, count(DISTINCT labelled.product_id) AS product_count, count(*) AS order_count,
    {sql.UNITS} AS units, {sql.REVENUE} AS revenue
FROM {sql.ORDERS} LEFT JOIN labelled USING (product_id) GROUP BY ALL
"""


def top_products_per_region_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by revenue for each region and quarter."""
    return products.get_top_per_region_and_quarter(
        **read_raw_datasets(spark, folder, _INPUTS)
    )


TOP_PRODUCTS_PER_REGION_QUARTER_SQL = f"""
SELECT region_id, year, quarter,
    row_number() OVER (PARTITION BY region_id, year, quarter ORDER BY revenue DESC, product_id)::INTEGER AS rank_no,
    product_id, product_name, units, revenue
FROM (
    SELECT region_id, year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter, product_id,
        product_name, {sql.UNITS} AS units, {sql.REVENUE} AS revenue
    FROM {sql.ORDERS} JOIN {sql.PRODUCTS} USING (product_id)
    WHERE region_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 5
"""


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of revenue."""
    return products.assign_abc_classes(read_raw(spark, folder, "orders"))


PRODUCT_ABC_CLASSES_SQL = f"""
SELECT product_id, cents / 100 AS revenue, rank_no, through / total AS cumulative_share,
    CASE WHEN 100 * (through - cents) < 80 * total THEN 'A' WHEN 100 * (through - cents) < 95 * total THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS rank_no, sum(cents) OVER best_first AS through,
        sum(cents) OVER () AS total
    FROM (SELECT product_id, sum({sql.cents("total_amount")}) AS cents FROM {sql.ORDERS} GROUP BY product_id)
    WHERE product_id IS NOT NULL AND cents > 0 WINDOW best_first AS (ORDER BY cents DESC, product_id))
"""


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs bought together in at least two checkouts, with their lift."""
    return products.find_co_purchased_pairs(read_raw(spark, folder, "orders"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS checkouts
    FROM (
        SELECT DISTINCT customer_id, order_date, product_id FROM {sql.ORDERS}
        WHERE quantity > 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL))
SELECT *, pair_count * (SELECT count(DISTINCT (customer_id, order_date)) FROM items) / (count_a * count_b) AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count,
        a.checkouts AS count_a, b.checkouts AS count_b
    FROM items a JOIN items b USING (customer_id, order_date) WHERE a.product_id < b.product_id GROUP BY ALL)
WHERE pair_count >= 2
"""


def dormant_products(
    spark: SparkSession,
    folder: str,
    quiet_since: date = date(2025, 7, 1),
    report_date: date = date(2026, 1, 1),
) -> DataFrame:
    """Return catalogue products that, as of `report_date`, have never sold or last sold before `quiet_since`."""
    return products.find_dormant_products(
        **read_raw_datasets(spark, folder, _INPUTS),
        quiet_since=quiet_since,
        report_date=report_date,
    )


DORMANT_PRODUCTS_SQL = f"""
SELECT product_id, product_name, brand, price, max(order_date) AS last_sale_date,
    if(last_sale_date IS NULL, 'never_sold', 'dormant') AS status
FROM {sql.PRODUCTS} LEFT JOIN (FROM {sql.ORDERS} WHERE quantity > 0 AND order_date < '2026-01-01') USING (product_id)
GROUP BY product_id, product_name, brand, price HAVING last_sale_date IS NULL OR last_sale_date < '2025-07-01'
"""


def discount_cost_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the discount cost per brand at historical sales volumes, split by `is_expensive`."""
    return products.compute_discount_cost_by_brand(
        **read_raw_datasets(spark, folder, _INPUTS)
    )


DISCOUNT_COST_BY_BRAND_SQL = f"""
WITH catalogue AS (FROM {sql.PRODUCTS} WHERE price IS NOT NULL),
priced AS (
    SELECT brand, if(price >= (SELECT {sql.quantile("price", 75)} FROM catalogue), 'Yes', 'No') AS is_expensive,
        quantity, quantity * {sql.cents("price")} AS at_list,
        quantity * {sql.cents(sql.apply_discount("price"))} AS at_discount
    FROM catalogue JOIN {sql.ORDERS} USING (product_id) WHERE quantity > 0)
SELECT brand, is_expensive, {sql.UNITS} AS units, sum(at_list) / 100 AS list_value,
    sum(at_discount) / 100 AS discounted_value, sum(at_list - at_discount) / 100 AS discount_cost
FROM priced GROUP BY ALL
"""
