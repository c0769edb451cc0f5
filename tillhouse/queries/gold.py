"""Reporting and repair queries for the gold star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.customers import CUSTOMER_KEY
from tillhouse.plans.facts import DIMENSION_REFERENCES
from tillhouse.plans.repair import StarSchema, repair_star
from tillhouse.plans.star import read_star
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries import sql_terms as sql
from tillhouse.queries.schedule import ONLY_LOAD, build_warehouse
from tillhouse.reports.gold import customer_sales, region_sales
from tillhouse.sources.exports import read_export

_STAR_TABLES = (
    "silver_orders",
    "fact_orders",
    "dim_customers",
    "dim_products",
    "dim_categories",
)


def gold_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each customer's lifetime orders, revenue, order date range and top brand from the star schema."""
    return customer_sales(
        build_warehouse(spark, folder, [ONLY_LOAD], ("orders", "customers", "products"))
    )


GOLD_CUSTOMER_SALES_SQL = f"""
WITH products AS (FROM {sql.latest("raw_products", "product_id", "updated_at")} WHERE product_name IS NOT NULL),
sales AS (
    SELECT order_id, customer_id, products.product_id, brand, order_date, quantity, total_amount
    FROM {sql.ORDERS} LEFT JOIN products USING (product_id)),
brands AS (
    SELECT customer_id, brand AS main_brand FROM sales WHERE brand IS NOT NULL GROUP BY customer_id, brand
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {sql.REVENUE} DESC, brand) = 1)
SELECT customer_id, email, count(order_id) AS order_count, count(DISTINCT product_id) AS product_count,
    {sql.UNITS} AS units, {sql.REVENUE} AS revenue, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date, main_brand
FROM {sql.CUSTOMERS} LEFT JOIN sales USING (customer_id) LEFT JOIN brands USING (customer_id) GROUP BY ALL
"""


def gold_region_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Split each region's quarterly revenue by new, returning and unidentified customers, using the star schema."""
    return region_sales(build_warehouse(spark, folder, [ONLY_LOAD]))


GOLD_REGION_SALES_SQL = f"""
WITH sales AS (
    SELECT regions.region_id, region_name, date_trunc('quarter', order_date)::DATE AS quarter_start, total_amount,
        customers.customer_id AS buyer
    FROM {sql.ORDERS} LEFT JOIN {sql.CUSTOMERS} customers USING (customer_id)
    LEFT JOIN {sql.REGIONS} regions USING (region_id))
SELECT region_id, region_name, quarter_start, count(*) AS order_count,
    count(DISTINCT buyer) FILTER (is_new) AS new_buyers, count(DISTINCT buyer) FILTER (NOT is_new) AS returning_buyers,
    {sql.money_sum(where="is_new")} AS new_revenue, {sql.money_sum(where="NOT is_new")} AS returning_revenue,
    {sql.money_sum(where="is_new IS NULL")} AS unidentified_revenue
FROM (
    SELECT *, if(buyer IS NULL, NULL, quarter_start = min(quarter_start) OVER (PARTITION BY buyer)) AS is_new
    FROM sales)
GROUP BY ALL
"""


def gold_star_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair a corrupted star schema and return each order joined to the rebuilt dimensions, with its repair action."""
    warehouse = Warehouse.scratch(spark)
    repair = repair_star(
        warehouse,
        StarSchema(
            *[read_export(spark, folder, f"star_{name}") for name in _STAR_TABLES]
        ),
    )
    fact_columns = ("order_id", *DIMENSION_REFERENCES, "order_date", "total_amount")
    dim_columns = ("email", "order_category", "valid_from", "valid_to")
    preserved_key = F.when(
        F.col(CUSTOMER_KEY) <= repair.last_old_customer_key, F.col(CUSTOMER_KEY)
    ).alias("kept_key")
    return (
        read_star(warehouse, *fact_columns, *dim_columns, products_as_ordered=True)
        .join(repair.actions.read(), "order_id", "left")
        .select(
            *fact_columns,
            preserved_key,
            *dim_columns,
            F.coalesce("action", F.lit("sound")).alias("action"),
        )
    )


def _repaired_members_sql(table: str, natural_key: str, key: str) -> str:
    return f"""(
        SELECT * EXCLUDE ({key}), coalesce(kept_key, row_number() OVER (PARTITION BY kept_key ORDER BY {natural_key})
            + greatest(0, (SELECT max({key}) FROM {table}), (SELECT max({key}) FROM star_fact_orders))) AS {key}
        FROM (FROM {table} WHERE {natural_key} IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY {natural_key}))
        LEFT JOIN (
            SELECT {natural_key}, min({key}) AS kept_key
            FROM (SELECT {key}, min({natural_key}) AS {natural_key} FROM {table} GROUP BY ALL) GROUP BY ALL) USING ({natural_key}))"""


GOLD_STAR_REPAIR_SQL = f"""
WITH versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY dim_product_key ORDER BY valid_from) AS valid_to
    FROM (SELECT DISTINCT product_id AS dim_product_key, valid_from FROM star_dim_products)),
fact AS (
    SELECT order_id, dim_customer_key, dim_product_key, dim_category_key, order_date, quantity, total_amount,
        customers.kept_key, email, categories.order_category
    FROM (FROM star_silver_orders WHERE order_id IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY order_id))
    LEFT JOIN {_repaired_members_sql("star_dim_customers", "customer_id", "dim_customer_key")} customers
        USING (customer_id)
    LEFT JOIN {_repaired_members_sql("star_dim_categories", "order_category", "dim_category_key")} categories
        USING (order_category)
    LEFT JOIN (SELECT DISTINCT dim_product_key FROM versions) ON product_id = dim_product_key),
stored AS (
    SELECT order_id,
        list((dim_customer_key, dim_product_key, dim_category_key, order_date, quantity, total_amount)) AS stored_rows
    FROM star_fact_orders GROUP BY ALL)
SELECT fact.* EXCLUDE (quantity), valid_from, valid_to,
    CASE WHEN stored_rows IS NULL THEN 'restored'
        WHEN stored_rows IS NOT DISTINCT FROM
            [(dim_customer_key, fact.dim_product_key, dim_category_key, order_date, quantity, total_amount)]
        THEN 'sound' ELSE 'mended' END AS action
FROM fact LEFT JOIN stored USING (order_id)
LEFT JOIN versions ON fact.dim_product_key = versions.dim_product_key AND {sql.VALID_AT_ORDER}
"""
