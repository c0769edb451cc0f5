"""Queries that clean and enrich raw data into silver tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import silver
from tillhouse.plans.upkeep import register_tables
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries import sql_terms as sql
from tillhouse.queries.schedule import EARLY_LOAD, LATE_LOAD, THREE_LOAD_SCHEDULE
from tillhouse.reports.products import build_discount_list
from tillhouse.retail import DATASETS, PRODUCTS
from tillhouse.session import map_concurrently
from tillhouse.sources.exports import Delivery, read_export, read_raw
from tillhouse.sources.schemas import create_local_df


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated silver customers with normalized casing, validated email, email domain and full name."""
    warehouse = Warehouse.scratch(spark)
    silver.load_customers(warehouse, read_raw(spark, folder, "customers"))
    return warehouse.read_by_name(warehouse.silver("customers"))


SILVER_CUSTOMERS_SQL = f"SELECT * FROM {sql.CUSTOMERS}"


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver orders with unit price, calendar columns, order category and rank by amount within the year."""
    warehouse = Warehouse.scratch(spark)
    silver.load_orders(warehouse, read_raw(spark, folder, "orders"))
    return warehouse.read_by_name(warehouse.silver("orders"))


SILVER_ORDERS_SQL = f"""
SELECT * EXCLUDE (_rescued_data), {sql.UNIT_CENTS} / 100 AS unit_price, year(order_date)::INTEGER AS year,
    month(order_date)::INTEGER AS month, quarter(order_date)::INTEGER AS quarter,
    strftime(order_date, '%b') AS month_name, {sql.ORDER_CATEGORY} AS order_category,
    dense_rank() OVER (PARTITION BY year(order_date) ORDER BY total_amount DESC NULLS LAST)::INTEGER
        AS order_value_rank_year
FROM raw_orders
"""


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver products after three runs, each appending only new products."""
    warehouse = Warehouse.scratch(spark)
    raw_df = read_raw(spark, folder, "products")
    for delivery in THREE_LOAD_SCHEDULE:
        silver.load_products(warehouse, delivery.seen_rows(raw_df), delivery.number)
    return warehouse.read_by_name(warehouse.silver_log("products")).select(
        PRODUCTS.key,
        *PRODUCTS.values,
        "discounted_price",
        "price_category",
        "is_expensive",
        "run_no",
    )


SILVER_PRODUCTS_SQL = f"""
SELECT product_id, product_name, brand, price, discounted_price, price_category, is_expensive, run_no
FROM {sql.LABELLED_PRODUCTS_PER_LOAD}
QUALIFY run_no = min(run_no) OVER (PARTITION BY product_id)
"""


def silver_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver regions, which are the bronze rows without the rescued data column."""
    warehouse = Warehouse.scratch(spark)
    silver.load_regions(warehouse, read_raw(spark, folder, "regions"))
    return warehouse.silver("regions").read()


SILVER_REGIONS_SQL = "SELECT * EXCLUDE (_rescued_data) FROM raw_regions"


def silver_external_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog table type, row count and distinct key count of three silver tables.

    Stats are collected after each of two loads, and again after the tables are dropped and re-registered.
    """
    warehouse = Warehouse.scratch(spark)
    table_names = {
        dataset: warehouse.silver(dataset).name
        for dataset in ("customers", "orders", "products")
    }

    def load_dataset(delivery: Delivery, dataset: str) -> None:
        loaders = {"customers": silver.load_customers, "orders": silver.load_orders}
        loader = loaders.get(
            dataset, partial(silver.load_products, run_no=delivery.number)
        )
        loader(warehouse, delivery.seen_rows(read_raw(spark, folder, dataset)))

    def get_table_stats(phase: str, dataset: str) -> tuple:
        counts = spark.sql(
            f"SELECT count(*), count(DISTINCT {DATASETS[dataset].key}) FROM {table_names[dataset]}"
        ).first()
        return (
            phase,
            dataset,
            spark.catalog.getTable(table_names[dataset]).tableType,
            *counts,
        )

    rows = []
    for phase, delivery in (("first_load", EARLY_LOAD), ("second_load", LATE_LOAD)):
        map_concurrently(spark, table_names, partial(load_dataset, delivery))
        rows += map_concurrently(
            spark, table_names, partial(get_table_stats, phase)
        ).values()
    for table_name in table_names.values():
        spark.sql(f"DROP TABLE {table_name}")
    register_tables(warehouse)
    rows += map_concurrently(
        spark, table_names, partial(get_table_stats, "restored")
    ).values()
    schema = "phase string, table_name string, table_type string, row_count bigint, id_count bigint"
    return create_local_df(spark, rows, schema)


def _silver_ids_sql(load_filter: str) -> dict[str, str]:
    customers = sql.latest("raw_customers", "customer_id", "updated_at", load_filter)
    return {
        "customers": f"SELECT customer_id AS id FROM {customers} WHERE contains(email, '@')",
        "orders": f"SELECT order_id AS id FROM raw_orders WHERE {load_filter}",
        "products": f"SELECT DISTINCT product_id AS id FROM raw_products WHERE {load_filter} AND id IS NOT NULL",
    }


SILVER_EXTERNAL_TABLES_SQL = sql.union_all(
    f"""SELECT '{phase}' AS phase, '{table}' AS table_name, 'EXTERNAL' AS table_type, count(*) AS row_count,
        count(DISTINCT id) AS id_count FROM ({ids_sql})"""
    for phase, load_filter in {
        "first_load": "landed_at < '2025-01-01'",
        "second_load": "true",
        "restored": "true",
    }.items()
    for table, ids_sql in _silver_ids_sql(load_filter).items()
)


def silver_products_schema_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registered product table after appending new reseller products adds two columns by schema merge."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.silver_log("products")
    products_df = read_raw(spark, folder, "products")
    reseller_df = read_export(spark, folder, "reseller_products")
    silver.append_unseen_products(table, PRODUCTS.latest(products_df, *PRODUCTS.values))
    silver.append_unseen_products(
        table, PRODUCTS.latest(reseller_df, *PRODUCTS.values, "category", "weight_kg")
    )
    return warehouse.read_by_name(table)


SILVER_PRODUCTS_SCHEMA_MERGE_SQL = f"""
WITH own AS {sql.latest("raw_products", "product_id", "updated_at")}
SELECT product_id, product_name, brand, price, NULL::VARCHAR AS category, NULL::DOUBLE AS weight_kg FROM own
UNION ALL
SELECT product_id, product_name, brand, price, category, weight_kg
FROM {sql.latest("reseller_products", "product_id", "updated_at")} ANTI JOIN own USING (product_id)
"""


def silver_products_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the append-only change feed of new and updated products after three runs."""
    table = Warehouse.scratch(spark).silver_log("products")
    raw_df = read_raw(spark, folder, "products")
    for delivery in THREE_LOAD_SCHEDULE:
        latest_df = PRODUCTS.latest(delivery.seen_rows(raw_df), *PRODUCTS.values)
        silver.append_changed_products(
            table, latest_df.withColumn("run_no", F.lit(delivery.number))
        )
    return table.read().select(PRODUCTS.key, "run_no", "change_type", *PRODUCTS.values)


SILVER_PRODUCTS_CHANGE_FEED_SQL = f"""
SELECT product_id, valid_from AS run_no, if(version_no = 1, 'new', 'changed') AS change_type,
    product_name, brand, price
FROM {sql.versions(sql.PRODUCTS_PER_LOAD, "product_id", "product_name, brand, price", "run_no")}
"""


def discount_function_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the discounted price of every product row by calling the discount function from Spark SQL."""
    return build_discount_list(read_raw(spark, folder, "products"))


DISCOUNT_FUNCTION_SQL = f"""
SELECT record_id, brand, price, {sql.apply_discount("price")} AS discounted_price FROM raw_products
"""
