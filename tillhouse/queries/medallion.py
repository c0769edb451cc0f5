"""End-to-end queries that run the bronze, silver and gold layers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import sum_cents, to_cents
from tillhouse.plans.bronze import land_delivery
from tillhouse.plans.customers import CUSTOMER_KEY, customer_history
from tillhouse.plans.facts import PRODUCT_KEY, fact_table
from tillhouse.plans.lineage import column_lineage
from tillhouse.plans.medallion import (
    LoadOptions,
    Step,
    read_rule_log,
    read_run_log,
    replay_medallion,
    run_medallion,
)
from tillhouse.plans.products import product_dimension
from tillhouse.plans.star import check_star, read_star
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries import sql_terms as sql
from tillhouse.queries.schedule import (
    EARLY_LOAD,
    LATE_LOAD,
    ONLY_LOAD,
    THREE_LOAD_SCHEDULE,
    build_warehouse,
)
from tillhouse.retail import DATASETS
from tillhouse.sources.exports import read_raw_datasets


def medallion_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline once from source files and return every order joined to its gold dimensions."""
    fact_columns = ("order_id", "order_date", "quantity", "total_amount")
    dimension_columns = ("email", "product_name", "region_name", "order_category")
    return read_star(
        build_warehouse(spark, folder, [ONLY_LOAD]), *fact_columns, *dimension_columns
    )


MEDALLION_FULL_RUN_SQL = f"""
SELECT order_id, order_date, quantity, total_amount, email, product_name, region_name,
    {sql.ORDER_CATEGORY} AS order_category
FROM {sql.ORDERS} LEFT JOIN {sql.CUSTOMERS} USING (customer_id)
LEFT JOIN {sql.latest("raw_products", "product_id", "updated_at")} USING (product_id)
LEFT JOIN {sql.REGIONS} USING (region_id)
"""


def medallion_scheduled_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return every table's row count after each of three runs, with new files landing between runs."""
    return read_run_log(build_warehouse(spark, folder, THREE_LOAD_SCHEDULE)).drop(
        "load_time"
    )


_COUNTED_ROWS_SQL = {
    **{
        f"bronze_{name}": f"count(*) FROM raw_{name} WHERE landed_at < loads.landed_before"
        for name in DATASETS
    },
    "silver_orders": "count(*) FROM raw_orders WHERE landed_at < loads.landed_before",
    "silver_regions": "count(*) FROM raw_regions WHERE landed_at < loads.landed_before",
    "silver_customers": "count(*) FROM customers WHERE run_no = loads.run_no",
    "silver_products": "count(*) FROM products WHERE run_no <= loads.run_no",
    "dim_customers": "count(DISTINCT customer_id) FROM customers WHERE run_no <= loads.run_no",
    "dim_products": "count(product_name) FROM products WHERE run_no <= loads.run_no",
    "fact_orders": "count(DISTINCT order_id) FROM raw_orders WHERE landed_at < loads.landed_before",
}

MEDALLION_SCHEDULED_RUNS_SQL = f"""
WITH customers AS (FROM {sql.CUSTOMERS_PER_LOAD} WHERE contains(email, '@')),
products AS (
    FROM {sql.PRODUCTS_PER_LOAD}
    QUALIFY run_no = min(run_no) OVER (PARTITION BY product_id))
""" + sql.union_all(
    f"SELECT run_no, '{table}' AS table_name, (SELECT {count_sql}) AS row_count FROM {sql.LOADS}"
    for table, count_sql in _COUNTED_ROWS_SQL.items()
)


def medallion_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the second of two runs before the fact step, resume it, and return monthly fact table totals."""
    datasets = ("orders", "customers")
    warehouse = build_warehouse(spark, folder, [EARLY_LOAD], datasets)
    land_delivery(warehouse, read_raw_datasets(spark, folder, datasets), LATE_LOAD)
    run_medallion(
        warehouse,
        datasets,
        load_time=LATE_LOAD.load_time,
        steps=set(Step) - {Step.FACT},
    )
    run_medallion(warehouse, datasets, load_time=LATE_LOAD.load_time)
    return (
        fact_table(warehouse)
        .read()
        .groupBy(month_start(F.col("order_date")).alias("month_start"))
        .agg(
            F.count("*").alias("order_count"),
            sum_cents(to_cents(F.col("total_amount"))).alias("revenue"),
            F.count(CUSTOMER_KEY).alias("keyed_orders"),
            F.count_distinct(CUSTOMER_KEY).alias("customer_count"),
        )
    )


MEDALLION_RESUME_AFTER_STOP_SQL = f"""
WITH known AS (
    SELECT DISTINCT customer_id FROM {sql.CUSTOMERS_PER_LOAD}
    WHERE run_no >= 2 AND contains(email, '@'))
SELECT {sql.MONTH_START} AS month_start, count(*) AS order_count, {sql.REVENUE} AS revenue,
    count(known.customer_id) AS keyed_orders, count(DISTINCT known.customer_id) AS customer_count
FROM {sql.ORDERS} LEFT JOIN known USING (customer_id) GROUP BY ALL
"""


def medallion_incremental_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after a second run writes only new, corrected, recategorized and newly matched orders."""
    warehouse = build_warehouse(
        spark,
        folder,
        [EARLY_LOAD, LATE_LOAD],
        options=LoadOptions(incremental_fact=True),
    )
    columns = (
        "order_id",
        "record_id",
        "customer_id",
        PRODUCT_KEY,
        "order_date",
        "total_amount",
        "order_category",
    )
    return read_star(warehouse, *columns)


MEDALLION_INCREMENTAL_FACT_SQL = f"""
WITH customers AS (SELECT DISTINCT customer_id FROM {sql.CUSTOMERS_PER_LOAD} WHERE run_no > 1 AND contains(email, '@')),
products AS (
    FROM {sql.PRODUCTS_PER_LOAD} WHERE run_no > 1
    QUALIFY run_no = min(run_no) OVER (PARTITION BY product_id) AND product_name IS NOT NULL)
SELECT order_id, orders.record_id, customers.customer_id, products.product_id AS dim_product_key, order_date,
    total_amount, {sql.ORDER_CATEGORY} AS order_category
FROM {sql.ORDERS} orders LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
"""


def medallion_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the versioned product dimension after three end-to-end runs with change tracking enabled."""
    warehouse = build_warehouse(
        spark,
        folder,
        THREE_LOAD_SCHEDULE,
        ["products"],
        LoadOptions(track_product_changes=True),
    )
    return product_dimension(warehouse).table.read()


_VERSIONED_COLUMNS = (
    "product_name, brand, price, discounted_price, price_category, is_expensive"
)

MEDALLION_PRODUCT_VERSIONS_SQL = f"""
WITH appended AS (
    FROM {sql.LABELLED_PRODUCTS_PER_LOAD}
    QUALIFY product_name IS NOT NULL AND row(product_name, brand, price)
        IS DISTINCT FROM lag(row(product_name, brand, price)) OVER (PARTITION BY product_id ORDER BY run_no))
SELECT * EXCLUDE (version_no) FROM {sql.versions("appended", "product_id", _VERSIONED_COLUMNS)}
"""


def medallion_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the SCD Type 2 customer history after each of three runs that merge only new rows."""
    warehouse = Warehouse.scratch(spark)
    exports = read_raw_datasets(spark, folder, ["customers"])
    snapshots = []
    for delivery in THREE_LOAD_SCHEDULE:
        replay_medallion(
            warehouse, exports, [delivery], LoadOptions(customer_history=True)
        )
        snapshots.append(
            customer_history(warehouse)
            .table.read()
            .select(F.lit(delivery.number).alias("run_no"), "*")
        )
    return reduce(DataFrame.unionByName, snapshots)


def _customer_versions_sql(run_no: int) -> str:
    loaded_customers = (
        f"(FROM {sql.VALID_CUSTOMERS} WHERE {sql.ROW_LOAD_NUMBER} <= {run_no})"
    )
    versions = sql.versions(
        loaded_customers, "customer_id", "first_name, last_name, email, city, state"
    )
    return f"SELECT {run_no} AS run_no, * EXCLUDE (version_no) FROM {versions}"


MEDALLION_CUSTOMER_HISTORY_SQL = sql.union_all(map(_customer_versions_sql, (1, 2, 3)))


def medallion_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of orders, customers and products each rule checked and dropped in each of three runs."""
    return read_rule_log(
        build_warehouse(
            spark, folder, THREE_LOAD_SCHEDULE, ("orders", "customers", "products")
        )
    )


_LANDED_BEFORE_LOAD_SQL = "WHERE landed_at < loads.landed_before"
_RULES_SQL = {
    ("orders", "order_id"): (
        f"raw_orders {_LANDED_BEFORE_LOAD_SQL}",
        "order_id IS NULL",
    ),
    ("customers", "customer_id"): (
        f"raw_customers {_LANDED_BEFORE_LOAD_SQL}",
        "customer_id IS NULL",
    ),
    ("customers", "email"): (
        "customers WHERE run_no = loads.run_no",
        "contains(email, '@') IS NOT TRUE",
    ),
    ("products", "rule1"): (
        f"raw_products {_LANDED_BEFORE_LOAD_SQL}",
        "product_id IS NULL",
    ),
    ("products", "rule2"): (
        "products WHERE run_no = loads.run_no",
        "product_name IS NULL",
    ),
}

MEDALLION_RULE_REPORT_SQL = f"""
WITH customers AS {sql.CUSTOMERS_PER_LOAD},
products AS (FROM {sql.PRODUCTS_PER_LOAD} QUALIFY run_no = min(run_no) OVER (PARTITION BY product_id))
""" + sql.union_all(
    f"""SELECT run_no, '{dataset}' AS dataset, '{rule}' AS rule_name, (SELECT count(*) FROM {source}) AS checked_count,
        (SELECT count(*) FROM {source} AND {failure_condition}) AS failed_count FROM {sql.LOADS}"""
    for (dataset, rule), (source, failure_condition) in _RULES_SQL.items()
)


def gold_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema and check key uniqueness, referential integrity, history continuity and missing orders."""
    return check_star(build_warehouse(spark, folder, [ONLY_LOAD]))


_CHECKED_ROWS_SQL = {
    "one_row_per_order": "count(*) FROM orders",
    "silver_orders_reach_fact": "count(order_id) FROM raw_orders",
    "category_keys_unique": f"count(DISTINCT {sql.ORDER_CATEGORY}) FROM raw_orders",
    "category_keys_resolve": "count(*) FROM orders",
    "one_row_per_customer": "count(*) FROM customers",
    "customer_keys_unique": "count(*) FROM customers",
    "customer_keys_resolve": "count(*) FROM orders JOIN customers USING (customer_id)",
    "product_histories_unbroken": "count(*) FROM products",
    "product_keys_resolve": "count(*) FROM orders JOIN products USING (product_id)",
}

GOLD_INTEGRITY_CHECKS_SQL = f"""
WITH orders AS {sql.ORDERS}, customers AS {sql.CUSTOMERS},
products AS (FROM {sql.latest("raw_products", "product_id", "updated_at")} WHERE product_name IS NOT NULL)
""" + sql.union_all(
    f"SELECT '{name}' AS check_name, (SELECT {count_sql}) AS checked, 0::BIGINT AS violations"
    for name, count_sql in _CHECKED_ROWS_SQL.items()
)


def column_lineage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each gold column's lineage through silver to bronze, with the job and completeness at each step."""
    warehouse = build_warehouse(spark, folder, [ONLY_LOAD])
    lineage_table = warehouse.gold("column_lineage")
    lineage_table.overwrite(column_lineage(warehouse))
    return lineage_table.read()
