"""Queries that load the gold dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.segments import BAND_QUANTILES, band, cutoffs
from tillhouse.plans import customers, facts, products, silver
from tillhouse.plans.customers import CUSTOMER_KEY, CustomerLoadMode
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries import sql_terms as sql
from tillhouse.queries.schedule import (
    EARLY_LOAD,
    LAST_LOAD_TIME,
    LATE_LOAD,
    THREE_LOAD_SCHEDULE,
)
from tillhouse.retail import (
    CUSTOMERS,
    PRODUCTS,
    get_current_customers,
    normalize_casing,
    filter_valid_products,
)
from tillhouse.sources.exports import read_export, read_raw

_LEGACY_MEMBERS_SQL = """(SELECT * FROM legacy_customers WHERE customer_id IS NOT NULL
    QUALIFY dim_customer_key = min(dim_customer_key) OVER (PARTITION BY customer_id))"""
_HIGHEST_LEGACY_KEY_SQL = (
    "(SELECT coalesce(max(dim_customer_key), 0) FROM legacy_customers)"
)


def gold_dim_customers_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load of the SCD Type 1 customer dimension from the silver table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.silver("customers").overwrite(
        silver.refine_customers(read_raw(spark, folder, "customers"))
    )
    customers.load_customer_dimension(warehouse, LAST_LOAD_TIME)
    return customers.customer_dimension(warehouse).table.read()


GOLD_DIM_CUSTOMERS_FIRST_LOAD_SQL = f"""
SELECT row_number() OVER (ORDER BY customer_id) AS dim_customer_key, *,
    {sql.LAST_LOAD} AS create_date, {sql.LAST_LOAD} AS update_date
FROM {sql.CUSTOMERS}
"""


def gold_dim_customers_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert current customers into the legacy dimension; ``kept_key`` is set only for legacy members."""
    return _load_over_legacy(spark, folder, CustomerLoadMode.MERGE)


def dim_customers_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Fully refresh the legacy dimension with current customers, preserving their existing surrogate keys."""
    return _load_over_legacy(spark, folder, CustomerLoadMode.REFRESH)


def _load_over_legacy(
    spark: SparkSession, folder: str, mode: CustomerLoadMode
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    dimension = customers.customer_dimension(warehouse)
    max_legacy_key = customers.migrate_legacy_dimension(
        dimension, read_export(spark, folder, "legacy_customers")
    )
    current_df = silver.refine_customers(read_raw(spark, folder, "customers"))
    customers.load_customer_dimension(warehouse, LAST_LOAD_TIME, mode, current_df)
    preserved_key = F.when(F.col(CUSTOMER_KEY) <= max_legacy_key, F.col(CUSTOMER_KEY))
    return warehouse.read_by_name(dimension.table).select(
        CUSTOMER_KEY,
        *current_df.columns,
        "create_date",
        "update_date",
        preserved_key.alias("kept_key"),
    )


DIM_CUSTOMERS_FULL_REFRESH_SQL = f"""
SELECT coalesce(old.dim_customer_key, {_HIGHEST_LEGACY_KEY_SQL}
        + row_number() OVER (PARTITION BY old.dim_customer_key ORDER BY new.customer_id)) AS dim_customer_key,
    new.*, coalesce(old.create_date, {sql.LAST_LOAD}) AS create_date, {sql.LAST_LOAD} AS update_date,
    old.dim_customer_key AS kept_key
FROM {sql.CUSTOMERS} new LEFT JOIN {_LEGACY_MEMBERS_SQL} old USING (customer_id)
"""

GOLD_DIM_CUSTOMERS_MERGE_SQL = f"""
{DIM_CUSTOMERS_FULL_REFRESH_SQL}
UNION ALL BY NAME
SELECT *, dim_customer_key AS kept_key FROM {_LEGACY_MEMBERS_SQL} ANTI JOIN {sql.CUSTOMERS} USING (customer_id)
"""


def dim_customers_audit_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension over three loads, updating a row only when its attributes change."""
    warehouse = Warehouse.scratch(spark)
    raw_df = read_raw(spark, folder, "customers")
    for load in THREE_LOAD_SCHEDULE:
        incoming_df = normalize_casing(
            get_current_customers(load.seen_rows(raw_df), *CUSTOMERS.values)
        )
        customers.load_customer_dimension(
            warehouse, load.load_time, CustomerLoadMode.CHANGES, incoming_df
        )
    return customers.customer_dimension(warehouse).table.read()


_INCOMING_CUSTOMERS_SQL = f"""(SELECT customer_id, {sql.NORMALIZED_CUSTOMER_COLUMNS}, load_time, record_id
    FROM {sql.CUSTOMERS_PER_LOAD} WHERE contains(email, '@'))"""

DIM_CUSTOMERS_AUDIT_DATES_SQL = f"""
SELECT row_number() OVER (ORDER BY create_date, customer_id) AS dim_customer_key, *
FROM (
    SELECT customer_id, first_name, last_name, email, city, state,
        min(valid_from) OVER (PARTITION BY customer_id) AS create_date, valid_from AS update_date,
        version_no - 1 AS change_count
    FROM {sql.versions(_INCOMING_CUSTOMERS_SQL, "customer_id", ", ".join(CUSTOMERS.values), "load_time")}
    QUALIFY is_current)
"""


def dim_customers_inferred_members(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension over three loads, creating inferred members for late-arriving customers."""
    dimension = customers.customer_dimension(Warehouse.scratch(spark))
    orders_df = read_raw(spark, folder, "orders")
    customers_df = read_raw(spark, folder, "customers")
    for load in THREE_LOAD_SCHEDULE:
        customers.load_with_inferred_members(
            dimension,
            load.new_rows(orders_df),
            load.seen_rows(customers_df),
            load.number,
        )
    return dimension.table.read()


DIM_CUSTOMERS_INFERRED_MEMBERS_SQL = f"""
WITH members AS (
    SELECT customer_id, min({sql.ROW_LOAD_NUMBER}) AS created_run, min({sql.ROW_LOAD_NUMBER}) FILTER (is_real) AS completed_run
    FROM (
        SELECT customer_id, landed_at, false AS is_real FROM raw_orders WHERE customer_id IS NOT NULL
        UNION ALL SELECT customer_id, landed_at, true FROM {sql.VALID_CUSTOMERS})
    GROUP BY customer_id)
SELECT row_number() OVER (ORDER BY created_run, customer_id) AS dim_customer_key, customer_id, email,
    completed_run IS NULL AS is_inferred, created_run, completed_run
FROM members LEFT JOIN {sql.latest(sql.VALID_CUSTOMERS, "customer_id", "updated_at")} USING (customer_id)
"""


def customer_keys_gap_free(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the customer key map over three loads, assigning consecutive surrogate keys above the legacy maximum."""
    key_map = customers.customer_dimension(Warehouse.scratch(spark), "customer_keys")
    legacy_df = read_export(spark, folder, "legacy_customers")
    customers.migrate_legacy_dimension(
        key_map, legacy_df.select(CUSTOMERS.key, CUSTOMER_KEY, F.lit(0).alias("run_no"))
    )
    raw_df = read_raw(spark, folder, "customers")
    for load in THREE_LOAD_SCHEDULE:
        customers.extend_key_map(key_map, load.seen_rows(raw_df), load.number)
    return key_map.table.read()


CUSTOMER_KEYS_GAP_FREE_SQL = f"""
SELECT customer_id, dim_customer_key, 0 AS run_no FROM {_LEGACY_MEMBERS_SQL}
UNION ALL
SELECT customer_id, {_HIGHEST_LEGACY_KEY_SQL} + row_number() OVER (ORDER BY run_no, customer_id), run_no
FROM (
    SELECT customer_id, min({sql.ROW_LOAD_NUMBER}) AS run_no
    FROM raw_customers ANTI JOIN legacy_customers USING (customer_id)
    WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""


def dim_customers_key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the legacy dimension by customer and map each retired surrogate key to its surviving key."""
    return customers.repair_keys(
        Warehouse.scratch(spark), read_export(spark, folder, "legacy_customers")
    ).read()


DIM_CUSTOMERS_KEY_REPAIR_SQL = f"""
SELECT old.dim_customer_key AS retired_key, customer_id, kept.dim_customer_key AS surviving_key,
    if(customer_id IS NULL, 'null_id', 'duplicate') AS reason
FROM legacy_customers old LEFT JOIN {_LEGACY_MEMBERS_SQL} kept USING (customer_id)
WHERE old.dim_customer_key IS DISTINCT FROM kept.dim_customer_key
"""


def customer_load_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Preview a load by diffing current customers against the legacy dimension."""
    legacy_df = customers.deduplicate_members(
        read_export(spark, folder, "legacy_customers")
    )
    current_df = get_current_customers(
        read_raw(spark, folder, "customers"), *CUSTOMERS.values
    )
    return customers.preview_load(legacy_df, current_df)


_DIFFERS_SQL = {
    name: f"lower(old.{name}) IS DISTINCT FROM lower(new.{name})"
    for name in CUSTOMERS.values
}

CUSTOMER_LOAD_DIFF_SQL = f"""
WITH compared AS (
    SELECT customer_id, dim_customer_key, new.email IS NULL AS is_missing,
        {sql.matching_condition_names(**_DIFFERS_SQL)} AS differences
    FROM {_LEGACY_MEMBERS_SQL} old FULL JOIN {sql.CUSTOMERS} new USING (customer_id))
SELECT customer_id, dim_customer_key,
    CASE WHEN dim_customer_key IS NULL THEN 'new' WHEN is_missing THEN 'missing'
        WHEN differences IS NULL THEN 'unchanged' ELSE 'changed' END AS status,
    if(status = 'changed', differences, NULL) AS changed_columns
FROM compared
"""


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the SCD Type 2 history of cleaned customer attributes in a single batch."""
    return customers.rebuild_customer_history(
        Warehouse.scratch(spark), read_raw(spark, folder, "customers")
    ).read()


CUSTOMER_HISTORY_SCD2_SQL = f"""
SELECT * FROM {sql.versions(sql.VALID_CUSTOMERS, "customer_id", ", ".join(CUSTOMERS.values))}
"""


def gold_dim_products_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all product change records into the SCD Type 2 product dimension over three loads."""
    warehouse = Warehouse.scratch(spark)
    products_df = silver.drop_rescue_columns(read_raw(spark, folder, "products"))
    for load in THREE_LOAD_SCHEDULE:
        warehouse.silver_log("products").append(load.new_rows(products_df))
        products.load_product_dimension(warehouse, load.load_time)
    return products.product_dimension(warehouse).table.read()


GOLD_DIM_PRODUCTS_STREAM_SQL = (
    f"SELECT * EXCLUDE (version_no) FROM {sql.PRODUCT_VERSIONS}"
)


def gold_dim_products_by_load_time(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 product dimension over three loads, using load time as each version's effective date."""
    warehouse = Warehouse.scratch(spark)
    raw_df = read_raw(spark, folder, "products")
    for load in THREE_LOAD_SCHEDULE:
        latest_df = PRODUCTS.latest(
            load.seen_rows(raw_df), *PRODUCTS.values, *PRODUCTS.order
        )
        warehouse.silver_log("products").append(latest_df)
        products.load_product_dimension(warehouse, load.load_time, by_load_time=True)
    return products.product_dimension(warehouse).table.read()


_INCOMING_PRODUCTS_SQL = (
    f"(FROM {sql.PRODUCTS_PER_LOAD} WHERE product_name IS NOT NULL)"
)

GOLD_DIM_PRODUCTS_BY_LOAD_TIME_SQL = f"""
SELECT * EXCLUDE (version_no)
FROM {sql.versions(_INCOMING_PRODUCTS_SQL, "product_id", "product_name, brand, price", "load_time")}
"""


def product_history_late_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late-arriving records into the product history and return the added, removed and restated versions."""
    dimension = products.product_dimension(Warehouse.scratch(spark))
    raw_df = read_raw(spark, folder, "products")
    dimension.merge(filter_valid_products(EARLY_LOAD.new_rows(raw_df)))
    return products.merge_late_products(dimension, LATE_LOAD.new_rows(raw_df))


_EARLY_PRODUCTS_SQL = f"(FROM {sql.VALID_PRODUCTS} WHERE landed_at < '2025-01-01')"

PRODUCT_HISTORY_LATE_MERGE_SQL = f"""
WITH old AS {sql.versions(_EARLY_PRODUCTS_SQL, "product_id", "product_name, brand, price")},
new AS {sql.PRODUCT_VERSIONS}
SELECT product_id, valid_from, if(old.version_no IS NULL, 'added', 'restated') AS change_type,
    new.product_name, new.brand, new.price, new.valid_to
FROM new LEFT JOIN old USING (product_id, valid_from)
WHERE (new.product_name, new.brand, new.price, new.valid_to)
    IS DISTINCT FROM (old.product_name, old.brand, old.price, old.valid_to)
UNION ALL
SELECT product_id, valid_from, 'removed', product_name, brand, price, valid_to
FROM old ANTI JOIN new USING (product_id, valid_from)
"""


def dim_order_category(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order category dimension, including an unknown member, and summarize order rows by category key."""
    orders_df = read_raw(spark, folder, "orders")
    category = band(
        F.col("total_amount"),
        *cutoffs(orders_df, "total_amount", BAND_QUANTILES),
        null_label=None,
    )
    categorized_df = orders_df.select("total_amount", category.alias("order_category"))
    return (
        facts.with_category_key(
            categorized_df,
            facts.load_categories(Warehouse.scratch(spark), categorized_df),
        )
        .groupBy(facts.CATEGORY_KEY, "order_category")
        .agg(
            F.count("*").alias("row_count"),
            F.min("total_amount").alias("min_amount"),
            F.max("total_amount").alias("max_amount"),
        )
    )


DIM_ORDER_CATEGORY_SQL = f"""
SELECT row_number() OVER (ORDER BY order_category) AS dim_category_key, order_category, count(*) AS row_count,
    min(total_amount) AS min_amount, max(total_amount) AS max_amount
FROM (SELECT total_amount, if(total_amount IS NULL, '0', {sql.ORDER_CATEGORY}) AS order_category FROM raw_orders)
GROUP BY order_category
"""
