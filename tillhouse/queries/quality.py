"""Data quality queries: source profiling, row-level rules, and handling of rejected and rescued data."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import profile
from tillhouse.operators.columns import union_with_label
from tillhouse.operators.rescue import RESCUE_COLUMN
from tillhouse.plans import quality
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries import sql_terms as sql
from tillhouse.reports import audits
from tillhouse.retail import (
    CUSTOMERS,
    DATASETS,
    ORDER_RULES,
    ORDERS,
    PRODUCT_RULES,
    get_current_orders,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.exports import read_raw, read_raw_datasets

_NUMERIC_COLUMNS = {"orders": ("quantity", "total_amount"), "products": ("price",)}
_TEXT_COLUMNS = {"customers": CUSTOMERS.values, "products": ("product_name", "brand")}


def profile_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, non-null and null counts for every column of the four datasets."""
    exports = read_raw_datasets(spark, folder, DATASETS)
    return union_with_label(
        {name: profile.null_counts(df) for name, df in exports.items()}, "dataset"
    )


PROFILE_NULL_COUNTS_SQL = sql.union_all(
    f"""SELECT '{name}' AS dataset, column_name, row_count, non_null_count, row_count - non_null_count AS null_count
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM raw_{name})
    UNPIVOT (non_null_count FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))"""
    for name in DATASETS
)


def profile_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for quantities, amounts and prices."""
    exports = read_raw_datasets(spark, folder, _NUMERIC_COLUMNS)
    return union_with_label(
        {
            name: profile.numeric_summary(df, _NUMERIC_COLUMNS[name])
            for name, df in exports.items()
        },
        "dataset",
    )


PROFILE_NUMERIC_SUMMARY_SQL = sql.union_all(
    f"""SELECT '{name}' AS dataset, '{column}' AS column_name, count({column}) AS value_count, avg({column}) AS mean,
        stddev_samp({column}) AS stddev, min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value
    FROM raw_{name}"""
    for name, columns in _NUMERIC_COLUMNS.items()
    for column in columns
)


def profile_text_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Profile customer and product text columns, including case-sensitive and case-insensitive distinct counts."""
    exports = read_raw_datasets(spark, folder, _TEXT_COLUMNS)
    return union_with_label(
        {
            name: profile.text_summary(df, _TEXT_COLUMNS[name])
            for name, df in exports.items()
        },
        "dataset",
    )


PROFILE_TEXT_SUMMARY_SQL = sql.union_all(
    f"""SELECT '{name}' AS dataset, '{column}' AS column_name, count({column}) AS value_count,
        count(DISTINCT {column}) AS distinct_count, count(DISTINCT lower({column})) AS distinct_lower_count,
        min({column}) AS min_value, max({column}) AS max_value, max(length({column}))::INTEGER AS max_length
    FROM raw_{name}"""
    for name, columns in _TEXT_COLUMNS.items()
    for column in columns
)


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate business keys, distinguishing rows with identical values from conflicting rows."""
    duplicates = map_concurrently(
        spark,
        DATASETS,
        lambda name: audits.find_duplicate_keys(
            DATASETS[name], read_raw(spark, folder, name)
        ),
    )
    return union_with_label(duplicates, "dataset")


DUPLICATE_KEY_REPORT_SQL = sql.union_all(
    f"""SELECT '{name}' AS dataset, {dataset.key} AS business_id, count(*) AS row_count,
        count(DISTINCT record_id) AS record_count, count(DISTINCT row({", ".join(dataset.values)})) AS variant_count
    FROM raw_{name} WHERE {dataset.key} IS NOT NULL GROUP BY {dataset.key} HAVING count(*) > 1"""
    for name, dataset in DATASETS.items()
)


def product_rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return pass and fail counts per product rule, collected by the job that writes the valid rows."""
    warehouse = Warehouse.scratch(spark)
    quality.enforce_rules(
        warehouse, "products", read_raw(spark, folder, "products"), PRODUCT_RULES
    )
    return warehouse.silver("products_rule_metrics").read()


PRODUCT_RULE_METRICS_SQL = sql.union_all(
    f"""SELECT '{name}' AS rule_name, count({required_expr}) AS passed_count, count(*) - count({required_expr}) AS failed_count
    FROM raw_products"""
    for name, required_expr in {
        "rule1": "product_id",
        "rule2": "product_name",
        "all": "product_id || product_name",
    }.items()
)


def order_rule_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarantined order rows with the rules each one failed."""
    warehouse = Warehouse.scratch(spark)
    quality.enforce_rules(
        warehouse, "orders", read_raw(spark, folder, "orders"), ORDER_RULES
    )
    return (
        warehouse.silver("orders_quarantine")
        .read()
        .select("record_id", ORDERS.key, "failed_rules")
    )


_FAILED_ORDER_RULES_SQL = sql.matching_condition_names(
    has_order_id="order_id IS NULL",
    has_references="customer_id IS NULL OR product_id IS NULL",
    has_amount="total_amount IS NULL",
    nonzero_quantity="quantity IS NULL OR quantity = 0",
    dated_by_landing="order_date IS NULL OR order_date > landed_at",
)

ORDER_RULE_QUARANTINE_SQL = f"""
SELECT record_id, order_id, {_FAILED_ORDER_RULES_SQL} AS failed_rules FROM raw_orders WHERE failed_rules IS NOT NULL
"""


def customer_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return every customer record excluded from silver, with its rejection reason."""
    return quality.store_customer_rejects(
        Warehouse.scratch(spark), read_raw(spark, folder, "customers")
    ).read()


CUSTOMER_REJECTS_SQL = f"""
SELECT record_id, customer_id, email,
    CASE WHEN customer_id IS NULL THEN 'null_id'
        WHEN record_id NOT IN (SELECT record_id FROM {sql.latest("raw_customers", "customer_id", "updated_at")})
            THEN 'superseded'
        WHEN email IS NULL OR NOT contains(email, '@') THEN 'bad_email' END AS reason,
    copies
FROM (SELECT record_id, customer_id, email, count(*) AS copies FROM raw_customers GROUP BY ALL)
WHERE reason IS NOT NULL
"""


def rescued_data_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's rescued fields with their row counts and first and last landing times."""
    exports = read_raw_datasets(spark, folder, DATASETS)
    return union_with_label(
        {name: audits.summarize_rescued_fields(df) for name, df in exports.items()},
        "dataset",
    )


_RESCUED_OBJECT_SQL = """CASE WHEN NOT json_valid(_rescued_data) THEN NULL
    WHEN json_type(_rescued_data) = 'OBJECT' THEN _rescued_data END"""

RESCUED_DATA_AUDIT_SQL = sql.union_all(
    f"""SELECT '{name}' AS dataset, field_name, count(*) AS row_count, min(landed_at) AS first_landed,
        max(landed_at) AS last_landed
    FROM (
        SELECT landed_at,
            unnest(coalesce(list_distinct(json_keys({_RESCUED_OBJECT_SQL})), ['(unreadable)'])) AS field_name
        FROM raw_{name} WHERE _rescued_data IS NOT NULL)
    WHERE field_name <> '_file_path' GROUP BY field_name"""
    for name in DATASETS
)


def rescued_orders_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored orders that have rescued data, after backfilling missing quantities and amounts from it."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.silver("current_orders", warehouse.by_period())
    table.create(
        get_current_orders(
            read_raw(spark, folder, "orders"), *ORDERS.values, RESCUE_COLUMN
        )
    )
    return quality.repair_rescued_orders(table).select(
        ORDERS.key, "quantity", "total_amount", "recovered_count"
    )


RESCUED_ORDERS_REPAIR_SQL = f"""
WITH found AS (
    SELECT order_id, quantity, total_amount,
        if(quantity IS NULL AND json_type(fields, '$.quantity') = 'VARCHAR',
            {sql.parse_quantity("(fields ->> 'quantity')")}, NULL) AS units,
        if(total_amount IS NULL AND json_type(fields, '$.total_amount') = 'VARCHAR',
            {sql.parse_amount("(fields ->> 'total_amount')")}, NULL) AS amount
    FROM (SELECT *, {_RESCUED_OBJECT_SQL} AS fields FROM {sql.ORDERS} WHERE _rescued_data IS NOT NULL))
SELECT order_id, coalesce(quantity, units) AS quantity, coalesce(total_amount, amount) AS total_amount,
    (units IS NOT NULL)::INTEGER + (amount IS NOT NULL)::INTEGER AS recovered_count
FROM found
"""
