"""Bronze layer ingestion queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.rescue import RESCUED_NAMES, rescued_text
from tillhouse.plans.bronze import ingest_datasets, land_delivery
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries import sql_terms as sql
from tillhouse.queries.schedule import THREE_LOAD_SCHEDULE
from tillhouse.retail import DATASETS
from tillhouse.sources.exports import (
    write_to_landing,
    read_export,
    read_raw,
    read_raw_datasets,
)
from tillhouse.sources.schemas import create_local_df
from tillhouse.streaming.ingest import SchemaEvolutionMode


def bronze_ingest_orders(
    spark: SparkSession, folder: str, dataset: str = "orders"
) -> DataFrame:
    """Return the bronze table after ingesting three deliveries in separate runs, plus a fourth run with no new data."""
    raw_df = read_raw(spark, folder, dataset)
    ingest = Warehouse.scratch(spark).bronze(dataset)
    for delivery in THREE_LOAD_SCHEDULE:
        write_to_landing(delivery.new_rows(raw_df), ingest.source)
        ingest.run()
    ingest.run()
    return ingest.read().select(*raw_df.columns)


BRONZE_INGEST_ORDERS_SQL = "SELECT * FROM raw_orders"


def bronze_ingest_all_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze row counts per dataset for four ingestion runs, the last of which finds no new data."""
    warehouse = Warehouse.scratch(spark)
    exports = read_raw_datasets(spark, folder, DATASETS)
    run_results = []
    for delivery in THREE_LOAD_SCHEDULE:
        land_delivery(warehouse, exports, delivery)
        run_results.append(ingest_datasets(warehouse, DATASETS))
    run_results.append(ingest_datasets(warehouse, DATASETS))
    rows = [
        (dataset, run_no, *counts)
        for run_no, result in enumerate(run_results, 1)
        for dataset, *counts in result
    ]
    schema = "dataset string, run_no int, rows_added bigint, rows_total bigint, rescued_total bigint"
    return create_local_df(spark, rows, schema)


BRONZE_INGEST_ALL_DATASETS_SQL = sql.union_all(
    f"""SELECT '{name}' AS dataset, {run_no} AS run_no,
        count(*) FILTER ({sql.ROW_LOAD_NUMBER} = {run_no}) AS rows_added, count(*) AS rows_total,
        count(_rescued_data) AS rescued_total
    FROM raw_{name} WHERE {sql.ROW_LOAD_NUMBER} <= {run_no}"""
    for name in DATASETS
    for run_no in (1, 2, 3, 4)
)


def bronze_schema_rescue(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest reseller orders with schema drift in rescue mode, using the stored schema of the shop's own orders."""
    ingest = Warehouse.scratch(spark, drift=SchemaEvolutionMode.RESCUE).bronze("orders")
    ingest.schemas.widen(read_raw(spark, folder, "orders").schema)
    write_to_landing(read_export(spark, folder, "reseller_orders"), ingest.source)
    ingest.run()
    ingest.run()
    return ingest.read()


_RESCUED_COLUMNS = ("channel", "gift_note", "order_date", "quantity", "total_amount")
_TIMESTAMP_PATTERN = (
    " *[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})? *"
)

_TYPED_RESELLER_ORDERS_SQL = f"""(
    SELECT *, {sql.parse_quantity("quantity")} AS units, {sql.parse_amount("total_amount")} AS amount,
        CASE WHEN regexp_full_match(order_date, '{_TIMESTAMP_PATTERN}')
            AND trim(order_date) >= '1900' THEN try_cast(trim(order_date) AS TIMESTAMP) END AS placed
    FROM reseller_orders)"""

BRONZE_SCHEMA_RESCUE_SQL = f"""
WITH typed AS {_TYPED_RESELLER_ORDERS_SQL},
rescued AS (
    SELECT *, {{'channel': channel, 'gift_note': gift_note, 'order_date': if(placed IS NULL, order_date, NULL),
        'quantity': if(units IS NULL, quantity, NULL), 'total_amount': if(amount IS NULL, total_amount, NULL)}} AS texts
    FROM typed)
SELECT record_id, order_id, customer_id, product_id, NULL::BIGINT AS region_id, placed AS order_date,
    units AS quantity, amount AS total_amount, landed_at,
    {sql.matching_condition_names(**{name: f"texts.{name} IS NOT NULL" for name in _RESCUED_COLUMNS})} AS rescued_columns,
    nullif(json_merge_patch('{{}}', to_json(texts))::VARCHAR, '{{}}') AS _rescued_data
FROM rescued
"""


def bronze_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze products after the source adds two columns between ingestion runs."""
    ingest = Warehouse.scratch(spark).bronze("products")
    for export_name in ("raw_products", "reseller_products"):
        write_to_landing(read_export(spark, folder, export_name), ingest.source)
        ingest.run()
    return ingest.read().select(*ingest.schemas.required().names)


BRONZE_SCHEMA_EVOLUTION_SQL = (
    "SELECT * FROM raw_products UNION ALL BY NAME SELECT * FROM reseller_products"
)


def bronze_widen_and_rescue(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze orders and rescued values after ingesting files with two new columns and three type mismatches."""
    ingest = Warehouse.scratch(spark).bronze("orders")
    for export_name in ("raw_orders", "reseller_orders"):
        write_to_landing(read_export(spark, folder, export_name), ingest.source)
        ingest.run()
    ingest.run()
    rescued_columns = {
        f"rescued_{name}": rescued_text(name)
        for name in ("order_date", "quantity", "total_amount")
    }
    return ingest.read().withColumns(rescued_columns).drop(RESCUED_NAMES)


BRONZE_WIDEN_AND_RESCUE_SQL = f"""
SELECT * EXCLUDE (_rescued_data), NULL::VARCHAR AS channel, NULL::VARCHAR AS gift_note, _rescued_data FROM raw_orders
UNION ALL BY NAME
SELECT record_id, order_id, customer_id, product_id, placed AS order_date, units AS quantity, amount AS total_amount,
    landed_at, channel, gift_note, nullif(json_merge_patch('{{}}', to_json(texts))::VARCHAR, '{{}}') AS _rescued_data,
    texts.order_date AS rescued_order_date, texts.quantity AS rescued_quantity,
    texts.total_amount AS rescued_total_amount
FROM (
    SELECT *, {{'order_date': if(placed IS NULL, order_date, NULL), 'quantity': if(units IS NULL, quantity, NULL),
        'total_amount': if(amount IS NULL, total_amount, NULL)}} AS texts
    FROM {_TYPED_RESELLER_ORDERS_SQL})
"""
