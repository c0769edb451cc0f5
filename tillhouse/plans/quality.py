"""Data quality jobs that quarantine, report and repair invalid rows."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import json_string_field, parse_text
from tillhouse.functions.text import is_email
from tillhouse.operators.columns import filter_not_null, union_with_label
from tillhouse.operators.rescue import RESCUE_COLUMN
from tillhouse.operators.rules import Rules, failing, filter_valid_rows, rule_metrics
from tillhouse.plans.warehouse import Warehouse
from tillhouse.retail import CUSTOMERS, ORDERS
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)

_RECOVERABLE_COLUMNS = ("quantity", "total_amount")


def enforce_rules(
    warehouse: Warehouse, dataset: str, df: DataFrame, rules: Rules
) -> None:
    """Validate rows against named rules, write three silver tables, and log the failure count per rule.

    ``<dataset>_clean`` holds the rows that pass all rules, ``<dataset>_quarantine`` holds the complete invalid rows
    with their ``failed_rules``, and ``<dataset>_rule_metrics`` holds the pass and fail counts per rule.
    """
    metrics = warehouse.silver(f"{dataset}_rule_metrics")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.silver(f"{dataset}_clean").overwrite(
            filter_valid_rows(df, rules)
        ),
        lambda: warehouse.silver(f"{dataset}_quarantine").overwrite(failing(df, rules)),
        lambda: metrics.overwrite(rule_metrics(df, rules)),
    )
    failures = dict(metrics.read().select("rule_name", "failed_count").collect())
    log.info("Rows of %s that fail each rule: %s", dataset, failures)


def store_customer_rejects(warehouse: Warehouse, bronze: DataFrame) -> VersionedTable:
    """Store every customer record excluded from silver, with the first matching rejection reason."""
    output_columns = ["record_id", CUSTOMERS.key, "email"]
    labeled_df = union_with_label(
        {
            "delivered": bronze.select(*output_columns),
            "latest": CUSTOMERS.latest(bronze, *output_columns),
        },
        "role",
    )
    is_latest = F.col("role") == "latest"
    records = labeled_df.groupBy(*output_columns).agg(
        F.count_if(~is_latest).alias("copies"), F.bool_or(is_latest).alias("is_latest")
    )
    reason = (
        F.when(F.isnull(CUSTOMERS.key), "null_id")
        .when(~F.col("is_latest"), "superseded")
        .when(~is_email(F.col("email")), "bad_email")
    )
    table = warehouse.silver("customer_rejects")
    table.overwrite(
        filter_not_null(
            records.select(*output_columns, reason.alias("reason"), "copies"), "reason"
        )
    )
    return table


def repair_rescued_orders(table: VersionedTable) -> DataFrame:
    """Fill null quantities and amounts in stored orders with parseable values from the rescued data column.

    Only orders with a recovered value are written. Returns the updated state of all orders with rescued data,
    with the number of recovered values in ``recovered_count``.
    """
    orders = table.read()

    def recover_value(name: str) -> Column:
        value = parse_text(
            json_string_field(F.col(RESCUE_COLUMN), name), orders.schema[name].dataType
        )
        return F.when(F.isnull(name), value)

    recovered_values = F.col("_found")
    repaired = materialize(
        filter_not_null(orders, RESCUE_COLUMN)
        .withColumn(
            "_found",
            F.struct(
                *[recover_value(name).alias(name) for name in _RECOVERABLE_COLUMNS]
            ),
        )
        .withColumns(
            {
                name: F.coalesce(name, recovered_values[name])
                for name in _RECOVERABLE_COLUMNS
            }
        )
        .withColumn(
            "recovered_count",
            sum(
                recovered_values[name].isNotNull().cast("int")
                for name in _RECOVERABLE_COLUMNS
            ),
        )
        .drop("_found")
    )
    updates = repaired.where(F.col("recovered_count") > 0).select(*orders.columns)
    with table.matching(updates, [ORDERS.key]) as outdated:
        table.replace(outdated, updates)
    return repaired
