"""Gold layer: the SCD type 2 product dimension."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.operators.merge import diff_by_key
from tillhouse.plans.dimensions import Type2Dimension
from tillhouse.plans.lineage import record_lineage
from tillhouse.plans.silver import PRODUCT_METADATA_COLUMNS
from tillhouse.plans.warehouse import LoadReport, RuleCount, Warehouse, report_load
from tillhouse.retail import (
    UPDATE_ORDER,
    PRODUCT_ID_RULE,
    PRODUCT_RULES,
    PRODUCTS,
    filter_valid_products,
)
from tillhouse.session import run_concurrently
from tillhouse.streaming.history import stream_history, stream_rule_metrics

LOAD_TIME = "loaded_at"
_METRICS_SCHEMA = (
    "rule_name string, passed_count bigint, failed_count bigint, run_no int"
)


def product_dimension(
    warehouse: Warehouse, by_load_time: bool = False
) -> Type2Dimension:
    """Return the dimension that versions all product attributes by source update time, or optionally by load time."""
    sequence, *tie_breakers = (
        (LOAD_TIME, *UPDATE_ORDER) if by_load_time else UPDATE_ORDER
    )
    versions = warehouse.gold("dim_products", warehouse.versions_by_key(PRODUCTS.key))
    change_log = warehouse.state("product_states", warehouse.by_key(PRODUCTS.key))
    return Type2Dimension(
        versions,
        change_log,
        PRODUCTS.key,
        sequence,
        tie_breakers,
        (*PRODUCT_METADATA_COLUMNS, LOAD_TIME),
    )


def load_product_dimension(
    warehouse: Warehouse,
    load_time: datetime,
    by_load_time: bool = False,
    run_no: int | None = None,
) -> LoadReport:
    """Validate the silver products appended since the last load and stream them into the dimension.

    If ``run_no`` is given, the report also includes the number of rows each rule dropped in that run.
    """
    dimension = product_dimension(warehouse, by_load_time)
    runner = warehouse.runner("dim_products")
    product_stream = (
        warehouse.silver_log("products")
        .read_stream()
        .withColumn(LOAD_TIME, timestamp_ntz_lit(load_time))
    )

    def merge_products() -> None:
        staging_path = f"{warehouse.root}/gold/dim_products_stage"
        for query in stream_history(
            product_stream, PRODUCT_RULES, staging_path, dimension, runner
        ):
            query.awaitTermination()

    def compute_rule_counts() -> list[RuleCount]:
        if run_no is None:
            return []
        # Silver has already dropped and reported the rows without an id.
        rules = {
            name: condition
            for name, condition in PRODUCT_RULES.items()
            if name != PRODUCT_ID_RULE
        }
        metrics = warehouse.state("product_rule_metrics")
        stream_rule_metrics(
            product_stream, rules, metrics, run_no, runner
        ).awaitTermination()
        return _collect_rule_counts(
            metrics.read_or_empty(_METRICS_SCHEMA).where(F.col("run_no") == run_no),
            rules,
        )

    _, rule_counts = run_concurrently(
        warehouse.spark, merge_products, compute_rule_counts
    )
    derived = dimension.derived_from | {LOAD_TIME: ()}
    record_lineage(
        warehouse,
        "gold.dim_products",
        "load_product_dimension",
        "silver.products",
        derived,
    )
    return report_load("dim_products", dimension.table, rules=rule_counts)


def merge_late_products(dimension: Type2Dimension, products: DataFrame) -> DataFrame:
    """Merge a batch of late-arriving product records into the dimension and return the versions that changed.

    ``change_type`` is ``added``, ``removed`` or ``restated``. A removed version shows its old values.
    """
    previous_version = dimension.table.version().number
    dimension.merge(filter_valid_products(products))
    before, after = dimension.table.read_changed_parts(
        previous_version, dimension.table.version().number
    )
    keys = [PRODUCTS.key, "valid_from"]
    value_columns = [*PRODUCTS.values, "valid_to"]
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.isnotnull("changed_columns"), "restated")
    )
    values = [F.coalesce("new", "old")[name].alias(name) for name in value_columns]
    return (
        diff_by_key(before, after, keys, value_columns)
        .where(change_type.isNotNull())
        .select(*keys, change_type.alias("change_type"), *values)
    )


def _collect_rule_counts(
    metrics: DataFrame, rule_names: Iterable[str]
) -> list[RuleCount]:
    failed_count = F.sum("failed_count")
    totals = (
        metrics.groupBy("rule_name")
        .agg(F.sum("passed_count") + failed_count, failed_count)
        .collect()
    )
    counts = {name: counts for name, *counts in totals}
    return [
        RuleCount(PRODUCTS.name, name, *counts.get(name, (0, 0))) for name in rule_names
    ]
