"""Gold layer: the SCD Type 1 customer dimension, its migration from a legacy system, and the customer history."""

from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.operators.columns import filter_not_null, rename
from tillhouse.operators.dedup import earliest_per_key
from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import diff_by_key, differs_from_target, target_column
from tillhouse.plans.dimensions import Type1Dimension, Type2Dimension
from tillhouse.plans.lineage import record_lineage
from tillhouse.plans.warehouse import LoadReport, Warehouse, report_load
from tillhouse.retail import (
    CUSTOMER_HISTORY,
    CUSTOMERS,
    normalize_casing,
    filter_valid_customers,
)
from tillhouse.sources.backlog import get_backlog
from tillhouse.sources.versioned_table import VersionedTable

CUSTOMER_KEY = "dim_customer_key"


class CustomerLoadMode(StrEnum):
    """How a load handles customers that already exist in the dimension."""

    MERGE = "merge"
    """Upsert and timestamp every customer in the source; keep customers missing from it."""
    CHANGES = "changes"
    """Update only customers whose values changed, and increment their ``change_count``."""
    REFRESH = "refresh"
    """Like ``MERGE``, but delete customers missing from the source and adopt the source schema."""


def customer_dimension(
    warehouse: Warehouse, name: str = "dim_customers"
) -> Type1Dimension:
    return Type1Dimension(
        warehouse.gold(name, warehouse.by_key(CUSTOMERS.key)),
        CUSTOMERS.key,
        CUSTOMER_KEY,
    )


def load_customer_dimension(
    warehouse: Warehouse,
    load_time: datetime,
    mode: CustomerLoadMode = CustomerLoadMode.MERGE,
    customers: DataFrame | None = None,
) -> LoadReport:
    """Load one row per customer, from the silver table by default, creating the dimension if it does not exist.

    Existing customers keep their surrogate key and ``create_date``; ``update_date`` is the time of the last
    load that wrote the row.
    """
    if customers is None:
        customers = warehouse.read_by_name(warehouse.silver("customers"))
    on_update = {"update_date": timestamp_ntz_lit(load_time)}
    on_insert = {"create_date": timestamp_ntz_lit(load_time), **on_update}
    update_when = None
    if mode is CustomerLoadMode.CHANGES:
        update_when = differs_from_target(customers.columns)
        on_insert["change_count"] = F.lit(0)
        on_update["change_count"] = (
            F.coalesce(target_column("change_count"), F.lit(0)) + 1
        )
    dimension = customer_dimension(warehouse)
    dimension.merge(
        customers,
        on_insert=on_insert,
        on_update=on_update,
        update_when=update_when,
        replace=mode is CustomerLoadMode.REFRESH,
    )
    column_lineage = dimension.derived_from | dict.fromkeys(
        [*on_insert, "change_count"], ()
    )
    record_lineage(
        warehouse,
        "gold.dim_customers",
        "load_customer_dimension",
        "silver.customers",
        column_lineage,
    )
    return report_load("dim_customers", dimension.table)


def customer_history(warehouse: Warehouse) -> Type2Dimension:
    """Return the SCD Type 2 dimension of cleaned customer values, loaded incrementally by the medallion pipeline."""
    sequence_column, *tie_breakers = CUSTOMERS.order
    versions_table = warehouse.gold(
        "dim_customer_history", warehouse.versions_by_key(CUSTOMERS.key)
    )
    states_table = warehouse.silver("customer_states", warehouse.by_key(CUSTOMERS.key))
    return Type2Dimension(
        versions_table, states_table, CUSTOMERS.key, sequence_column, tie_breakers
    )


def load_customer_history(warehouse: Warehouse) -> LoadReport:
    """Merge valid bronze records added since the last load into the history, including late-arriving ones."""
    history = customer_history(warehouse)
    if backlog := get_backlog(warehouse.bronze(CUSTOMERS.name).table, history.states):
        states_df = filter_valid_customers(backlog.pending).select(
            CUSTOMERS.key, *CUSTOMERS.order, *CUSTOMERS.values
        )
        history.merge(normalize_casing(states_df), notes=backlog.notes)
    else:
        history.catch_up()
    job = "load_customer_history"
    record_lineage(warehouse, "silver.customer_states", job, "bronze.customers", {})
    record_lineage(
        warehouse,
        "gold.dim_customer_history",
        job,
        "silver.customer_states",
        history.derived_from,
    )
    return report_load("dim_customer_history", history.table)


def preview_load(dimension_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Classify each customer as ``new``, ``changed``, ``unchanged`` or ``missing`` from the load, ignoring case."""
    diff_df = diff_by_key(
        dimension_df, customers, [CUSTOMERS.key], CUSTOMERS.values, ignore_case=True
    )
    status = (
        F.when(F.isnull("old"), "new")
        .when(F.isnull("new"), "missing")
        .when(F.isnull("changed_columns"), "unchanged")
        .otherwise("changed")
    )
    return diff_df.select(
        CUSTOMERS.key, f"old.{CUSTOMER_KEY}", status.alias("status"), "changed_columns"
    )


def load_with_inferred_members(
    dimension: Type1Dimension, orders: DataFrame, customers: DataFrame, run_no: int
) -> None:
    """Insert inferred members for unknown customers in orders, and update them under the same key on arrival."""
    # Placeholders have a null timestamp, so any real customer record takes precedence in deduplication.
    placeholders_df = orders.select(CUSTOMERS.key).distinct()
    candidates_df = filter_valid_customers(customers).unionByName(
        placeholders_df, allowMissingColumns=True
    )
    members_df = normalize_casing(CUSTOMERS.latest(candidates_df, "email")).withColumn(
        "is_inferred", F.isnull("email")
    )
    has_source_record = ~F.col("is_inferred")
    dimension.merge(
        members_df,
        on_insert={
            "created_run": F.lit(run_no),
            "completed_run": F.when(has_source_record, run_no),
        },
        on_update={
            "completed_run": F.coalesce(target_column("completed_run"), F.lit(run_no))
        },
        update_when=has_source_record & differs_from_target(["email"]),
    )


def extend_key_map(key_map: Type1Dimension, customers: DataFrame, run_no: int) -> None:
    """Assign the next surrogate keys to customer IDs missing from the key map, regardless of their other values."""
    ids_df = filter_not_null(customers, CUSTOMERS.key).select(CUSTOMERS.key).distinct()
    key_map.add_unseen(ids_df.withColumn("run_no", F.lit(run_no)))


def deduplicate_members(legacy_df: DataFrame) -> DataFrame:
    """Deduplicate a legacy dimension, keeping the row with the lowest surrogate key for each customer."""
    return earliest_per_key(
        filter_not_null(legacy_df, CUSTOMERS.key), [CUSTOMERS.key], [CUSTOMER_KEY]
    )


def migrate_legacy_dimension(dimension: Type1Dimension, legacy_df: DataFrame) -> int:
    """Initialize a dimension from a legacy one and return the maximum legacy surrogate key.

    Existing facts may reference any legacy key, including those of rows not migrated, so all stay reserved.
    """
    max_key = legacy_df.agg(F.max(CUSTOMER_KEY)).first()[0] or 0
    dimension.adopt(deduplicate_members(legacy_df), max_key)
    return max_key


def repair_keys(warehouse: Warehouse, legacy_df: DataFrame) -> VersionedTable:
    """Write the dimension with one surrogate key per customer and return the retired-to-surviving key table."""
    dimension = customer_dimension(warehouse)
    migrate_legacy_dimension(dimension, legacy_df)
    surviving_keys_df = dimension.table.read().select(
        CUSTOMERS.key, F.col(CUSTOMER_KEY).alias("surviving_key")
    )
    legacy_keys_df = rename(
        legacy_df.select(CUSTOMER_KEY, CUSTOMERS.key), dim_customer_key="retired_key"
    )
    reason = F.when(F.isnull(CUSTOMERS.key), "null_id").otherwise("duplicate")
    retired_keys_table = warehouse.gold("retired_customer_keys")
    retired_keys_table.overwrite(
        lookup(legacy_keys_df, surviving_keys_df, [CUSTOMERS.key])
        .where(~F.col("retired_key").eqNullSafe(F.col("surviving_key")))
        .select("retired_key", CUSTOMERS.key, "surviving_key", reason.alias("reason"))
    )
    return retired_keys_table


def rebuild_customer_history(
    warehouse: Warehouse, customers: DataFrame
) -> VersionedTable:
    """Rebuild the SCD Type 2 history from all valid customer records.

    Casing is normalized first, so a case-only change does not create a new version.
    """
    versions_df = CUSTOMER_HISTORY.versions(
        normalize_casing(filter_valid_customers(customers))
    )
    table = warehouse.gold("customer_history")
    table.overwrite(
        versions_df.withColumn("version_no", F.col("version_no").cast("int"))
    )
    return table
