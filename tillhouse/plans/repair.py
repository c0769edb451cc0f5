"""Repair a star schema after faulty loads: restore unique keys, continuous SCD2 history, and a fact that matches silver.

Every row has a ``row_id`` that increases in write order, and conflicts are resolved by keeping the latest row.
Dimensions are written before the fact table, and the repair is idempotent.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.joins import lookup, with_matched_key
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.operators.slices import plan_slices
from tillhouse.operators.windows import lead, order_by_slices
from tillhouse.plans.customers import customer_dimension
from tillhouse.plans.dimensions import Type1Dimension
from tillhouse.plans.facts import PRODUCT_KEY, category_dimension, fact_table
from tillhouse.plans.products import product_dimension
from tillhouse.plans.star import check_star
from tillhouse.plans.warehouse import Warehouse
from tillhouse.retail import ORDERS, PRODUCTS
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import Scratch, temporary_scratch
from tillhouse.sources.versioned_table import VersionedTable

ROW_ID = "row_id"


class StarSchema(NamedTuple):
    """A fact table and its dimensions, with the silver ``orders`` that the fact table should contain."""

    orders: DataFrame
    fact: DataFrame
    customers: DataFrame
    products: DataFrame
    categories: DataFrame


class RepairResult(NamedTuple):
    """Audit output of a star schema repair."""

    actions: VersionedTable
    """The repaired orders, with the ``action`` taken: ``restored`` if missing, otherwise ``mended``."""
    set_aside: VersionedTable
    """Quarantined fact rows that have no matching order in silver."""
    last_old_customer_key: int
    """The highest customer surrogate key before the repair. Any higher key is newly assigned."""


def repair_star(warehouse: Warehouse, damaged_star: StarSchema) -> RepairResult:
    """Repair the star schema, write it to the gold layer and validate it. The input may be read from that layer."""
    customer_dim = customer_dimension(warehouse)
    category_dim = category_dimension(warehouse)
    actions_table = warehouse.gold("repaired_orders")
    quarantine_table = warehouse.gold("set_aside_orders")
    with temporary_scratch(warehouse.spark) as scratch:
        max_existing_customer_key, *_ = run_concurrently(
            warehouse.spark,
            lambda: _repair_members(
                customer_dim, damaged_star.customers, damaged_star.fact, scratch
            ),
            lambda: _repair_members(
                category_dim, damaged_star.categories, damaged_star.fact, scratch
            ),
            lambda: product_dimension(warehouse).table.overwrite(
                _rebuild_validity_intervals(damaged_star.products)
            ),
        )
        fact = scratch.store(
            _rebuild_fact_from_silver(warehouse, damaged_star, scratch)
        )
        orphan_keys = (
            damaged_star.fact.select(ORDERS.key)
            .distinct()
            .join(fact, ORDERS.key, "anti")
        )
        flagged = lookup(
            damaged_star.fact,
            scratch.store(orphan_keys.withColumn("_stray", F.lit(True))),
            [ORDERS.key],
        )
        # Write the audit tables first: once the fact table is overwritten, a retry cannot tell which rows were wrong.
        run_concurrently(
            warehouse.spark,
            lambda: quarantine_table.upsert(
                flagged.where(F.isnull(ORDERS.key) | F.col("_stray")).drop("_stray"),
                [ROW_ID],
            ),
            lambda: actions_table.upsert(
                _classify_repair_actions(damaged_star.fact, fact), [ORDERS.key]
            ),
        )
        fact_table(warehouse).overwrite(fact)
    if (
        failed_checks := check_star(warehouse, damaged_star.orders)
        .where("violations > 0")
        .collect()
    ):
        raise RuntimeError(f"The repaired star still fails its checks: {failed_checks}")
    return RepairResult(actions_table, quarantine_table, max_existing_customer_key)


def _repair_members(
    dimension: Type1Dimension, dim_df: DataFrame, fact: DataFrame, scratch: Scratch
) -> int:
    """Write one row and one unique surrogate key per natural key, and return the highest pre-repair surrogate key.

    A duplicated surrogate key goes to the lowest natural key that uses it, and each member keeps the lowest
    surrogate key it owns. A member without one gets a new key, higher than any used by the dimension or the fact.
    """
    natural_key = dimension.natural_key
    surrogate_key = dimension.surrogate_key
    key_owners = (
        filter_not_null(dim_df, natural_key, surrogate_key)
        .groupBy(surrogate_key)
        .agg(F.min(natural_key).alias(natural_key))
    )
    retained_keys = key_owners.groupBy(natural_key).agg(
        F.min(surrogate_key).alias(surrogate_key)
    )
    deduplicated = latest_per_key(
        filter_not_null(dim_df, natural_key).drop(surrogate_key),
        [natural_key],
        [ROW_ID],
    )
    keyed = scratch.store(
        deduplicated.join(retained_keys, natural_key, "left").select(*dim_df.columns)
    )
    max_key = max(
        dim_df.select(surrogate_key)
        .union(fact.select(surrogate_key))
        .agg(F.max(surrogate_key))
        .first()[0]
        or 0,
        dimension.highest_key(),
    )
    rekeyed = assign_surrogate_keys(
        keyed.where(F.isnull(surrogate_key)), surrogate_key, [natural_key], max_key
    )
    dimension.adopt(
        filter_not_null(keyed, surrogate_key).unionByName(rekeyed),
        max_key,
        replace=True,
    )
    return max_key


def _rebuild_validity_intervals(versions: DataFrame) -> DataFrame:
    """Deduplicate versions by product and ``valid_from``, and set each ``valid_to`` to the next version's start."""
    slices = plan_slices(versions, [PRODUCTS.key], ["valid_from"])
    deduplicated = latest_per_key(
        slices.colocate(versions), [PRODUCTS.key, "valid_from"], [ROW_ID]
    )
    intervals = (
        order_by_slices(deduplicated, slices)
        .add(valid_to=lead(F.col("valid_from")))
        .result()
    )
    return intervals.withColumn("is_current", F.isnull("valid_to")).select(
        *versions.columns
    )


def _rebuild_fact_from_silver(
    warehouse: Warehouse, damaged_star: StarSchema, scratch: Scratch
) -> DataFrame:
    fact = latest_per_key(
        filter_not_null(damaged_star.orders, ORDERS.key), [ORDERS.key], [ROW_ID]
    )
    for dimension in (customer_dimension(warehouse), category_dimension(warehouse)):
        key_mapping = dimension.table.read().select(
            dimension.natural_key, dimension.surrogate_key
        )
        fact = lookup(
            fact,
            key_mapping,
            [dimension.natural_key],
            estimate_from=damaged_star.orders,
        )
    current_products = product_dimension(warehouse).table.read().where("is_current")
    fact = with_matched_key(
        fact,
        current_products,
        PRODUCTS.key,
        PRODUCT_KEY,
        scratch,
        source=damaged_star.orders,
    )
    return fact.select(*damaged_star.fact.columns)


def _classify_repair_actions(
    damaged_fact: DataFrame, repaired_fact: DataFrame
) -> DataFrame:
    values = F.struct(
        *[name for name in repaired_fact.columns if name not in (ROW_ID, ORDERS.key)]
    )
    existing = damaged_fact.groupBy(ORDERS.key).agg(
        F.count("*").alias("_rows"), F.max(values).alias("_values")
    )
    needs_repair = (F.col("_rows") > 1) | (values != F.col("_values"))
    action = F.when(F.isnull("_rows"), "restored").when(needs_repair, "mended")
    return filter_not_null(
        repaired_fact.join(existing, ORDERS.key, "left").select(
            ORDERS.key, action.alias("action")
        ),
        "action",
    )
