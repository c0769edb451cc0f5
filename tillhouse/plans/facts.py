"""Gold layer: the order fact table and the small order category dimension."""

from collections import Counter
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import explode_date_range, timestamp_ntz_lit
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.dedup import find_duplicate_or_missing_keys
from tillhouse.operators.derived import recompute_after_shuffle
from tillhouse.operators.joins import (
    lookup,
    lookup_by_partition,
    partition_group,
    with_matched_key,
)
from tillhouse.operators.key_filter import bloom_semi_join
from tillhouse.operators.merge import (
    diff_by_key,
    differs_from_target,
    is_new,
    target_column,
    join_target,
)
from tillhouse.operators.sizes import is_small_load
from tillhouse.plans.customers import CUSTOMER_KEY, customer_dimension
from tillhouse.plans.dimensions import Type1Dimension
from tillhouse.plans.lineage import record_lineage
from tillhouse.plans.products import product_dimension
from tillhouse.plans.silver import ORDER_COLUMNS
from tillhouse.plans.warehouse import LoadReport, RuleCount, Warehouse, report_load
from tillhouse.retail import CUSTOMERS, ORDERS, PRODUCTS, get_current_orders
from tillhouse.sources.schemas import create_empty_df, create_local_df
from tillhouse.sources.scratch import Scratch, temporary_scratch
from tillhouse.sources.versioned_table import Version, VersionedTable

PRODUCT_KEY = "dim_product_key"
CATEGORY_KEY = "dim_category_key"
UNKNOWN_CATEGORY = "0"

# Maps each dimension key to the silver column it replaces.
DIMENSION_REFERENCES = {
    CUSTOMER_KEY: CUSTOMERS.key,
    PRODUCT_KEY: PRODUCTS.key,
    CATEGORY_KEY: "order_category",
}
# Besides the natural keys, exclude silver columns that can be derived from other rows or from the order date.
_EXCLUDED_FACT_COLUMNS = (
    *DIMENSION_REFERENCES.values(),
    "order_value_rank_year",
    "year",
    "quarter",
    "month",
)


class _OrderStats(NamedTuple):
    """Order statistics for a load: distinct categories, row counts per partition group and the null id count."""

    categories: DataFrame
    group_sizes: Mapping[int, int]
    id_rule: RuleCount


def fact_table(warehouse: Warehouse) -> VersionedTable:
    """Return the fact table. Its catalog entry adds ``order_period``, the period start date, for SQL file pruning."""
    return warehouse.gold("fact_orders", warehouse.by_period(), "order_period")


def category_dimension(warehouse: Warehouse) -> Type1Dimension:
    return Type1Dimension(
        warehouse.gold("dim_order_category"),
        DIMENSION_REFERENCES[CATEGORY_KEY],
        CATEGORY_KEY,
    )


def load_categories(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Insert new order categories and return the dimension. Existing categories keep their keys."""
    dimension = category_dimension(warehouse)
    dimension.add_unseen(
        _fill_missing_category(orders).select("order_category").distinct()
    )
    record_lineage(
        warehouse,
        "gold.dim_order_category",
        "load_categories",
        "silver.orders",
        dimension.derived_from,
    )
    return dimension.table.read()


def with_category_key(orders: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the category key to each order. Null categories resolve to the unknown member."""
    return lookup(_fill_missing_category(orders), categories, ["order_category"])


def build_fact(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    scratch: Scratch,
    period: Column | None = None,
    group_sizes: Mapping[int, int] | None = None,
    duplicate_ids: DataFrame | None = None,
) -> DataFrame:
    """Return the latest record for each silver order, with ids and labels replaced by dimension keys.

    A key is null if its dimension has no match. The product key is the product id, shared by all its versions;
    only the current version is joined, to avoid fan-out. If ``period`` is given, rows are clustered for a write
    partitioned by it. Passing ``group_sizes`` (see ``lookup_by_partition``) or ``duplicate_ids``
    (see ``latest_per_key``) saves one scan of the orders each.
    """
    measures = _get_measure_columns(orders)
    fact = get_current_orders(
        orders,
        *DIMENSION_REFERENCES.values(),
        *measures,
        scratch=scratch,
        repeated=duplicate_ids,
    )
    fact = _with_product_and_category_keys(fact, products, categories, orders, scratch)
    fact = recompute_after_shuffle(
        fact,
        ORDER_COLUMNS,
        lambda df: _with_customer_key(df, customers, orders, period, group_sizes),
    )
    return fact.select(ORDERS.key, *DIMENSION_REFERENCES, *measures)


def load_fact(warehouse: Warehouse, orders: DataFrame | None = None) -> LoadReport:
    """Upsert silver orders (all by default) into the fact table, creating it on the first load.

    Run this after loading the dimensions. A dimension that has never been loaded yields null keys.
    """
    fact = fact_table(warehouse)
    is_full_load = orders is None
    if is_full_load:
        orders = warehouse.read_by_name(warehouse.silver("orders"))
    stats = _collect_order_stats(warehouse, orders)
    orders_with_id = filter_not_null(orders, ORDERS.key)
    dimensions = _prepare_dimensions(warehouse, orders, stats.categories)
    with temporary_scratch(warehouse.spark) as scratch:
        duplicate_ids = covered_version = None
        if is_full_load and fact.exists() and not is_small_load(orders):
            duplicate_ids, covered_version = _compare_ids(orders_with_id, fact, scratch)
        fact_df = build_fact(
            orders,
            *dimensions,
            scratch,
            warehouse.by_period(),
            stats.group_sizes,
            duplicate_ids,
        )
        fact.upsert(
            fact_df,
            [ORDERS.key],
            keys_from=orders_with_id,
            covered=covered_version,
            regroup=False,
        )
    return _report_fact_load(warehouse, stats.id_rule, "load_fact")


def load_fact_increment(warehouse: Warehouse) -> LoadReport:
    """Produce the same table as ``load_fact``, writing only orders whose version or dimension keys changed.

    The ordering columns identify an order's version, so only they and the keys are compared. This detects new and
    corrected orders regardless of file age, added or deleted members, and categories changed by new thresholds.
    """
    fact = fact_table(warehouse)
    orders = warehouse.read_by_name(warehouse.silver("orders"))
    if not fact.exists():
        return load_fact(warehouse, orders)
    stats = _collect_order_stats(warehouse, orders)
    measures = _get_measure_columns(orders)
    customers, products, categories = _prepare_dimensions(
        warehouse, orders, stats.categories
    )
    with temporary_scratch(warehouse.spark) as scratch:
        outdated = scratch.store(
            _find_outdated_orders(
                fact.read(), orders, customers, products, categories, scratch
            )
        )
        candidates = get_current_orders(
            bloom_semi_join(orders, outdated.select(ORDERS.key)),
            *DIMENSION_REFERENCES.values(),
            *measures,
        )
        changed = candidates.join(outdated.hint("merge"), ORDERS.key)
        changed = _with_product_and_category_keys(
            changed, products, categories, orders, scratch
        )
        fact.upsert(
            changed.select(ORDERS.key, *DIMENSION_REFERENCES, *measures),
            [ORDERS.key],
            keys_from=outdated,
        )
    return _report_fact_load(warehouse, stats.id_rule, "load_fact_increment")


def read_year(fact: VersionedTable, year: int) -> DataFrame:
    """Read the orders dated in ``year``, scanning only the partitions that overlap it."""
    year_start = date(year, 1, 1)
    next_year_start = date(year + 1, 1, 1)
    days = fact.spark.range(1).select(
        explode_date_range(year_start, date(year, 12, 31)).alias("order_date")
    )
    ordered_at = F.col("order_date")
    return fact.read_parts(days).where(
        (ordered_at >= timestamp_ntz_lit(year_start))
        & (ordered_at < timestamp_ntz_lit(next_year_start))
    )


def upsert_order_load(fact: VersionedTable, incoming: DataFrame, load_no: int) -> None:
    """Upsert the orders from a single load, tracking each order's ``first_load`` and ``last_load``."""
    orders = get_current_orders(incoming, *ORDERS.values)
    upserts = orders.withColumns(
        {"first_load": F.lit(load_no), "last_load": F.lit(load_no)}
    )
    with fact.matching(upserts, [ORDERS.key]) as existing:
        joined = upserts.join(
            existing.rows.select(ORDERS.key, F.col("first_load").alias("_first")),
            ORDERS.key,
            "left",
        )
        fact.replace(
            existing,
            joined.withColumn("first_load", F.coalesce("_first", "first_load")).drop(
                "_first"
            ),
        )


def backfill_year(fact: VersionedTable, orders: DataFrame, year: int) -> None:
    """Backfill orders whose existing or incoming row is dated in ``year``. ``orders`` must have one row per order.

    Unchanged rows are skipped, so only partitions with changes are rewritten.
    """
    in_year = F.year("order_date") == year
    joined = join_target(orders, read_year(fact, year), [ORDERS.key])
    changed = joined.where(
        F.when(is_new(), in_year).otherwise(differs_from_target(orders.columns))
    )
    fact.upsert(changed.select(*orders.columns), [ORDERS.key])


def diff_versions(
    fact: VersionedTable, old_version: int, new_version: int
) -> DataFrame:
    """Return the orders inserted, updated or deleted between two versions of an order table."""
    old, new = fact.read_changed_parts(old_version, new_version)
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .when(F.isnotnull("changed_columns"), "update")
    )
    compare_columns = [name for name in ORDERS.values if name in new.columns]
    return (
        diff_by_key(old, new, [ORDERS.key], compare_columns)
        .where(change_type.isNotNull())
        .select(
            ORDERS.key,
            change_type.alias("change_type"),
            "changed_columns",
            F.col("old.total_amount").alias("old_amount"),
            F.col("new.total_amount").alias("new_amount"),
        )
    )


def _collect_order_stats(warehouse: Warehouse, orders: DataFrame) -> _OrderStats:
    """Compute order statistics in one pass, collecting only a few rows per category regardless of input size."""
    grouped = orders.groupBy("order_category", partition_group(warehouse.by_period()))
    labels = set()
    group_sizes = Counter()
    null_id_count = 0
    for label, group, row_count, id_count in grouped.agg(
        F.count("*"), F.count(ORDERS.key)
    ).collect():
        labels.add(label)
        group_sizes[group] += row_count
        null_id_count += row_count - id_count
    categories = create_local_df(
        warehouse.spark, [[label] for label in labels], "order_category string"
    )
    return _OrderStats(
        categories,
        group_sizes,
        RuleCount(ORDERS.name, ORDERS.key, group_sizes.total(), null_id_count),
    )


def _compare_ids(
    orders: DataFrame, fact: VersionedTable, scratch: Scratch
) -> tuple[DataFrame, Version | None]:
    """Return duplicate order ids, and the fact table version if ``orders`` contains all its ids, using one shuffle."""
    version = fact.version()
    duplicate_or_missing = scratch.store(
        find_duplicate_or_missing_keys(
            orders, ORDERS.key, expected=fact.read(version.number)
        )
    )
    missing_count = duplicate_or_missing.where("occurrences = 0").count()
    return duplicate_or_missing.where("occurrences > 1").select(ORDERS.key), (
        None if missing_count else version
    )


def _find_outdated_orders(
    fact: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Return the id and expected customer key of orders that are new or whose ordering columns or keys changed.

    The fact join reuses the deduplication shuffle. Only the keys and a change flag are passed to the customer join.
    """
    latest_orders = get_current_orders(
        orders, *ORDERS.order, *DIMENSION_REFERENCES.values()
    )
    joined = join_target(
        latest_orders,
        fact.select(ORDERS.key, *ORDERS.order, *DIMENSION_REFERENCES),
        [ORDERS.key],
    )
    has_changed = is_new() | differs_from_target(
        [*ORDERS.order, PRODUCT_KEY, CATEGORY_KEY]
    )
    change_flags = _with_product_and_category_keys(
        joined, products, categories, orders, scratch
    ).select(
        ORDERS.key,
        CUSTOMERS.key,
        target_column(CUSTOMER_KEY).alias("stored_key"),
        has_changed.alias("differs"),
    )
    keyed_df = _with_customer_key(change_flags, customers, orders)
    return keyed_df.where(
        F.col("differs") | ~F.equal_null(CUSTOMER_KEY, "stored_key")
    ).select(ORDERS.key, CUSTOMER_KEY)


def _get_measure_columns(orders: DataFrame) -> list[str]:
    return [
        name
        for name in orders.columns
        if name != ORDERS.key and name not in _EXCLUDED_FACT_COLUMNS
    ]


def _with_customer_key(
    df: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    period: Column | None = None,
    group_sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    customer_keys = customers.select(CUSTOMERS.key, CUSTOMER_KEY)
    if period is None:
        return lookup(df, customer_keys, [CUSTOMERS.key], estimate_from=orders)
    return lookup_by_partition(
        df, customer_keys, [CUSTOMERS.key], period, orders, group_sizes
    )


def _with_product_and_category_keys(
    df: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    orders: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    df = with_matched_key(
        df,
        products.where("is_current"),
        PRODUCTS.key,
        PRODUCT_KEY,
        scratch,
        source=orders,
    )
    return with_category_key(df, categories)


def _prepare_dimensions(
    warehouse: Warehouse, orders: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the customer, product and category dimensions, inserting any new category ``labels``."""

    def read_dimension(
        table: VersionedTable, key: str, extra_column_ddl: str
    ) -> DataFrame:
        if table.exists():
            return warehouse.read_by_name(table)
        return create_empty_df(
            warehouse.spark, f"{key} {dict(orders.dtypes)[key]}, {extra_column_ddl}"
        )

    customers = read_dimension(
        customer_dimension(warehouse).table, "customer_id", f"{CUSTOMER_KEY} bigint"
    )
    products = read_dimension(
        product_dimension(warehouse).table, "product_id", "is_current boolean"
    )
    return customers, products, load_categories(warehouse, labels)


def _report_fact_load(warehouse: Warehouse, id_rule: RuleCount, job: str) -> LoadReport:
    derived = {key: [column] for key, column in DIMENSION_REFERENCES.items()}
    for key, dataset in ((CUSTOMER_KEY, CUSTOMERS), (PRODUCT_KEY, PRODUCTS)):
        if warehouse.gold(f"dim_{dataset.name}").exists():
            derived[key].append(f"silver.{dataset.name}.{dataset.key}")
    record_lineage(warehouse, "gold.fact_orders", job, "silver.orders", derived)
    return report_load("fact_orders", fact_table(warehouse), rules=[id_rule])


def _fill_missing_category(orders: DataFrame) -> DataFrame:
    return orders.fillna({"order_category": UNKNOWN_CATEGORY})
