"""Read and validate the gold star schema: join the fact table to its dimensions and run integrity checks."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.as_of import AsOfJoin
from tillhouse.operators.columns import union_with_label
from tillhouse.operators.constraints import (
    check_foreign_key,
    check_history_continuity,
    check_unique_key,
)
from tillhouse.operators.joins import lookup
from tillhouse.plans.customers import CUSTOMER_KEY, customer_dimension
from tillhouse.plans.facts import (
    CATEGORY_KEY,
    PRODUCT_KEY,
    category_dimension,
    fact_table,
)
from tillhouse.plans.products import product_dimension
from tillhouse.plans.warehouse import Warehouse
from tillhouse.retail import CUSTOMERS, ORDERS, PRODUCTS, REGIONS

_DIMENSION_KEYS = (CUSTOMER_KEY, PRODUCT_KEY, CATEGORY_KEY, REGIONS.key)
_PRODUCT_TIMELINE = AsOfJoin(
    PRODUCT_KEY, event_time="order_date", event_id=ORDERS.key, mark_time="valid_from"
)


def read_star(
    warehouse: Warehouse, *columns: str, products_as_ordered: bool = False
) -> DataFrame:
    """Return the requested fact and dimension columns, one row per order.

    Product columns come from the current version or, with ``products_as_ordered``, the version valid on the order
    date. Only dimensions that provide a requested column are joined.
    """
    fact = fact_table(warehouse).read()
    required_columns = {ORDERS.key, "order_date", *_DIMENSION_KEYS, *columns}
    joined = fact.select(*[name for name in fact.columns if name in required_columns])
    for join_key, dim_df in _iter_loaded_dimensions(warehouse):
        dim_columns = [
            name
            for name in columns
            if name in dim_df.columns and name not in joined.columns
        ]
        if dim_columns and join_key == PRODUCT_KEY and products_as_ordered:
            joined = _PRODUCT_TIMELINE.latest_mark(
                joined, dim_df, dim_columns, _PRODUCT_TIMELINE.plan(fact, dim_df)
            )
        elif dim_columns:
            current_df = (
                dim_df.where("is_current") if join_key == PRODUCT_KEY else dim_df
            )
            joined = lookup(
                joined,
                current_df.select(join_key, *dim_columns),
                [join_key],
                estimate_from=fact,
            )
    return joined.select(*columns)


def check_star(warehouse: Warehouse, orders: DataFrame | None = None) -> DataFrame:
    """Run the star schema's integrity checks and return the ``checked`` and ``violations`` counts per ``check_name``.

    ``orders`` are the orders expected in the fact table, defaulting to the warehouse's silver orders.
    """
    orders = warehouse.silver("orders").read() if orders is None else orders
    fact = fact_table(warehouse).read()
    dimensions = dict(_iter_loaded_dimensions(warehouse))
    checks = {
        "one_row_per_order": check_unique_key(fact, ORDERS.key),
        "silver_orders_reach_fact": check_foreign_key(orders, fact, ORDERS.key),
        "category_keys_unique": check_unique_key(
            dimensions[CATEGORY_KEY], CATEGORY_KEY
        ),
        "category_keys_resolve": check_foreign_key(
            fact, dimensions[CATEGORY_KEY], CATEGORY_KEY
        ),
    }
    if CUSTOMER_KEY in dimensions:
        checks["one_row_per_customer"] = check_unique_key(
            dimensions[CUSTOMER_KEY], CUSTOMERS.key
        )
        checks["customer_keys_unique"] = check_unique_key(
            dimensions[CUSTOMER_KEY], CUSTOMER_KEY
        )
        checks["customer_keys_resolve"] = check_foreign_key(
            fact, dimensions[CUSTOMER_KEY], CUSTOMER_KEY
        )
    if PRODUCT_KEY in dimensions:
        checks["product_histories_unbroken"] = check_history_continuity(
            dimensions[PRODUCT_KEY], PRODUCT_KEY
        )
        checks["product_keys_resolve"] = check_foreign_key(
            fact, dimensions[PRODUCT_KEY], PRODUCT_KEY
        )
    return union_with_label(checks, "check_name")


def _iter_loaded_dimensions(warehouse: Warehouse) -> Iterator[tuple[str, DataFrame]]:
    """Yield the fact table's foreign key name and the DataFrame for each dimension that exists.

    Dimensions are yielded in join order. Products and customers may both need a shuffle. Customers have the longer
    strings and are joined after products, so that those strings are never shuffled once per order.
    """
    customers = customer_dimension(warehouse).table
    products = product_dimension(warehouse).table
    regions = warehouse.silver("regions").read_or_empty("record_id bigint")
    if products.exists():
        yield PRODUCT_KEY, products.read().withColumn(PRODUCT_KEY, F.col(PRODUCTS.key))
    if customers.exists():
        yield CUSTOMER_KEY, customers.read()
    yield CATEGORY_KEY, category_dimension(warehouse).table.read()
    if REGIONS.key in regions.columns:
        yield REGIONS.key, REGIONS.latest(regions, *regions.columns)
