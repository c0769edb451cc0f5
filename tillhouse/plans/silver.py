"""Silver layer: cleaned and enriched customers, orders, products and regions.

The ``refine_*`` functions contain only the transformations. Each ``load_*`` job profiles its bronze input, writes
the transformed rows, registers the table and reports its row count and the rows dropped by data quality rules.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.dates import CALENDAR_PARTS, calendar_columns
from tillhouse.functions.discount import discounted_price, register_discount
from tillhouse.functions.money import unit_price
from tillhouse.functions.text import email_domain, full_name
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.derived import (
    DerivedColumn,
    with_derived_columns,
    get_input_columns,
)
from tillhouse.operators.distribution import Distribution
from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import (
    differs_from_target,
    is_new,
    filter_new_rows,
    join_target,
)
from tillhouse.operators.profile import Profile, profile
from tillhouse.operators.rescue import RESCUE_COLUMN, RESCUED_NAMES
from tillhouse.operators.segments import (
    BAND_QUANTILES,
    EXPENSIVE_QUANTILE,
    band,
    cutoffs,
    reaches,
)
from tillhouse.plans.lineage import record_lineage
from tillhouse.plans.warehouse import LoadReport, RuleCount, Warehouse, report_load
from tillhouse.retail import (
    CUSTOMERS,
    PRODUCT_ID_RULE,
    PRODUCTS,
    Dataset,
    get_current_customers,
    normalize_casing,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.append_table import AppendTable
from tillhouse.sources.schemas import align_to_schema
from tillhouse.sources.scratch import Scratch, temporary_scratch

# Metadata columns that record how a product row was loaded.
PRODUCT_METADATA_COLUMNS = (
    *PRODUCTS.stamps,
    RESCUE_COLUMN,
    RESCUED_NAMES,
    "run_no",
    "change_type",
)


def _calendar_part(name: str, timestamp: Column) -> Column:
    return calendar_columns(timestamp)[name]


_CUSTOMER_COLUMNS = {
    "full_name": DerivedColumn(full_name, "first_name", "last_name"),
    "domains": DerivedColumn(email_domain, "email"),
}
ORDER_COLUMNS = {
    "unit_price": DerivedColumn(unit_price, "total_amount", "quantity"),
    **{
        name: DerivedColumn(partial(_calendar_part, name), "order_date")
        for name in CALENDAR_PARTS
    },
}
_RANK = "order_value_rank_year"
_RANK_GROUP = "year"
_AMOUNT = "total_amount"


def _order_labels(
    low: float | None = None, high: float | None = None
) -> dict[str, DerivedColumn]:
    return {"order_category": DerivedColumn(partial(band, low=low, high=high), _AMOUNT)}


def _price_columns(
    low: float | None = None,
    high: float | None = None,
    expensive_threshold: float | None = None,
) -> dict[str, DerivedColumn]:
    return {
        "discounted_price": DerivedColumn(discounted_price, "price"),
        "price_category": DerivedColumn(partial(band, low=low, high=high), "price"),
        "is_expensive": DerivedColumn(
            partial(reaches, cutoff=expensive_threshold), "price"
        ),
    }


def drop_rescue_columns(bronze: DataFrame) -> DataFrame:
    return bronze.drop(RESCUE_COLUMN, RESCUED_NAMES)


def refine_customers(
    bronze: DataFrame, email_observation: Observation | None = None
) -> DataFrame:
    """Return one row per customer with a valid email, with normalized casing, full name and email domain.

    ``email_observation`` is passed to ``get_current_customers`` to collect email validation metrics.
    """
    customers = normalize_casing(
        get_current_customers(
            drop_rescue_columns(bronze), *CUSTOMERS.values, emails=email_observation
        )
    )
    return with_derived_columns(customers, _CUSTOMER_COLUMNS).select(
        "customer_id",
        "first_name",
        "last_name",
        "full_name",
        "email",
        "domains",
        "city",
        "state",
    )


def refine_orders(bronze: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Enrich every bronze row with its unit price, calendar columns, value segment and rank within its year.

    Segments, ranks and the hot keys of the rank lookup are all derived from one small table of amounts per year.
    The orders themselves are never sorted, and are not shuffled as long as the ranks are small enough to broadcast.
    """
    scratch = scratch or Scratch(bronze.sparkSession)
    orders = with_derived_columns(drop_rescue_columns(bronze), ORDER_COLUMNS)
    distribution = Distribution.of(orders, _AMOUNT, by=[_RANK_GROUP], scratch=scratch)
    thresholds, ranks = run_concurrently(
        bronze.sparkSession,
        lambda: distribution.cutoffs(BAND_QUANTILES),
        lambda: scratch.store(distribution.descending_ranks(_RANK)),
    )
    labelled = with_derived_columns(orders, _order_labels(*thresholds))
    ranked = lookup(
        labelled,
        ranks,
        [_RANK_GROUP, _AMOUNT],
        nulls_match=True,
        estimate_from=distribution.counts,
        weight="row_count",
    )
    return ranked.select(*labelled.columns, _RANK)


def refine_products(bronze: DataFrame, relative_error: float = 0.0) -> DataFrame:
    """Return the latest record per product with its discounted price, price segment and expensive flag.

    Price thresholds are computed over all bronze rows; a ``relative_error`` above 0 allows approximate quantiles.
    """
    register_discount(bronze.sparkSession)
    thresholds = cutoffs(
        bronze, "price", [*BAND_QUANTILES, EXPENSIVE_QUANTILE], relative_error
    )
    return with_derived_columns(
        PRODUCTS.latest(bronze, *drop_rescue_columns(bronze).columns),
        _price_columns(*thresholds),
    )


def append_unseen_products(table: AppendTable, products: DataFrame) -> None:
    """Append products that are not yet in the table. Existing rows, including their labels, are never updated."""
    table.append(
        filter_new_rows(products, table.read_or_empty(products.schema), [PRODUCTS.key])
    )


def append_changed_products(table: AppendTable, products: DataFrame) -> None:
    """Append products that are new or differ from their latest stored row, tagged with a ``change_type``.

    ``products`` has one row per product, with a ``run_no`` that increases with each run. Change detection
    compares all source columns; a label that changed only because the thresholds moved is ignored.
    """
    ignored_columns = (PRODUCTS.key, *PRODUCT_METADATA_COLUMNS, *_price_columns())
    tracked_columns = [name for name in products.columns if name not in ignored_columns]
    # A restarted run reuses its run number, so the source's ordering columns, where present, break ties within a run.
    order_by = [
        "run_no",
        *[name for name in PRODUCTS.order if name in products.columns],
    ]
    existing = align_to_schema(
        table.read_or_empty(products.schema), products.schema
    ).select(PRODUCTS.key, *order_by, *tracked_columns)
    joined = join_target(
        products, latest_per_key(existing, [PRODUCTS.key], order_by), [PRODUCTS.key]
    )
    changes = joined.where(is_new() | differs_from_target(tracked_columns))
    change_type = F.when(is_new(), "new").otherwise("changed")
    table.append(changes.select(*products.columns, change_type.alias("change_type")))


def load_customers(warehouse: Warehouse, bronze: DataFrame) -> LoadReport:
    """Overwrite silver customers, checking every row for an id and each id's latest record for a valid email."""
    table = warehouse.silver("customers")
    # Observe the latest records in the write stage, where Spark counts a retried task only once.
    email_observation = Observation()
    input_profile, _ = run_concurrently(
        warehouse.spark,
        lambda: profile(bronze),
        lambda: table.overwrite(refine_customers(bronze, email_observation)),
    )
    record_lineage(
        warehouse,
        "silver.customers",
        "load_customers",
        "bronze.customers",
        get_input_columns(_CUSTOMER_COLUMNS),
    )
    checked_count = email_observation.get["checked_count"]
    valid_count = table.row_count()
    rule_counts = [
        _count_null_keys(CUSTOMERS, CUSTOMERS.key, input_profile),
        RuleCount(CUSTOMERS.name, "email", checked_count, checked_count - valid_count),
    ]
    return LoadReport(
        "silver_customers", valid_count, input_profile, rule_counts
    ).logged()


def load_orders(warehouse: Warehouse, bronze: DataFrame) -> LoadReport:
    """Overwrite silver orders in full, because one new order can change every threshold and rank."""
    table = warehouse.silver("orders")

    def write_orders() -> None:
        with temporary_scratch(warehouse.spark) as scratch:
            table.overwrite(refine_orders(bronze, scratch))

    input_profile, _ = run_concurrently(
        warehouse.spark, lambda: profile(bronze, ["quantity", _AMOUNT]), write_orders
    )
    column_lineage = get_input_columns(ORDER_COLUMNS | _order_labels()) | {
        _RANK: (_RANK_GROUP, _AMOUNT)
    }
    record_lineage(
        warehouse, "silver.orders", "load_orders", "bronze.orders", column_lineage
    )
    return report_load("silver_orders", table, input_profile)


def load_products(
    warehouse: Warehouse, bronze: DataFrame, run_no: int, track_changes: bool = False
) -> LoadReport:
    """Append new products. With ``track_changes``, also append changed ones so that gold gets new SCD2 versions."""
    table = warehouse.silver_log("products")
    append_products = (
        append_changed_products if track_changes else append_unseen_products
    )
    run_metadata = {"run_no": DerivedColumn(lambda: F.lit(run_no))}

    def write_products() -> None:
        append_products(
            table, with_derived_columns(refine_products(bronze), run_metadata)
        )

    input_profile, _ = run_concurrently(
        warehouse.spark, lambda: profile(bronze, ["price"]), write_products
    )
    column_lineage = get_input_columns(_price_columns() | run_metadata)
    record_lineage(
        warehouse, "silver.products", "load_products", "bronze.products", column_lineage
    )
    return report_load(
        "silver_products",
        table,
        input_profile,
        [_count_null_keys(PRODUCTS, PRODUCT_ID_RULE, input_profile)],
    )


def load_regions(warehouse: Warehouse, bronze: DataFrame) -> LoadReport:
    table = warehouse.silver("regions")
    table.overwrite(drop_rescue_columns(bronze))
    return report_load("silver_regions", table)


def _count_null_keys(
    dataset: Dataset, rule_name: str, input_profile: Profile
) -> RuleCount:
    return RuleCount(
        dataset.name,
        rule_name,
        input_profile.row_count,
        input_profile.row_count - input_profile.non_null_counts[dataset.key],
    )
