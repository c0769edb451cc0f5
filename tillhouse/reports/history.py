"""Point-in-time and audit reports on product and customer change history."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_lit, month_start, seconds_between
from tillhouse.functions.money import (
    from_cents,
    money_text,
    sum_cents,
    sum_or_zero,
    to_cents,
)
from tillhouse.operators.as_of import AsOfJoin
from tillhouse.operators.columns import filter_not_null, rename, union_with_label
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.history import HistorySpec
from tillhouse.retail import (
    UPDATE_ORDER,
    CUSTOMERS,
    PRODUCT_HISTORY,
    PRODUCTS,
    get_current_orders,
    get_current_sales,
    normalize_casing,
    filter_valid_customers,
    filter_valid_products,
)

_STATE_HISTORY = HistorySpec(CUSTOMERS.key, ["state"])
_PRICE_HISTORY = HistorySpec(PRODUCTS.key, ["price"])


def get_catalogue_as_of(products: DataFrame, as_of: datetime) -> DataFrame:
    """Return each product's version in effect at ``as_of``, with the price known from rows that had landed by then."""
    version = F.struct(*UPDATE_ORDER, *PRODUCTS.values)
    known_version = F.when(
        F.col("landed_at") <= timestamp_ntz_lit(as_of), F.struct(*UPDATE_ORDER, "price")
    )
    return (
        filter_valid_products(products)
        .where(F.col("updated_at") <= timestamp_ntz_lit(as_of))
        .groupBy(PRODUCTS.key)
        .agg(F.max(version).alias("actual"), F.max(known_version).alias("known"))
        .select(
            PRODUCTS.key,
            *[f"actual.{name}" for name in PRODUCTS.values],
            F.isnotnull("known").alias("was_known"),
            F.col("known.price").alias("known_price"),
        )
    )


def summarize_catalogue_by_month(
    products: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return the product count and price statistics per brand at the start of each month in the range.

    To avoid generating a row per product and month, versions are first aggregated by brand and effective
    month range. Only those aggregates are exploded into months.
    """
    updated_at = F.col("updated_at")
    effective_month = F.when(
        updated_at == month_start(updated_at), month_start(updated_at)
    ).otherwise(F.add_months(month_start(updated_at), 1))
    versions = (
        filter_valid_products(products)
        .where(updated_at <= timestamp_ntz_lit(last_month))
        .select(PRODUCTS.key, *UPDATE_ORDER, "brand", "price")
        .withColumn("shown_from", F.greatest(effective_month, F.lit(first_month)))
    )
    next_version_month = F.lead("shown_from").over(
        Window.partitionBy(PRODUCTS.key).orderBy("shown_from")
    )  # Small window: one row per month.
    interval_totals = (
        latest_per_key(versions, [PRODUCTS.key, "shown_from"], UPDATE_ORDER)
        .withColumn(
            "shown_through",
            F.coalesce(F.add_months(next_version_month, -1), F.lit(last_month)),
        )
        .groupBy("brand", "shown_from", "shown_through")
        .agg(
            F.count("*").alias("products"),
            F.count("price").alias("prices"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
            F.sum(to_cents(F.col("price"))).alias("cents"),
        )
    )
    months = F.sequence(
        "shown_from", "shown_through", F.make_ym_interval(months=F.lit(1))
    )
    return (
        interval_totals.withColumn("snapshot_date", F.explode(months))
        .groupBy("snapshot_date", "brand")
        .agg(
            F.sum("products").alias("product_count"),
            F.min("lowest").alias("min_price"),
            F.max("highest").alias("max_price"),
            F.try_divide(sum_cents("cents"), F.sum("prices")).alias("avg_price"),
        )
    )


def build_product_change_log(products: DataFrame) -> DataFrame:
    """Return one row per product attribute change, with the old and new values as strings."""

    def build_entry(name: str) -> Column:
        old, new = F.col("before")[name], F.col(name)
        if name == "price":
            old, new = money_text(old), money_text(new)
        return F.struct(
            F.lit(name).alias("attribute"),
            old.alias("old_value"),
            new.alias("new_value"),
        )

    entries = F.inline(F.array(*[build_entry(name) for name in PRODUCTS.values]))
    return (
        PRODUCT_HISTORY.changes(filter_valid_products(products))
        .select(PRODUCTS.key, F.col("updated_at").alias("changed_at"), entries)
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def summarize_price_history(products: DataFrame, until: datetime) -> DataFrame:
    """Return each product's version count and price range, plus its time-weighted average price up to ``until``."""
    valid_from = F.col("valid_from")
    duration_seconds = seconds_between(
        F.least(valid_from, timestamp_ntz_lit(until)),
        F.least("valid_to", timestamp_ntz_lit(until)),
    )
    weight = F.when(F.isnotnull("price"), duration_seconds)
    return (
        PRODUCT_HISTORY.versions(filter_valid_products(products))
        .groupBy(PRODUCTS.key)
        .agg(
            F.count("*").alias("version_count"),
            F.min(valid_from).alias("first_seen"),
            F.max(valid_from).alias("last_changed"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.try_divide(F.sum(weight * F.col("price")), F.sum(weight)).alias(
                "avg_price"
            ),
        )
    )


def join_orders_to_product_versions(
    orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Join each order to the product version in effect at order time, with nulls if there is no match."""
    as_of_join = AsOfJoin(
        PRODUCTS.key,
        event_time="order_date",
        event_id="order_id",
        mark_time="valid_from",
    )
    slices = as_of_join.plan(orders, rename(products, updated_at="valid_from"))
    return as_of_join.latest_mark(
        get_current_orders(orders, PRODUCTS.key, "order_date", "total_amount"),
        rename(
            PRODUCT_HISTORY.versions(filter_valid_products(products)),
            price="list_price",
        ),
        ["valid_from", "product_name", "brand", "list_price"],
        slices,
    )


def compute_price_change_effect(
    orders: DataFrame, products: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compare a product's units and revenue in the ``window_days`` before and starting at each price change.

    Windows can overlap, so a range join to orders is avoided. Instead, the product's running totals are looked up
    at the three window boundaries, and each window's total is the difference between consecutive boundaries.
    """
    changes = _PRICE_HISTORY.changes(
        filter_not_null(filter_valid_products(products), "price")
    ).select(
        PRODUCTS.key,
        F.col("updated_at").alias("changed_at"),
        F.col("before.price").alias("old_price"),
        F.col("price").alias("new_price"),
    )
    boundaries = changes.withColumn("step", F.explode(F.lit([-1, 0, 1]))).withColumn(
        "read_at",
        F.col("changed_at") + F.make_dt_interval(days=F.col("step") * window_days),
    )
    as_of_join = AsOfJoin(
        PRODUCTS.key, event_time="order_date", event_id="order_id", mark_time="read_at"
    )
    slices = as_of_join.plan(orders, rename(products, updated_at="read_at"))
    sales = get_current_sales(orders, PRODUCTS.key, "order_date", "quantity")

    def compute_window_total(measure: str, end_step: int) -> Column:
        return F.sum(
            F.when(F.col("step") == end_step, F.col(measure)).when(
                F.col("step") == end_step - 1, -F.col(measure)
            )
        )

    return (
        as_of_join.totals_before(sales, boundaries, ["quantity", "cents"], slices)
        .groupBy(*changes.columns)
        .agg(
            compute_window_total("quantity", 0).alias("units_before"),
            compute_window_total("quantity", 1).alias("units_after"),
            from_cents(compute_window_total("cents", 0)).alias("revenue_before"),
            from_cents(compute_window_total("cents", 1)).alias("revenue_after"),
        )
    )


def compare_sales_by_historical_and_current_state(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate orders and revenue both by the customer's state at order time and by their current state."""
    customer_states = normalize_casing(
        filter_valid_customers(customers).select(CUSTOMERS.key, *UPDATE_ORDER, "state")
    )
    sales = get_current_sales(orders, CUSTOMERS.key, "order_date")
    as_of_join = AsOfJoin(
        CUSTOMERS.key,
        event_time="order_date",
        event_id="order_id",
        mark_time="updated_at",
    )
    by_historical_state = as_of_join.latest_mark(
        sales,
        _STATE_HISTORY.states(customer_states),
        ["state"],
        as_of_join.plan(orders, customers),
    )
    by_current_state = (
        sales.groupBy(CUSTOMERS.key)
        .agg(F.count("*").alias("orders"), F.sum("cents").alias("cents"))
        .join(CUSTOMERS.latest(customer_states, "state"), CUSTOMERS.key, "left")
    )
    views = {
        "then": by_historical_state.select("state", F.lit(1).alias("orders"), "cents"),
        "now": by_current_state.select("state", "orders", "cents"),
    }

    def get_view_value(view: str, name: str) -> Column:
        return F.when(F.col("view") == view, F.col(name))

    return (
        union_with_label(views, "view")
        .groupBy("state")
        .agg(
            *[
                sum_or_zero(get_view_value(view, "orders")).alias(f"orders_{view}")
                for view in views
            ],
            *[
                sum_cents(get_view_value(view, "cents")).alias(f"revenue_{view}")
                for view in views
            ],
        )
    )


def count_state_moves(customers: DataFrame) -> DataFrame:
    """Count moves and distinct customers per year, origin state and destination state. Empty states are skipped."""
    customer_states = normalize_casing(
        customers.select(CUSTOMERS.key, *UPDATE_ORDER, "state").where(
            F.col("state") != ""
        )
    )
    return (
        _STATE_HISTORY.changes(customer_states)
        .groupBy(
            F.year("updated_at").alias("year"),
            F.col("before.state").alias("from_state"),
            F.col("state").alias("to_state"),
        )
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct(CUSTOMERS.key).alias("customer_count"),
        )
    )
