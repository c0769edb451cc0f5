"""Data quality audits of the source feeds: cross-layer reconciliation, late arrivals and anomalies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_between, timestamp_ntz_lit, month_start
from tillhouse.functions.money import (
    from_cents,
    sum_cents,
    sum_or_zero,
    to_cents,
    unit_price_cents,
)
from tillhouse.functions.parsing import json_field_names
from tillhouse.operators.columns import filter_not_null, rename, union_with_label
from tillhouse.operators.dedup import deduplicate_ordered, earliest_per_key
from tillhouse.operators.distribution import Distribution
from tillhouse.operators.joins import lookup
from tillhouse.operators.profile import profile_duplicate_keys
from tillhouse.operators.rescue import RESCUE_COLUMN
from tillhouse.operators.segments import BAND_QUANTILES, EXPENSIVE_QUANTILE, band
from tillhouse.operators.slices import plan_slices
from tillhouse.operators.windows import lead, lag
from tillhouse.retail import (
    ARRIVAL_ORDER,
    UPDATE_ORDER,
    ORDERS,
    PRODUCTS,
    Dataset,
    get_current_customers,
    get_current_orders,
    get_current_sales,
    filter_valid_products,
)
from tillhouse.sources.exports import Delivery
from tillhouse.sources.scratch import materialize, temporary_scratch

_UNREADABLE = "(unreadable)"
_FILE_FIELD = "_file_path"


def find_duplicate_keys(dataset: Dataset, df: DataFrame) -> DataFrame:
    """Return business keys with multiple rows. A ``variant_count`` above 1 means the rows conflict."""
    return rename(
        profile_duplicate_keys(df, dataset.key, "record_id", dataset.values),
        **{dataset.key: "business_id"},
    )


def summarize_rescued_fields(df: DataFrame) -> DataFrame:
    """Return the row count and the first and last landing time for each field in the rescue column."""
    field_names = F.coalesce(
        json_field_names(F.col(RESCUE_COLUMN)), F.lit([_UNREADABLE])
    )
    return (
        filter_not_null(df, RESCUE_COLUMN)
        .select(F.explode_outer(field_names).alias("field_name"), "landed_at")
        .where(F.col("field_name") != _FILE_FIELD)
        .groupBy("field_name")
        .agg(
            F.count("*").alias("row_count"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )


def compute_segment_thresholds(df: DataFrame, measure: str) -> DataFrame:
    """Compute exact segment and expensive-flag thresholds, with row counts below, at and above each."""
    probabilities = (*BAND_QUANTILES, EXPENSIVE_QUANTILE)
    count_columns = ("rows_below", "rows_equal", "rows_above")

    def build_quantile_struct(probability: float) -> Column:
        values = [
            F.max(F.when(F.col("share") == probability, F.col(name))).alias(name)
            for name in ("threshold", *count_columns)
        ]
        return F.struct(F.lit(round(probability * 100)).alias("percentile"), *values)

    thresholds = (
        Distribution.of(df, measure)
        .overall_quantiles(probabilities)
        .agg(F.array(*map(build_quantile_struct, probabilities)).alias("lines"))
    )
    return thresholds.select(F.inline("lines")).fillna(0, list(count_columns))


def reconcile_orders(orders: DataFrame) -> DataFrame:
    """Reconcile monthly row counts and amounts from bronze to the fact table, counting removed rows by reason."""
    cents, one = F.col("cents"), F.lit(1)
    bronze_orders = orders.withColumns(
        {
            "month_start": month_start(F.col("order_date")),
            "cents": to_cents(F.col("total_amount")),
        }
    )
    keyed_orders = filter_not_null(bronze_orders, ORDERS.key)
    by_record, by_order = (
        plan_slices(keyed_orders, [key]).colocate(keyed_orders)
        for key in ("record_id", ORDERS.key)
    )
    distinct_records = by_record.select("record_id", "month_start").distinct()
    # Each stage is a subset of the previous one, so the difference between their totals is what it removed.
    stages = {
        "bronze": bronze_orders.withColumn("null_id", F.isnull(ORDERS.key)),
        "distinct": distinct_records.withColumns(
            {"cents": F.lit(None), "null_id": F.lit(False)}
        ),
        "fact": get_current_orders(by_order, "month_start", "cents").withColumn(
            "null_id", F.lit(False)
        ),
    }

    def sum_stage(stage: str, value: Column) -> Column:
        return sum_or_zero(F.when(F.col("step") == stage, value))

    return (
        union_with_label(
            {
                stage: df.select("month_start", "cents", "null_id")
                for stage, df in stages.items()
            },
            "step",
        )
        .groupBy("month_start")
        .agg(
            sum_stage("bronze", one).alias("bronze_rows"),
            F.count_if("null_id").alias("null_id_rows"),
            (
                sum_stage("bronze", one)
                - F.count_if("null_id")
                - sum_stage("distinct", one)
            ).alias("repeat_rows"),
            (sum_stage("distinct", one) - sum_stage("fact", one)).alias(
                "superseded_rows"
            ),
            sum_stage("fact", one).alias("fact_rows"),
            from_cents(sum_stage("bronze", cents)).alias("bronze_amount"),
            from_cents(sum_stage("fact", cents)).alias("fact_amount"),
            from_cents(sum_stage("bronze", cents) - sum_stage("fact", cents)).alias(
                "removed_amount"
            ),
        )
    )


def find_orphan_keys(
    orders: DataFrame, customers: DataFrame, products: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return order foreign keys with no matching dimension row, including nulls, and the sales they affect."""
    dimension_keys = {
        "customer": get_current_customers(customers),
        "product": filter_valid_products(products).select("product_id").distinct(),
        "region": regions.select("region_id").distinct(),
    }
    foreign_keys = [
        F.struct(
            F.lit(name).alias("dimension"), F.col(f"{name}_id").alias("missing_id")
        )
        for name in dimension_keys
    ]
    sales_by_key = (
        get_current_sales(
            orders, *[f"{name}_id" for name in dimension_keys], "order_date"
        )
        .select(F.inline(F.array(*foreign_keys)), "order_date", "cents")
        .groupBy("dimension", "missing_id")
        .agg(
            F.count("*").alias("order_count"),
            sum_cents("cents").alias("revenue"),
            F.min("order_date").alias("first_order_date"),
        )
    )
    valid_keys = union_with_label(
        {name: ids.toDF("missing_id") for name, ids in dimension_keys.items()},
        "dimension",
    )
    return sales_by_key.join(valid_keys, ["dimension", "missing_id"], "anti")


def order_lineage(orders: DataFrame) -> DataFrame:
    """Summarize each order's source records and deliveries, and count the records that changed its values."""
    keyed_orders = filter_not_null(orders, ORDERS.key).select(
        ORDERS.key, *ARRIVAL_ORDER, *ORDERS.values
    )
    content = F.struct(*ORDERS.values)
    previous_landed_at = F.col("landed_before")
    records = deduplicate_ordered(keyed_orders, [ORDERS.key], ARRIVAL_ORDER).add(
        content_before=lag(content),
        landed_before=lag(F.col("landed_at")),
        successor=lead(F.col("record_id")),
    )

    def get_value_where(condition: Column, name: str) -> Column:
        return F.max(F.when(condition, F.col(name)))

    is_first = previous_landed_at.isNull()
    is_last = F.isnull("successor")
    return (
        records.result()
        .groupBy(ORDERS.key)
        .agg(
            get_value_where(is_first, "record_id").alias("first_record_id"),
            get_value_where(is_first, "landed_at").alias("first_landed"),
            get_value_where(is_last, "record_id").alias("current_record_id"),
            get_value_where(is_last, "landed_at").alias("last_landed"),
            F.sum("copies").alias("row_count"),
            F.count("*").alias("record_count"),
            F.count_if(~F.col("landed_at").eqNullSafe(previous_landed_at)).alias(
                "delivery_count"
            ),
            F.count_if(content != F.col("content_before")).alias("revision_count"),
        )
    )


def compute_arrival_lag(orders: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Compute the median, p99 and maximum lag in days from order date to first arrival, per order month."""
    keyed_orders = filter_not_null(orders, ORDERS.key).select(
        ORDERS.key, *ARRIVAL_ORDER, "order_date"
    )
    lags = filter_not_null(
        earliest_per_key(keyed_orders, [ORDERS.key], ARRIVAL_ORDER), "order_date"
    ).select(
        month_start(F.col("order_date")).alias("month_start"),
        days_between(F.col("order_date"), F.col("landed_at")).alias("lag"),
    )
    distribution = Distribution.of(lags, "lag", by=["month_start"])
    counts = distribution.counts.groupBy("month_start").agg(
        F.sum("row_count").alias("order_count"),
        sum_or_zero(F.when(F.col("lag") > late_after_days, F.col("row_count"))).alias(
            "late_count"
        ),
    )
    probabilities = {"median_lag": 0.5, "p99_lag": 0.99, "max_lag": 1.0}
    quantiles = (
        distribution.quantiles(list(probabilities.values()))
        .groupBy("month_start")
        .agg(
            *[
                F.max(
                    F.when(F.col("share") == probabilities[name], F.col("threshold"))
                ).alias(name)
                for name in probabilities
            ]
        )
    )
    return counts.join(quantiles, "month_start")


def find_price_outliers(orders: DataFrame, factor: int = 3) -> DataFrame:
    """Return orders with a unit price above ``median * factor`` or below ``median / factor`` for their product."""
    amount = F.col("total_amount")
    quantity = F.col("quantity")
    unit_price = F.col("unit")
    median = F.col("threshold")
    priced_orders = materialize(
        filter_not_null(
            get_current_orders(orders, PRODUCTS.key, "quantity", "total_amount"),
            PRODUCTS.key,
        )
        .where((quantity > 0) & (amount > 0))
        .select(
            ORDERS.key, PRODUCTS.key, unit_price_cents(amount, quantity).alias("unit")
        )
    )
    medians = (
        Distribution.of(priced_orders, "unit", by=[PRODUCTS.key])
        .quantiles([0.5])
        .select(PRODUCTS.key, "threshold")
    )
    return (
        lookup(priced_orders, materialize(medians), [PRODUCTS.key])
        .where((unit_price > median * factor) | (unit_price * factor < median))
        .select(ORDERS.key, PRODUCTS.key, from_cents(unit_price), from_cents(median))
        .toDF(ORDERS.key, PRODUCTS.key, "unit_price", "median_price")
    )


def find_price_label_drift(
    products: DataFrame, schedule: Sequence[Delivery]
) -> DataFrame:
    """Return products whose current price segment differs from the one assigned when they were first loaded.

    The label can drift without a price change, because the thresholds depend on the whole catalogue.
    """
    load_numbers = [delivery.number for delivery in schedule]
    load_cases = [
        F.when(F.col("landed_at") < timestamp_ntz_lit(delivery.end), delivery.number)
        for delivery in schedule
        if delivery.end
    ]
    products_with_load = products.withColumn(
        "run", F.coalesce(*load_cases, F.lit(load_numbers[-1]))
    )
    with temporary_scratch(products.sparkSession) as scratch:
        # Each load's thresholds are based on its own rows plus those of all earlier loads.
        counts_by_load = Distribution.of(
            products_with_load, "price", ["run"], scratch
        ).counts
        cumulative_counts = (
            counts_by_load.withColumn(
                "run", F.explode(F.sequence("run", F.lit(load_numbers[-1])))
            )
            .groupBy("run", "price")
            .agg(F.sum("row_count").alias("row_count"))
        )
        thresholds = Distribution(cumulative_counts, "price", ["run"]).cutoffs_by_group(
            BAND_QUANTILES, load_numbers
        )
    prices = (
        filter_not_null(products_with_load, PRODUCTS.key)
        .groupBy(PRODUCTS.key)
        .agg(
            F.min("run").alias("first_run"),
            F.max(F.struct(-F.col("run"), *UPDATE_ORDER, "price"))["price"].alias(
                "stored_price"
            ),
            F.max(F.struct(*UPDATE_ORDER, "price"))["price"].alias("current_price"),
        )
    )
    stored_category_cases = [
        F.when(
            F.col("first_run") == load, band(F.col("stored_price"), *thresholds[load])
        )
        for load in load_numbers
    ]
    return prices.select(
        PRODUCTS.key,
        "stored_price",
        F.coalesce(*stored_category_cases).alias("stored_category"),
        "current_price",
        band(F.col("current_price"), *thresholds[load_numbers[-1]]).alias(
            "current_category"
        ),
    ).where(F.col("stored_category") != F.col("current_category"))
