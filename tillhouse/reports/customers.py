"""Customer reports. Orders are aggregated per customer before any join to avoid skew from walk-in accounts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_between, timestamp_ntz_lit, month_start
from tillhouse.functions.money import from_cents, sum_cents, sum_or_zero
from tillhouse.functions.text import email_domain, normalize_email
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.distribution import Distribution
from tillhouse.operators.segments import BAND_QUANTILES, band
from tillhouse.operators.slices import plan_slices
from tillhouse.operators.windows import order_by_slices, lag, row_number, running_sum
from tillhouse.retail import get_current_customers, get_current_sales
from tillhouse.sources.scratch import materialize, temporary_scratch


def get_top_customers_by_revenue(
    orders: DataFrame, customers: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` known customers by revenue, breaking ties by lowest customer ID."""
    rank_order = (F.desc("cents"), F.asc("customer_id"))
    top_customers = (
        _aggregate_customer_totals(orders)
        .join(get_current_customers(customers, "email"), "customer_id")
        .orderBy(*rank_order)
        .limit(top_n)
    )
    return top_customers.select(
        F.row_number().over(Window.orderBy(*rank_order)).alias("rank_no"),
        "customer_id",
        F.lower("email").alias("email"),
        "order_count",
        from_cents(F.col("cents")).alias("revenue"),
        "last_order_date",
    )


def summarize_by_email_domain(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customers, buyers, orders and revenue per email domain, including domains with no orders."""
    domains = get_current_customers(
        customers.withColumn("domains", email_domain(F.lower("email"))), "domains"
    )
    return (
        domains.join(_aggregate_customer_totals(orders), "customer_id", "left")
        .groupBy("domains")
        .agg(
            F.count("*").alias("customer_count"),
            F.count("order_count").alias("buyer_count"),
            sum_or_zero("order_count").alias("order_count"),
            sum_cents("cents").alias("revenue"),
        )
    )


def compute_rfm_segments(orders: DataFrame, report_date: date) -> DataFrame:
    """Compute each buyer's recency, frequency and spend before ``report_date``, banded by quantile across all buyers."""
    band_columns = {
        "recency_days": "recency_band",
        "order_count": "frequency_band",
        "revenue": "spend_band",
    }
    buyers = materialize(
        _aggregate_customer_totals(orders, before=report_date).select(
            "customer_id",
            days_between(
                F.col("last_order_date"), timestamp_ntz_lit(report_date)
            ).alias("recency_days"),
            "order_count",
            from_cents(F.col("cents")).alias("revenue"),
        )
    )
    with temporary_scratch(orders.sparkSession) as scratch:
        distribution = Distribution.of(
            buyers.unpivot([], list(band_columns), "measure", "value"),
            "value",
            ["measure"],
            scratch,
        )
        thresholds = distribution.cutoffs_by_group(BAND_QUANTILES, list(band_columns))
    return buyers.withColumns(
        {
            name: band(F.col(measure), *thresholds[measure])
            for measure, name in band_columns.items()
        }
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first order month."""
    monthly_sales = (
        _get_dated_sales(orders)
        .groupBy("customer_id", month_start(F.col("order_date")).alias("month"))
        .agg(F.sum("cents").alias("cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )  # Small window: one row per month.
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        monthly_sales.groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"), sum_cents("cents").alias("revenue")
        )
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "revenue",
        )
    )


def build_order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's orders chronologically, adding days since the previous order and running revenue."""
    slices = plan_slices(orders, ["customer_id"], ["order_date", "order_id"])
    return (
        order_by_slices(_get_dated_sales(orders), slices)
        .add(
            order_no=row_number(),
            previous_date=lag(F.col("order_date")),
            spent=running_sum(F.col("cents")),
        )
        .result()
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "order_no",
            days_between(F.col("previous_date"), F.col("order_date")).alias(
                "days_since_previous"
            ),
            from_cents(F.col("spent")).alias("running_revenue"),
        )
    )


def find_linked_accounts(customers: DataFrame) -> DataFrame:
    """Find accounts linked directly or transitively by a shared email address, current or historical."""
    addresses = filter_not_null(customers, "customer_id").select(
        "customer_id", normalize_email(F.col("email")).alias("address")
    )
    return find_connected_components(addresses, "customer_id", "address")


def _get_dated_sales(orders: DataFrame) -> DataFrame:
    return filter_not_null(
        get_current_sales(orders, "customer_id", "order_date"),
        "customer_id",
        "order_date",
    )


def _aggregate_customer_totals(
    orders: DataFrame, before: date | None = None
) -> DataFrame:
    sales = filter_not_null(
        get_current_sales(orders, "customer_id", "order_date"), "customer_id"
    )
    if before is not None:
        sales = sales.where(F.col("order_date") < timestamp_ntz_lit(before))
    return sales.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        sum_or_zero("cents").alias("cents"),
        F.max("order_date").alias("last_order_date"),
    )
