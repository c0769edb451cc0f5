"""Sales reports by region, calendar period and order size. Orders are deduplicated to their latest record."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_columns, explode_date_range, month_start
from tillhouse.functions.money import (
    from_cents,
    sum_cents,
    sum_or_zero,
    to_cents,
    value_in_cents,
)
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.joins import lookup
from tillhouse.operators.segments import BAND_QUANTILES, band, cutoffs
from tillhouse.retail import (
    get_current_orders,
    get_current_products,
    get_current_regions,
    get_current_sales,
)


def summarize_by_region_and_year(orders: DataFrame, regions: DataFrame) -> DataFrame:
    """Aggregate orders, distinct buyers, units and revenue by region and year, with a year-over-year revenue ratio.

    Orders with a null or unknown region are grouped under a null region. The ratio is null
    unless the prior year's revenue is positive.
    """
    sales = get_current_sales(
        _with_year(orders), "region_id", "year", "customer_id", "quantity"
    )
    known_regions = get_current_regions(regions).withColumn(
        "known_id", F.col("region_id")
    )
    totals = (
        lookup(sales, known_regions, ["region_id"], estimate_from=orders)
        .groupBy(F.col("known_id").alias("region_id"), "region_name", "year")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("buyer_count"),
            sum_or_zero("quantity").alias("units"),
            sum_cents("cents").alias("revenue"),
        )
    )
    prior_revenue = F.max("revenue").over(
        Window.partitionBy("region_id").orderBy("year").rangeBetween(-1, -1)
    )
    ratio = F.when(
        F.isnotnull("year") & (prior_revenue > 0), F.col("revenue") / prior_revenue
    )
    return totals.withColumn("prior_year_ratio", ratio)


def build_calendar_rollup(orders: DataFrame) -> DataFrame:
    """Roll up monthly sales to quarter, year and grand totals. ``level`` distinguishes totals from null dates."""
    period_cols = ("year", "quarter", "month")
    # Pre-aggregate by month so the rollup expands a few monthly rows instead of every order.
    monthly_sales = (
        get_current_sales(orders, "order_date", "quantity")
        .groupBy(month_start(F.col("order_date")).alias("month_start"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum("cents").alias("cents"),
            F.count("cents").alias("amounts"),
        )
        .withColumns(calendar_columns(F.col("month_start")))
    )
    level = F.lit(["month", "quarter", "year", "total"])[F.bit_count(F.grouping_id())]
    totals = monthly_sales.rollup(*period_cols).agg(
        level.alias("level"),
        F.sum("orders").alias("order_count"),
        sum_or_zero("units").alias("units"),
        sum_cents("cents").alias("revenue"),
        F.try_divide(sum_cents("cents"), F.sum("amounts")).alias("avg_amount"),
    )
    return totals.select(
        "level", *period_cols, "order_count", "units", "revenue", "avg_amount"
    )


def summarize_by_order_category(orders: DataFrame) -> DataFrame:
    """Aggregate monthly order counts and revenue by order value category (low, medium, high)."""
    amount = F.col("total_amount")
    category = band(amount, *cutoffs(orders, "total_amount", BAND_QUANTILES))
    monthly_order_count = F.sum("order_count").over(Window.partitionBy("month_start"))
    return (
        get_current_orders(orders, "order_date", "total_amount")
        .groupBy(
            month_start(F.col("order_date")).alias("month_start"),
            category.alias("order_category"),
        )
        .agg(
            F.count("*").alias("order_count"),
            sum_cents(to_cents(amount)).alias("revenue"),
        )
        .withColumn("order_share", F.col("order_count") / monthly_order_count)
    )


def build_sales_cube(
    orders: DataFrame, products: DataFrame, regions: DataFrame
) -> DataFrame:
    """Build a cube of order count, exact distinct buyers and revenue over region name, brand and year.

    ``totalled`` is the grouping ID bitmask (region 4, brand 2, year 1), which distinguishes subtotals from real nulls.
    """
    sales = get_current_sales(
        _with_year(orders), "region_id", "product_id", "year", "customer_id"
    )
    sales = lookup(
        sales,
        get_current_products(products, "brand"),
        ["product_id"],
        estimate_from=orders,
    )
    sales = lookup(
        sales, get_current_regions(regions), ["region_id"], estimate_from=orders
    )
    cube = sales.cube("region_name", "brand", "year").agg(
        F.grouping_id().cast("int").alias("totalled"),
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("buyer_count"),
        sum_cents("cents").alias("revenue"),
    )
    return cube.select(
        "totalled",
        "region_name",
        "brand",
        "year",
        "order_count",
        "buyer_count",
        "revenue",
    )


def compare_to_list_price(priced_orders: DataFrame) -> DataFrame:
    """Compare actual revenue with the list-price value of the same units, by brand and year.

    Expects one row per order with its ``brand`` and list ``price``. Orders with a null price, quantity or
    amount cannot be compared and are excluded.
    """
    list_cents = F.sum(value_in_cents(F.col("quantity"), F.col("price"))).cast("double")
    revenue_cents = F.sum(to_cents(F.col("total_amount")))
    return (
        filter_not_null(_with_year(priced_orders), "price", "quantity", "total_amount")
        .groupBy("brand", "year")
        .agg(
            F.count("*").alias("order_count"),
            from_cents(revenue_cents).alias("revenue"),
            from_cents(list_cents).alias("list_value"),
            F.when(list_cents > 0, revenue_cents / list_cents).alias("realised_share"),
        )
    )


def get_top_orders_per_year(orders: DataFrame, ranks: int = 10) -> DataFrame:
    """Return each year's top orders by amount, using a dense rank and including all ties."""
    detail_cols = ("customer_id", "product_id", "total_amount")
    current_orders = filter_not_null(
        get_current_orders(_with_year(orders), "year", *detail_cols),
        "year",
        "total_amount",
    )
    # Rank distinct amounts rather than orders: ties are unbounded, and filtering on the rank lets
    # each task emit only its own top amounts.
    rank = F.row_number().over(
        Window.partitionBy("year").orderBy(F.desc("total_amount"))
    )
    top_amounts = (
        current_orders.select("year", "total_amount")
        .distinct()
        .withColumn("order_value_rank_year", rank)
        .where(F.col("order_value_rank_year") <= ranks)
    )
    top_orders = current_orders.join(
        F.broadcast(top_amounts), ["year", "total_amount"]
    )  # At most `ranks` amounts per year.
    return top_orders.select("order_id", "year", "order_value_rank_year", *detail_cols)


def compute_daily_trend(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return a gap-filled daily series per region, with 7-day, 28-day and year-to-date revenue within the date range."""
    region_window = Window.partitionBy("region_id").orderBy(
        "sales_date"
    )  # One row per day in the date range.
    ytd_window = Window.partitionBy("region_id", F.year("sales_date")).orderBy(
        "sales_date"
    )

    def rolling_revenue(days: int) -> Column:
        return from_cents(F.sum("cents").over(region_window.rowsBetween(1 - days, 0)))

    return _build_daily_series(orders, start_date, end_date).select(
        "region_id",
        "sales_date",
        "order_count",
        from_cents(F.col("cents")).alias("revenue"),
        rolling_revenue(7).alias("revenue_7d"),
        rolling_revenue(28).alias("revenue_28d"),
        from_cents(F.sum("cents").over(ytd_window)).alias("revenue_ytd"),
    )


def _build_daily_series(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return zero-filled daily ``order_count`` and ``cents`` for each region with sales in the date range."""
    daily_sales = (
        filter_not_null(
            get_current_sales(orders, "region_id", "order_date"), "region_id"
        )
        .withColumn("sales_date", F.col("order_date").cast("date"))
        .where(F.col("sales_date").between(start_date, end_date))
        .groupBy("region_id", "sales_date")
        .agg(F.count("*").alias("order_count"), F.sum("cents").alias("cents"))
    )
    date_spine = (
        daily_sales.select("region_id")
        .distinct()
        .withColumn("sales_date", explode_date_range(start_date, end_date))
    )
    return date_spine.join(daily_sales, ["region_id", "sales_date"], "left").fillna(
        0, ["order_count", "cents"]
    )


def _with_year(orders: DataFrame) -> DataFrame:
    return orders.withColumn("year", F.year("order_date"))
