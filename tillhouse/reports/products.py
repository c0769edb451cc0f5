"""Product reports. Orders are aggregated per product before any join, so best sellers do not cause skew."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_columns, timestamp_ntz_lit
from tillhouse.functions.discount import (
    DISCOUNT_FUNCTION,
    discounted_price,
    register_discount,
)
from tillhouse.functions.money import from_cents, sum_cents, sum_or_zero, value_in_cents
from tillhouse.operators.baskets import find_frequent_pairs
from tillhouse.operators.columns import filter_not_null, rename
from tillhouse.operators.segments import (
    BAND_QUANTILES,
    EXPENSIVE_QUANTILE,
    band,
    cutoffs,
    reaches,
)
from tillhouse.operators.slices import plan_slices
from tillhouse.operators.windows import (
    group_sum,
    order_by_slices,
    row_number,
    running_sum,
)
from tillhouse.retail import get_current_orders, get_current_products, get_current_sales
from tillhouse.sources.scratch import materialize

# A product is in class A or B if the cumulative revenue share of higher-ranked products is below the threshold.
_CLASS_A_SHARE = Decimal("0.80")
_CLASS_B_SHARE = Decimal("0.95")


def build_discount_list(products: DataFrame, view_name: str = "products") -> DataFrame:
    """Return every product row with its discounted price, using SQL over a temp view as analysts do."""
    register_discount(products.sparkSession)
    products.createOrReplaceTempView(view_name)
    return products.sparkSession.sql(f"""
        SELECT record_id, brand, price, CAST(round({DISCOUNT_FUNCTION}(price), 2) AS DOUBLE) AS discounted_price
        FROM {view_name}
        """)


def summarize_by_brand_and_price_category(
    orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by current brand and price category. Both are null for orders of unknown products."""
    current_products = get_current_products(products, "brand", "price")
    category = band(
        F.col("price"),
        *cutoffs(get_current_products(products, "price"), "price", BAND_QUANTILES),
    )
    product_sales = (
        get_current_sales(orders, "product_id", "quantity")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum("cents").alias("cents"),
        )
    )
    return (
        product_sales.join(
            current_products.withColumn("price_category", category),
            "product_id",
            "left",
        )
        .groupBy("brand", "price_category")
        .agg(
            F.count("price_category").alias("product_count"),
            F.sum("orders").alias("order_count"),
            sum_or_zero("units").alias("units"),
            sum_cents("cents").alias("revenue"),
        )
    )


def get_top_per_region_and_quarter(
    orders: DataFrame, products: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top known products by revenue per region and quarter, breaking ties by lowest product ID."""
    group_cols = ("region_id", "year", "quarter")
    product_sales = (
        filter_not_null(
            get_current_sales(
                orders, "region_id", "order_date", "product_id", "quantity"
            ),
            "region_id",
            "order_date",
        )
        .withColumns(calendar_columns(F.col("order_date")))
        .groupBy(*group_cols, "product_id")
        .agg(
            sum_or_zero("quantity").alias("units"), sum_cents("cents").alias("revenue")
        )
    )
    # Filtering on the rank lets Spark keep only each task's top rows before the window shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("revenue"), "product_id")
    )
    return (
        product_sales.join(get_current_products(products, "product_name"), "product_id")
        .select(
            *group_cols,
            rank.alias("rank_no"),
            "product_id",
            "product_name",
            "units",
            "revenue",
        )
        .where(F.col("rank_no") <= count)
    )


def assign_abc_classes(orders: DataFrame) -> DataFrame:
    """Rank products with positive revenue, highest first, and add their cumulative revenue share and ABC class."""
    cents = F.col("cents")
    cumulative_cents = F.col("through")
    total_cents = F.col("total")
    product_revenue = materialize(
        filter_not_null(get_current_sales(orders, "product_id"), "product_id")
        .groupBy("product_id")
        .agg(F.sum(cents).alias("cents"))
        .where(cents > 0)
    ).withColumn("best_first", -cents)
    abc_class = (
        F.when(cumulative_cents - cents < total_cents * F.lit(_CLASS_A_SHARE), "A")
        .when(cumulative_cents - cents < total_cents * F.lit(_CLASS_B_SHARE), "B")
        .otherwise("C")
    )
    return (
        order_by_slices(
            product_revenue,
            plan_slices(product_revenue, (), ["best_first", "product_id"]),
        )
        .add(rank_no=row_number(), through=running_sum(cents), total=group_sum(cents))
        .result()
        .select(
            "product_id",
            from_cents(cents).alias("revenue"),
            "rank_no",
            (cumulative_cents.cast("double") / total_cents).alias("cumulative_share"),
            abc_class.alias("abc_class"),
        )
    )


def find_co_purchased_pairs(orders: DataFrame) -> DataFrame:
    """Return product pairs that occur together in at least two baskets, with their lift.

    A basket is the set of orders with the same customer and order timestamp.
    """
    basket_keys = ["customer_id", "order_date"]
    purchases = get_current_orders(
        orders, *basket_keys, "product_id", "quantity"
    ).where(F.col("quantity") > 0)
    pairs = find_frequent_pairs(purchases, basket_keys, "product_id")
    return rename(pairs, item_a="product_a", item_b="product_b")


def find_dormant_products(
    orders: DataFrame, products: DataFrame, quiet_since: date, report_date: date
) -> DataFrame:
    """Return products with no sales in ``[quiet_since, report_date)``, with the date of their last prior sale."""
    last_sale_date = F.col("last_sale_date")
    last_sales = (
        get_current_orders(orders, "product_id", "order_date", "quantity")
        .where(
            (F.col("quantity") > 0)
            & (F.col("order_date") < timestamp_ntz_lit(report_date))
        )
        .groupBy("product_id")
        .agg(F.max("order_date").alias("last_sale_date"))
    )
    return (
        get_current_products(products, "product_name", "brand", "price")
        .join(last_sales, "product_id", "left")
        .where(
            last_sale_date.isNull() | (last_sale_date < timestamp_ntz_lit(quiet_since))
        )
        .withColumn(
            "status", F.when(last_sale_date.isNull(), "never_sold").otherwise("dormant")
        )
    )


def compute_discount_cost_by_brand(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the discount cost at historical volumes and current prices, by brand and ``is_expensive``."""
    register_discount(orders.sparkSession)
    price = F.col("price")
    (expensive_threshold,) = cutoffs(
        get_current_products(products, "price"), "price", [EXPENSIVE_QUANTILE]
    )
    units_sold = (
        get_current_orders(orders, "product_id", "quantity")
        .where(F.col("quantity") > 0)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    list_cents, discounted_cents = (
        F.sum(value_in_cents(F.col("units"), p))
        for p in (price, discounted_price(price))
    )
    return (
        filter_not_null(get_current_products(products, "brand", "price"), "price")
        .join(units_sold, "product_id")
        .groupBy("brand", reaches(price, expensive_threshold).alias("is_expensive"))
        .agg(
            F.sum("units").alias("units"),
            from_cents(list_cents).alias("list_value"),
            from_cents(discounted_cents).alias("discounted_value"),
            from_cents(list_cents - discounted_cents).alias("discount_cost"),
        )
    )
