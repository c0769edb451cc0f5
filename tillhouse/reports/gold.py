"""Sales reports on a loaded warehouse. They read only the stored star schema, where orders are already deduplicated.

Orders are aggregated per customer before any join or window, so skew from a walk-in account is bounded by catalogue size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_cents, sum_or_zero, to_cents
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.joins import lookup
from tillhouse.plans.customers import CUSTOMER_KEY, customer_dimension
from tillhouse.plans.facts import PRODUCT_KEY, fact_table
from tillhouse.plans.products import product_dimension
from tillhouse.plans.warehouse import Warehouse
from tillhouse.retail import CUSTOMERS, PRODUCTS, REGIONS, get_current_regions


def customer_sales(warehouse: Warehouse) -> DataFrame:
    """Return lifetime orders, distinct products, units, revenue and order date range per customer, including non-buyers.

    ``main_brand`` is the customer's highest-revenue brand, with ties broken by ascending brand name.
    """
    fact = fact_table(warehouse).read()
    products = product_dimension(warehouse).table.read().where("is_current")
    date_aggs = [
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    ]
    count_columns = ("order_count", "product_count", "units")
    count_aggs = [sum_or_zero(name).alias(name) for name in count_columns]
    by_product = (
        filter_not_null(fact, CUSTOMER_KEY)
        .groupBy(CUSTOMER_KEY, PRODUCT_KEY)
        .agg(
            F.count("*").alias("order_count"),
            F.isnotnull(PRODUCT_KEY).cast("int").alias("product_count"),
            F.sum("quantity").alias("units"),
            F.sum(to_cents(F.col("total_amount"))).alias("cents"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    brands = products.select(F.col(PRODUCTS.key).alias(PRODUCT_KEY), "brand")
    main_brand = F.min(
        F.when(F.isnotnull("brand"), F.struct(-F.col("cents"), "brand"))
    )["brand"]
    by_customer = (
        lookup(by_product, brands, [PRODUCT_KEY], estimate_from=fact)
        .groupBy(CUSTOMER_KEY, "brand")
        .agg(*count_aggs, sum_or_zero("cents").alias("cents"), *date_aggs)
        .groupBy(CUSTOMER_KEY)
        .agg(
            *count_aggs,
            sum_cents("cents").alias("revenue"),
            *date_aggs,
            main_brand.alias("main_brand")
        )
    )
    customers = (
        customer_dimension(warehouse)
        .table.read()
        .select(CUSTOMER_KEY, CUSTOMERS.key, "email")
    )
    return (
        customers.join(by_customer, CUSTOMER_KEY, "left")
        .drop(CUSTOMER_KEY)
        .fillna(0, [*count_columns, "revenue"])
    )


def region_sales(warehouse: Warehouse) -> DataFrame:
    """Return buyers and revenue per region and quarter, split by new, returning and unidentified customers.

    A customer is new in the quarter of their first dated order in any region. An order without a known customer or
    a date is unidentified. Unknown regions are reported together under a null region.
    """
    fact = fact_table(warehouse).read()
    quarter = F.col("quarter_start")
    regions = get_current_regions(warehouse.silver("regions").read()).withColumn(
        "known_id", F.col(REGIONS.key)
    )
    sales = fact.select(
        CUSTOMER_KEY,
        REGIONS.key,
        F.trunc(F.col("order_date").cast("date"), "quarter").alias("quarter_start"),
        to_cents(F.col("total_amount")).alias("cents"),
    )
    first_quarter = F.min(quarter).over(
        Window.partitionBy(CUSTOMER_KEY)
    )  # Small window: one row per known region and quarter.
    buyers = (
        lookup(sales, regions, [REGIONS.key])
        .groupBy(
            CUSTOMER_KEY, F.col("known_id").alias(REGIONS.key), "region_name", quarter
        )
        .agg(F.count("*").alias("orders"), F.sum("cents").alias("cents"))
        .withColumn(
            "is_new", F.when(F.isnotnull(CUSTOMER_KEY), quarter == first_quarter)
        )
    )
    is_new = F.col("is_new")

    def sum_revenue_if(condition: Column) -> Column:
        return sum_cents(F.when(condition, F.col("cents")))

    return buyers.groupBy(REGIONS.key, "region_name", quarter).agg(
        F.sum("orders").alias("order_count"),
        F.count_if(is_new).alias("new_buyers"),
        F.count_if(~is_new).alias("returning_buyers"),
        sum_revenue_if(is_new).alias("new_revenue"),
        sum_revenue_if(~is_new).alias("returning_revenue"),
        sum_revenue_if(is_new.isNull()).alias("unidentified_revenue"),
    )
