"""Price elasticity of demand, based on the list price in effect at order time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.as_of import AsOfJoin
from tillhouse.operators.columns import filter_not_null
from tillhouse.retail import (
    PRODUCT_HISTORY,
    PRODUCTS,
    get_current_orders,
    filter_valid_products,
)


def estimate_price_elasticity(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate each brand's least-squares slope of log quantity on log price, with product fixed effects.

    The fixed effects prevent cheap products that sell in bulk from being mistaken for a price effect. The slope is
    then the ratio of within-product covariance to within-product variance, so two aggregations fit all brands.
    The elasticity is null unless at least one of the brand's products sold at two or more prices.
    """
    as_of_join = AsOfJoin(
        PRODUCTS.key,
        event_time="order_date",
        event_id="order_id",
        mark_time="updated_at",
    )
    priced_orders = as_of_join.latest_mark(
        get_current_orders(orders, PRODUCTS.key, "order_date", "quantity").where(
            F.col("quantity") > 0
        ),
        PRODUCT_HISTORY.states(filter_valid_products(products)),
        ["brand", "price"],
        as_of_join.plan(orders, products),
    )
    log_quantity = F.log("quantity")
    log_price = F.log("price")
    has_price_change = F.min("price") < F.max("price")
    return (
        filter_not_null(priced_orders, "brand")
        .where(F.col("price") > 0)
        .groupBy("brand", PRODUCTS.key)
        .agg(
            F.count("*").alias("orders"),
            F.when(has_price_change, F.regr_sxy(log_quantity, log_price)).alias(
                "covariation"
            ),
            F.when(has_price_change, F.regr_sxx(log_quantity, log_price)).alias(
                "variation"
            ),
        )
        .groupBy("brand")
        .agg(
            F.sum("orders").alias("order_count"),
            F.round(F.try_divide(F.sum("covariation"), F.sum("variation")), 6).alias(
                "elasticity"
            ),
        )
    )
