"""Model queries: customer segments, scores, forecasts and recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    clusters,
    elasticity,
    forecast,
    recommendations,
    repeat_purchase,
)
from tillhouse.queries import sql_terms as sql
from tillhouse.sources.exports import read_raw


def customer_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into four segments by order frequency, units and amounts."""
    return clusters.cluster_customers_by_behaviour(read_raw(spark, folder, "orders"))


def repeat_purchase_scores(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Return each customer's probability of reordering within six months of the cutoff, with the actual outcome."""
    return repeat_purchase.predict_repeat_purchases(
        read_raw(spark, folder, "orders"), cutoff
    )


def region_demand_forecast(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2022, 1, 1),
    last_training_day: date = date(2025, 9, 30),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Return forecast and actual daily order counts per region, for one quarter by default."""
    return forecast.forecast_region_demand(
        read_raw(spark, folder, "orders"), first_day, last_training_day, last_day
    )


def product_recommendations(
    spark: SparkSession,
    folder: str,
    cutoff: date = date(2025, 7, 1),
    held_out_until: date = date(2026, 1, 1),
) -> DataFrame:
    """Recommend ten products per customer using a model trained on purchases before the cutoff."""
    recommendations_df, _ = recommendations.recommend(
        read_raw(spark, folder, "orders"), cutoff, held_out_until
    )
    return recommendations_df


def brand_price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price elasticity of demand per brand, using the list price in effect at order time."""
    return elasticity.estimate_price_elasticity(
        read_raw(spark, folder, "orders"), read_raw(spark, folder, "products")
    )


BRAND_PRICE_ELASTICITY_SQL = f"""
WITH centred AS (
    SELECT brand, ln(price) - avg(ln(price)) OVER product AS x, ln(quantity) - avg(ln(quantity)) OVER product AS y,
        price > min(price) OVER product AS is_repriced
    FROM (FROM {sql.ORDERS} WHERE quantity > 0) orders
    JOIN (FROM {sql.PRODUCT_VERSIONS} WHERE price > 0 AND brand IS NOT NULL) versions
        ON orders.product_id = versions.product_id AND {sql.VALID_AT_ORDER}
    WINDOW product AS (PARTITION BY brand, orders.product_id))
SELECT brand, count(*) AS order_count, if(bool_or(is_repriced), round(sum(x * y) / sum(x * x), 6), NULL) AS elasticity
FROM centred GROUP BY brand
"""
