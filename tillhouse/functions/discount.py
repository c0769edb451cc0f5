"""The list price discount, defined once as a SQL function shared by SQL queries and DataFrame code."""

from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DISCOUNT_FUNCTION = "apply_discount"
DISCOUNT_RATE = Decimal("0.10")


def register_discount(
    spark: SparkSession, name: str = DISCOUNT_FUNCTION, rate: Decimal = DISCOUNT_RATE
) -> None:
    """Create or replace the discount SQL function. A qualified name (``schema.name``) persists it in the catalog.

    The function uses decimal arithmetic when the price casts losslessly, because a double product can fall just
    below a half cent and round incorrectly. Spark inlines the body, so there is no call overhead.
    """
    scope = "" if "." in name else "TEMPORARY"
    decimal_price = "TRY_CAST(list_price AS DECIMAL(32, 16))"
    multiplier = 1 - rate
    spark.sql(
        f"CREATE OR REPLACE {scope} FUNCTION {name}(list_price DOUBLE) RETURNS DOUBLE "
        f"RETURN IF({decimal_price} = list_price, CAST({decimal_price} * {multiplier} AS DOUBLE), list_price * {multiplier})"
    )


def discounted_price(price: Column, function: str = DISCOUNT_FUNCTION) -> Column:
    """Return the discounted price, rounded half away from zero to cents. Call ``register_discount`` first."""
    return F.round(F.call_function(function, price), 2).cast("double")
