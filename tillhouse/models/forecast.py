"""Forecast daily order counts per region from weekday, calendar month and a linear trend."""

import logging
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import explode_date_range
from tillhouse.operators.columns import filter_not_null
from tillhouse.retail import get_current_orders
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)


def forecast_region_demand(
    orders: DataFrame, start_date: date, train_end_date: date, end_date: date
) -> DataFrame:
    """Return ``forecast_orders`` and ``actual_orders`` for each holdout day and each region in the training data.

    Each region gets its own least-squares fit, with days without orders counted as 0. All regions share the same
    calendar, so the small Gram matrix of the normal equations is inverted once, and all fits are computed in one
    aggregation over the days that have orders. The holdout RMSE is logged.
    """
    sales_date = F.col("sales_date")
    daily_orders = materialize(
        filter_not_null(
            get_current_orders(orders, "region_id", "order_date"), "region_id"
        )
        .groupBy("region_id", F.col("order_date").cast("date").alias("sales_date"))
        .agg(F.count("*").alias("actual_orders"))
        .where(sales_date.between(start_date, end_date))
    )
    features = _build_calendar_features(sales_date, start_date)
    inverse_gram = _inverse_gram_matrix(
        orders.sparkSession, features, start_date, train_end_date
    )
    region_weights = (
        daily_orders.where(sales_date <= train_end_date)
        .groupBy("region_id")
        .agg(
            F.array(
                *[F.sum(feature * F.col("actual_orders")) for feature in features]
            ).alias("moments")
        )
        .select(
            "region_id",
            F.transform(
                inverse_gram, lambda row: _dot_product(row, F.col("moments"))
            ).alias("weights"),
        )
    )
    forecast = (
        region_weights.withColumn(
            "sales_date",
            explode_date_range(train_end_date + timedelta(days=1), end_date),
        )
        .join(daily_orders, ["region_id", "sales_date"], "left")
        .select(
            "region_id",
            "sales_date",
            F.coalesce("actual_orders", F.lit(0)).alias("actual_orders"),
            F.greatest(
                _dot_product(F.col("weights"), F.array(*features)), F.lit(0.0)
            ).alias("forecast_orders"),
        )
    )
    log.info(
        "Root mean squared error after %s: %s orders a day",
        train_end_date,
        compute_forecast_rmse(forecast),
    )
    return forecast


def compute_forecast_rmse(forecast: DataFrame) -> float | None:
    """Return the root mean squared error over all regions and days, or ``None`` if the forecast is empty."""
    return forecast.agg(
        F.sqrt(F.avg((F.col("forecast_orders") - F.col("actual_orders")) ** 2))
    ).first()[0]


def _build_calendar_features(date_col: Column, start_date: date) -> list[Column]:
    weekday_indicators = [
        (F.weekday(date_col) == weekday).cast("double") for weekday in range(7)
    ]
    month_indicators = [
        (F.month(date_col) == month).cast("double") for month in range(2, 13)
    ]
    return [
        *weekday_indicators,
        *month_indicators,
        F.datediff(date_col, F.lit(start_date)) / 365.0,
    ]


def _inverse_gram_matrix(
    spark: SparkSession, features: list[Column], start_date: date, end_date: date
) -> Column:
    """Return the Gram matrix pseudoinverse. Collects one row per training day, regardless of order volume."""
    calendar = (
        spark.range(1)
        .select(explode_date_range(start_date, end_date).alias("sales_date"))
        .select(*features)
    )
    design_matrix = np.array(calendar.collect())
    inverse_gram = np.linalg.pinv(
        design_matrix.T @ design_matrix, rcond=1e-10, hermitian=True
    )
    return F.from_json(F.lit(str(inverse_gram.tolist())), "array<array<double>>")


def _dot_product(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
