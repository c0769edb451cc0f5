"""Customer segmentation using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_cents
from tillhouse.operators.columns import filter_not_null
from tillhouse.retail import get_current_sales
from tillhouse.sources.scratch import materialize

_BEHAVIOUR_FEATURES = ("order_count", "avg_quantity", "avg_amount")
_SEED = 11


def with_cluster(
    df: DataFrame,
    features: Sequence[Column],
    output_col: str,
    num_clusters: int,
    iterations: int,
) -> DataFrame:
    """Add each row's zero-based k-means cluster id. Too few distinct feature vectors yield fewer clusters."""
    if df.isEmpty():
        return df.withColumn(output_col, F.lit(0))
    features_df = df.withColumn("_point", array_to_vector(F.array(*features)))
    kmeans = KMeans(
        featuresCol="_point",
        predictionCol=output_col,
        k=num_clusters,
        maxIter=iterations,
        tol=5e-3,
        seed=_SEED,
    )
    return kmeans.fit(features_df).transform(features_df).drop("_point")


def cluster_customers_by_behaviour(
    orders: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Cluster customers by order count, average quantity and average amount, excluding refunds.

    The three features are heavy-tailed, so they are log-transformed, then standardised to carry equal weight.
    """
    customer_metrics = materialize(
        filter_not_null(
            get_current_sales(orders, "customer_id", "quantity"), "customer_id"
        )
        .where((F.col("quantity") > 0) & (F.col("cents") > 0))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.avg("quantity").alias("avg_quantity"),
            (sum_cents("cents") / F.count("*")).alias("avg_amount"),
        )
    )
    log_features = [F.log(name) for name in _BEHAVIOUR_FEATURES]
    feature_stats = customer_metrics.agg(
        *[F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features]
    ).first()
    scaled_features = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_features, feature_stats, strict=True)
    ]
    return with_cluster(
        customer_metrics, scaled_features, "cluster_no", num_clusters, iterations=40
    )
