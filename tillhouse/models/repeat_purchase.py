"""Repeat purchase prediction using logistic regression."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_between
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.slices import plan_slices
from tillhouse.operators.windows import order_by_slices, running_sum
from tillhouse.retail import get_current_orders
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

_FEATURES = (
    "recency_days",
    "tenure_days",
    "orders",
    "orders_in_last_horizon",
    "orders_in_last_two_horizons",
)


class ScoreMetrics(NamedTuple):
    """Evaluation metrics for predicted scores. A metric is ``None`` if it is undefined for the observed labels."""

    area_under_roc: float | None
    squared_error: float | None
    squared_error_of_best_constant: float | None


def predict_repeat_purchases(
    orders: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Predict each existing buyer's probability (``score``) of ordering within the horizon after ``cutoff``.

    The model is trained on a snapshot taken one horizon earlier, whose labels are all known by the cutoff.
    Later orders only populate ``ordered_again``, the label used for the logged evaluation metrics.
    """
    cutoff_date = F.lit(cutoff)
    snapshots = materialize(
        _build_feature_snapshots(
            orders,
            [F.add_months(cutoff_date, -horizon_months), cutoff_date],
            horizon_months,
        )
    )
    probability = _fit(snapshots.where(F.col("as_of") < cutoff_date))
    scores = snapshots.where(F.col("as_of") == cutoff_date).select(
        "customer_id", "recency_days", "ordered_again", probability.alias("score")
    )
    log.info(
        "Repeat purchases in the %d months from %s: %s",
        horizon_months,
        cutoff,
        evaluate_scores(scores),
    )
    return scores


def evaluate_scores(scores: DataFrame) -> ScoreMetrics:
    """Compute the exact ROC AUC and mean squared error of ``score`` against the ``ordered_again`` label."""
    score = F.col("score")
    positives = F.col("again")
    negatives = F.col("gone")
    label_counts = scores.groupBy(score).agg(
        F.count_if("ordered_again").cast("double").alias("again"),
        F.count_if(~F.col("ordered_again")).cast("double").alias("gone"),
    )
    ranked = (
        order_by_slices(label_counts, plan_slices(scores, (), ["score"]))
        .add(gone_so_far=running_sum(negatives))
        .result()
    )
    num_buyers = F.sum(positives + negatives)
    num_pairs = F.sum(positives) * F.sum(negatives)
    metrics = ranked.agg(
        F.try_divide(
            F.sum(positives * (F.col("gone_so_far") - negatives / 2)), num_pairs
        ),
        F.try_divide(
            F.sum(positives * (1 - score) ** 2 + negatives * score**2), num_buyers
        ),
        F.try_divide(num_pairs, num_buyers**2),
    )
    return ScoreMetrics(*metrics.first())


def _build_feature_snapshots(
    orders: DataFrame, snapshot_dates: list[Column], horizon_months: int
) -> DataFrame:
    """Build one row per ``as_of`` date and existing buyer: features from earlier orders, the label from later ones."""
    order_date = F.col("order_date").cast("date")
    as_of = F.col("as_of")
    prior_order_date = F.when(order_date < as_of, order_date)

    def is_within_horizons(start_offset: int, end_offset: int) -> Column:
        start, end = (
            F.add_months(as_of, offset * horizon_months)
            for offset in (start_offset, end_offset)
        )
        return (start <= order_date) & (order_date < end)

    return (
        filter_not_null(
            get_current_orders(orders, "customer_id", "order_date"),
            "customer_id",
            "order_date",
        )
        .withColumn("as_of", F.explode(F.array(*snapshot_dates)))
        .groupBy("as_of", "customer_id")
        .agg(
            days_between(F.max(prior_order_date), as_of).alias("recency_days"),
            days_between(F.min(prior_order_date), as_of).alias("tenure_days"),
            F.count(prior_order_date).alias("orders"),
            F.count_if(is_within_horizons(-1, 0)).alias("orders_in_last_horizon"),
            F.count_if(is_within_horizons(-2, 0)).alias("orders_in_last_two_horizons"),
            F.bool_or(is_within_horizons(0, 1)).alias("ordered_again"),
        )
        .where(F.col("orders") > 0)
    )


def _fit(training: DataFrame) -> Column:
    """Fit the model and return the predicted probability as an expression over the feature columns."""
    num_buyers, num_positives = training.agg(
        F.count("*"), F.count_if("ordered_again")
    ).first()
    if num_positives in (0, num_buyers):
        # A single class leaves nothing to separate, so fall back to the Laplace-smoothed base rate.
        return F.lit((num_positives + 1) / (num_buyers + 2))
    features = [F.log1p(name) for name in _FEATURES]
    examples = training.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("ordered_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(examples)
    terms = [
        float(weight) * feature
        for weight, feature in zip(model.coefficients, features, strict=True)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
