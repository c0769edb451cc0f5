"""Evaluate models against simple baselines on held-out orders and check for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, delivered, connect_duckdb, collect_sorted
from tillhouse.models import clusters, forecast, recommendations, repeat_purchase
from tillhouse.queries import models
from tillhouse.queries import sql_terms as sql
from tillhouse.retail import get_current_orders
from tillhouse.sources.exports import read_raw

CUTOFF = date(2025, 7, 1)
YEAR_END = date(2026, 1, 1)


def select_orders(exports_dir, columns, clauses):
    return (
        connect_duckdb(exports_dir)
        .sql(f"SELECT {columns} FROM {sql.ORDERS} WHERE {clauses}")
        .fetchall()
    )


def load_full_and_truncated_orders(spark, exports_dir, cutoff):
    raw_df = read_raw(spark, exports_dir, "orders")
    orders_df = get_current_orders(raw_df, *raw_df.columns)
    return orders_df, orders_df.where(f"order_date < '{cutoff}'")


def test_clusters_are_compact_and_assign_customers_to_nearest_centroid(
    spark, any_exports
):
    rows = models.customer_behaviour_clusters(spark, any_exports).collect()
    columns = "customer_id, count(*), avg(quantity), avg(total_amount)"
    clauses = (
        "customer_id IS NOT NULL AND quantity > 0 AND total_amount > 0 GROUP BY ALL"
    )
    assert_same_rows(
        [row[:4] for row in rows], select_orders(any_exports, columns, clauses)
    )

    log_features = np.log([row[1:4] for row in rows])
    labels = np.array([row["cluster_no"] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    distances = np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(4)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    assert distances[labels, range(len(labels))].sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize(
    ("amounts", "sizes"),
    [([], []), ([5.0] * 3, [3]), ([5.0] * 300 + [6.0, 7.0, 900.0], None)],
)
def test_identical_customers_share_a_cluster_and_outliers_get_their_own(
    spark, amounts, sizes
):
    rows = [(i, i, 1, amount) for i, amount in enumerate(amounts)]
    clusters_df = clusters.cluster_customers_by_behaviour(
        delivered(spark, "orders", "order_id customer_id quantity total_amount", *rows)
    )
    assert sorted(Counter(collect_sorted(clusters_df, "cluster_no")).values()) == (
        [1, 1, 1, 300] if sizes is None else sizes
    )


def roc_auc(scores, labels):
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_repeat_scores_beat_constant_baseline_and_rank_as_well_as_recency(
    spark, medium_exports
):
    scores_df = models.repeat_purchase_scores(spark, medium_exports)
    _, recency, labels, scores = map(np.array, zip(*scores_df.collect(), strict=True))
    metrics = (roc_auc(scores, labels), ((scores - labels) ** 2).mean(), labels.var())
    assert metrics[0] >= roc_auc(-recency, labels) - 0.05 and metrics[1] < metrics[2]
    assert repeat_purchase.evaluate_scores(scores_df) == pytest.approx(metrics)


def test_repeat_scores_cover_every_buyer_without_data_leakage(spark, odd_exports):
    full_rows, truncated_rows = (
        repeat_purchase.predict_repeat_purchases(orders_df, CUTOFF)
        .orderBy("customer_id")
        .collect()
        for orders_df in load_full_and_truncated_orders(spark, odd_exports, CUTOFF)
    )
    columns = f"""customer_id, DATE '{CUTOFF}' - max(order_date::DATE) FILTER (order_date < '{CUTOFF}') AS days,
        bool_or(order_date >= '{CUTOFF}' AND order_date < '{YEAR_END}')"""
    expected_buyers = select_orders(
        odd_exports,
        columns,
        "customer_id IS NOT NULL GROUP BY ALL HAVING days IS NOT NULL",
    )
    assert_same_rows([row[:3] for row in full_rows], expected_buyers)
    assert [row["score"] for row in full_rows] == pytest.approx(
        [row["score"] for row in truncated_rows]
    )
    assert all(0 <= row["score"] <= 1 for row in full_rows)


def test_forecast_matches_least_squares_fit_on_training_period(spark, any_exports):
    days = pd.date_range("2022-01-01", "2025-12-31")
    train_mask = days < "2025-10-01"
    design_matrix = np.column_stack(
        [np.eye(7)[days.weekday], np.eye(12)[days.month - 1], np.arange(len(days))]
    )
    order_counts = Counter(
        select_orders(
            any_exports, "region_id, order_date::DATE", "region_id IS NOT NULL"
        )
    )
    expected = {}
    for region in {region for region, _ in order_counts}:
        actual = np.array([order_counts[region, day] for day in days.date])
        fitted = np.maximum(
            design_matrix
            @ np.linalg.lstsq(design_matrix[train_mask], actual[train_mask])[0],
            0,
        )
        if actual[train_mask].any():
            expected |= {
                (region, days[n].date()): (actual[n], fitted[n])
                for n in np.flatnonzero(~train_mask)
            }

    forecast_df = models.region_demand_forecast(spark, any_exports)
    rows = forecast_df.collect()
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(row[2:] == pytest.approx(expected[row[:2]], abs=1e-6) for row in rows)
    expected_rmse = math.sqrt(
        np.mean([(actual - fitted) ** 2 for actual, fitted in expected.values()])
    )
    assert forecast.compute_forecast_rmse(forecast_df) == pytest.approx(expected_rmse)


def get_purchases_by_customer(exports_dir, date_filter):
    purchases = defaultdict(set)
    predicate = f"quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL AND {date_filter}"
    for customer, product in select_orders(
        exports_dir, "customer_id, product_id", predicate
    ):
        purchases[customer].add(product)
    return purchases


def assert_ten_new_products_per_customer(rows, purchases):
    catalogue = set().union(*purchases.values())
    rows_by_customer = defaultdict(list)
    for row in sorted(rows):
        rows_by_customer[row["customer_id"]].append(row)
    assert set(rows_by_customer) <= set(purchases)
    for customer, purchased in purchases.items():
        products, scores = (
            [row[column] for row in rows_by_customer[customer]]
            for column in ("product_id", "score")
        )
        assert [row["rank_no"] for row in rows_by_customer[customer]] == list(
            range(1, min(10, len(catalogue - purchased)) + 1)
        )
        assert (
            len(set(products)) == len(products)
            and set(products) <= catalogue - purchased
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_recommendations_beat_popularity_baseline(spark, medium_exports):
    train_purchases = get_purchases_by_customer(
        medium_exports, f"order_date < '{CUTOFF}'"
    )
    holdout_purchases = get_purchases_by_customer(
        medium_exports, f"order_date >= '{CUTOFF}' AND order_date < '{YEAR_END}'"
    )
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout_purchases[customer].intersection(
                islice(
                    (
                        product
                        for product in popular_products
                        if product not in purchased
                    ),
                    10,
                )
            )
        )
        for customer, purchased in train_purchases.items()
    )
    recommendations_df, hits = recommendations.recommend(
        read_raw(spark, medium_exports, "orders"), CUTOFF, YEAR_END
    )
    rows = recommendations_df.collect()
    assert_ten_new_products_per_customer(rows, train_purchases)
    assert hits == (
        sum(row["product_id"] in holdout_purchases[row["customer_id"]] for row in rows),
        baseline_hits,
    )
    assert hits.model > hits.most_bought


def test_recommendations_handle_buyer_of_nearly_all_products_without_data_leakage(
    spark, odd_exports
):
    rows = models.product_recommendations(spark, odd_exports).collect()
    assert_ten_new_products_per_customer(
        rows, get_purchases_by_customer(odd_exports, f"order_date < '{CUTOFF}'")
    )
    train_only_df, _ = recommendations.recommend(
        load_full_and_truncated_orders(spark, odd_exports, CUTOFF)[1], CUTOFF, YEAR_END
    )
    assert_same_rows(rows, train_only_df.collect())
