"""Product recommendations based on customer preference clusters.

1. Initialize each product with a random embedding. Alternately averaging embeddings between products and
   their buyers gives similar embeddings to customers who buy similar products.
2. Cluster the normalized customer embeddings with k-means.
3. Score each product by its purchase rate in the cluster, shrunk towards its global purchase rate.
4. Recommend to each customer the top-ranked products in their cluster that they have not purchased.

Every step is linear in the number of purchases: customers are never cross-joined with the catalogue or with
each other, yet the result is each customer's exact top-k under the model.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.models.clusters import with_cluster
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.joins import lookup
from tillhouse.operators.slices import plan_slices
from tillhouse.operators.windows import lead, order_by_slices, row_number
from tillhouse.retail import get_current_orders
from tillhouse.sources.scratch import Scratch, materialize, temporary_scratch

log = logging.getLogger(__name__)

_INTERACTION_KEYS = ["customer_id", "product_id"]
_EMBEDDING_COLUMNS = [f"axis_{index}" for index in range(16)]
_PRIOR_CUSTOMERS = 20
_GLOBAL_GROUP_ID = -1


class HitCounts(NamedTuple):
    """Number of recommendations purchased in the holdout period, for the model and the popularity baseline."""

    model: int
    most_bought: int


def recommend(
    orders: DataFrame,
    cutoff: date,
    holdout_end: date,
    top_k: int = 10,
    num_clusters: int = 16,
    smoothing_steps: int = 1,
) -> tuple[DataFrame, HitCounts]:
    """Recommend up to ``top_k`` unpurchased products per customer, training on purchases before ``cutoff``.

    Returns ``customer_id``, ``rank_no``, ``product_id`` and ``score``, plus the hit counts from ``cutoff``
    (inclusive) to ``holdout_end`` (exclusive). Each additional smoothing step improves cluster separation and
    costs two more joins.
    """
    order_date = F.col("order_date")
    with temporary_scratch(orders.sparkSession) as scratch:
        interactions = scratch.store(
            filter_not_null(
                get_current_orders(
                    orders, *_INTERACTION_KEYS, "order_date", "quantity"
                ),
                *_INTERACTION_KEYS,
            )
            .where(
                (F.col("quantity") > 0) & (order_date < timestamp_ntz_lit(holdout_end))
            )
            .groupBy(*_INTERACTION_KEYS)
            .agg((F.min(order_date) < timestamp_ntz_lit(cutoff)).alias("in_training"))
        )
        purchases = interactions.where("in_training").select(*_INTERACTION_KEYS)
        assignments = scratch.store(
            _cluster_by_preference(purchases, num_clusters, smoothing_steps, scratch)
        )
        # The popularity baseline is the same ranking applied to an extra group containing all customers.
        group_purchases = _add_global_group(
            lookup(purchases, assignments, ["customer_id"])
        )
        rankings = scratch.store(
            _rank_products_per_group(
                group_purchases, _add_global_group(assignments), scratch
            )
        )
        recommendations = materialize(
            _select_top_unpurchased(group_purchases, rankings, top_k, scratch)
        )
        is_from_model = F.col("taste_group") != _GLOBAL_GROUP_ID
        holdout_hits = recommendations.join(
            interactions.where("NOT in_training"), _INTERACTION_KEYS, "semi"
        )
        hit_counts = HitCounts(
            *holdout_hits.agg(
                F.count_if(is_from_model), F.count_if(~is_from_model)
            ).first()
        )
    log.info("Suggestions bought from %s until %s: %s", cutoff, holdout_end, hit_counts)
    return (
        recommendations.where(is_from_model).select(
            "customer_id", "rank_no", "product_id", "score"
        ),
        hit_counts,
    )


def _cluster_by_preference(
    purchases: DataFrame, num_clusters: int, smoothing_steps: int, scratch: Scratch
) -> DataFrame:
    random_signs = {
        dim: F.signum(F.xxhash64("product_id", F.lit(dim)))
        for dim in _EMBEDDING_COLUMNS
    }
    customers = _compute_centred_means(
        purchases.withColumns(random_signs), "customer_id", scratch
    )
    for _ in range(smoothing_steps):
        products = _compute_centred_means(
            lookup(purchases, customers, ["customer_id"]), "product_id", scratch
        )
        customers = _compute_centred_means(
            lookup(purchases, products, ["product_id"]), "customer_id", scratch
        )
    l2_norm = F.sqrt(sum(F.col(dim) ** 2 for dim in _EMBEDDING_COLUMNS)) + 1e-12
    unit_vector = [F.col(dim) / F.col("length") for dim in _EMBEDDING_COLUMNS]
    clustered = with_cluster(
        customers.withColumn("length", l2_norm),
        unit_vector,
        "taste_group",
        num_clusters,
        iterations=10,
    )
    return clustered.select("customer_id", "taste_group")


def _compute_centred_means(
    embeddings: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Return each key's mean embedding minus the global mean, shrunk towards zero for keys with few purchases."""
    sum_exprs = [F.sum(dim).alias(dim) for dim in _EMBEDDING_COLUMNS]
    sums = scratch.store(
        embeddings.groupBy(key).agg(F.count("*").alias("n"), *sum_exprs)
    )
    n = F.col("n")
    avg_n, *global_means = sums.agg(
        F.avg(n), *[F.sum(dim) / F.sum(n) for dim in _EMBEDDING_COLUMNS]
    ).first()
    deviations = [
        ((F.col(dim) - n * mean) / (n + avg_n)).alias(dim)
        for dim, mean in zip(_EMBEDDING_COLUMNS, global_means, strict=True)
    ]
    return sums.select(key, *deviations)


def _add_global_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "taste_group", F.explode(F.array("taste_group", F.lit(_GLOBAL_GROUP_ID)))
    )


def _rank_products_per_group(
    purchases: DataFrame, assignments: DataFrame, scratch: Scratch
) -> DataFrame:
    """Rank all products in each group by descending ``score``, with the 1-based rank in ``place``."""
    group_sizes = {_GLOBAL_GROUP_ID: 1} | dict(
        assignments.groupBy("taste_group").count().collect()
    )

    def count_buyers(group_id: int) -> Column:
        return F.count_if(F.col("taste_group") == group_id)

    def build_score_struct(group_id: int) -> Column:
        prior = count_buyers(_GLOBAL_GROUP_ID) * (
            _PRIOR_CUSTOMERS / group_sizes[_GLOBAL_GROUP_ID]
        )
        score = (count_buyers(group_id) + prior) / (
            group_sizes[group_id] + _PRIOR_CUSTOMERS
        )
        return F.struct(F.lit(group_id).alias("taste_group"), score.alias("score"))

    per_product = purchases.groupBy("product_id").agg(
        F.array(*map(build_score_struct, group_sizes)).alias("scores")
    )
    scores = scratch.store(
        per_product.select("product_id", F.inline("scores"))
    ).withColumn("worse", -F.col("score"))
    slices = plan_slices(scores, ["taste_group"], ["worse", "product_id"])
    return (
        order_by_slices(scores, slices).add(place=row_number()).result().drop("worse")
    )


def _select_top_unpurchased(
    purchases: DataFrame, rankings: DataFrame, top_k: int, scratch: Scratch
) -> DataFrame:
    """Select each customer's ``top_k`` unpurchased products from the gaps between the ranks of their purchases."""
    customer_keys = ["taste_group", "customer_id"]
    rank = F.col("place")
    purchased = scratch.store(
        lookup(purchases, rankings.drop("score"), ["taste_group", "product_id"]).drop(
            "product_id"
        )
    )
    ordered = order_by_slices(
        purchased, plan_slices(purchased, customer_keys, ["place"])
    ).add(nth=row_number(), next=lead(rank))

    def build_gap(prev_rank: Column, next_rank: Column, num_skipped: Column) -> Column:
        return F.struct(
            (prev_rank + 1).alias("first"),
            (next_rank - 1).alias("last"),
            num_skipped.alias("skipped"),
        )

    zero = F.lit(0).cast("bigint")
    gaps = F.array(
        F.when(F.col("nth") == 1, build_gap(zero, rank, zero)),
        build_gap(rank, F.col("next"), F.col("nth")),
    )
    max_rank = F.least("last", F.col("skipped") + top_k)
    candidate_ranks = scratch.store(
        ordered.result()
        .select(*customer_keys, F.inline(gaps))
        .where(F.col("first") <= max_rank)
        .withColumn("place", F.explode(F.sequence("first", max_rank)))
        .select(
            *customer_keys, rank, (rank - F.col("skipped")).cast("int").alias("rank_no")
        )
    )
    return filter_not_null(
        lookup(candidate_ranks, rankings, ["taste_group", "place"]), "product_id"
    )
