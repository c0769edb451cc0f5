"""Exact co-occurrence counts for item pairs that appear in at least two baskets.

Pair generation is quadratic in basket size, and one outlier basket (a shared account with a default date)
can contain the whole catalogue. Prefix filtering, as used in set-similarity joins, avoids that cost without
losing pairs: a pair in two baskets also appears in one that is not the largest basket of either item. Each
item is therefore excluded from its largest basket, if that is a bulk basket. Candidate pairs are generated
from the remaining rows, and one membership lookup per pair accounts for the excluded basket. The largest
basket overall is never expanded into pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Scratch, materialize, temporary_scratch

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    df: DataFrame, basket_keys: Sequence[str], item_column: str, bulk_size: int = 64
) -> DataFrame:
    """Return one row per pair ``item_a < item_b`` that co-occurs at least twice, ignoring null keys and items.

    ``pair_count`` counts the baskets with both items, ``count_a`` and ``count_b`` those with each item, and
    ``lift`` is the ratio of the pair count to that expected under independence. A bulk basket has more than
    ``bulk_size`` rows; this threshold only affects performance, not the result.
    """
    with temporary_scratch(df.sparkSession) as scratch:
        line_items = scratch.store(
            filter_not_null(df, *basket_keys, item_column).select(
                *basket_keys, F.col(item_column).alias("item")
            )
        )
        basket_sizes = line_items.groupBy(*basket_keys).agg(F.count("*").alias("size"))
        bulk_baskets = scratch.store(basket_sizes.where(F.col("size") > bulk_size))
        line_items = lookup(line_items, bulk_baskets, basket_keys)
        # Non-bulk baskets are small by definition, so each can safely be collected into one row.
        small_baskets = (
            line_items.where(F.isnull("size"))
            .repartition(*basket_keys)
            .groupBy(*basket_keys)
        )
        small_baskets = scratch.store(
            small_baskets.agg(F.collect_set("item").alias("items")).select("items")
        )

        occurrences, small_basket_pairs = small_baskets.select(
            F.explode("items").alias("item")
        ), _generate_pairs(small_baskets)
        bulk_count = bulk_baskets.count()
        if bulk_count:
            basket_sort_key = F.struct("size", *basket_keys).alias("basket")
            bulk_items = scratch.store(
                filter_not_null(line_items, "size")
                .select("item", basket_sort_key)
                .distinct()
            )
            occurrences, pairs = occurrences.union(
                bulk_items.select("item")
            ), _count_pairs_with_bulk(
                small_basket_pairs, bulk_items, bulk_size, scratch
            )
        else:
            pairs = _count_pairs(small_basket_pairs)
        basket_count = bulk_count + small_baskets.count()
        pairs = materialize(pairs.where(F.col("pair_count") >= 2))
        item_counts = materialize(occurrences.groupBy("item").count())

    pair_stats = _join_item_values(pairs, item_counts, "count")
    lift = (
        F.col("pair_count").cast("double")
        * basket_count
        / (F.col("count_a").cast("double") * F.col("count_b"))
    )
    return pair_stats.select(
        *_PAIR_COLUMNS, "pair_count", "count_a", "count_b", lift.alias("lift")
    )


def _join_item_values(
    pairs: DataFrame, item_values: DataFrame, prefix: str
) -> DataFrame:
    """Look up both items of each pair in ``item_values``, adding ``<prefix>_a`` and ``<prefix>_b``."""
    result = pairs
    for side in "ab":
        side_values = item_values.toDF(f"item_{side}", f"{prefix}_{side}")
        result = lookup(result, side_values, [f"item_{side}"], estimate_from=pairs)
    return result


def _generate_pairs(baskets: DataFrame) -> DataFrame:
    pairs = baskets.withColumn("item_a", F.explode("items")).select(
        "item_a", F.explode("items").alias("item_b")
    )
    return pairs.where(F.col("item_a") < F.col("item_b"))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("pair_count"))


def _count_pairs_with_bulk(
    small_basket_pairs: DataFrame,
    bulk_items: DataFrame,
    block_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Count ``small_basket_pairs`` together with the pairs generated from ``bulk_items``."""
    excluded = scratch.store(
        bulk_items.groupBy("item").agg(F.max("basket").alias("basket"))
    )
    remaining = bulk_items.join(excluded, ["item", "basket"], "anti")
    candidates = scratch.store(
        _count_pairs(
            small_basket_pairs.union(_generate_pairs_by_block(remaining, block_size))
        )
    )

    # Of the two excluded baskets, only the smaller can contain both items, since each is its item's largest.
    pairs = _join_item_values(candidates, excluded, "basket")
    basket_a = F.col("basket_a")
    basket_b = F.col("basket_b")
    other_item = F.when(basket_a <= basket_b, F.col("item_b")).when(
        basket_b < basket_a, F.col("item_a")
    )
    pairs = pairs.select(
        *candidates.columns,
        other_item.alias("item"),
        F.least(basket_a, basket_b).alias("basket"),
    )
    flagged = lookup(
        pairs, bulk_items.withColumn("holds_both", F.lit(1)), ["item", "basket"]
    )
    return flagged.select(
        *_PAIR_COLUMNS,
        (F.col("pair_count") + F.coalesce("holds_both", F.lit(0))).alias("pair_count"),
    )


def _generate_pairs_by_block(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs by hashing items into blocks and joining on block pairs, bounding the work per join key."""
    num_blocks = F.ceil(F.col("basket.size") / block_size)
    block_id = F.pmod(F.xxhash64("item"), num_blocks)
    item = F.col("item")
    join_keys = ["basket", "block_a", "block_b"]
    left = basket_items.select(
        "basket", block_id, F.explode(F.sequence(block_id, num_blocks - 1)), item
    ).toDF(*join_keys, "one")
    right = basket_items.select(
        "basket", F.explode(F.sequence(F.lit(0), block_id)), block_id, item
    ).toDF(*join_keys, "other")
    is_canonical_pair = (F.col("block_a") < F.col("block_b")) | (
        F.col("one") < F.col("other")
    )
    return (
        left.join(right, join_keys)
        .where(is_canonical_pair)
        .select(F.least("one", "other"), F.greatest("one", "other"))
        .toDF(*_PAIR_COLUMNS)
    )
