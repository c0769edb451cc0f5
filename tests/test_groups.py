"""Tests for connected components and frequent pairs, checked against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import assert_same_rows, collect_sorted
from tillhouse.operators.baskets import find_frequent_pairs
from tillhouse.operators.components import find_connected_components
from tillhouse.sources.schemas import create_local_df


def test_connected_components_handle_long_chains_and_skewed_tags(strained):
    chain = random.Random(2).sample(range(40), 40)
    rows = [
        (member, f"link {index + offset}")
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(member, "crowd") for member in range(100, 400)] * 2 + [
        (500, None),
        (501, None),
        (502, "own"),
    ]
    components = find_connected_components(
        create_local_df(strained, rows, "member bigint, tag string"), "member", "tag"
    )
    assert collect_sorted(components, "member", "group_id", "group_size") == [
        *[(member, 0, 40) for member in range(40)],
        *[(member, 100, 300) for member in range(100, 400)],
        *[(member, member, 1) for member in (500, 501, 502)],
    ]


@pytest.mark.parametrize("bulk_size", [3, 64])
def test_frequent_pairs_match_brute_force_regardless_of_bulk_size(spark, bulk_size):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 25, 25, 9, *rng.choices([1, 2, 3, 5], k=60)]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result = find_frequent_pairs(
        create_local_df(spark, rows + rows[:50], "cart int, item int"),
        ["cart"],
        "item",
        bulk_size,
    )
    assert_same_rows(result.collect(), expected)


def test_frequent_pairs_do_not_explode_large_basket(spark):
    """Exploding a basket of 100,000 items would produce about five billion pairs."""
    large_basket = spark.range(100_000).selectExpr("0L AS cart", "id AS item")
    df = large_basket.union(
        create_local_df(spark, [(1, 7), (1, 9)], "cart bigint, item bigint")
    )
    assert collect_sorted(find_frequent_pairs(df, ["cart"], "item")) == [
        (7, 9, 2, 2, 2, 1.0)
    ]
