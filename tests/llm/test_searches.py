"""Test nearest-neighbour and top-k inner product search against a brute-force scan."""

import math

import numpy as np
import pytest

from tests.llm.corpus import (
    INVALID_VECTORS,
    create_embeddings_df,
    random_vectors,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted
from tillhouse.llm.kmeans_tree import fit_tree
from tillhouse.llm.neighbours import build_index, nearest_neighbours
from tillhouse.llm.top_k import top_inner_products
from tillhouse.sources.scratch import Scratch

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")
INVALID_ROWS = [(1000 + 10 * n, vector) for n, vector in enumerate(INVALID_VECTORS)] + [
    (None, [1.0] * 8)
]


def cosine(one, other):
    return math.sumprod(one, other) / (math.hypot(*one) * math.hypot(*other))


def inner_product(one, other):
    return sum(
        math.floor(1024 * a) * math.floor(1024 * b)
        for a, b in zip(one, other, strict=True)
    )


def brute_force_top_k(rows, query_stride, k, score_fn):
    results = []
    for query_id, query in (row for row in rows if row[0] % query_stride == 0):
        scores = sorted(
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(results)


def test_tree_search_meets_target_recall_with_few_leaf_visits(strained):
    rows = random_vectors(4000)
    df = create_embeddings_df(strained, rows)
    index = build_index(df, branching=4, leaf_rows=32, sample_rows=2000)
    actual = nearest_neighbours(
        index, df.where("vec_id % 20 = 0"), 5, calibration_queries=60
    ).collect()
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(rows, 20, 5, cosine)
    }
    assert sum(index.leaf_sizes.values()) == 4000 and len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.93 * len(
        expected
    )
    assert (
        actual[0].leaf_visits < len(index.leaf_sizes) / 3
        and actual[0].measured_recall >= 0.95
    )
    assert all(
        row.score
        == pytest.approx(cosine(rows[row.query_id][1], rows[row.vec_id][1]), 1e-14)
        for row in actual
    )


def test_best_bin_first_visits_every_leaf_once():
    tree = fit_tree(np.array([vector for _, vector in random_vectors(300)]), 10, 3)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert sorted(tree.best_bins_first(np.ones(8))) == leaves and len(leaves) > 20


def test_duplicate_vectors_across_cells_break_ties_by_id(spark):
    rows = [
        (vec_id, [0.1, 0.7] * 4 if vec_id % 3 == 0 else vector)
        for vec_id, vector in random_vectors(600)
    ]
    df = create_embeddings_df(spark, rows)
    result_df = nearest_neighbours(
        build_index(df, leaf_rows=20), df.where("vec_id IN (3, 300)"), 3, cell_rows=16
    )
    assert [
        vec_id for _, _, vec_id, _ in collect_sorted(result_df, *RESULT_COLUMNS)
    ] == [0, 6, 9, 0, 3, 6]


def test_nearest_neighbours_handles_edge_case_rows(spark):
    valid_rows = [*random_vectors(3), (10, [1e200] * 8)]
    df = with_extra_columns(
        create_embeddings_df(
            spark, [*valid_rows, valid_rows[1], *INVALID_ROWS, (20, [0.0] * 8)]
        ),
        "leaf",
        "vector",
    )
    result_df = nearest_neighbours(build_index(df), df.where("vec_id % 10 = 0"), 5)
    assert_same_rows(
        collect_sorted(result_df, *RESULT_COLUMNS),
        brute_force_top_k(valid_rows, 10, 5, cosine),
    )


@pytest.mark.parametrize("parts", [1, 3])
def test_top_k_is_exact_with_ties_duplicates_and_negative_scores(strained, parts):
    quantized = np.random.default_rng(0).integers(-2, 3, (400, 8)) / 1024
    quantized[::3], quantized[10], quantized[20] = quantized[0], 0, -1
    rows = list(enumerate(quantized.tolist()))
    df = create_embeddings_df(strained, rows)
    result_df = top_inner_products(
        df,
        df.where("vec_id % 10 = 0"),
        7,
        parts=parts,
        shard_rows=100,
        block_queries=16,
    )
    assert collect_sorted(result_df) == brute_force_top_k(rows, 10, 7, inner_product)


def test_top_k_handles_invalid_rows_scores_beyond_double_precision_and_more_parts_than_dimensions(
    spark,
):
    valid_rows = [*random_vectors(3), (10, [999_999.001] * 8), (11, [-999_998.003] * 8)]
    df = with_extra_columns(
        create_embeddings_df(
            spark, [*valid_rows, valid_rows[1], *INVALID_ROWS, (20, [1e30] * 8)]
        ),
        "score",
        "shard",
    )
    result_df = top_inner_products(df, df.where("vec_id % 10 = 0"), 10, parts=9)
    assert collect_sorted(result_df) == brute_force_top_k(
        valid_rows, 10, 10, inner_product
    )


def test_queries_replicated_across_shards_are_not_broadcast(spark, monkeypatch):
    plans, original_store = [], Scratch.store

    def capture_plan_and_store(scratch, df):
        plans.append(get_physical_plan(df))
        return original_store(scratch, df)

    monkeypatch.setattr(Scratch, "store", capture_plan_and_store)
    rows = random_vectors(400)
    embeddings_df = create_embeddings_df(spark, rows)
    result_df = top_inner_products(
        embeddings_df, embeddings_df.where("vec_id % 100 = 0"), 3, shard_rows=10
    )
    assert collect_sorted(result_df) == brute_force_top_k(rows, 100, 3, inner_product)
    shard_joins = [
        line for plan in plans for line in plan.splitlines() if "Join [shard#" in line
    ]
    assert shard_joins and not [line for line in shard_joins if "Broadcast" in line]


@pytest.mark.parametrize("rows", [[], random_vectors(1)])
def test_empty_or_single_row_input_returns_no_results(spark, rows):
    df = create_embeddings_df(spark, rows)
    assert nearest_neighbours(build_index(df), df, 5).count() == 0
    assert top_inner_products(df, df, 5).count() == 0
