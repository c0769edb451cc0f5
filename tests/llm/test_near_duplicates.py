"""Tests for the Chosen Path similarity join against a brute-force all-pairs reference."""

import re
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    mutate_text,
    max_partition_fraction,
    generate_text,
    with_extra_columns,
)
from tests.support import get_physical_plan, collect_sorted, session_with_conf
from tillhouse.llm.chosen_path import LEVELS_PER_STEP, assign_to_children, plan_forest
from tillhouse.llm.links import connected_components
from tillhouse.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    join_pair_texts,
    drop_ids_and_deduplicate,
)
from tillhouse.llm.shingles import (
    NUM_MINHASHES,
    MINHASH_DTYPE,
    jaccard_upper_bounds,
    compute_sketches,
)
from tillhouse.sources.schemas import create_local_df
from tillhouse.sources.scratch import Scratch


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(texts, width):
    shingle_sets, labels = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= 80 * (len(set_a) + len(set_b) - overlap):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def build_near_duplicate_corpus():
    """Build a corpus of near-threshold variants, chained edits, a shared passage, exact duplicates and unrelated texts."""
    edit_chain = [generate_text(2, 150)]
    for seed in range(25):
        edit_chain.append(mutate_text(edit_chain[-1], seed, 2))
    variants = [
        mutate_text(generate_text(1, 120), seed, 1 + seed % 8) for seed in range(90)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 60)} {generate_text(100 + n, 2 + n)}" for n in range(40)
    ]
    texts = [
        *edit_chain,
        *variants,
        *shared_prefix_texts,
        *[generate_text(4, 30)] * 60,
        *(generate_text(200 + n, 40) for n in range(30)),
    ]
    return np.random.default_rng(0).permutation(texts).tolist()


@pytest.mark.parametrize("width, leaf_size", [(2, 1024), (2, 8), (5, 16)])
def test_groups_match_brute_force(strained, width, leaf_size):
    texts = build_near_duplicate_corpus()
    groups_df = near_duplicate_groups(
        create_documents_df(strained, enumerate(texts)), width, leaf_size=leaf_size
    )
    assert collect_sorted(groups_df) == brute_force_components(texts, width)


def test_tree_node_label_join_is_not_recomputed(strained):
    original_store, join_counts = Scratch.store, []

    def count_joins_and_store(scratch, df):
        if df.sparkSession is strained and "node" in df.columns:
            matches = re.findall(
                r"Join \[doc_id#\w+\], \[doc_id#\w+\], LeftOuter", get_physical_plan(df)
            )
            join_counts.append(("size" in df.columns, len(matches)))
        return original_store(scratch, df)

    texts = [
        mutate_text(generate_text(1, 120), seed, 1 + seed % 8) for seed in range(40)
    ]
    with patch.object(Scratch, "store", count_joins_and_store):
        groups_df = near_duplicate_groups(
            create_documents_df(strained, enumerate(texts)), 2
        )
    assert collect_sorted(groups_df) == brute_force_components(texts, 2)
    assert {(has_sizes, count) for has_sizes, count in join_counts if count} == {
        (False, 1)
    }


def test_handles_short_empty_and_long_texts_and_threshold_boundary(spark):
    long_text = generate_text(1, 100_000)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "One",
        " one\x0b",
        "É",
        "é",
        "a b c d e",
        "A b\rc d e f",
        "p q r s",
        "p q r s t",
    ]
    texts += [
        "x\xa0y",
        long_text,
        mutate_text(long_text, 1, 2000),
        long_text[: len(long_text) // 2] + generate_text(2, 50_000),
    ]
    groups = collect_sorted(
        near_duplicate_groups(
            with_extra_columns(create_documents_df(spark, enumerate(texts)), "kept"), 2
        )
    )
    assert groups == brute_force_components(texts, 2)
    assert [doc_id for doc_id, *_, is_kept in groups if not is_kept] == [5, 9, 14]


def test_keeps_one_row_per_group_and_preserves_null_ids(spark):
    text = generate_text(1, 100)
    edge_cases = [
        (5, text),
        (5, text),
        (7, mutate_text(text, 1, 1)),
        (None, text),
        (8, None),
        (9, None),
        (3, "a"),
        (3, "b"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(create_documents_df(spark, edge_cases), "kept")
    )
    assert collect_sorted(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, 3, 5, 8, 9)
    ]
    assert_extra_columns_preserved(deduplicated_df)


def test_pairs_sharing_hot_key_are_distributed_across_partitions(spark, strain):
    session = session_with_conf(
        spark, strain | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    texts_df = create_documents_df(
        session, [(n, f"text {n}") for n in range(2001)]
    ).withColumn("text_hash", F.xxhash64("text"))
    pairs_df = create_local_df(
        session, [(n, 0) for n in range(1, 2001)], "doc_id bigint, partner bigint"
    )
    joined_df = join_pair_texts(pairs_df, texts_df)
    assert collect_sorted(joined_df, "doc_id", "text", "partner_text") == [
        (n, b"text %d" % n, b"text 0") for n in range(1, 2001)
    ]
    assert max_partition_fraction(joined_df) < 0.35


def test_drop_ids_avoids_shuffle_when_ids_are_unique(spark):
    deduplicated_df = drop_ids_and_deduplicate(
        create_documents_df(spark, enumerate("abc")),
        create_local_df(spark, [(1,)], "doc_id bigint"),
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert collect_sorted(deduplicated_df) == [(0, "a"), (2, "c")]


def test_duplicate_ids_are_deduplicated_or_dropped_entirely(strained):
    edge_cases = [
        (None, "a"),
        (None, "a"),
        *[(1, "b")] * 50,
        (2, "c"),
        (2, "d"),
        (3, None),
        (4, "e"),
    ]
    deduplicated_df = drop_ids_and_deduplicate(
        create_documents_df(strained, edge_cases),
        create_local_df(strained, [(2,), (4,)], "doc_id bigint"),
    )
    assert collect_sorted(deduplicated_df) == [
        (None, "a"),
        (None, "a"),
        (1, "b"),
        (3, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_forest_meets_target_recall_for_pairs_at_threshold():
    forest = plan_forest(100_000, 0.8, 0.95, 1024)
    num_pairs = 500
    words_by_pair = [[f"w{pair}x{n}" for n in range(100)] for pair in range(num_pairs)]
    texts = pa.array(
        [
            " ".join(doc_words)
            for words in words_by_pair
            for doc_words in (words[:90], words[10:])
        ]
    )
    minhashes = np.frombuffer(
        b"".join(compute_sketches(texts, 1)["tokens"].to_pylist()), MINHASH_DTYPE
    ).reshape(-1, NUM_MINHASHES)
    doc_indices = np.repeat(np.arange(2 * num_pairs), forest.trees)
    nodes = (
        doc_indices // 2 * forest.trees + np.arange(len(doc_indices)) % forest.trees + 1
    ).astype(np.uint64)
    for _ in range(forest.steps * LEVELS_PER_STEP):
        nodes, doc_indices = assign_to_children(nodes, doc_indices, minhashes, 0.8)
    shares_node = np.isin(nodes, nodes[doc_indices % 2 == 1]) & (doc_indices % 2 == 0)
    assert len(set(doc_indices[shares_node])) / num_pairs == pytest.approx(
        0.95, abs=0.03
    )


def test_bitmap_bounds_never_underestimate_jaccard_similarity():
    texts = [
        mutate_text(generate_text(1, num_words), num_words, num_words % 40)
        for num_words in range(400, 1400, 37)
    ]
    shingle_sets = [shingles(text, 3) for text in texts]
    sketches = compute_sketches(pa.array(texts), 3)
    upper_bounds = jaccard_upper_bounds(
        sketches["n_shingles"], sketches["bitmap"].to_pylist(), 0.8
    )
    exact_jaccard = np.array(
        [
            [len(set_a & set_b) / len(set_a | set_b) for set_b in shingle_sets]
            for set_a in shingle_sets
        ]
    )
    assert (upper_bounds >= exact_jaccard).all() and (
        upper_bounds[exact_jaccard < 0.7] < 0.8
    ).all()


@pytest.mark.parametrize("links_per_task", [15, 1000])
def test_connected_components_are_independent_of_partitioning(spark, links_per_task):
    path = np.random.default_rng(0).permutation(40).tolist()
    edges_df = create_local_df(
        spark,
        [*zip(path, path[1:], strict=False), (51, 50), (51, 52)],
        "a bigint, b bigint",
    )
    expected = [(n, 0) for n in range(40)] + [(n, 50) for n in (50, 51, 52)]
    assert collect_sorted(connected_components(edges_df, links_per_task)) == expected
