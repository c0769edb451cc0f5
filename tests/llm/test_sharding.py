"""Test that consistent hashing bounds shard sizes and reassigns few rows when a shard is added."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    with_extra_columns,
)
from tests.support import collect_sorted
from tillhouse.llm.sharding import HashRing, assign_shards, write_shards


def numbered(spark, num_rows):
    return spark.range(num_rows).toDF("doc_id")


def get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous from zero and return the row count per shard."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return Counter({shard: len(slots) for shard, slots in slots_by_shard.items()})


def test_clockwise_probing_skips_only_full_shards(spark):
    assigned_df = assign_shards(numbered(spark, 1000), 7, slack=0.05, virtual_nodes=4)
    rows = assigned_df.withColumn("point", F.xxhash64("doc_id")).collect()
    ring = HashRing(7, 4)
    shard_sizes = get_shard_sizes(rows)
    assert len(rows) == 1000 and max(shard_sizes.values()) == 150
    for row in rows:
        probe_order = np.roll(
            ring.owners, -np.searchsorted(ring.points, row.point)
        ).tolist()
        assert all(
            shard_sizes[shard] == 150
            for shard in probe_order[: probe_order.index(row.shard)]
        )


def test_adding_shard_reassigns_proportional_fraction_of_rows(spark):
    before, after = (
        collect_sorted(
            assign_shards(numbered(spark, 5000), n, slack=0.1), "doc_id", "shard"
        )
        for n in (10, 11)
    )
    assert 0.05 < len(set(before) - set(after)) / 5000 < 0.15


def test_hot_key_spans_shards_while_small_groups_stay_colocated(strained):
    texts = [
        "hot" if n % 3 == 0 else f"pair {n // 3}" if n < 90 else f"single {n}"
        for n in range(601)
    ]
    corpus_df = create_documents_df(strained, enumerate(texts))
    rows = assign_shards(corpus_df, 6, key="text").collect()
    assert sorted(get_shard_sizes(rows).values()) == [100] * 5 + [101]
    shards_per_key = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert {text for text, count in shards_per_key.items() if count > 1} == {"hot"}
    assert sorted(rows) == sorted(
        assign_shards(corpus_df.repartition(5), 6, key="text").collect()
    )


def test_assigns_slots_with_nulls_duplicates_and_column_name_collisions(spark):
    edge_case_df = create_documents_df(
        spark, [(None, None), (None, ""), (1, "x" * 1_000_000), (2, "a"), (2, "a")]
    )
    assigned_df = assign_shards(with_extra_columns(edge_case_df, "shard", "Slot"), 3)
    assert sorted(get_shard_sizes(assigned_df.collect()).values()) == [1, 2, 2]
    assert_extra_columns_preserved(assigned_df)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 4).count() == 0
    with pytest.raises(ValueError):
        assign_shards(numbered(spark, 1), 0)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(numbered(spark, 40), 2), str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ] == list(range(20))
