"""Tests for the DataFrame helpers shared by the corpus operators."""

from tests.llm.corpus import max_partition_fraction
from tests.support import collect_sorted
from tillhouse.llm.frames import replicate_rows
from tillhouse.sources.schemas import create_local_df


def test_copy_indices_are_contiguous_for_any_count(spark):
    counts = [None, -1, 0, 1, 32, 33, 49, 50, 1000]
    replicated_df = replicate_rows(
        create_local_df(spark, enumerate(counts), "id int, times int"),
        "times",
        "copy",
        key="id",
    )
    assert collect_sorted(replicated_df, "id", "copy") == [
        (n, copy) for n, count in enumerate(counts) for copy in range(count or 0)
    ]


def test_inaccurate_expected_count_does_not_affect_output(spark):
    df = create_local_df(
        spark,
        [(0, 0, 99.0), (1, 2, 99.0), (2, 70, 0.5)],
        "id int, times int, mean double",
    )
    replicated_df = replicate_rows(df, "times", "copy", key="id", expected="mean")
    assert collect_sorted(replicated_df, "id", "copy") == [
        (1, 0),
        (1, 1),
        *[(2, copy) for copy in range(70)],
    ]


def test_heavily_replicated_row_is_distributed_across_partitions(spark):
    replicated_df = replicate_rows(
        create_local_df(spark, [(1, 250_000)], "id int, times int"),
        "times",
        "copy",
        key="id",
    )
    assert max_partition_fraction(replicated_df) < 0.2
