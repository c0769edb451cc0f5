"""Tests that Poisson resampling matches the target source weights and shuffles the output."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_operators,
    with_extra_columns,
)
from tillhouse.llm.mixing import mix_sources, poisson_quantile
from tillhouse.sources.schemas import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def create_skewed_corpus(spark):
    source = F.when(F.col("id") < 16_000, "web").when(F.col("id") < 20_000, "books")
    return spark.range(21_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), source.alias("source")
    )


def get_source_proportions(rows):
    return {
        source: n / len(rows)
        for source, n in Counter(row.source for row in rows).items()
    }


def test_poisson_quantile_inverts_cdf(spark):
    def expected_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)
            if mean
            else 0
        )

    cases = [
        (probability, mean)
        for probability in (1e-6, 0.2, 0.5, 0.9, 0.999999)
        for mean in (0.0, 0.01, 1.0, 7.5, 5000.0)
    ]
    df = create_local_df(spark, cases, "share double, mean double")
    for row in df.withColumn(
        "copies", poisson_quantile(F.col("share"), F.col("mean"))
    ).collect():
        assert row.copies == expected_quantile(row.share, row.mean)


def test_output_matches_target_weights_and_is_globally_shuffled(any_session):
    mixed_df = mix_sources(
        create_skewed_corpus(any_session),
        {"web": 2, "books": 5, None: 3, "absent": 9},
        volume=2,
    )
    rows = mixed_df.collect()
    assert len(rows) == pytest.approx(42_000, rel=0.02)
    assert get_source_proportions(rows) == pytest.approx(
        {"web": 0.2, "books": 0.5, None: 0.3}, abs=0.01
    )
    assert get_source_proportions(rows[:3000]) == pytest.approx(
        get_source_proportions(rows), abs=0.03
    )
    assert [row.shuffle_key for row in rows] == sorted(
        {row.shuffle_key for row in rows}
    )
    assert {(row.doc_id, row.copy) for row in rows} == {
        (row.doc_id, n) for row in rows for n in range(row.copies)
    }
    assert_no_python_operators(mixed_df)


def test_default_weights_use_sqrt_of_size_regardless_of_partitioning(spark):
    rows = mix_sources(create_skewed_corpus(spark)).select("doc_id", "source").collect()
    assert get_source_proportions(rows) == pytest.approx(
        {"web": 4 / 7, "books": 2 / 7, None: 1 / 7}, abs=0.01
    )
    assert (
        rows
        == mix_sources(create_skewed_corpus(spark).repartition(7))
        .select("doc_id", "source")
        .collect()
    )
    assert (
        rows
        != mix_sources(create_skewed_corpus(spark), seed=1)
        .select("doc_id", "source")
        .collect()
    )


def test_upsamples_single_document_thousands_of_times(spark):
    mixed_df = mix_sources(
        create_local_df(
            spark, [(1, "a", "x"), (2, "b", "unweighted")], DOCUMENT_SCHEMA
        ),
        {"x": 1},
        volume=5000,
    )
    rows = mixed_df.collect()
    assert (
        sorted(row.copy for row in rows) == list(range(rows[0].copies))
        and 9_500 < len(rows) < 10_500
    )


def test_handles_nulls_duplicates_and_column_conflicts(spark):
    edge_cases = [
        (None, None, None),
        (1, "", "a"),
        (2, "x" * 200_000, "a"),
        (3, "same", "b"),
        (3, "same", "b"),
    ]
    mixed_df = mix_sources(
        with_extra_columns(create_local_df(spark, edge_cases, DOCUMENT_SCHEMA), "copy"),
        size=F.lit(1),
        volume=20,
    )
    copy_counts = Counter((row.doc_id, row.copy) for row in mixed_df.collect())
    assert {doc_id: n for (doc_id, _), n in copy_counts.items()} == {
        None: 1,
        1: 1,
        2: 1,
        3: 2,
    }
    assert_extra_columns_preserved(mixed_df)


def test_empty_or_unweighted_input_returns_no_rows_and_negative_weight_raises(spark):
    assert mix_sources(create_local_df(spark, [], DOCUMENT_SCHEMA)).count() == 0
    assert (
        mix_sources(
            create_local_df(spark, [(1, "a", "x")], DOCUMENT_SCHEMA), {"y": 1}
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        mix_sources(create_skewed_corpus(spark), {"web": -1})
