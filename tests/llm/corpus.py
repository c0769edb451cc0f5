"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tillhouse.sources.schemas import create_local_df

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "rank",
    "count",
    "size",
    "label",
    "node",
    "origin",
    "place",
    "_slice",
    "carried",
    "a.b",
)
INVALID_VECTORS = (
    None,
    [],
    [1.0],
    [1.0, None] * 4,
    [1.0, float("nan")] * 4,
    [1.0, float("-inf")] * 4,
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "sha",
        "tu",
        "vé",
        "bo",
        "an",
        "es",
        "zü",
        "pla",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def create_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, "vec_id bigint, embedding array<double>")


def random_vectors(count: int, dimension: int = 8) -> list[tuple[int, list[float]]]:
    return list(
        enumerate(np.random.default_rng(1).normal(size=(count, dimension)).tolist())
    )


def with_extra_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ],
    )


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert {row[name] for row in df.collect() for name in CONFLICTING_COLUMN_NAMES} == {
        "extra"
    }


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def assert_no_python_operators(df: DataFrame) -> None:
    assert not any(
        operator in get_physical_plan(df)
        for operator in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


def get_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return str(Path(os.environ["TOKENIZER_DIR"], name))
