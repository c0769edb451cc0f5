"""Shared helpers for embedding search: vector validation and top-k ranking."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.tasks import flatten_values, index_in_run


def infer_dimension(embeddings: DataFrame) -> int:
    """Return the most common non-empty vector length, preferring the shorter on ties, or 1 if there is none."""
    lengths = embeddings.select(F.array_size("embedding").alias("length")).where(
        "length > 0"
    )
    most_common = (
        lengths.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    )
    return most_common["length"] if most_common else 1


def filter_valid_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and exactly ``dimension`` components, all finite.

    Rows are deduplicated by id, keeping the vector that sorts first.
    """
    vector = F.col("embedding").cast("array<double>").alias("vector")
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), vector)
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    valid_vectors = vectors.where(
        F.isnotnull("vec_id") & (F.array_size("vector") == dimension) & is_finite
    )
    return top_k_per_key(valid_vectors, ["vec_id"], ["vector"], 1).drop("rank")


def top_k_per_key(
    df: DataFrame, keys: list[str], order_by: list[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key with their ``rank``. Spark applies the limit per task before the shuffle."""
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col("rank") <= k)


def top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest scores per query, breaking ties by the smaller ``vec_id``."""
    top_k = top_k_per_key(scores, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    return flatten_values(vectors).reshape(len(vectors), -1)


def local_top_k(scores: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Select the same rows as ``top_k_per_query`` within a single Arrow batch, without adding ``rank``."""
    sorted_scores = scores.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    return sorted_scores.filter(index_in_run(sorted_scores["query_id"].to_numpy()) < k)


def kth_highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a column vector of each row's ``k``-th highest value, or its minimum if it has fewer than ``k``."""
    kth_index = max(scores.shape[1] - k, 0)
    return np.partition(scores, kth_index, axis=1)[:, kth_index, None]
