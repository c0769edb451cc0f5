"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is then assigned to a leaf. Queries visit leaves in
best-bin-first order. The number of visits is calibrated: a full scan finds the ground truth for a sample of
queries, and the number is increased until it reaches the target recall. Queries are then shuffled to the leaves
they visit. A skewed leaf, such as one with many duplicate vectors, is split into cells of bounded size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    bounded_sample,
    explode_partition_ids,
    hash_partition_id,
    compute_num_partitions,
)
from tillhouse.llm.kmeans_tree import KMeansTree, fit_tree, l2_normalize
from tillhouse.llm.tasks import configure_worker_pythonpath, iter_sorted_groups
from tillhouse.llm.vectors import (
    local_top_k,
    top_k_per_query,
    top_k_per_key,
    kth_highest,
    vectors_to_matrix,
    filter_valid_vectors,
    infer_dimension,
)
from tillhouse.sources.schemas import create_local_df
from tillhouse.sources.scratch import materialize, temporary_scratch

_SCORE_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf bigint"
_SCORES_PER_BATCH = 1 << 20
_MAX_BUFFERED_RESULTS = 1 << 19
_ROUNDING_TOLERANCE = 1e-12
_WIDENING_FACTOR = 1.1


@dataclass(frozen=True, eq=False)
class TreeIndex:
    """Materialized ``rows`` with their ``leaf``. The sample size bounds the size of ``tree`` and ``leaf_sizes``."""

    tree: Broadcast
    leaf_sizes: dict[int, int]
    rows: DataFrame
    dimension: int


def build_index(
    embeddings: DataFrame,
    *,
    branching: int = 16,
    leaf_rows: int = 256,
    sample_rows: int = 50_000,
) -> TreeIndex:
    """Index all valid vectors in leaves of about ``leaf_rows``, with a tree fitted on at most ``sample_rows``.

    A vector is skipped if it is null, zero, has a null or non-finite component, or differs from the table's most
    common dimension. Rows with a null id are dropped, and ids are deduplicated. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    dimension = infer_dimension(embeddings)
    configure_worker_pythonpath(spark)
    with temporary_scratch(spark) as scratch:
        vectors = scratch.store(_filter_nonzero_vectors(embeddings, dimension))
        n_vectors = vectors.count()
        sample = bounded_sample(vectors, "vec_id", n_vectors, sample_rows).toArrow()[
            "vector"
        ]
        points = _rescale_vectors(sample) if len(sample) else np.empty((0, dimension))
        tree = spark.sparkContext.broadcast(
            fit_tree(points, leaf_rows * len(points) / max(n_vectors, 1), branching)
        )

        @F.arrow_udf("bigint")
        def assign_leaf(column: pa.Array) -> pa.Array:
            return pa.array(tree.value.leaves_of(_rescale_vectors(column)))

        rows = materialize(vectors.withColumn("leaf", assign_leaf("vector")))
    return TreeIndex(
        tree, dict(rows.groupBy("leaf").count().collect()), rows, dimension
    )


def nearest_neighbours(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    calibration_queries: int = 512,
    cell_rows: int = 4096,
) -> DataFrame:
    """Return each query's ``k`` approximate neighbours as ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

    ``leaf_visits`` and ``measured_recall`` report the calibration, which uses at most ``calibration_queries``.
    A query never matches its own id, and visits extra leaves until it has ``k`` rows or exhausts the index. Ties
    are broken by smallest id. Queries are validated like indexed rows. The result is empty if either input is.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall in (0, 1]")
    spark = queries.sparkSession
    tree = index.tree
    leaf_sizes = index.leaf_sizes
    valid_queries = materialize(_filter_nonzero_vectors(queries, index.dimension))
    query_sample = bounded_sample(
        valid_queries, "vec_id", valid_queries.count(), calibration_queries
    ).toArrow()
    visits, measured_recall = _calibrate_leaf_visits(index, query_sample, k, recall)

    @F.arrow_udf("array<bigint>")
    def route_queries(column: pa.Array) -> pa.Array:
        routes = [
            _route_query(tree.value, leaf_sizes, query, visits, k + 1)
            for query in _rescale_vectors(column)
        ]
        return pa.array(routes, pa.list_(pa.int64()))

    def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_top_k(
            (
                hits
                for cell in iter_sorted_groups(batches, "cell")
                for hits in _search_cell(cell, k)
            ),
            k,
        )

    partition_counts = [
        (leaf, compute_num_partitions(size, cell_rows))
        for leaf, size in leaf_sizes.items()
    ]
    cells = F.broadcast(
        create_local_df(spark, partition_counts, "leaf bigint, parts bigint")
    )
    index_rows = index.rows.join(cells, "leaf").withColumn(
        "part", hash_partition_id(F.col("parts"), "vec_id")
    )
    query_rows = valid_queries.withColumn(
        "leaf", F.explode(route_queries("vector"))
    ).join(cells, "leaf")
    query_rows = query_rows.withColumn("part", explode_partition_ids(F.col("parts")))
    combined = index_rows.withColumn("asks", F.lit(False)).unionByName(
        query_rows.withColumn("asks", F.lit(True))
    )
    keyed = combined.select(
        F.xxhash64("leaf", "part").alias("cell"), "asks", "vec_id", "vector", "leaf"
    )
    scores = (
        keyed.repartition("cell")
        .sortWithinPartitions("cell", "asks")
        .mapInArrow(search_cells, _SCORE_SCHEMA)
    )
    calibration = {
        "leaf_visits": F.lit(visits),
        "measured_recall": F.lit(measured_recall),
    }
    return top_k_per_query(scores, k).withColumns(calibration)


def _filter_nonzero_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    return filter_valid_vectors(embeddings, dimension).where(
        F.exists("vector", lambda component: component != 0)
    )


def _calibrate_leaf_visits(
    index: TreeIndex, queries: pa.Table, k: int, recall: float
) -> tuple[int, float]:
    """Return the leaf visits needed for a recall two standard errors above the target, and the measured recall."""
    ground_truth = _find_ground_truth_leaves(index, queries, k) if len(queries) else {}
    if not ground_truth:
        return len(index.leaf_sizes), 1.0
    required_visits = []
    for query_id, query in zip(
        queries["vec_id"].to_pylist(), _rescale_vectors(queries["vector"]), strict=True
    ):
        route = _route_query(
            index.tree.value, index.leaf_sizes, query, len(index.leaf_sizes), 0
        )
        required_visits += [
            route.index(leaf) + 1 for leaf in ground_truth.get(query_id, [])
        ]
    target_recall = min(
        1.0, recall + 2 * math.sqrt(recall * (1 - recall) / len(required_visits))
    )
    visits = 1
    while (
        measured_recall := float(np.mean(np.array(required_visits) <= visits))
    ) < target_recall:
        visits = min(math.ceil(visits * _WIDENING_FACTOR), len(index.leaf_sizes))
    return visits, measured_recall


def _find_ground_truth_leaves(
    index: TreeIndex, queries: pa.Table, k: int
) -> dict[int, list[int]]:
    """Map each query id to the leaves of its exact ``k`` nearest neighbours, using a full scan."""
    queries_bc = index.rows.sparkSession.sparkContext.broadcast(
        queries.combine_chunks().to_batches()[0]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_top_k(
            (
                hits
                for rows in batches
                for hits in _find_nearest_in_batch(queries_bc.value, rows, k)
            ),
            k,
        )

    nearest = top_k_per_key(
        index.rows.mapInArrow(scan, _SCORE_SCHEMA),
        ["query_id"],
        [F.desc("score"), "vec_id"],
        k,
    )
    return dict(nearest.groupBy("query_id").agg(F.collect_list("leaf")).collect())


def _route_query(
    tree: KMeansTree,
    leaf_sizes: dict[int, int],
    query: np.ndarray,
    visits: int,
    min_rows: int,
) -> list[int]:
    route, n_rows = [], 0
    for leaf in filter(leaf_sizes.get, tree.best_bins_first(query)):
        if len(route) >= visits and n_rows >= min_rows:
            break
        route.append(leaf)
        n_rows += leaf_sizes[leaf]
    return route


def _search_cell(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Buffer the cell's index rows, which must come first, then stream any number of queries against them."""
    index_batches = []
    for batch in batches:
        n_index_rows = batch["asks"].false_count
        if n_index_rows:
            index_batches.append(batch[:n_index_rows])
        if index_batches and n_index_rows < len(batch):
            yield from _find_nearest_in_batch(
                batch[n_index_rows:], pa.concat_batches(index_batches), k
            )


def _find_nearest_in_batch(
    queries: pa.RecordBatch, rows: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Select top-k candidates with a matrix product, then rescore them because its rounding depends on layout."""
    row_ids = rows["vec_id"].to_numpy()
    row_vectors = _rescale_vectors(rows["vector"])
    unit_vectors = l2_normalize(row_vectors).T
    chunk_size = max(1, _SCORES_PER_BATCH // len(rows))
    for chunk in (
        queries[start : start + chunk_size]
        for start in range(0, len(queries), chunk_size)
    ):
        query_ids = chunk["vec_id"].to_numpy()
        query_vectors = _rescale_vectors(chunk["vector"])
        approx_scores = np.where(
            query_ids[:, None] == row_ids,
            -np.inf,
            l2_normalize(query_vectors) @ unit_vectors,
        )
        query_idx, row_idx = np.nonzero(
            approx_scores > kth_highest(approx_scores, k) - _ROUNDING_TOLERANCE
        )
        scores = _cosine_similarities(query_vectors, query_idx, row_vectors, row_idx)
        columns = [
            query_ids[query_idx],
            row_ids[row_idx],
            scores,
            rows["leaf"].take(row_idx),
        ]
        yield local_top_k(
            pa.record_batch(columns, ["query_id", "vec_id", "score", "leaf"]), k
        )


def _cosine_similarities(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute each pair's cosine similarity, summing in component order so that equal vectors tie exactly."""
    dot_products = sum(
        x[left_idx] * y[right_idx] for x, y in zip(left.T, right.T, strict=True)
    )
    left_norms, right_norms = (
        np.sqrt(np.cumsum(matrix * matrix, axis=1)[:, -1]) for matrix in (left, right)
    )
    return dot_products / (left_norms[left_idx] * right_norms[right_idx])


def _merge_top_k(results: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge a task's partial top-k results for each query, in bounded memory."""
    buffer, buffer_size = [], 0
    for result in results:
        buffer.append(result)
        buffer_size += len(result)
        if buffer_size > _MAX_BUFFERED_RESULTS:
            yield local_top_k(pa.concat_batches(buffer), k)
            buffer, buffer_size = [], 0
    if buffer:
        yield local_top_k(pa.concat_batches(buffer), k)


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two to keep its squares in floating-point range. Cosines are unchanged."""
    matrix = vectors_to_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
