"""Exact top-k inner product search using the three-phase uniform threshold algorithm (TPUT; Cao and Wang, 2004).

The dimensions are split into ``parts``, so a score is the sum of one partial score from each part's score list. The
lists are never materialized. Each score partition holds one part of one shard of the rows, and computes its segment
of the lists on demand for one block of queries.

1. Each partition returns its local top-k. The ``k``-th highest full score among these candidates is the cutoff, a
   lower bound on the scores in the result.
2. A row that reaches the cutoff must score at least ``cutoff / parts`` in some list. This uniform threshold is sent
   to all partitions, which return every entry at or above it.
3. Rows found in all lists raise the cutoff. The others are pruned if the upper bound on their score is below the
   cutoff, and the partitions compute exact scores for the remaining candidates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    hash_partition_id,
    compute_num_partitions,
    replicate_rows,
    staged,
)
from tillhouse.llm.tasks import (
    to_list_array,
    configure_worker_pythonpath,
    lengths_to_offsets,
)
from tillhouse.llm.vectors import (
    local_top_k,
    top_k_per_query,
    top_k_per_key,
    kth_highest,
    vectors_to_matrix,
    filter_valid_vectors,
    infer_dimension,
)
from tillhouse.sources.scratch import Scratch, materialize

_MISSING_SCORE = np.iinfo(np.int64).min
_SCORE_LIMIT = 2.0**63 * (1 - 1e-9)
_SCORE_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_WIDE_DECIMAL_TYPE = "decimal(38, 0)"


def top_inner_products(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    scale: int = 1024,
    parts: int = 2,
    shard_rows: int = 4096,
    block_queries: int = 1024,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each component ``x`` is quantised to ``floor(scale * x)``, so scores are exact integers. A query never matches
    the row with its own id, and ties are broken by the smaller id. ``parts``, ``shard_rows`` and ``block_queries``
    control partitioning and do not affect the result.

    A row or query is dropped if its id is null, or if its vector is null, has a null or non-finite component,
    differs from the most common length in ``embeddings``, or has a squared norm that would overflow 64 bits. Inputs
    are deduplicated by id. The result is empty if either input is empty, and extra columns are ignored.
    """
    if k < 1 or parts < 1:
        raise ValueError("k and parts must be positive")
    spark = embeddings.sparkSession
    dimension = infer_dimension(embeddings)
    configure_worker_pythonpath(spark)
    with staged(spark) as scratch:
        # Identical vectors tie, so keep only their k smallest ids, plus one in case a self-match is excluded.
        vectors = top_k_per_key(
            _quantise_vectors(embeddings, dimension, scale),
            ["vector"],
            ["vec_id"],
            k + 1,
        ).drop("rank")
        shards = _Sliced.of(vectors, "shard", shard_rows, parts, scratch)
        blocks = _Sliced.of(
            _quantise_vectors(queries, dimension, scale),
            "block",
            block_queries,
            parts,
            scratch,
        )
        score_lists = _DistributedScoreLists(shards, blocks, parts)

        top_k = scratch.store(
            top_k_per_query(score_lists.exact_scores(score_lists.best_entries(k)), k)
        )

        candidates = scratch.store(
            score_lists.entries_reaching(_get_top_k_thresholds(top_k, k))
        )
        fully_scored = candidates.where(F.col("lists") == parts).select(
            "query_id", "vec_id", "score"
        )
        top_k = scratch.store(_merge_top_k(top_k, fully_scored, k))

        unseen_upper_bound = (parts - F.col("lists")) * (
            F.col("threshold").cast(_WIDE_DECIMAL_TYPE) - 1
        )
        partially_scored = candidates.where(F.col("lists") < parts).join(
            _get_top_k_thresholds(top_k, k), "query_id"
        )
        remaining_candidates = partially_scored.where(
            F.col("score") + unseen_upper_bound >= F.col("cutoff")
        )
        return materialize(
            _merge_top_k(top_k, score_lists.exact_scores(remaining_candidates), k)
        )


def _quantise_vectors(embeddings: DataFrame, dimension: int, scale: int) -> DataFrame:
    def add_square(acc: Column, component: Column) -> Column:
        return acc + F.pow(F.abs(component * scale) + 1, 2)

    in_range = filter_valid_vectors(embeddings, dimension).where(
        F.aggregate("vector", F.lit(0.0), add_square) < _SCORE_LIMIT
    )
    return in_range.withColumn(
        "vector", F.transform("vector", lambda component: F.floor(component * scale))
    )


def _get_top_k_thresholds(top_k: DataFrame, k: int) -> DataFrame:
    """Return each query's current ``k``-th score and id. Queries with fewer results are complete and are omitted."""
    return (
        top_k.where(F.col("rank") == k)
        .select("query_id", "score", "vec_id")
        .toDF("query_id", "cutoff", "cutoff_id")
    )


def _merge_top_k(top_k: DataFrame, scores: DataFrame, k: int) -> DataFrame:
    return top_k_per_query(top_k.drop("rank").unionByName(scores).distinct(), k)


@dataclass(frozen=True, eq=False)
class _Sliced:
    """Vectors hashed into ``groups`` of bounded size, stored as one row of sorted ids and values per group and part."""

    table: DataFrame
    groups: int

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        group_col: str,
        rows_per_group: int,
        parts: int,
        scratch: Scratch,
    ) -> "_Sliced":
        def split_into_parts(key: tuple, group: pa.Table) -> pa.Table:
            group = group.sort_by("vec_id")
            slices = [
                values.ravel()
                for values in np.array_split(
                    vectors_to_matrix(group["vector"]), parts, axis=1
                )
            ]
            ids = to_list_array(
                np.tile(group["vec_id"].to_numpy(), parts),
                np.arange(parts + 1) * len(group),
            )
            values = to_list_array(
                np.concatenate(slices),
                lengths_to_offsets(np.array([len(values) for values in slices])),
            )
            columns = [np.full(parts, key[0].as_py()), np.arange(parts), ids, values]
            return pa.table(
                columns, [group_col, "part", f"{group_col}_ids", f"{group_col}_values"]
            )

        vectors = scratch.store(vectors)
        num_groups = compute_num_partitions(vectors.count(), rows_per_group)
        grouped = vectors.withColumn(
            group_col, hash_partition_id(num_groups, "vec_id")
        ).groupBy(group_col)
        schema = f"{group_col} bigint, part bigint, {group_col}_ids array<bigint>, {group_col}_values array<bigint>"
        return cls(
            scratch.store(grouped.applyInArrow(split_into_parts, schema)), num_groups
        )


class _ScorePartition:
    """One part of a row shard and of a query block, with the optional ``request`` to evaluate against them."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.ids, self.rows = self._vectors(batch, row, "shard")
        self.query_ids, self.queries = self._vectors(batch, row, "block")
        request = (
            batch["request"][row].values.flatten()
            if "request" in batch.column_names
            else []
        )
        self.request = [column.to_numpy() for column in request]

    def lists(self) -> np.ndarray:
        """Compute the query-by-row partial scores, using the much faster float64 where it is exact (below 2**53)."""
        score_bound = float(np.abs(self.queries).sum(axis=1).max()) * float(
            np.abs(self.rows).max(initial=0)
        )
        exact_dtype = np.float64 if score_bound < 2**53 else np.int64
        scores = (
            self.queries.astype(exact_dtype) @ self.rows.astype(exact_dtype).T
        ).astype(np.int64)
        scores[self.query_ids[:, None] == self.ids] = _MISSING_SCORE
        return scores

    def entries(
        self,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
        scores: np.ndarray,
        **extra_cols: np.ndarray,
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "query_id": self.query_ids[query_idx],
                "vec_id": self.ids[row_idx],
                "score": scores,
                **extra_cols,
            }
        )

    @staticmethod
    def _vectors(
        batch: pa.RecordBatch, row: int, prefix: str
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, values = (
            batch[f"{prefix}_{suffix}"][row].values.to_numpy()
            for suffix in ("ids", "values")
        )
        return ids, values.reshape(len(ids), -1)


@dataclass(frozen=True, eq=False)
class _DistributedScoreLists:
    """The three operations on score partitions: local top-k, threshold scan and exact scoring."""

    shards: _Sliced
    blocks: _Sliced
    parts: int

    def best_entries(self, k: int) -> DataFrame:
        def select_top_k(partition: _ScorePartition) -> pa.RecordBatch:
            scores = partition.lists()
            top_idx = np.nonzero(
                (scores >= kth_highest(scores, k)) & (scores > _MISSING_SCORE)
            )
            return local_top_k(partition.entries(*top_idx, scores[top_idx]), k)

        return self._ask(self._to_all_shards(self.blocks.table), select_top_k)

    def entries_reaching(self, cutoffs: DataFrame) -> DataFrame:
        """Count (``lists``) and sum (``score``) the partial scores at or above ``threshold``, per query and row."""
        parts = self.parts

        def filter_by_threshold(partition: _ScorePartition) -> pa.RecordBatch:
            query_ids, cutoff, cutoff_id = partition.request
            requested_idx = np.searchsorted(partition.query_ids, query_ids)
            # A row with a larger id than the k-th result loses the tie-break, so it must exceed the cutoff.
            tie_threshold = -(-cutoff // parts)
            win_threshold = cutoff // parts + 1
            thresholds = np.where(
                partition.ids > cutoff_id[:, None],
                win_threshold[:, None],
                tie_threshold[:, None],
            )
            scores = partition.lists()[requested_idx]
            query_idx, row_idx = np.nonzero(scores >= thresholds)
            return partition.entries(
                requested_idx[query_idx],
                row_idx,
                scores[query_idx, row_idx],
                threshold=thresholds[query_idx, row_idx],
            )

        requests = cutoffs.groupBy(self._block).agg(
            F.collect_list(F.struct(*cutoffs.columns)).alias("request")
        )
        replicated_blocks = self._to_all_shards(
            self.blocks.table.join(requests, "block")
        )
        entries = self._ask(
            replicated_blocks, filter_by_threshold, f"{_SCORE_SCHEMA}, threshold bigint"
        )
        grouped = entries.groupBy("query_id", "vec_id", "threshold")
        return grouped.agg(F.count("*").alias("lists"), F.sum("score").alias("score"))

    def exact_scores(self, pairs: DataFrame) -> DataFrame:
        def score_pairs(partition: _ScorePartition) -> pa.RecordBatch:
            query_idx, row_idx = map(
                np.searchsorted, (partition.query_ids, partition.ids), partition.request
            )
            query_idx, row_idx = np.divmod(
                np.unique(query_idx * len(partition.ids) + row_idx), len(partition.ids)
            )
            scores = np.zeros(len(row_idx), np.int64)
            for query_values, row_values in zip(
                partition.queries.T, partition.rows.T, strict=True
            ):
                scores += query_values[query_idx] * row_values[row_idx]
            return partition.entries(query_idx, row_idx, scores)

        by_partition = pairs.groupBy(
            hash_partition_id(self.shards.groups, "vec_id").alias("shard"), self._block
        )
        requests = by_partition.agg(
            F.collect_list(F.struct("query_id", "vec_id")).alias("request")
        )
        entries = self._ask(requests.join(self.blocks.table, "block"), score_pairs)
        return entries.groupBy("query_id", "vec_id").agg(F.sum("score").alias("score"))

    @property
    def _block(self) -> Column:
        return hash_partition_id(self.blocks.groups, "query_id").alias("block")

    def _to_all_shards(self, blocks: DataFrame) -> DataFrame:
        with_shard_count = blocks.withColumn("shards", F.lit(self.shards.groups))
        return replicate_rows(with_shard_count, "shards", "shard", key="block").drop(
            "shards"
        )

    def _ask(
        self, blocks: DataFrame, partition_func: Callable, schema: str = _SCORE_SCHEMA
    ) -> DataFrame:
        """Join query blocks to their ``shard`` and apply ``partition_func`` to each resulting score partition."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                partition_func(_ScorePartition(batch, row))
                for batch in batches
                for row in range(len(batch))
            )

        # Force a sort-merge join: Spark's size estimate ignores replication, so it would broadcast all block copies.
        return (
            blocks.hint("merge")
            .join(self.shards.table, ["shard", "part"])
            .mapInArrow(process_batches, schema)
        )
