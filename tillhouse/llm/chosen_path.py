"""Random trees for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node samples ``1 / threshold`` MinHash positions on average and, for each position, routes a set to the child
keyed by its MinHash value there. Two sets at the similarity threshold therefore share one child per shared node on
average, more similar sets share more, and dissimilar sets diverge quickly. A node's ID is the hash of its path and
seeds its sampling, so every set can be routed independently.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.shingles import NUM_MINHASHES, MINHASH_DTYPE
from tillhouse.llm.tasks import flatten_bytes, flatten_values, splitmix64, concat_ranges

LEVELS_PER_STEP = 3


@dataclass(frozen=True)
class ForestConfig:
    """A forest of ``trees`` independent trees, each expanded in at most ``steps`` steps of three levels."""

    threshold: float
    trees: int
    steps: int

    def plant(self, sets: DataFrame) -> DataFrame:
        """Route each set one step down from every root and return the (``node``, ``doc_id``) assignments."""
        return self._descend(
            sets.withColumn(
                "nodes", F.sequence(F.lit(1).cast("long"), F.lit(self.trees))
            )
        )

    def grow(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Route ``members`` one step down from their current nodes and return the new assignments."""
        return self._descend(
            members.groupBy("doc_id")
            .agg(F.collect_list("node").alias("nodes"))
            .join(sets, "doc_id")
        )

    def _descend(self, assignments: DataFrame) -> DataFrame:
        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                signatures = (
                    flatten_bytes(batch["tokens"])[0]
                    .view(MINHASH_DTYPE)
                    .reshape(-1, NUM_MINHASHES)
                )
                nodes = flatten_values(batch["nodes"]).view(np.uint64)
                set_indices = batch["nodes"].value_parent_indices().to_numpy()
                for _ in range(LEVELS_PER_STEP):
                    nodes, set_indices = assign_to_children(
                        nodes, set_indices, signatures, self.threshold
                    )
                yield pa.record_batch(
                    {
                        "node": nodes.view(np.int64),
                        "doc_id": batch["doc_id"].take(set_indices),
                    }
                )

        return assignments.select("doc_id", "nodes", "tokens").mapInArrow(
            route_batches, "node bigint, doc_id bigint"
        )


def plan_forest(
    num_sets: int, threshold: float, recall: float, leaf_size: int
) -> ForestConfig:
    """Choose a depth that separates sets sharing half of their shingles, and enough trees to reach ``recall``.

    Recall is computed for the worst case: a pair exactly at the threshold, in nodes at the maximum depth.
    """
    steps = max(2, math.ceil(math.log2(max(num_sets / leaf_size, 1)) / LEVELS_PER_STEP))
    match_counts = np.arange(NUM_MINHASHES + 1)
    binomial_coeffs = np.array(
        [math.comb(NUM_MINHASHES, k) for k in match_counts], float
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (NUM_MINHASHES - match_counts)
    )
    base_fanout, extra_child_prob = divmod(1 / threshold, 1)
    collision_prob = np.ones(len(match_counts))
    for _ in range(steps * LEVELS_PER_STEP):
        miss_prob = 1 - collision_prob * match_counts / NUM_MINHASHES
        collision_prob = 1 - miss_prob**base_fanout * (
            1 - extra_child_prob + extra_child_prob * miss_prob
        )
    return ForestConfig(
        threshold,
        next(
            n for n in count(1) if match_pmf @ (1 - collision_prob) ** n <= 1 - recall
        ),
        steps,
    )


def assign_to_children(
    nodes: np.ndarray, set_indices: np.ndarray, signatures: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Route the sets at ``set_indices`` one level down from ``nodes``. Return the child nodes and their set indices."""
    seeds = splitmix64(nodes)
    fanouts = (1 / threshold + (seeds >> 12) / 2.0**52).astype(np.int64)
    sample_hashes = splitmix64(
        np.repeat(seeds, fanouts) + concat_ranges(1, fanouts).view(np.uint64)
    )
    set_indices = np.repeat(set_indices, fanouts)
    return (
        splitmix64(
            sample_hashes + signatures[set_indices, sample_hashes % NUM_MINHASHES]
        ),
        set_indices,
    )
