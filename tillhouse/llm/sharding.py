"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A row maps to the first node clockwise from its key's hash, and
probes further clockwise while that node's shard is full. All rows in an arc share the same probe sequence, so slots
are allocated from a few aggregated counts per arc. Each row's rank within its group then determines its shard.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import hash_partition_id, wrap_in_struct
from tillhouse.llm.tasks import configure_worker_pythonpath
from tillhouse.operators.joins import lookup
from tillhouse.operators.slices import plan_slices
from tillhouse.operators.windows import order_by_slices, row_number
from tillhouse.sources.schemas import create_local_df
from tillhouse.sources.scratch import materialize, temporary_scratch

_NUM_LANES = 16
_QUEUE_KEYS = ["later", "arc", "lane"]
_ALLOCATION_SCHEMA = "later boolean, arc bigint, lane bigint, first_rank bigint, taken bigint, shard int, first_slot bigint"


class HashRing:
    """Consistent hash ring of virtual nodes in clockwise order. Node positions are independent of the shard count."""

    def __init__(self, num_shards: int, virtual_nodes: int):
        nodes = sorted(
            (_hash_to_ring(f"{shard}:{node}"), shard)
            for shard in range(num_shards)
            for node in range(virtual_nodes)
        )
        self.points = np.array([point for point, _ in nodes])
        self.owners = [shard for _, shard in nodes]

    def arc(self, key_hash: Column) -> Column:
        """Return the index of the first node at or after a 64-bit hash on the ring."""

        @F.arrow_udf("bigint")
        def find_next_node(hashes: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(self.points, hashes.to_numpy()) % len(self.points)
            )

        return find_next_node(key_hash)


class _Queue(NamedTuple):
    """A group of rows in one arc. Shared keys are salted across lanes; rows needing no co-location are placed later."""

    later: bool
    arc: int
    lane: int
    rows: int


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    order: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 128,
) -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column holding the row's contiguous, zero-based index within its shard.

    Each shard is capped at ``1 + slack`` times the mean row count, rounded up; with zero slack, shard sizes differ
    by at most one. Higher slack reassigns fewer rows when a shard is added. Rows that share a ``key`` are placed
    first, so they are co-located unless they fill a shard. Their ``order`` values determine their slots.

    Null is treated as a regular key. Duplicate rows each get their own slot, and ties on key and order are broken
    arbitrarily. Empty input gives empty output. Existing ``shard`` or ``slot`` columns are replaced.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    spark = df.sparkSession
    ring = HashRing(num_shards, virtual_nodes)
    configure_worker_pythonpath(spark)
    with temporary_scratch(spark) as scratch:
        hashed_df = scratch.store(
            wrap_in_struct(
                df, ["shard", "slot"], point=F.xxhash64(key), order=F.col(order)
            )
        )
        capacities = _compute_shard_capacities(hashed_df.count(), num_shards, slack)
        shared_keys_df = scratch.store(
            hashed_df.groupBy("point")
            .agg(F.count("*").alias("peers"))
            .where("peers > 1")
        )
        queue_columns = {
            "later": F.isnull("peers") | (F.col("peers") > min(capacities)),
            "arc": ring.arc(F.col("point")),
            "lane": F.when(F.isnull("peers"), 0).otherwise(
                hash_partition_id(_NUM_LANES, "order")
            ),
        }
        queued_df = materialize(
            lookup(hashed_df, shared_keys_df, ["point"]).withColumns(queue_columns)
        )

    # Safe to collect: the virtual node count bounds the number of queues, and there is at most one allocation per
    # queue plus one per shard.
    queues = sorted(
        _Queue(*row) for row in queued_df.groupBy(*_QUEUE_KEYS).count().collect()
    )
    allocations_df = create_local_df(
        spark, list(_allocate_slots(ring, queues, capacities)), _ALLOCATION_SCHEMA
    )

    ranked_df = (
        order_by_slices(
            queued_df, plan_slices(queued_df, _QUEUE_KEYS, ["point", "order"])
        )
        .add(rank=row_number())
        .result()
    )
    slot_offset = F.col("rank") - 1 - F.col("first_rank")
    assigned_df = ranked_df.join(F.broadcast(allocations_df), _QUEUE_KEYS).where(
        (slot_offset >= 0) & (slot_offset < F.col("taken"))
    )
    return assigned_df.select(
        "row.*", "shard", (F.col("first_slot") + slot_offset).alias("slot")
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot. Large shards are written by multiple tasks."""
    assigned_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _allocate_slots(
    ring: HashRing, queues: Sequence[_Queue], capacities: Sequence[int]
) -> Iterator[tuple]:
    """Probe the ring clockwise for all queues in lockstep, allocating slots from shards with spare capacity."""
    loads = [0] * len(capacities)
    for is_deferred in (False, True):
        allocated_counts = {queue: 0 for queue in queues if queue.later == is_deferred}
        for step in range(len(ring.owners)):
            for queue, first_rank in allocated_counts.items():
                shard = ring.owners[(queue.arc + step) % len(ring.owners)]
                if num_slots := min(
                    queue.rows - first_rank, capacities[shard] - loads[shard]
                ):
                    yield is_deferred, queue.arc, queue.lane, first_rank, num_slots, shard, loads[
                        shard
                    ]
                    loads[shard] += num_slots
                    allocated_counts[queue] += num_slots
            allocated_counts = {
                queue: count
                for queue, count in allocated_counts.items()
                if count < queue.rows
            }


def _hash_to_ring(name: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(name.encode(), digest_size=8).digest(), signed=True
    )
