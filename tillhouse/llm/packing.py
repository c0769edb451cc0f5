"""Pack pieces into sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Sequences are filled one at a time. Each starts with the longest remaining piece, and a subset-sum search over the
available lengths finds the combination with the least slack. Pieces are first hash-partitioned into groups of
bounded size, so every group has the corpus's length distribution and wastes little more than its last sequence.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillhouse.llm.frames import (
    hash_partition_id,
    compute_num_partitions,
    replicate_rows,
    wrap_in_struct,
)
from tillhouse.llm.tasks import configure_worker_pythonpath, lengths_to_offsets
from tillhouse.sources.scratch import materialize

_OUTPUT_COLUMNS = ("sequence_id", "offset")
_SEQUENCE_BITS = 32


def pack_pieces(
    pieces: DataFrame, capacity: int, group_pieces: int = 20_000
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Pieces are contiguous from offset 0.

    The total ``length`` of a sequence is at most ``capacity``. A task packs about ``group_pieces`` pieces at once.
    The result is independent of the input partitioning: ties in length are broken by a hash of all columns, so
    map columns are not supported.

    Duplicate rows are all packed and are distributed across groups. Other columns may be null, but a length that is
    null or outside 1 to ``capacity`` raises ``ValueError``. Empty input returns an empty result. Existing
    ``sequence_id`` and ``offset`` columns are overwritten.
    """
    configure_worker_pythonpath(pieces.sparkSession)
    wrapped = materialize(
        wrap_in_struct(pieces, _OUTPUT_COLUMNS, length=F.col("length").cast("bigint"))
    )
    total, n_valid = wrapped.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < total:
        raise ValueError(
            f"{total - n_valid} pieces have no length from 1 to {capacity}"
        )

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("ticket")
        sequence_ids, offsets = assign_bins(group["length"].to_numpy(), capacity)
        sequence_ids += key[0].as_py() << _SEQUENCE_BITS
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    numbered = replicate_rows(
        wrapped.groupBy("row", "length").count(), "count", "copy", key="row"
    )
    hashed = numbered.select("row", "length", F.xxhash64("row", "copy").alias("ticket"))
    groups = hashed.withColumn(
        "group",
        hash_partition_id(compute_num_partitions(total, group_pieces), "ticket"),
    ).groupBy("group")
    output_schema = (
        StructType([wrapped.schema["row"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return groups.applyInArrow(pack_group, output_schema).select(
        "row.*", *_OUTPUT_COLUMNS
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated ``ids`` and their ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .withColumns(
            {
                "doc_ids": F.col("pieces.doc_id"),
                "offsets": F.col("pieces.offset"),
                "ids": token_ids,
            }
        )
        .drop("pieces")
    )


def assign_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each length's bin and its offset in that bin. Equal lengths are assigned in input order."""
    bins, offsets, sizes, n_bins = [], [], [], 0
    for pattern, repeats in _fill_bins(Counter(lengths.tolist()), capacity):
        bins.append(np.repeat(np.arange(n_bins, n_bins + repeats), len(pattern)))
        offsets.append(np.tile(lengths_to_offsets(pattern)[:-1], repeats))
        sizes.append(np.tile(pattern, repeats))
        n_bins += repeats
    slot_idx = np.empty(len(lengths), np.int64)
    slot_idx[np.argsort(lengths, kind="stable")] = np.argsort(
        np.concatenate(sizes), kind="stable"
    )
    return np.concatenate(bins)[slot_idx], np.concatenate(offsets)[slot_idx]


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> list[int]:
    """Return the lengths with the largest sum within ``capacity``, using none more often than its count.

    Bit ``n`` of ``sums`` is set if some combination adds up to ``n``. The search stops at an exact fit, so it
    prefers the lengths that come first in ``length_counts``.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        for _ in range(min(count, capacity // length)):
            next_sums = (sums | sums << length) & capacity_mask
            if next_sums == sums:
                break
            steps.append((length, sums))
            sums = next_sums
        if sums >> capacity:
            break
    remaining, selected = sums.bit_length() - 1, []
    for length, prev_sums in reversed(steps):
        if not prev_sums >> remaining & 1:
            selected.append(length)
            remaining -= length
    return selected


def _fill_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each pattern of lengths and how many consecutive bins use it. Short pieces are saved for small gaps."""
    available = dict(sorted(length_counts.items(), reverse=True))
    while available:
        longest = next(iter(available))
        available[longest] -= 1
        pattern = [longest, *solve_subset_sum(available, capacity - longest)]
        available[longest] += 1
        # Removing pieces cannot create a better fit, so this pattern stays optimal until its pieces run out.
        pattern_counts = Counter(pattern)
        repeats = min(
            available[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            available[length] -= count * repeats
            if not available[length]:
                del available[length]
        yield np.array(pattern), repeats
