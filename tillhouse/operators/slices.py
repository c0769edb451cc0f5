"""Handle data skew by detecting hot keys with too many rows for one task and range-partitioning them into slices.

Slice boundaries within each hot key's sort order come from a small sample. The sample only affects how work
is distributed: any boundaries give the same results, and every row is processed.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.operators.sizes import estimate_size_bytes, estimate_task_count
from tillhouse.session import get_min_slice_rows, get_shuffle_partitions
from tillhouse.sources.schemas import create_local_df

# Slices are smaller than shuffle partitions, so two that hash to the same task cause little skew.
_SLICES_PER_PARTITION = 4
# Boundaries become literals in the query plan, so their number is capped regardless of cluster size.
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 32
_SAMPLE_SEED = 7
# Inputs no larger than a minimum-size slice at this many bytes per row are not worth a count job.
_BYTES_PER_ROW = 8
_BYTES_PER_TASK = 4 << 20
_JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_POSITION = "_position"


class SliceBoundary(NamedTuple):
    """The start of a slice: a sampled row's sort ``position`` as JSON and its rank (``place``) in the key's sample."""

    key_hash: int
    place: int
    position: str


@dataclass(frozen=True)
class SlicePlan:
    """A plan for distributing each key's rows, sorted ascending by ``order``, across tasks.

    ``cuts`` holds the sorted slice boundaries. Its length is bounded by the number of shuffle partitions,
    regardless of data volume.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[SliceBoundary] = ()

    @property
    def has_hot_keys(self) -> bool:
        return bool(self.cuts)

    def is_hot(self) -> Column:
        return (
            _key_hash(self.keys).isin(list(self._cuts_per_key))
            if self.keys
            else F.lit(True)
        )

    def numbered(self, df: DataFrame, column: str) -> DataFrame:
        """Add a slice ID that is non-decreasing in each key's sort order, and 0 for keys that are not hot.

        The ID is the number of boundaries at or before the row, found by a binary search with one projection
        per step. Unlike a loop in a higher-order function, this stays within whole-stage code generation.
        """
        if not self.cuts:
            return df.withColumn(column, F.lit(0))
        # Parsed boundaries have nullable fields. Cast the position to that type once instead of in every step.
        position = _position(self.keys, self.order)
        position_type = df.select(position).schema[0].dataType.toNullable()
        df = df.withColumns(
            {
                column: F.lit(0),
                _POSITION: F.when(self.is_hot(), position.cast(position_type)),
            }
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = ",".join(
                boundary.position
                for boundary in self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            )
            midpoint = F.get(
                F.from_json(
                    F.lit(f"[{midpoints}]"),
                    ArrayType(position_type),
                    _JSON_TIMESTAMP_OPTIONS,
                ),
                F.col(column),
            )
            df = df.withColumn(
                column,
                2 * F.col(column)
                + F.when(midpoint <= F.col(_POSITION), 1).otherwise(0),
            )
        return df.drop(_POSITION)

    def counted(self, df: DataFrame, column: str) -> DataFrame:
        """Add a column with the number of slices for the row's key."""
        hot_keys_df = create_local_df(
            df.sparkSession, self._cuts_per_key.items(), "_hot_key bigint, _cuts int"
        )
        joined_df = df.join(
            F.broadcast(hot_keys_df), _key_hash(self.keys) == F.col("_hot_key"), "left"
        )
        return joined_df.withColumn(column, F.coalesce("_cuts", F.lit(0)) + 1).drop(
            *hot_keys_df.columns
        )

    def colocate(self, df: DataFrame) -> DataFrame:
        """Repartition by key if there are no hot keys, so later aggregations within a key need no shuffle.

        Those aggregations hold a task's rows in memory at 100 times their on-disk size or more, so the partition
        count scales with the input size. If there is a hot key, ``df`` is returned unchanged and each aggregation
        does its own partial aggregation and shuffle.
        """
        if self.has_hot_keys:
            return df
        spark = df.sparkSession
        num_partitions = estimate_task_count(df, _BYTES_PER_TASK)
        if num_partitions <= min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        ):
            return df.repartition(*self.keys)
        return df.repartition(num_partitions, *self.keys)

    @property
    def _cuts_per_key(self) -> Counter:
        return Counter(boundary.key_hash for boundary in self.cuts)


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    *,
    total: int | None = None,
    weight: str | None = None,
) -> SlicePlan:
    """Plan slices from a row count and a sample of the key and sort columns. Empty ``keys`` means a global order.

    The plan also applies to DataFrames derived from ``df``, so plan on a plain table scan where possible.
    Pass the ``total`` row count, if known, to skip the count job. With a ``weight`` column, each row represents
    that many rows, so a table of counts yields a plan for the underlying data.
    """
    spark = df.sparkSession
    if weight is None and estimate_size_bytes(
        df.select(*keys, *order_by)
    ) <= _BYTES_PER_ROW * get_min_slice_rows(spark):
        return SlicePlan(keys, order_by)
    if total is None:
        total = (
            df.count() if weight is None else (df.agg(F.sum(weight)).first()[0] or 0)
        )
    num_slices = min(_SLICES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SLICES)
    rows_per_slice = max(get_min_slice_rows(spark), math.ceil(total / num_slices))
    if total <= rows_per_slice:
        return SlicePlan(keys, order_by)
    return SlicePlan(
        keys,
        order_by,
        _sample_boundaries(df, _position(keys, order_by), rows_per_slice, weight),
    )


def _sample_boundaries(
    df: DataFrame, position: Column, rows_per_slice: int, weight: str | None
) -> list[SliceBoundary]:
    """Select every nth sampled row per key as a boundary. Keys that are not hot have too few samples to get one."""
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    fraction = stride / rows_per_slice
    if weight is None:
        sample_df = df.select(position.alias(_POSITION)).sample(
            fraction=fraction, seed=_SAMPLE_SEED
        )
    else:
        sample_count = F.floor(F.col(weight) * fraction + F.rand(_SAMPLE_SEED)).cast(
            "int"
        )
        sample_df = df.select(
            F.explode(F.array_repeat(position, sample_count)).alias(_POSITION)
        )
    key_hash = F.col(_POSITION)["key_hash"]
    boundaries_df = (
        sample_df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(key_hash).orderBy(_POSITION)),
        )
        .where(F.col("place") % stride == 0)
        .select(key_hash, "place", F.to_json(_POSITION, _JSON_TIMESTAMP_OPTIONS))
    )
    return sorted(SliceBoundary(*row) for row in boundaries_df.collect())


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _position(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    sort_columns = [
        F.col(name).alias(f"order_{index}") for index, name in enumerate(order_by)
    ]
    return F.struct(_key_hash(keys).alias("key_hash"), *sort_columns)
