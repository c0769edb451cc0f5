"""Estimate DataFrame sizes from query plan statistics, without reading the data."""

import math
import re

from pyspark.sql import DataFrame, SparkSession

_BYTE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}
# The optimizer reports Long.MaxValue when the size is unknown.
_UNKNOWN_BYTES = (1 << 63) - 1
_MAX_TASKS = 100_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size shown by ``explain("cost")``, derived from input file sizes. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the estimated size is within the session's threshold for automatic broadcast joins."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def is_small_load(df: DataFrame) -> bool:
    """Check whether the total size of all input files is within the broadcast threshold.

    Use this before broadcasting a load's keys. The optimizer assumes all columns compress equally well, so
    it greatly underestimates the size of a wide table's unique IDs.
    """
    return sum(_input_sizes(df)) <= _get_broadcast_threshold(df.sparkSession)


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the number of tasks needed for each to get ``bytes_per_task`` of the input files; at least one."""
    known_bytes = sum(size for size in _input_sizes(df) if size < _UNKNOWN_BYTES)
    return min(max(1, math.ceil(known_bytes / bytes_per_task)), _MAX_TASKS)


def _input_sizes(df: DataFrame) -> list[int]:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) * _BYTE_UNITS[unit]
