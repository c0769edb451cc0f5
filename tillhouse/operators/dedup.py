"""Deduplicate redelivered records by key or by all columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.key_filter import bloom_semi_join, bloom_anti_join
from tillhouse.operators.sizes import is_small_load
from tillhouse.operators.slices import plan_slices
from tillhouse.operators.windows import OrderedRows, order_by_slices
from tillhouse.sources.schemas import quoted
from tillhouse.sources.scratch import Scratch


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scratch: Scratch | None = None,
    duplicate_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key. Other columns break ties deterministically.

    This is an aggregate rather than a window: each task keeps one row per key before the shuffle, so a hot key
    with a third of all rows costs no more than any other. Select the needed columns first.

    Pass ``scratch`` for materialized rows that are much wider than their key. Duplicate values of the first key
    are then found from that column alone, and rows ruled out by a Bloom filter on those values skip the shuffle.
    A caller that has already materialized all those values can pass them as ``duplicate_keys``.
    """
    if scratch is None or is_small_load(df):
        return _deduplicate_by_key(df, keys, order_by, F.max)
    if duplicate_keys is None:
        duplicate_keys = scratch.store(
            find_duplicate_or_missing_keys(df, keys[0]).select(keys[0])
        )
    return bloom_anti_join(df, duplicate_keys).unionByName(
        _deduplicate_by_key(bloom_semi_join(df, duplicate_keys), keys, order_by, F.max)
    )


def find_duplicate_or_missing_keys(
    df: DataFrame, key: str, expected: DataFrame | None = None
) -> DataFrame:
    """Return duplicate keys and any ``expected`` keys missing from ``df``, with their ``occurrences``."""
    occurrences = df.select(key, F.lit(1).alias("occurrences"))
    if expected is not None:
        occurrences = occurrences.union(expected.select(key, F.lit(0)))
    return (
        occurrences.groupBy(key)
        .agg(F.sum("occurrences").alias("occurrences"))
        .where("occurrences <> 1")
    )


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values per key."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def deduplicate_ordered(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedRows:
    """Return the distinct rows with their counts in ``copies``, ordered for window functions over each key."""
    slices = plan_slices(df, keys, order_by)
    deduplicated = (
        slices.colocate(df).groupBy(*df.columns).agg(F.count("*").alias("copies"))
    )
    return order_by_slices(deduplicated, slices)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [
        quoted(name) for name in df.columns if name not in keys and name not in order_by
    ]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("_picked")
    )
    return deduplicated.select(*keys, "_picked.*").select(*map(quoted, df.columns))
