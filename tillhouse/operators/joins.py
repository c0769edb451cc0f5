"""Equi-joins on shared column names, including a lookup that salts hot keys to handle skew."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizes import (
    is_broadcastable,
    is_small_load,
    estimate_task_count,
)
from tillhouse.operators.slices import plan_slices
from tillhouse.sources.schemas import quoted
from tillhouse.sources.scratch import Scratch

_HASH = "_key_hash"
_WAYS = "_ways"
_SALT = "_salt"
_GROUP = "_part_group"
_TASK = "_task"
_NUM_PARTITION_GROUPS = 4
_BYTES_PER_TASK = 16 << 20


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, optionally null-safe, without duplicating the key columns."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
    estimate_from: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Left-join ``facts`` to a ``dimension`` that has one row per key.

    Spark broadcasts a dimension that is within the session's broadcast threshold. Otherwise, both sides are
    shuffled: the facts of each hot key are salted across several tasks, and only that key's dimension row is
    replicated to them. The salt hashes the fact's values with its partition ID, which also spreads exact
    duplicates while remaining deterministic across task retries.

    ``estimate_from`` is a DataFrame with about the same keys as ``facts`` that is cheaper to sample. If it holds
    counts per key, ``weight`` names the count column.
    """
    if is_broadcastable(dimension):
        return join_on(facts, dimension, keys, "left", nulls_match)
    sample = facts if estimate_from is None else estimate_from
    return join_on(
        *_salt_hot_keys(facts, dimension, keys, sample, weight=weight),
        "left",
        nulls_match,
    ).drop(_SALT)


def partition_group(partition_expr: Column) -> Column:
    """Return the hash bucket that ``lookup_by_partition`` assigns to a partition value."""
    return F.pmod(F.hash(partition_expr), F.lit(_NUM_PARTITION_GROUPS))


def lookup_by_partition(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
    source: DataFrame,
    group_sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Perform a ``lookup`` whose result can be written partitioned by ``partition_expr`` without another shuffle.

    The facts are shuffled at most once. ``source`` is the materialized DataFrame they are read from. With a
    broadcast dimension, a large source keeps its input splits, which are large enough to write one file per
    partition, and a small source is rebalanced. Otherwise, partitions are hashed into a few groups. Each group
    gets tasks in proportion to its row count, and a replica of the dimension distributed across them.
    ``group_sizes`` holds the source's row counts per ``partition_group``, if already computed.
    """
    if is_broadcastable(dimension):
        joined = lookup(facts, dimension, keys)
        return (
            joined.withColumn(_GROUP, partition_expr)
            .hint("rebalance", _GROUP)
            .drop(_GROUP)
            if is_small_load(source)
            else joined
        )
    fact_group = partition_group(partition_expr)
    counts = (
        dict(source.groupBy(fact_group).count().collect())
        if group_sizes is None
        else group_sizes
    )
    sizes = [counts.get(group_id, 1) for group_id in range(_NUM_PARTITION_GROUPS)]
    num_tasks = max(
        estimate_task_count(source, _BYTES_PER_TASK),
        facts.sparkSession.sparkContext.defaultParallelism,
    )
    tasks_per_group = [math.ceil(num_tasks * size / sum(sizes)) for size in sizes]
    facts, dimension, keys = _salt_hot_keys(
        facts, dimension, keys, source, total=sum(counts.values())
    )
    task_offset, group_task_count = (
        F.lit(values)[F.col(_GROUP)]
        for values in ([0, *accumulate(tasks_per_group)], tasks_per_group)
    )
    task_id = (
        task_offset + F.pmod(_key_hash(facts, dimension, keys), group_task_count)
    ).cast("int")

    def repartition_by_task(df: DataFrame, group_expr: Column) -> DataFrame:
        return (
            df.withColumn(_GROUP, group_expr)
            .withColumn(_TASK, task_id)
            .drop(_GROUP)
            .repartitionById(sum(tasks_per_group), _TASK)
        )

    replicated_dimension = repartition_by_task(
        dimension, F.explode(F.lit(list(range(_NUM_PARTITION_GROUPS))))
    )
    return (
        repartition_by_task(facts, fact_group)
        .join(replicated_dimension.hint("merge"), [*keys, _TASK], "left")
        .drop(_SALT, _TASK)
    )


def with_matched_key(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    output_column: str,
    scratch: Scratch,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_column``: the fact's ``key`` if it exists in ``dimension`` (one row per key), otherwise null.

    A dimension too large to broadcast is compared with the distinct fact keys. There are usually few unmatched
    keys, so looking those up avoids shuffling the facts. ``source`` is a DataFrame that contains at least all
    keys of ``facts`` and is cheaper to read.
    """
    dimension = dimension.select(key, F.col(key).alias(output_column))
    if is_broadcastable(dimension):
        return facts.join(dimension, key, "left")
    fact_keys = (facts if source is None else source).select(key).distinct()
    unmatched_keys = scratch.store(fact_keys.join(dimension, key, "anti")).withColumn(
        output_column, F.col(key)
    )
    flagged = lookup(facts, unmatched_keys, [key], estimate_from=source)
    return flagged.withColumn(
        output_column, F.when(F.isnull(output_column), F.col(key))
    )


def _salt_hot_keys(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    sample: DataFrame,
    *,
    total: int | None = None,
    weight: str | None = None,
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    """Return both join sides and the join keys, adding a salt key if ``sample`` has hot keys."""
    key_hash = _key_hash(facts, dimension, keys)
    slices = plan_slices(
        sample.withColumn(_HASH, key_hash), [_HASH], total=total, weight=weight
    )
    if not slices.has_hot_keys:
        return facts, dimension, keys

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            slices.counted(df.withColumn(_HASH, key_hash), _WAYS)
            .withColumn(_SALT, salt)
            .drop(_HASH, _WAYS)
        )

    hashable_columns = [
        quoted(name)
        for name, dtype in facts.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted_facts = add_salt(
        facts, F.pmod(F.hash(F.spark_partition_id(), *hashable_columns), _WAYS)
    )
    replicated_dimension = add_salt(
        dimension, F.explode(F.sequence(F.lit(0), F.col(_WAYS) - 1))
    )
    return salted_facts, replicated_dimension, [*keys, _SALT]


def _key_hash(facts: DataFrame, dimension: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting to both sides' common type, since an int and a bigint hash differently."""
    common_schema = facts.select(*keys).union(dimension.select(*keys)).schema
    return F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in common_schema]
    )
