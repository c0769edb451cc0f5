"""Change detection for merges: compare source rows with a target to find new, newer and changed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.sizes import is_small_load
from tillhouse.sources.schemas import quoted
from tillhouse.sources.scratch import Scratch

_STORED, _PRESENT = "_stored", "_present"


def filter_matching_keys(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Filter a large target to the keys in the source. Full target rows are shuffled only if very many match."""
    keys_df = source_df.select(*keys).distinct()
    if not is_small_load(keys_df):
        keys_df = scratch.store(
            keys_df.join(target_df.hint("merge"), list(keys), "semi")
        )
    return target_df.join(keys_df, list(keys), "semi")


def join_target(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join each source row to its target row, whose columns are accessed with ``target_column``.

    Both sides must have one row per key. Unreferenced target columns are pruned from the join.
    """
    target_row = F.struct("*", F.lit(True).alias(_PRESENT))
    candidates_df = _prefilter_target(target_df, source_df, keys).select(
        *keys, target_row.alias(_STORED)
    )
    return source_df.join(candidates_df, list(keys), "left")


def target_column(name: str) -> Column:
    """Return a column of the target row attached by ``join_target``; null if the key is new."""
    return F.col(_STORED)[name]


def is_new() -> Column:
    # A null check on the whole struct would prevent nested column pruning.
    return target_column(_PRESENT).isNull()


def differs_from_target(columns: Sequence[str]) -> Column:
    """Check whether any of the columns differs from the target row, using a null-safe comparison."""
    return _incoming_struct(columns) != _target_struct(columns)


def is_newer_than_target(order_by: Sequence[str]) -> Column:
    """Check whether the source row's ``order_by`` values are greater than the target row's."""
    return _incoming_struct(order_by) > _target_struct(order_by)


def filter_new_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    target_keys_df = _prefilter_target(target_df, source_df, keys).select(*keys)
    return source_df.join(target_keys_df, list(keys), "anti").select(
        *map(quoted, source_df.columns)
    )


def diff_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    ignore_case: bool = False,
) -> DataFrame:
    """Full outer join on ``keys``, returning each side's row as struct ``old`` or ``new``, null if absent.

    For keys present on both sides, ``changed_columns`` lists which of the ``columns`` differ.
    """

    def nest_row(df: DataFrame, side: str) -> DataFrame:
        return df.select(*keys, F.struct("*").alias(side))

    def get_value(side: str, name: str) -> Column:
        return F.lower(F.col(side)[name]) if ignore_case else F.col(side)[name]

    differences = {
        name: ~get_value("old", name).eqNullSafe(get_value("new", name))
        for name in columns
    }
    changed_columns = F.when(
        F.isnotnull("old") & F.isnotnull("new"), concat_matching_names(differences)
    )
    return (
        nest_row(old_df, "old")
        .join(nest_row(new_df, "new"), list(keys), "full")
        .withColumn("changed_columns", changed_columns)
    )


def _prefilter_target(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large target by a small source's keys during the scan, to avoid shuffling the full target."""
    if is_small_load(target_df) or not is_small_load(source_df):
        return target_df
    return target_df.join(source_df.select(*keys), list(keys), "semi")


def _incoming_struct(columns: Sequence[str]) -> Column:
    return F.struct(*map(quoted, columns))


def _target_struct(columns: Sequence[str]) -> Column:
    return F.struct(*[target_column(name).alias(name) for name in columns])
