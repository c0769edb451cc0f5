"""Projections and unions with stricter checks than Spark's own."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename(df: DataFrame, **new_names: str) -> DataFrame:
    """Rename columns, given as ``old="new"``. Raises ``KeyError`` for missing columns, which Spark would ignore."""
    missing = sorted(set(new_names) - set(df.columns))
    if missing:
        raise KeyError(f"Cannot rename {missing}: the columns are {df.columns}")
    return df.withColumnsRenamed(new_names)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, the filter is pushed down to the file scan."""
    return reduce(lambda acc, name: acc.where(F.col(name).isNotNull()), columns, df)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames by column name, with each one's mapping key in a leading ``label_column``."""
    labelled = [
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    ]
    return reduce(lambda left, right: left.unionByName(right), labelled)
