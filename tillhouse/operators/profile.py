"""Data profiling: null counts, summary statistics and duplicate keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.joins import lookup
from tillhouse.operators.sizes import is_broadcastable
from tillhouse.sources.schemas import quoted
from tillhouse.sources.scratch import materialize


def null_counts(df: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``non_null_count`` and ``null_count`` per ``column_name`` in one pass."""
    return _aggregate_per_column(df, [_null_count_stats(name) for name in df.columns])


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max per ``column_name`` in one pass."""
    return _aggregate_per_column(df, [_numeric_stats(name) for name in columns])


def text_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, distinct counts (case-sensitive and not), min, max and max length per ``column_name``."""
    value = F.col("value")
    # Add an all-null row so that every column is reported even when the table is empty.
    null_row_df = df.sparkSession.range(1).select(
        *[F.lit(None).cast("string").alias(name) for name in columns]
    )
    value_counts_df = (
        df.select(*columns)
        .unionByName(null_row_df)
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count(value).alias("uses"))
    )
    return value_counts_df.groupBy("column_name").agg(
        F.sum("uses").alias("value_count"),
        F.count(value).alias("distinct_count"),
        F.count_distinct(F.lower(value)).alias("distinct_lower_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.max(F.length(value)).alias("max_length"),
    )


def profile_duplicate_keys(
    df: DataFrame, key: str, record_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Count the rows, distinct records and distinct value combinations for each duplicated non-null key.

    Most keys are unique, so duplicates are found from the key column alone before any values are compared.
    """
    keyed_df = filter_not_null(df, key).select(key, record_column, *value_columns)
    duplicate_keys_df = (
        keyed_df.groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .where(F.col("row_count") > 1)
    )
    if not is_broadcastable(duplicate_keys_df):
        duplicate_keys_df = materialize(
            duplicate_keys_df
        )  # The actual size may be small enough to broadcast.
    return (
        filter_not_null(lookup(keyed_df, duplicate_keys_df, [key]), "row_count")
        .groupBy(key, "row_count", *value_columns)
        .agg(F.count_distinct(record_column).alias("_records"))
        .groupBy(key, "row_count")
        .agg(
            F.sum("_records").alias("record_count"), F.count("*").alias("variant_count")
        )
    )


@dataclass(frozen=True)
class Profile:
    """Summary statistics for the input of a load."""

    row_count: int
    non_null_counts: dict[str, int]
    statistics: dict[str, Row]


def profile(df: DataFrame, measures: Sequence[str] = ()) -> Profile:
    """Compute the row count, non-null counts for all columns and statistics for ``measures`` in one pass."""
    null_stats, numeric_stats = df.agg(
        F.array(*[_null_count_stats(name) for name in df.columns]),
        F.array(*[_numeric_stats(name) for name in measures]),
    ).first()
    return Profile(
        row_count=null_stats[0]["row_count"],
        non_null_counts={
            row["column_name"]: row["non_null_count"] for row in null_stats
        },
        statistics={row["column_name"]: row for row in numeric_stats},
    )


def _aggregate_per_column(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*aggregates).alias("columns")).select(F.inline("columns"))


def _null_count_stats(name: str) -> Column:
    row_count = F.count("*")
    non_null_count = F.count(quoted(name))
    return F.struct(
        F.lit(name).alias("column_name"),
        row_count.alias("row_count"),
        non_null_count.alias("non_null_count"),
        (row_count - non_null_count).alias("null_count"),
    )


def _numeric_stats(name: str) -> Column:
    value = F.col(quoted(name)).cast("double")
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(value).alias("value_count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
