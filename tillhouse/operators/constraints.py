"""Cross-row constraints that Parquet cannot enforce. Each check returns one row: ``checked`` and ``violations``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.columns import filter_not_null


def check_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Count the rows with a null or duplicate key."""
    return _count_violations(
        df.groupBy(key).count(), F.isnull(key) | (F.col("count") > 1)
    )


def check_foreign_key(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Count the rows whose key is missing from ``dimension``. Rows with a null key are not checked."""
    dimension_keys = dimension.select(key, F.lit(True).alias("_known")).distinct()
    return _count_violations(
        filter_not_null(df, key).groupBy(key).count().join(dimension_keys, key, "left"),
        F.isnull("_known"),
    )


def check_history_continuity(versions: DataFrame, key: str) -> DataFrame:
    """Count the keys whose validity intervals have gaps or overlaps, or do not end in a current version.

    In a contiguous history, exactly one version starts at each interval boundary, and only the first start is
    not also an end. Checking this takes two aggregations and no sort, however long a key's history is.
    """
    is_valid = F.when(F.col("is_current"), F.isnull("valid_to")).otherwise(
        F.col("valid_from") < F.col("valid_to")
    )
    interval_ends = filter_not_null(versions, "valid_to").select(
        key, F.col("valid_to").alias("at"), F.lit(True).alias("is_end")
    )
    boundaries = (
        versions.select(
            key,
            F.col("valid_from").alias("at"),
            is_valid.eqNullSafe(True).alias("sound"),
        )
        .unionByName(interval_ends, allowMissingColumns=True)
        .groupBy(key, "at")
        .agg(
            F.count("sound").alias("starts"),
            F.count("is_end").alias("ends"),
            F.bool_and("sound").alias("sound"),
        )
    )
    is_valid_boundary = (F.col("starts") == 1) & (F.col("ends") <= 1) & F.col("sound")
    is_contiguous = F.bool_and(is_valid_boundary) & (
        F.count_if(F.col("ends") == 0) == 1
    )
    return _count_violations(
        boundaries.groupBy(key).agg(
            is_contiguous.alias("whole"), F.lit(1).alias("count")
        ),
        ~F.col("whole"),
    )


def _count_violations(key_counts: DataFrame, is_violation: Column) -> DataFrame:
    return key_counts.agg(
        sum_or_zero("count").alias("checked"),
        sum_or_zero(F.when(is_violation, F.col("count"))).alias("violations"),
    )
