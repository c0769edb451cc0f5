"""Surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.slices import plan_slices
from tillhouse.operators.windows import order_by_slices, row_number


def assign_surrogate_keys(
    df: DataFrame, key_column: str, order_by: Sequence[str], above: int = 0
) -> DataFrame:
    """Set ``key_column`` to ``above + 1``, ``above + 2``, ... ascending by ``order_by``, which must be unique.

    The keys have no gaps and do not depend on partitioning, so a task retry or job rerun assigns the same
    keys. Rows are numbered per slice rather than in a single task.
    """
    numbered_df = (
        order_by_slices(df, plan_slices(df, (), order_by))
        .add(_place=row_number())
        .result()
    )
    return numbered_df.withColumn(key_column, F.col("_place") + above).drop("_place")
