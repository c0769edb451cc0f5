"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.schemas import quoted
from tillhouse.sources.scratch import Scratch, temporary_scratch

_MAX_LOCAL_COPIES = 32
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def staged(spark: SparkSession) -> Iterator[Scratch]:
    """Yield scratch storage for a multi-step job. Spark cleans up each step's shuffle files once its table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with temporary_scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def wrap_in_struct(
    df: DataFrame, output_cols: Sequence[str], /, **temp_cols: Column
) -> DataFrame:
    """Nest the input columns in a ``row`` struct alongside ``temp_cols`` to avoid name collisions.

    Input columns named in ``output_cols`` are dropped. Unwrap with ``select("row.*", *output_cols)``.
    """
    row_struct = F.struct(
        *[quoted(name) for name in df.columns if name.lower() not in output_cols]
    )
    return df.select(
        row_struct.alias("row"),
        *[value.alias(name) for name, value in temp_cols.items()],
    )


def apply_preserving_columns(
    df: DataFrame, input_cols: Sequence[str], operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that reads or modifies ``input_cols``, and return exactly the columns of ``df``.

    The remaining columns are passed through in a struct, so columns added by the operator cannot overwrite them.
    """
    other_cols = [name for name in df.columns if name not in input_cols]
    passthrough = F.struct(
        F.lit(0),
        *[F.col(quoted(name)).alias(f"other_{i}") for i, name in enumerate(other_cols)],
    )
    restored_cols = {
        name: F.col("carried")[f"other_{i}"].alias(name)
        for i, name in enumerate(other_cols)
    }
    return operator(df.select(*input_cols, passthrough.alias("carried"))).select(
        [restored_cols.get(c, c) for c in df.columns]
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def compute_num_partitions(total: int | None, partition_size: int) -> int:
    """Return the number of partitions of about ``partition_size`` needed to hold ``total``, at least one."""
    return max(1, math.ceil((total or 0) / partition_size))


def hash_partition_id(num_partitions: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to a deterministic partition ID from 0 to ``num_partitions - 1``."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_partitions))


def explode_partition_ids(num_partitions: int | Column) -> Column:
    """Explode each row into one row per partition ID."""
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(num_partitions).cast("long") - 1)
    )


def deterministic_uniform(*keys: str | Column) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def bounded_sample(
    df: DataFrame, key: str, total_rows: int, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` out of ``total_rows`` rows, selected and ordered by the hash of ``key``."""
    return (
        df.where(deterministic_uniform(key) < max_rows / max(total_rows, 1))
        .orderBy(deterministic_uniform(key))
        .limit(max_rows)
    )


def replicate_rows(
    df: DataFrame,
    count_col: str,
    index_col: str,
    *,
    key: str,
    expected: str | None = None,
) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Small counts are exploded without a shuffle. Large counts would cause task skew, so they are split into chunks
    of about ``sqrt(count)`` copies and repartitioned by ``key`` and chunk. If the count is expensive to compute,
    ``expected`` can name a column with the expected count, which is then used to choose between the two paths.
    """
    chunk_start = F.col(index_col)
    last_index = F.col(count_col).cast("long") - 1
    chunk_size = F.ceil(F.sqrt(count_col))
    needs_shuffle = F.col(expected or count_col) > _MAX_LOCAL_COPIES

    def explode_indices(step: Column) -> Column:
        return F.explode(
            F.when(last_index >= 0, F.sequence(F.lit(0).cast("long"), last_index, step))
        )

    chunks_df = df.where(needs_shuffle).withColumn(
        index_col, explode_indices(chunk_size)
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), key, index_col
    )
    exploded_df = repartitioned_df.withColumn(
        index_col,
        F.explode(
            F.sequence(chunk_start, F.least(chunk_start + chunk_size - 1, last_index))
        ),
    )
    return (
        df.where(~needs_shuffle)
        .withColumn(index_col, explode_indices(F.lit(1)))
        .union(exploded_df)
    )
