"""Materialize intermediate results as Parquet tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives Spark
accurate size statistics for choosing a join strategy.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import escape_glob, get_hadoop_path


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique directory under the scratch root. It is deleted when the application exits."""
    scratch_dir = f"{get_scratch_root(spark)}/tillhouse-{uuid.uuid4().hex}"
    file_system, hadoop_path = get_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


class Scratch:
    """Manages intermediate tables, each in its own scratch directory."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        self._folders.append(scratch_dir := create_scratch_folder(self._spark))
        path = f"{scratch_dir}/rows"
        # Disabling dictionary encoding speeds up the write and keeps the file size closer to the in-memory size.
        df.write.option("parquet.enable.dictionary", "false").parquet(path)
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))

    def discard(self) -> None:
        """Delete the directories created by this instance. Its tables can no longer be read afterwards."""
        while self._folders:
            file_system, hadoop_path = get_hadoop_path(self._spark, self._folders.pop())
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a ``Scratch`` whose tables are deleted when the ``with`` block exits."""
    scratch = Scratch(spark)
    try:
        yield scratch
    finally:
        scratch.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table kept until the application exits, so lazy results can still read it."""
    return Scratch(df.sparkSession).store(df)
