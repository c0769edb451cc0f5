"""Spark session creation, configuration accessors and concurrent job helpers."""

import os
import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MIN_SLICE_ROWS_KEY = "spark.tillhouse.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 50_000
_FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_VFORK_JAVA_OPTION = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)


def create_local_session(
    cores: int | str = "*",
    settings: Mapping[str, str] | None = None,
    memory: str = "4g",
    java_options: str = "-XX:+UseParallelGC -XX:MetaspaceSize=512m -Xms1g",
) -> SparkSession:
    """Create a local-mode session. On a cluster, use the session configured by spark-submit instead."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": f"{java_options} {_VFORK_JAVA_OPTION}",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        # Recording the Python call site of every column expression slows down plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # On a local disk, listing partition directories on the driver is faster than launching a job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Hadoop forks a process per local file, checksum file and symlink lookup. These settings avoid most forks.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.streaming.checkpointFileManagerClass": _FS_CHECKPOINT_FILE_MANAGER,
        # Repeated loads and restarted streams run the same plans. These two settings let them reuse the codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    builder = SparkSession.builder.appName("tillhouse").master(f"local[{cores}]")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_job_session() -> SparkSession:
    """Return the active session or the one configured by spark-submit, falling back to a local session."""
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return create_local_session()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which a group is not worth splitting across tasks."""
    return int(spark.conf.get(MIN_SLICE_ROWS_KEY, str(_DEFAULT_MIN_SLICE_ROWS)))


def run_concurrently[T](spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently so that one job's straggler tasks do not leave the cluster idle.

    Waits for all jobs, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently[T](
    spark: SparkSession, names: Iterable[str], job: Callable[[str], T]
) -> dict[str, T]:
    """Run ``job`` for each distinct name using ``run_concurrently`` and return the results keyed by name."""
    jobs = {name: partial(job, name) for name in names}
    return dict(zip(jobs, run_concurrently(spark, *jobs.values()), strict=True))
