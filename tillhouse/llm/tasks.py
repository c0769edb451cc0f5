"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

import ctypes
import os
import platform
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """Add the driver's library path to the workers' ``PYTHONPATH``. Clusters ship the library with ``--py-files``."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive ranges to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key differs from its previous value."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def index_in_run(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal keys."""
    positions = np.arange(len(keys))
    return positions - np.maximum.accumulate(np.where(is_run_start(keys), positions, 0))


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``target_size`` by at most one item."""
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most about ``target_bytes`` of ``text``. A text is never split."""
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), target_bytes
        ):
            yield batch[chunk]
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. Reused workers would otherwise hold their peak memory alongside the JVM."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and ascending offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_values(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a numeric list column into a NumPy array."""
    return pc.list_flatten(list_column).to_numpy()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield each group's batches from a partition sorted by ``key``; far cheaper than a Python call per small group."""

    def iter_key_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start(keys)).tolist(), len(keys)]
            ):
                yield keys[start], batch.slice(start, end - start)

    return (
        map(itemgetter(1), group)
        for _, group in groupby(iter_key_runs(), itemgetter(0))
    )
