"""Pack documents into compressed blocks and compute the anchors used to match identical windows across blocks.

A window is a fixed-length byte range within one document. Its anchor is its minimizer: the minimum hash among its
substrings of about half the window size. Identical windows therefore have the same anchor. Adjacent windows usually
share an anchor, and a run of such windows is a segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.suffixes import WORD_BYTES, build_prefix_keys
from tillhouse.llm.tasks import (
    split_batches_by_text_size,
    flatten_bytes,
    is_run_start,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
)
from tillhouse.sources.scratch import materialize

ANCHOR_BITS = 47
_WINDOWS_PER_BATCH = 1 << 15
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


class Segments(NamedTuple):
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def materialize_blocks(documents_df: DataFrame, block_bytes: int) -> DataFrame:
    """Pack whole documents into blocks, returning one row per ``block`` with its uncompressed ``size``.

    The result is materialized so that block ids and contents stay stable across retries.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, block_bytes):
            data, offsets = flatten_bytes(batch["text"])
            list_offsets = np.array([0, len(batch)])
            doc_ids = to_list_array(batch["doc_id"], list_offsets)
            lengths = to_list_array(np.diff(offsets), list_offsets)
            yield pa.record_batch(
                {
                    "size": [len(data)],
                    "ids": doc_ids,
                    "lengths": lengths,
                    "data": [compress(data)],
                }
            )

    texts_df = documents_df.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
    )
    blocks_df = texts_df.mapInArrow(
        pack_blocks,
        "size bigint, ids array<bigint>, lengths array<bigint>, data binary",
    )
    return materialize(blocks_df.withColumn("block", F.monotonically_increasing_id()))


def compress(data: bytes | np.ndarray) -> bytes:
    return zstandard.compress(data, 1)


class TextBlock:
    """One row of ``materialize_blocks`` output, decompressed inside a task."""

    def __init__(self, block_rows: pa.Table | pa.RecordBatch, row: int = 0):
        self.number: int = block_rows["block"][row].as_py()
        self.ids: pa.Array = block_rows["ids"][row].values
        self.offsets = lengths_to_offsets(block_rows["lengths"][row].values.to_numpy())
        self.text = zstandard.decompress(block_rows["data"][row].as_py())
        self.data = np.frombuffer(self.text, np.uint8)

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the document id at each byte position. Null ids map to a sentinel that sorts last."""
        return self.ids.fill_null(_NULL_ID_SENTINEL).to_numpy()[
            self.documents_at(positions)
        ]

    def segments(self, window_size: int) -> Segments:
        """Return segments that cover every window of every document exactly once."""
        doc_starts = self.offsets[:-1]
        start_limits = np.maximum(self.offsets[1:] - window_size + 1, self.offsets[:-1])
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[doc_starts] = is_boundary[start_limits] = True
        num_windows = max(len(self.data) - window_size + 1, 0)
        starts = [np.empty(0, np.int64)]
        minimizers = [np.empty(0, np.uint64)]
        for batch_start in range(0, num_windows, _WINDOWS_PER_BATCH):
            min_hashes = _rolling_min_hashes(
                self.data[
                    batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1
                ],
                window_size,
            )
            run_starts = np.flatnonzero(
                is_run_start(min_hashes)
                | is_boundary[batch_start : batch_start + len(min_hashes)]
            )
            starts.append(batch_start + run_starts)
            minimizers.append(min_hashes[run_starts])
        starts = np.concatenate(starts)
        anchors = (splitmix64(np.concatenate(minimizers)) >> 64 - ANCHOR_BITS).view(
            np.int64
        )
        is_within_doc = starts < start_limits[self.documents_at(starts)]
        return Segments(
            starts[is_within_doc],
            np.diff(starts, append=num_windows)[is_within_doc],
            anchors[is_within_doc],
        )


def _rolling_min_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    ngram_size = max(
        min(window_size, WORD_BYTES), window_size // 2 // WORD_BYTES * WORD_BYTES
    )
    prefix_keys = build_prefix_keys(data).astype(np.uint64) >> 8 * max(
        0, WORD_BYTES - ngram_size
    )
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for shift in range(0, ngram_size, WORD_BYTES):
        hashes ^= prefix_keys[shift : shift + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    covered_bytes = ngram_size
    while covered_bytes < window_size:
        step = min(covered_bytes - ngram_size + 1, window_size - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes = covered_bytes + step
    return hashes
