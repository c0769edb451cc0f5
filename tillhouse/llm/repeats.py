"""Remove repeated substrings using longest previous factor (LPF) arrays, keeping the first occurrence of each.

A suffix array over the whole corpus would be many times the corpus size, and only suffixes that share a full window
need to be adjacent in it. The array is therefore built in buckets, with suffixes partitioned by anchor (minimizer):

1. Aggregate anchors across blocks to find those that occur in multiple documents. Only their suffixes can be repeats.
2. Deduplicate those anchors' segments within each block and shuffle them to their buckets. A skewed anchor with too
   many windows for one bucket (e.g. boilerplate) is split: each window is partitioned by a hash of its full content.
3. Sort the suffixes in each bucket. The previous and next suffix with a smaller document id determine the LPF,
   and a suffix whose LPF covers the full window is a repeat.
4. Shuffle the repeats back to their blocks and remove them from the text.

Hashes are used only for partitioning. Equality is always checked on the actual bytes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.frames import compute_num_partitions, staged
from tillhouse.llm.suffixes import longest_previous_factors, sort_suffixes
from tillhouse.llm.tasks import (
    chunk_by_size,
    to_binary_array,
    flatten_values,
    is_run_start,
    to_list_array,
    configure_worker_pythonpath,
    lengths_to_offsets,
    concat_ranges,
)
from tillhouse.llm.text_blocks import (
    ANCHOR_BITS,
    TextBlock,
    Segments,
    compress,
    materialize_blocks,
)
from tillhouse.sources.scratch import materialize

# A report packs three fields into one integer: the anchor, a "multiple documents in this block" flag, and the
# anchor's window count in the block.
_MANY_WINDOWS = 0x7FFF
_SEVERAL = 0x8000
_ANCHOR_SHIFT = 16
_SPLIT_WINDOWS_PER_BATCH = 1 << 18

# Runs of windows in a block. A run that references an original inherits the repeat flags of the run at that offset.
_RUN_COLUMNS = ("starts", "windows", "originals")
_NO_ORIGINAL = -1
_REPEAT_SCHEMA = pa.schema(
    {"block": pa.int64(), **dict.fromkeys(_RUN_COLUMNS, pa.list_(pa.int32()))}
)
_SHUFFLE_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        *_REPEAT_SCHEMA,
        ("ids", pa.list_(pa.int64())),
        ("data", pa.binary()),
    ]
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeats(
    documents_df: DataFrame, min_bytes: int = 50, *, block_bytes: int = 4 << 20
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 text size ``n_bytes``, ``removed`` spans and ``kept`` bytes.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also occurs in a document with a smaller
    id. Substrings are matched against the original input and never cross document boundaries. Spans are maximal,
    half-open ``[start, end)`` ranges and may end inside a multi-byte character. ``block_bytes`` controls memory per
    task (about fifty times its value) and does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id are all returned and are
    not deduplicated against each other; null ids sort last. Empty input gives empty output. Other columns are ignored.
    """
    if min_bytes < 1 or block_bytes < 2:
        raise ValueError("min_bytes must be positive, and block_bytes at least 2")
    configure_worker_pythonpath(documents_df.sparkSession)
    blocks_df = materialize_blocks(documents_df, block_bytes)
    bucket_windows = block_bytes // 2
    stages = _RepeatRemovalStages(
        min_bytes,
        compute_num_partitions(blocks_df.agg(F.sum("size")).first()[0], bucket_windows),
        bucket_windows,
    )

    def apply_per_bucket(
        df: DataFrame, func: Callable, schema: str | StructType
    ) -> DataFrame:
        return df.groupBy("bucket").applyInArrow(
            lambda bucket_rows: func(bucket_rows), schema
        )

    def apply_per_block(
        df: DataFrame, func: Callable, schema: str | StructType
    ) -> DataFrame:
        cogrouped = blocks_df.groupBy("block").cogroup(df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block_row, matched_rows: func(block_row, matched_rows), schema
        )

    with staged(documents_df.sparkSession) as scratch:
        reports_df = blocks_df.mapInArrow(
            stages.report_anchors, "bucket bigint, block bigint, reports array<bigint>"
        )
        shared_anchors_df = scratch.store(
            apply_per_bucket(
                reports_df, stages.answer_reports, "block bigint, answers array<bigint>"
            )
        )
        segments_df = apply_per_block(
            shared_anchors_df, stages.send_segments, from_arrow_schema(_SHUFFLE_SCHEMA)
        )
        repeats_df = materialize(
            apply_per_bucket(
                segments_df, stages.find_repeats, from_arrow_schema(_REPEAT_SCHEMA)
            )
        )
    return apply_per_block(repeats_df, stages.cut_out, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _RepeatRemovalStages:
    """Executor-side stages of repeat removal, in execution order."""

    window: int
    buckets: int
    bucket_windows: int

    def report_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            TextBlock(batch, row) for batch in batches for row in range(len(batch))
        ):
            segments = block.segments(self.window)
            sort_idx = np.argsort(segments.anchors)
            anchors = segments.anchors[sort_idx]
            doc_ids = block.ids_at(segments.starts)[sort_idx]
            group_starts = np.flatnonzero(is_run_start(anchors))
            in_multiple_docs = np.minimum.reduceat(
                doc_ids, group_starts
            ) != np.maximum.reduceat(doc_ids, group_starts)
            window_counts = np.minimum(
                np.add.reduceat(segments.windows[sort_idx], group_starts), _MANY_WINDOWS
            )
            reports = (
                anchors[group_starts] << _ANCHOR_SHIFT
                | in_multiple_docs * _SEVERAL
                | window_counts
            )
            buckets, offsets = _find_key_runs(self._bucket(anchors[group_starts]))
            block_ids = np.full(len(buckets), block.number)
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "block": block_ids,
                    "reports": to_list_array(reports, offsets),
                }
            )

    def answer_reports(self, report_rows: pa.Table) -> pa.Table:
        """Return each block's shared anchors, packed with a low bit that flags skewed anchors to split."""
        reports = flatten_values(report_rows["reports"])
        anchors = reports >> _ANCHOR_SHIFT
        _, anchor_idx = np.unique(anchors, return_inverse=True)
        min_doc_counts = np.bincount(anchor_idx, 1 + (reports & _SEVERAL > 0))
        window_counts = reports & _MANY_WINDOWS
        total_windows = np.bincount(
            anchor_idx, np.where(window_counts == _MANY_WINDOWS, np.inf, window_counts)
        )
        is_shared = min_doc_counts[anchor_idx] > 1
        is_skewed = total_windows[anchor_idx] > self.bucket_windows / 2
        offsets = lengths_to_offsets(is_shared)[
            lengths_to_offsets(pc.list_value_length(report_rows["reports"]).to_numpy())
        ]
        shared_anchor_rows = pa.table(
            {
                "block": report_rows["block"],
                "answers": to_list_array(
                    (anchors << 1 | is_skewed)[is_shared], offsets
                ),
            }
        )
        return shared_anchor_rows.filter(np.diff(offsets) > 0)

    def send_segments(
        self, block_row: pa.Table, shared_anchor_rows: pa.Table
    ) -> pa.Table:
        if not len(shared_anchor_rows):
            return _SHUFFLE_SCHEMA.empty_table()
        block = TextBlock(block_row)
        packed_anchors = np.sort(flatten_values(shared_anchor_rows["answers"]))
        segments = block.segments(self.window)
        candidates = packed_anchors[
            np.searchsorted(packed_anchors, segments.anchors << 1) % len(packed_anchors)
        ]
        send_whole = candidates == segments.anchors << 1
        send_split = candidates == (segments.anchors << 1 | 1)
        shuffle_tables = [
            self._parcels(block, Segments(*[column[send_whole] for column in segments]))
        ]
        starts = segments.starts[send_split]
        window_counts = segments.windows[send_split]
        for chunk in chunk_by_size(window_counts, _SPLIT_WINDOWS_PER_BATCH):
            shuffle_tables.append(
                self._parcels(
                    block,
                    self._single_windows(
                        block, concat_ranges(starts[chunk], window_counts[chunk])
                    ),
                )
            )
        return pa.concat_tables(shuffle_tables)

    def find_repeats(self, bucket_rows: pa.Table) -> pa.Table:
        """Return runs of windows that also occur in a document with a smaller id. Negative buckets pass through."""
        if bucket_rows["bucket"][0].as_py() < 0:
            return bucket_rows.select(_REPEAT_SCHEMA.names)
        data = np.frombuffer(
            b"".join(map(zstandard.decompress, bucket_rows["data"].to_pylist())),
            np.uint8,
        )
        window_counts = flatten_values(bucket_rows["windows"])
        offsets = lengths_to_offsets(window_counts + self.window - 1)
        suffixes, lcp = sort_suffixes(
            data, concat_ranges(offsets[:-1], window_counts), self.window
        )
        segment_by_pos = np.repeat(
            np.arange(len(window_counts), dtype=np.int32), np.diff(offsets)
        )
        lpf = longest_previous_factors(
            flatten_values(bucket_rows["ids"])[segment_by_pos[suffixes]],
            lcp,
            self.window,
        )

        repeat_positions = np.sort(suffixes[lpf >= self.window])
        run_starts = np.flatnonzero(
            is_run_start(
                repeat_positions - np.arange(len(repeat_positions)),
                segment_by_pos[repeat_positions],
            )
        )
        segment_idx = segment_by_pos[repeat_positions[run_starts]]
        starts = (
            flatten_values(bucket_rows["starts"])[segment_idx]
            + repeat_positions[run_starts]
            - offsets[segment_idx]
        )
        row_idx, run_offsets = _find_key_runs(
            pc.list_parent_indices(bucket_rows["starts"]).to_numpy()[segment_idx]
        )
        columns = (
            starts,
            np.diff(run_starts, append=len(repeat_positions)),
            np.full(len(starts), _NO_ORIGINAL),
        )
        return pa.table(
            [
                bucket_rows["block"].take(row_idx),
                *[to_list_array(column, run_offsets) for column in columns],
            ],
            _REPEAT_SCHEMA,
        )

    def cut_out(self, block_row: pa.Table, repeats: pa.Table) -> pa.Table:
        block, (starts, window_counts, original_starts) = TextBlock(block_row), (
            flatten_values(repeats[name]) for name in _RUN_COLUMNS
        )
        is_repeat = np.zeros(len(block.data), bool)
        has_original = original_starts != _NO_ORIGINAL
        is_repeat[
            concat_ranges(starts[~has_original], window_counts[~has_original])
        ] = True
        is_repeat[concat_ranges(starts[has_original], window_counts[has_original])] = (
            is_repeat[
                concat_ranges(
                    original_starts[has_original], window_counts[has_original]
                )
            ]
        )
        repeat_positions = np.flatnonzero(is_repeat)
        doc_idx = block.documents_at(repeat_positions)
        is_span_start = is_run_start(doc_idx) | (
            repeat_positions > np.roll(repeat_positions, 1) + self.window
        )
        starts, ends, doc_idx = (
            repeat_positions[is_span_start],
            repeat_positions[np.roll(is_span_start, -1)] + self.window,
            doc_idx[is_span_start],
        )

        kept_bytes = b"".join(
            block.text[start:end]
            for start, end in zip([0, *ends], [*starts, None], strict=True)
        )
        span_offsets = np.searchsorted(doc_idx, np.arange(len(block.offsets)))
        spans = pa.StructArray.from_arrays(
            [bounds - block.offsets[doc_idx] for bounds in (starts, ends)],
            ["start", "end"],
        )
        return pa.table(
            {
                "doc_id": block.ids,
                "n_bytes": np.diff(block.offsets),
                "removed": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    kept_bytes,
                    block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ).cast(pa.binary()),
            }
        )

    def _bucket(self, anchors: np.ndarray) -> np.ndarray:
        return anchors // (2**ANCHOR_BITS // self.buckets + 1)

    def _single_windows(self, block: TextBlock, starts: np.ndarray) -> Segments:
        """Return one segment per window, using a hash of the full window as its anchor."""
        hashes = [
            xxhash.xxh3_64_intdigest(block.text[start : start + self.window])
            for start in starts.tolist()
        ]
        return Segments(
            starts,
            np.ones_like(starts),
            (np.array(hashes, np.uint64) >> 64 - ANCHOR_BITS).view(np.int64),
        )

    def _parcels(self, block: TextBlock, segments: Segments) -> pa.Table:
        """Build one shuffle row per bucket, deduplicating segments to the original with the smallest document id.

        Duplicates skip the suffix search. Those with a larger id are always repeats, and those with the same id
        inherit the original's result.
        """
        starts, window_counts, anchors = segments
        ends = starts + window_counts + self.window - 1
        doc_ids = block.ids_at(starts)
        texts = np.array(
            [
                block.text[start:end]
                for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
            ],
            object,
        )
        content_ids = (
            pa.array(texts, pa.binary()).dictionary_encode().indices.to_numpy()
        )
        content_order = np.lexsort((doc_ids, content_ids))
        original_idx = content_order[is_run_start(content_ids[content_order])][
            content_ids
        ]
        is_duplicate = original_idx != np.arange(len(original_idx))
        original_starts = np.where(
            is_duplicate & (doc_ids == doc_ids[original_idx]),
            starts[original_idx],
            _NO_ORIGINAL,
        )

        target_buckets = np.where(
            is_duplicate, -1 - block.number, self._bucket(anchors)
        )
        sort_idx = np.argsort(target_buckets, kind="stable")
        buckets, offsets = _find_key_runs(target_buckets[sort_idx])
        payloads = [
            compress(b"".join(texts[sort_idx[start:end]])) if bucket >= 0 else None
            for bucket, (start, end) in zip(buckets, pairwise(offsets), strict=True)
        ]
        list_columns = [
            to_list_array(column[sort_idx], offsets)
            for column in (starts, window_counts, original_starts, doc_ids)
        ]
        return pa.table(
            [buckets, np.full(len(buckets), block.number), *list_columns, payloads],
            _SHUFFLE_SCHEMA,
        )


def _find_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted key array and the offsets of their runs."""
    run_starts = np.flatnonzero(is_run_start(keys))
    return keys[run_starts], np.append(run_starts, len(keys))
