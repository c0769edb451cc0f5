"""Depth-limited suffix, longest common prefix (LCP) and longest previous factor (LPF) arrays for one task's text."""

import numpy as np

WORD_BYTES = 8
_BYTE_THRESHOLDS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def build_prefix_keys(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a big-endian integer sort key, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes and return the suffix and LCP arrays.

    Each LCP value is relative to the preceding suffix and capped at ``depth``. Suffixes are compared eight bytes at
    a time. Each pass examines only those still tied, and re-sorts only the tie groups that are out of order on the
    new bytes.
    """
    prefix_keys = build_prefix_keys(data)
    suffixes = starts[np.argsort(prefix_keys[starts].astype(np.uint64))]
    lcp = np.full(len(starts), depth, np.int32)
    lcp[:1] = 0
    tied_idx = np.arange(len(starts))
    is_group_start = lcp == 0
    for byte_offset in range(0, depth, WORD_BYTES):
        unused_bits = 8 * max(0, byte_offset + WORD_BYTES - depth)
        keys = prefix_keys[byte_offset:][suffixes[tied_idx]].astype(
            np.uint64
        ) & np.uint64(2**64 - 2**unused_bits)
        descents = np.flatnonzero((keys[1:] < keys[:-1]) & ~is_group_start[1:])
        if len(descents):
            group_ids = np.cumsum(is_group_start)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[descents]] = True
            target_idx = np.flatnonzero(needs_sort[group_ids])
            source_idx = target_idx[
                np.lexsort((keys[target_idx], group_ids[target_idx]))
            ]
            suffixes[tied_idx[target_idx]], keys[target_idx] = (
                suffixes[tied_idx[source_idx]],
                keys[source_idx],
            )
        split_idx = np.flatnonzero((keys[1:] != keys[:-1]) & ~is_group_start[1:]) + 1
        unmatched_bytes = np.searchsorted(
            _BYTE_THRESHOLDS, keys[split_idx] ^ keys[split_idx - 1], "right"
        )
        lcp[tied_idx[split_idx]], is_group_start[split_idx] = (
            byte_offset + WORD_BYTES - unmatched_bytes,
            True,
        )
        still_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied_idx = tied_idx[still_tied]
        is_group_start = is_group_start[still_tied]
    return suffixes, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """For each suffix in sorted order, return its maximum LCP with any suffix at a strictly smaller position.

    The best match is the nearest such suffix on either side in sorted order (Crochemore and Ilie, 2008). Lengths
    below ``min_length`` are returned as 0, which lets the search stop early.
    """
    previous_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    next_lcp = _lcp_with_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )[::-1]
    lpf = np.maximum(previous_lcp, next_lcp)
    return np.where(lpf >= min_length, lpf, 0)


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix at a smaller position, using pointer jumping."""
    pointers = np.arange(len(lcp)) - 1
    min_lcp = lcp.copy()
    active_idx = np.flatnonzero(
        (lcp >= min_length) & (np.roll(positions, 1) >= positions)
    )
    while len(active_idx):
        skipped_idx = pointers[active_idx]
        min_lcp[active_idx], pointers[active_idx] = (
            np.minimum(min_lcp[active_idx], min_lcp[skipped_idx]),
            pointers[skipped_idx],
        )
        active_idx = active_idx[
            (min_lcp[active_idx] >= min_length)
            & (positions[pointers[active_idx]] >= positions[active_idx])
        ]
    return min_lcp
