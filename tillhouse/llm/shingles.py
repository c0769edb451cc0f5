"""Word shingle sets, and the sketches that approximate them until a candidate pair needs exact verification.

Text is split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct word n-grams of length
``width``. A shorter text has its full word sequence as its only shingle, and a text with no words has no shingles.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.tasks import (
    to_binary_array,
    is_run_start,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)

SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, tokens binary, bitmap binary"
NUM_MINHASHES = 128
MINHASH_DTYPE = np.dtype("<u2")

_PERMUTATIONS = (
    splitmix64(np.arange(1, 2 * NUM_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
).reshape(-1, 2)
_MIN_BITMAP_BITS = 1024
_WORD_COMPARISONS_PER_BATCH = 1 << 20


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*[words[shift:] for shift in range(min(width, len(words)))], strict=False)
    )


def compute_sketches(texts: pa.Array, width: int) -> dict[str, np.ndarray | pa.Array]:
    """Compute the ``SKETCH_SCHEMA`` columns for each text.

    Identical shingle sets have the same ``fingerprint``. ``tokens`` is the 128-permutation MinHash signature.
    Each shingle toggles one bit of ``bitmap``, so the Hamming distance between two bitmaps is a lower bound on the
    size of their sets' symmetric difference.
    """
    shingle_hashes, set_sizes = _hash_shingles(texts, width)
    offsets = lengths_to_offsets(set_sizes)
    signatures = np.zeros((len(set_sizes), NUM_MINHASHES), MINHASH_DTYPE)
    high_bits = (shingle_hashes >> 32).astype(np.uint32)
    nonempty_idx = np.flatnonzero(set_sizes)
    for perm_idx, (multiplier, increment) in enumerate(_PERMUTATIONS):
        signatures[nonempty_idx, perm_idx] = np.minimum.reduceat(
            high_bits * multiplier + increment, offsets[nonempty_idx]
        )
    return {
        "n_shingles": set_sizes,
        "fingerprint": pa.array(
            [
                xxhash.xxh3_128_digest(shingle_hashes[start:end])
                for start, end in pairwise(offsets)
            ]
        ),
        "tokens": pa.array([signature.tobytes() for signature in signatures]),
        "bitmap": _build_bitmaps(shingle_hashes, set_sizes),
    }


def jaccard_upper_bounds(
    set_sizes: np.ndarray, bitmaps: Sequence[bytes], threshold: float
) -> np.ndarray:
    """Return pairwise upper bounds on Jaccard similarity for sets sorted by ascending size.

    Implements the bitmap filter of Sandes, Teodoro and Melo (2020). The wider bitmap of a pair is XOR-folded to the
    narrower width. The bitmap comparison is skipped for sets whose sizes alone put them below the threshold.
    """
    min_distances = np.abs(set_sizes[:, None] - set_sizes)
    bitmap_words = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
    widths = np.array([len(bitmap) for bitmap in bitmap_words])
    for start, end in pairwise([*np.flatnonzero(is_run_start(widths)), len(set_sizes)]):
        width, candidate_end = widths[start], np.searchsorted(
            set_sizes, set_sizes[end - 1] / threshold + 1
        )
        folded_bitmaps = np.array(
            [
                np.bitwise_xor.reduce(bitmap.reshape(-1, width))
                for bitmap in bitmap_words[start:candidate_end]
            ]
        )
        batch_size = max(1, _WORD_COMPARISONS_PER_BATCH // folded_bitmaps.size)
        for batch_start in range(start, end, batch_size):
            candidates = folded_bitmaps[batch_start - start :]
            num_rows = min(batch_size, end - batch_start)
            batch_distances = min_distances[
                batch_start : batch_start + num_rows, batch_start:candidate_end
            ]
            np.maximum(
                batch_distances,
                np.bitwise_count(candidates[:num_rows, None] ^ candidates).sum(
                    axis=2, dtype=np.int32
                ),
                out=batch_distances,
            )
    min_distances = np.maximum(min_distances, min_distances.T)
    size_sums = set_sizes[:, None] + set_sizes
    return (size_sums - min_distances) / (size_sums + min_distances)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text."""
    word_hashes, word_counts = _hash_words(texts)
    # Zero-pad each text so that shingles never cross into the next text and short texts still fill one shingle.
    offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
    ngram_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        ngram_hashes = splitmix64(
            ngram_hashes + padded[shift : shift + len(ngram_hashes)]
        )
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_hashes = ngram_hashes[concat_ranges(offsets[:-1], shingle_counts)]
    text_idx = np.repeat(np.arange(len(shingle_counts)), shingle_counts)
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        shingle_hashes[start:end].sort()
    is_first_occurrence = is_run_start(shingle_hashes, text_idx)
    return shingle_hashes[is_first_occurrence], np.bincount(
        text_idx[is_first_occurrence], minlength=len(shingle_counts)
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes[words.indices.to_numpy()], word_lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def _build_bitmaps(shingle_hashes: np.ndarray, set_sizes: np.ndarray) -> pa.Array:
    """Build power-of-two-sized XOR bitmaps with two to four bits per shingle, and at least ``_MIN_BITMAP_BITS``."""
    num_bits = 1 << np.ceil(
        np.log2(np.maximum(2 * set_sizes, _MIN_BITMAP_BITS))
    ).astype(np.int64)
    offsets = lengths_to_offsets(num_bits)
    bit_positions = np.repeat(offsets[:-1], set_sizes) + (
        shingle_hashes.view(np.int64) & np.repeat(num_bits - 1, set_sizes)
    )
    parities = np.bincount(bit_positions, minlength=offsets[-1]).astype(np.uint8) & 1
    return to_binary_array(np.packbits(parities), offsets // 8).cast(pa.binary())
