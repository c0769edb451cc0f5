"""Gap-weighted subsequence kernel for words (Lodhi et al., 2002).

Two words are similar if they share character subsequences. A subsequence's weight decays with each skipped character,
so "idxiot" remains similar to "idiot". Each word is wrapped in boundary markers. Subsequences are feature-hashed into
buckets, and weights are normalized by word length so that a word's kernel value with itself is about 1.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.tasks import (
    chunk_by_size,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

NUM_HASH_BUCKETS = 1 << 22
_BUCKET_SHIFT = 32 - (NUM_HASH_BUCKETS.bit_length() - 1)
_CHARS_PER_BATCH = 1 << 15
_GRAM_CHARS_PER_BATCH = 1 << 12


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel over subsequences with a length in ``orders`` and at most ``max_skips`` skipped characters."""

    orders: tuple[int, ...] = (4, 6)
    max_skips: int = 2
    decay: float = 0.8

    def gram(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the Gram matrix between words and landmarks by joining their features on hash bucket."""
        landmark_idx, landmark_buckets, landmark_weights = self.features(landmarks)
        sort_idx = np.argsort(landmark_buckets)
        landmark_idx = landmark_idx[sort_idx]
        landmark_weights = landmark_weights[sort_idx]
        offsets = np.zeros(NUM_HASH_BUCKETS + 1, np.int32)
        np.add.at(offsets, landmark_buckets + 1, 1)
        np.cumsum(offsets, dtype=np.int32, out=offsets)
        gram = np.zeros((len(words), len(landmarks)), np.float32)
        for chunk in chunk_by_size(_lengths_with_markers(words), _GRAM_CHARS_PER_BATCH):
            word_idx, word_buckets, word_weights = self.features(words[chunk])
            match_counts = offsets[word_buckets + 1] - offsets[word_buckets]
            match_idx = concat_ranges(offsets[word_buckets], match_counts)
            flat_idx = (
                np.repeat(word_idx * len(landmarks), match_counts)
                + landmark_idx[match_idx]
            )
            products = (
                np.repeat(word_weights, match_counts) * landmark_weights[match_idx]
            )
            gram[chunk] = np.bincount(flat_idx, products, gram[chunk].size).reshape(
                -1, len(landmarks)
            )
        return gram

    def fold(self, landmarks: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the landmark feature vectors, as one weight per hash bucket."""
        landmark_idx, buckets, weights = self.features(landmarks)
        (unique_buckets, inverse_idx), bucket_weights = np.unique(
            buckets, return_inverse=True
        ), np.zeros(NUM_HASH_BUCKETS, np.float32)
        bucket_weights[unique_buckets] = np.bincount(
            inverse_idx, weights * coefficients[landmark_idx]
        )
        return bucket_weights

    def against(self, words: pa.Array, bucket_weights: np.ndarray) -> np.ndarray:
        """Compute ``gram(words, landmarks) @ coefficients`` from the bucket weights returned by ``fold``.

        The cost is independent of the number of landmarks.
        """
        scores = np.zeros(len(words))
        for chunk in chunk_by_size(_lengths_with_markers(words), _CHARS_PER_BATCH):
            lengths = _lengths_with_markers(words[chunk])
            position_scores = sum(
                bucket_weights.take(buckets) * in_bounds * weight
                for buckets, in_bounds, weight in self.subsequences(words[chunk])
            )
            scores[chunk] = np.add.reduceat(
                position_scores, lengths_to_offsets(lengths)[:-1]
            ) / self._norms(lengths)
        return scores

    def features(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the word index, hash bucket and normalized weight of every subsequence."""
        lengths = _lengths_with_markers(words)
        word_idx = np.repeat(np.arange(len(words)), lengths)
        scales = 1 / self._norms(lengths)[word_idx]
        pattern_features = [
            (word_idx[in_bounds], buckets[in_bounds], weight * scales[in_bounds])
            for buckets, in_bounds, weight in self.subsequences(words)
        ]
        return tuple(map(np.concatenate, zip(*pattern_features, strict=True)))

    def subsequences(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each skip pattern, yield the hash bucket at each start position, a within-word mask and the weight."""
        marked_text = (
            flatten_bytes(pc.binary_join_element_wise("", words, "", " "))[0]
            .tobytes()
            .decode()
        )
        padding = " " * (max(self.orders) + self.max_skips)
        code_points = np.frombuffer(
            (marked_text + padding).encode("utf-32-le"), np.uint32
        )
        lengths = _lengths_with_markers(words)
        remaining_chars = (-concat_ranges(-lengths, lengths)).astype(np.int32)

        def extend_subsequences(
            hashes: np.ndarray, order: int, span: int
        ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
            hashes = (
                hashes + code_points[span - 1 : span - 1 + len(marked_text)]
            ) * np.uint32(0x9E3779B1)
            if order in self.orders:
                yield hashes >> _BUCKET_SHIFT, remaining_chars >= span, self.decay ** (
                    span - order
                )
            if order < max(self.orders):
                for next_span in range(span + 1, order + self.max_skips + 2):
                    yield from extend_subsequences(hashes, order + 1, next_span)

        return extend_subsequences(np.zeros(len(marked_text), np.uint32), 1, 1)

    def _norms(self, lengths: np.ndarray) -> np.ndarray:
        """Return the feature vector norm for each word length, assuming all subsequences are distinct."""
        squared_norms = sum(
            math.comb(order - 2 + skips, skips)
            * self.decay ** (2 * skips)
            * np.maximum(lengths - order - skips + 1, 0)
            for order in self.orders
            for skips in range(self.max_skips + 1)
        )
        return np.sqrt(np.maximum(squared_norms, 1))


def _lengths_with_markers(words: pa.Array) -> np.ndarray:
    return pc.utf8_length(words).to_numpy().astype(np.int64) + 2
