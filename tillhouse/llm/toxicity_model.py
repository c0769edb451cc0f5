"""A string-kernel support vector machine for insult detection, trained on a bounded sample of labelled texts.

A sentence is scored by its most toxic word (multiple-instance SVM; Andrews et al., 2002). Every word of a clean
sentence is therefore a negative example, and each toxic sentence contributes one positive example, its witness. The
Nyström approximation maps the kernel to explicit features using landmark words. A text's score is a logistic
function of its two highest word margins.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.string_kernel import NUM_HASH_BUCKETS, SubsequenceKernel
from tillhouse.llm.tasks import (
    chunk_by_size,
    is_run_start,
    to_list_array,
    lengths_to_offsets,
    index_in_run,
    concat_ranges,
    release_memory,
)

MODEL_SCHEMA = "landmarks array<string>, coefficients array<double>, bias double, calibration array<double>"

_SENTENCE_END = r"[.!?]\s+|\n+"
_MIN_SPELLED_OUT_LETTERS = 4
_TOP_K_WORDS = 2
_EVIDENCE_NGRAM_LENGTHS = (5, 6, 7, 8)
_MINING_PASSES = 3
_HARD_NEGATIVES_PER_PASS = 2000
_MAX_WITNESSES = 4000
_PADDED_WITNESSES = 200
_PADDED_FRACTION = 0.1
_SVM_COST = 10.0
_NEWTON_STEPS = 25
_TEXT_BYTES_PER_BATCH = 1 << 19
_BYTES_PER_BATCH = 1 << 15
_EXAMPLES_PER_BATCH = 512


class TokenizedTexts(NamedTuple):
    """A vocabulary (``spellings``), with each word's vocabulary id (``numbers``) and text index (``owners``)."""

    spellings: pa.Array
    numbers: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted word-level SVM with logistic calibration.

    A word's margin is ``bias`` plus the sum of its kernel values against ``landmarks``, weighted by ``coefficients``.
    """

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float
    calibration: np.ndarray

    @classmethod
    def from_row(cls, kernel: SubsequenceKernel, row: dict) -> "ToxicityModel":
        landmarks = pa.array(row["landmarks"], pa.string())
        return cls(
            kernel,
            landmarks,
            np.array(row["coefficients"]),
            row["bias"],
            np.array(row["calibration"]),
        )

    def as_row(self) -> dict:
        """Serialize the fitted parameters to a dict matching ``MODEL_SCHEMA``."""
        return {
            "landmarks": self.landmarks.to_pylist(),
            "coefficients": self.coefficients.tolist(),
            "bias": self.bias,
            "calibration": self.calibration.tolist(),
        }

    def margins(self, words: pa.Array) -> np.ndarray:
        return self.kernel.against(words, self._folded) + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(
            (
                self.worst_margins(tokenize_words(texts), len(texts)) * self.calibration
            ).sum(axis=1)
        )

    def worst_margins(self, words: TokenizedTexts, num_texts: int) -> np.ndarray:
        """Return each text's highest word margins, clipped to [-1, 1], and a constant 1 for the intercept."""
        margins = np.minimum(self.margins(words.spellings), 1)
        candidates = np.flatnonzero((margins > -1)[words.numbers])
        text_indices = words.owners[candidates]
        candidate_margins = margins[words.numbers[candidates]]
        order = np.lexsort((-candidate_margins, text_indices))
        ranks = index_in_run(text_indices[order])
        top_margins = np.full((num_texts, _TOP_K_WORDS), -1.0)
        in_top_k = ranks < _TOP_K_WORDS
        top_margins[text_indices[order][in_top_k], ranks[in_top_k]] = candidate_margins[
            order
        ][in_top_k]
        return np.column_stack([top_margins, np.ones(num_texts)])

    @cached_property
    def _folded(self) -> np.ndarray:
        return self.kernel.fold(self.landmarks, self.coefficients)


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on whitespace, lowercase the words and strip non-alphanumeric characters.

    A run of four or more single letters also yields the word that it spells.
    """
    token_lists = pc.utf8_split_whitespace(texts.cast(pa.string()))
    tokens = token_lists.flatten().dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pN]+", ""
    ).dictionary_encode()
    vocab = normalized.dictionary
    word_ids = normalized.indices.to_numpy()[tokens.indices.to_numpy()]
    text_indices = token_lists.value_parent_indices().to_numpy()

    letter_positions = np.flatnonzero((pc.utf8_length(vocab).to_numpy() == 1)[word_ids])
    run_starts = np.flatnonzero(
        is_run_start(
            letter_positions - np.arange(len(letter_positions)),
            text_indices[letter_positions],
        )
    )
    lengths = np.diff(run_starts, append=len(letter_positions))
    starts = letter_positions[run_starts[lengths >= _MIN_SPELLED_OUT_LETTERS]]
    lengths = lengths[lengths >= _MIN_SPELLED_OUT_LETTERS]
    joined_words = pc.binary_join(
        to_list_array(
            vocab.take(word_ids[concat_ranges(starts, lengths)]),
            lengths_to_offsets(lengths),
        ),
        "",
    )
    word_ids = np.append(
        word_ids,
        np.arange(len(vocab), len(vocab) + len(joined_words), dtype=word_ids.dtype),
    )
    return TokenizedTexts(
        pa.concat_arrays([vocab, joined_words]),
        word_ids,
        np.append(text_indices, text_indices[starts]),
    )


def fit_model(
    texts: pa.Array, labels: np.ndarray, kernel: SubsequenceKernel, max_landmarks: int
) -> ToxicityModel:
    """Fit the model on labelled sentences or documents. For documents, sentence labels are inferred first."""
    words, sentence_to_text = _tokenize_by_sentence(texts)
    release_memory()
    in_toxic_text = labels[sentence_to_text][words.owners]
    clean_counts = np.bincount(
        words.numbers[~in_toxic_text], minlength=len(words.spellings)
    )
    witness_counts = np.bincount(
        _select_witnesses(words, sentence_to_text, in_toxic_text),
        minlength=len(words.spellings),
    )
    release_memory()

    model = ToxicityModel(
        kernel, pa.array([""]), np.zeros(1), -1.0, np.zeros(_TOP_K_WORDS + 1)
    )
    if clean_counts.any() and witness_counts.any():
        model = _fit_with_hard_negatives(
            model, words.spellings, witness_counts, clean_counts, max_landmarks
        )
    top_margins = model.worst_margins(
        words._replace(owners=sentence_to_text[words.owners]), len(texts)
    )
    return replace(model, calibration=_fit_logistic(top_margins, labels))


def _tokenize_by_sentence(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize texts in batches. Return the words, with sentences as ``owners``, and each sentence's text index."""
    vocab = pa.array([], pa.string())
    sentence_count = 0
    batch_results = [(np.empty(0, np.int32),) * 3]
    for batch in chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), _TEXT_BYTES_PER_BATCH
    ):
        sentences = pc.split_pattern_regex(texts[batch], _SENTENCE_END)
        words = tokenize_words(sentences.flatten())
        sentence_to_text = sentences.value_parent_indices().to_numpy()
        merged_vocab = pa.concat_arrays([vocab, words.spellings]).dictionary_encode()
        word_ids = merged_vocab.indices.to_numpy()[len(vocab) + words.numbers]
        batch_results.append(
            (
                word_ids,
                (sentence_count + words.owners).astype(np.int32),
                batch.start + sentence_to_text,
            )
        )
        vocab = merged_vocab.dictionary
        sentence_count = sentence_count + len(sentence_to_text)
    word_ids, sentence_indices, sentence_to_text = map(
        np.concatenate, zip(*batch_results, strict=True)
    )
    return TokenizedTexts(vocab, word_ids, sentence_indices), sentence_to_text


def _select_witnesses(
    words: TokenizedTexts, sentence_to_text: np.ndarray, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Return the id of the word with the highest evidence score in each toxic sentence.

    Most sentences in a toxic document are harmless, so a sentence counts as toxic only if its evidence score is at
    least half the document's maximum. The others are left unlabelled.
    """
    evidence = _compute_evidence_scores(words, in_toxic_text)[words.numbers]
    candidates = np.flatnonzero(in_toxic_text & (evidence > 0))
    candidates = candidates[
        np.lexsort((-evidence[candidates], words.owners[candidates]))
    ]
    top_candidates = candidates[is_run_start(words.owners[candidates])]
    text_indices = sentence_to_text[words.owners[top_candidates]]
    max_evidence = np.zeros(sentence_to_text.max(initial=0) + 1)
    np.maximum.at(max_evidence, text_indices, evidence[top_candidates])
    return words.numbers[
        top_candidates[evidence[top_candidates] >= max_evidence[text_indices] / 2]
    ]


def _compute_evidence_scores(
    words: TokenizedTexts, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Score each vocabulary word by the highest toxic-to-clean frequency ratio of the word or its character n-grams."""
    toxic_counts, clean_counts = (
        _count_distinct_contexts(words.numbers[mask], len(words.spellings))
        for mask in (in_toxic_text, ~in_toxic_text)
    )
    clean_counts = clean_counts * max(
        1.0, toxic_counts.sum() / max(clean_counts.sum(), 1)
    )
    evidence = toxic_counts / (clean_counts + 1)
    release_memory()
    toxic_ngram_counts, clean_ngram_counts = np.zeros((2, NUM_HASH_BUCKETS), np.float32)
    for length in _EVIDENCE_NGRAM_LENGTHS:
        toxic_ngram_counts[:] = clean_ngram_counts[:] = 0
        for word_ids, buckets in _iter_hashed_ngrams(words.spellings, length):
            np.add.at(toxic_ngram_counts, buckets, toxic_counts[word_ids])
            np.add.at(clean_ngram_counts, buckets, clean_counts[word_ids])
        for word_ids, buckets in _iter_hashed_ngrams(words.spellings, length):
            np.maximum.at(
                evidence,
                word_ids,
                toxic_ngram_counts[buckets] / (clean_ngram_counts[buckets] + 1),
            )
    return evidence


def _iter_hashed_ngrams(
    vocab: pa.Array, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word id and hash bucket of every character n-gram of the given length, in batches."""
    for batch in chunk_by_size(pc.binary_length(vocab).to_numpy(), _BYTES_PER_BATCH):
        word_ids, buckets, _ = SubsequenceKernel((length,), max_skips=0).features(
            vocab[batch]
        )
        yield word_ids + batch.start, buckets


def _count_distinct_contexts(word_ids: np.ndarray, vocab_size: int) -> np.ndarray:
    """Return the smaller of each word's distinct left and right neighbour counts, so duplicate passages count once."""
    sentinel = np.array([vocab_size])
    bigrams = np.sort(
        np.append(sentinel, word_ids) * (vocab_size + 1) + np.append(word_ids, sentinel)
    )
    bigram_word_ids = np.divmod(bigrams[is_run_start(bigrams)], vocab_size + 1)
    return np.minimum(
        *[np.bincount(ids, minlength=vocab_size + 1) for ids in bigram_word_ids]
    )[:-1].astype(np.float32)


def _fit_with_hard_negatives(
    model: ToxicityModel,
    vocab: pa.Array,
    witness_counts: np.ndarray,
    clean_counts: np.ndarray,
    max_landmarks: int,
) -> ToxicityModel:
    """Train the SVM on the witnesses and their augmented variants, mining hard negatives from the clean words."""
    kernel = model.kernel
    positive_ids = _top_k_indices(witness_counts, witness_counts > 0, _MAX_WITNESSES)
    model = replace(
        model,
        landmarks=vocab.take(positive_ids),
        coefficients=np.sqrt(witness_counts[positive_ids]),
    )
    negative_ids = _top_k_indices(
        clean_counts, clean_counts > 0, _HARD_NEGATIVES_PER_PASS // 4
    )
    augmented, source_indices = _augment_with_insertions(
        model.landmarks[:_PADDED_WITNESSES]
    )
    augmented_costs = _PADDED_FRACTION * np.sqrt(
        witness_counts[positive_ids[source_indices]]
    )
    difficulty = np.zeros(len(vocab))
    for _ in range(_MINING_PASSES):
        margins = model.margins(vocab)
        hard_negative_ids = _top_k_indices(
            margins, clean_counts > 0, _HARD_NEGATIVES_PER_PASS
        )
        negative_ids = np.union1d(negative_ids, hard_negative_ids)
        difficulty[hard_negative_ids] += 1 / np.arange(1, len(hard_negative_ids) + 1)
        top_positive_ids = positive_ids[: max(1, max_landmarks // 2)]
        landmarks = vocab.take(
            np.union1d(
                top_positive_ids,
                _top_k_indices(
                    difficulty, clean_counts > 0, max_landmarks - len(top_positive_ids)
                ),
            )
        )

        examples = pa.concat_arrays(
            [augmented, vocab.take(np.append(positive_ids, negative_ids))]
        )
        labels = np.repeat(
            [1, -1], [len(augmented) + len(positive_ids), len(negative_ids)]
        )
        costs = _SVM_COST * np.append(
            augmented_costs,
            np.sqrt(
                np.append(witness_counts[positive_ids], clean_counts[negative_ids])
            ),
        )
        model = replace(model, landmarks=landmarks)
        whitening = _inverse_sqrt(kernel.gram(landmarks, landmarks))
        release_memory()
        weights, bias = _fit_svm(
            _whiten_in_place(kernel.gram(examples, landmarks), whitening), labels, costs
        )
        model = replace(model, coefficients=whitening @ weights, bias=bias)
        release_memory()
    return model


def _augment_with_insertions(words: pa.Array) -> tuple[pa.Array, list[int]]:
    """Return a variant with ``?`` inserted for each interior position of each word, and its source word's index.

    Normalized words never contain ``?``, so a variant cannot collide with a real word.
    """
    insertions = [
        (index, word, pos)
        for index, word in enumerate(words.to_pylist())
        for pos in range(1, len(word))
    ]
    return pa.array(
        [f"{word[:pos]}?{word[pos:]}" for _, word, pos in insertions], pa.string()
    ), [insertion[0] for insertion in insertions]


def _top_k_indices(values: np.ndarray, mask: np.ndarray, k: int) -> np.ndarray:
    candidates = np.flatnonzero(mask)
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


def _inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    """Return the Nyström map from landmark kernel values to features whose inner products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    above_tolerance = eigenvalues > 1e-4 * eigenvalues.max()
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def _whiten_in_place(gram: np.ndarray, whitening: np.ndarray) -> np.ndarray:
    """Compute ``gram @ whitening``, overwriting ``gram`` to avoid a second copy of the largest training matrix."""
    features = gram[:, : whitening.shape[1]]
    for start in range(0, len(gram), _EXAMPLES_PER_BATCH):
        batch = slice(start, start + _EXAMPLES_PER_BATCH)
        features[batch] = gram[batch] @ whitening
    return features


def _fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and bias for the squared hinge loss, using Newton's method on the examples violating the margin."""
    sqrt_costs = np.sqrt(costs, dtype=np.float32)
    active = np.ones(len(labels), bool)
    for _ in range(_NEWTON_STEPS):
        hessian = np.eye(features.shape[1] + 1)
        rhs = np.zeros(features.shape[1] + 1)
        for batch in np.array_split(
            np.flatnonzero(active), 1 + active.sum() // _EXAMPLES_PER_BATCH
        ):
            support_vectors = np.column_stack(
                [features[batch] * sqrt_costs[batch, None], sqrt_costs[batch]]
            )
            hessian += support_vectors.T @ support_vectors
            rhs += (labels[batch] * sqrt_costs[batch]).astype(
                np.float32
            ) @ support_vectors
        weights = np.linalg.solve(hessian, rhs).astype(np.float32)
        prev_active = active
        active = labels * (features @ weights[:-1] + weights[-1]) < 1
        if np.array_equal(prev_active, active):
            break
    return weights[:-1], float(weights[-1])


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling with a unit L2 penalty. One synthetic clean example handles an empty training set."""
    features = np.vstack([features, [-1] * _TOP_K_WORDS + [1]])
    labels = np.append(labels, False)
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ weights)
        hessian = (features.T * scores * (1 - scores)) @ features + np.eye(len(weights))
        weights -= np.linalg.solve(hessian, (scores - labels) @ features + weights)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
