"""Tokenize documents into chunks of token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.tasks import (
    split_batches_by_text_size,
    to_binary_array,
    flatten_bytes,
    configure_worker_pythonpath,
    lengths_to_offsets,
    concat_ranges,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_CHUNK_BYTES = 4 << 20
_MEMO_BYTES = 32 << 20
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_WORDS_PER_CALL = 256
# Bytes that can start a whitespace character: ASCII control codes, space, and four UTF-8 lead bytes.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenize_pieces(
    documents: DataFrame, tokenizer_path: str, max_length: int, eos_token_id: int
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each text is encoded in full and followed by ``eos_token_id``. Documents longer than ``max_length`` are split
    into pieces of that length, except that the first piece may be shorter. ``start`` and ``length`` are measured
    in tokens, and ``ids`` holds little-endian uint32 values.

    Null or empty text yields only the EOS token. Rows with a null or duplicate id are tokenized normally. Empty
    input gives empty output, and extra columns are ignored. The tokenizer file only needs to exist on the driver.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    configure_worker_pythonpath(documents.sparkSession)
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        for batch in split_batches_by_text_size(batches, _CHUNK_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
                max_length,
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize, _PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
    )
    lengths = np.minimum(ends, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(
                token_ids, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
            ).cast(pa.binary()),
        }
    )


class TextEncoder:
    """Encoder that passes each text to the tokenizer in full."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        encoded = [
            np.array(self._ids(text or ""), TOKEN_ID_DTYPE)
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            np.array([len(ids) for ids in encoded])
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class CachedWordEncoder(TextEncoder):
    """Byte-level BPE encoder that caches token ids per word and gives the same output as ``TextEncoder``.

    Byte-level BPE always starts a new token at a space followed by a visible character, so texts can safely be
    split there.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added_tokens.values())]
        ] = False
        self._memo = _WORD_CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = self._cuts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._look_up(words.dictionary.cast(pa.binary())).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the given distinct words, encoding and caching any cache misses.

        A full cache evicts its newer half, because the older half holds the frequent words.
        """
        while self._memo.nbytes > _MEMO_BYTES:
            self._memo = self._memo[: len(self._memo) // 2]
        positions = pc.index_in(self._memo["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = pa.table(
            [words.take(misses), self._encode_words(words.take(misses))],
            _WORD_CACHE_SCHEMA,
        )
        ids = pa.concat_tables([self._memo.filter(positions.is_valid()), new_entries])[
            "ids"
        ].combine_chunks()
        self._memo = pa.concat_tables([self._memo, new_entries])
        return ids.take(np.argsort(np.append(hits, misses)))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, joined only at safe boundaries, and split the ids per word by token byte length."""
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        is_batch_start = ~self._cuts(data)[starts] | (np.diff(offsets) < 2)
        is_batch_start[::_WORDS_PER_CALL] = True
        batches = to_binary_array(
            data, np.append(starts[is_batch_start], len(data))
        ).cast(pa.large_string())
        ids = np.fromiter(
            chain.from_iterable(map(self._ids, batches.to_pylist())), TOKEN_ID_DTYPE
        )
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return to_binary_array(ids, id_offsets * TOKEN_ID_DTYPE.itemsize).cast(
            pa.binary()
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes before which it is safe to split, with one extra element for the end offset."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._opens_word[data[1:]]
        return is_boundary


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    """Return one encoder per worker process, so that its tasks share the word cache."""
    config = json.loads(definition)
    required_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    supports_word_cache = (
        config["normalizer"] is None
        and required_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    return (
        CachedWordEncoder(definition)
        if supports_word_cache
        else TextEncoder(definition)
    )
