"""Tests that splitting and packing preserve tokens and minimize unused sequence capacity."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    get_tokenizer_path,
    with_extra_columns,
)
from tests.support import collect_sorted
from tillhouse.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    assign_bins,
)
from tillhouse.llm.tokens import TOKEN_ID_DTYPE, CachedWordEncoder, tokenize_pieces
from tillhouse.sources.schemas import create_local_df


def get_sequence_lengths(rows, capacity):
    """Return each sequence's token count, asserting that its pieces are contiguous and fit within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_subset_sum_matches_brute_force_optimum():
    for seed in range(200):
        rng = random.Random(seed)
        lengths, capacity = rng.choices(range(3, 30), k=8), rng.randrange(80)
        subsets = (
            subset for size in range(9) for subset in combinations(lengths, size)
        )
        selected_lengths = solve_subset_sum(Counter(lengths), capacity)
        assert Counter(selected_lengths) <= Counter(lengths)
        assert sum(selected_lengths) == max(
            total for total in map(sum, subsets) if total <= capacity
        )


def test_minimum_slack_uses_fewer_bins_than_best_fit_decreasing():
    bins, offsets = assign_bins(np.array([5, 4, 4, 3, 2, 2]), 10)
    assert bins.tolist() == [0, 1, 1, 0, 0, 1] and offsets[0] == 0


def test_cached_word_encoder_matches_tokenizer_even_when_cache_is_full(monkeypatch):
    monkeypatch.setattr("tillhouse.llm.tokens._MEMO_BYTES", 20_000)
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "　",
        "\x85",
        "\x1c",
        "a",
        "the",
        "'s",
        "é",
        "😀",
        "7",
        "<|endoftext|>",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 30))
        for seed in range(3000)
    ]
    encoder = CachedWordEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for batch in (texts[:1], texts[:1500], texts):
        ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_document_tokens_round_trip_through_packed_sequences(spark, name):
    texts = [
        None,
        "",
        "a" + " a" * 62,
        "a" + " a" * 63,
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(40)),
    ]
    pieces_df = tokenize_pieces(
        with_extra_columns(create_documents_df(spark, enumerate(texts)), "ids"),
        get_tokenizer_path(name),
        64,
        0,
    )
    packed_df = pack_pieces(pieces_df, 64, group_pieces=300)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in sorted(packed_df.collect()):
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert list(tokens_by_doc.values()) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def test_distributes_duplicate_rows_across_groups_and_packs_efficiently(spark):
    piece_lengths = [(n, random.Random(n).randint(1, 70)) for n in range(2000)] + [
        (None, 33)
    ] * 1000
    pieces_df = with_extra_columns(
        create_local_df(spark, piece_lengths, "doc_id bigint, length bigint"), "offset"
    )
    packed_df = pack_pieces(pieces_df, 100, group_pieces=1000)
    rows = packed_df.collect()
    sequence_lengths = get_sequence_lengths(rows, 100)
    assert (
        len(rows) == 3000
        and len(sequence_lengths) <= sum(sequence_lengths) / 100 * 1.02
    )
    assert len({row.sequence_id >> 32 for row in rows if row.doc_id is None}) == 3
    assert collect_sorted(packed_df) == collect_sorted(
        pack_pieces(pieces_df.repartition(5), 100, group_pieces=1000)
    )
    assert_extra_columns_preserved(packed_df)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_local_df(spark, [(5,), (length,)], "length bigint"), 10)


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_pieces(
        create_documents_df(spark, []), get_tokenizer_path("byte_bpe_50k.json"), 8, 0
    )
    assert assemble_sequences(pack_pieces(pieces_df, 8)).count() == 0
