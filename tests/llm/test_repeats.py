"""Test suffix arrays and repeated substring removal against brute-force references."""

import math
import os
import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    mutate_text,
    generate_text,
    with_extra_columns,
)
from tests.support import sort_rows
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.suffixes import longest_previous_factors, sort_suffixes


def reference_remove_repeats(rows, width):
    """Compute the expected ``remove_repeats`` output by tracking the minimum document ID per byte window."""
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_ranks, results = {}, []
    for doc_id, rank, data in sorted(docs, key=lambda doc: doc[1]):
        mask = bytearray(len(data))
        for offset in range(len(data) - width + 1):
            if min_ranks.setdefault(data[offset : offset + width], rank) < rank:
                mask[offset : offset + width] = b"x" * width
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, mask, strict=True) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", mask)],
                retained_bytes,
            )
        )
    return sort_rows(results)


def run_remove_repeats(df, width, **options):
    rows = remove_repeats(df, width, **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@pytest.mark.parametrize("depth", [3, 8, 21])
def test_longest_previous_factors_match_brute_force(depth):
    rng = random.Random(depth)
    text = b"".join(
        rng.choices([b"ab", b"a" * 12, b"\x00", b"\xff", b"abracadabra"], k=60)
    )
    starts = np.arange(len(text) - depth + 1)
    suffixes, lcp = sort_suffixes(np.frombuffer(text, np.uint8), starts, depth)
    windows = [text[i : i + depth] for i in starts]
    assert [windows[i] for i in suffixes] == sorted(windows)
    prefix_lengths = [
        [len(os.path.commonprefix([windows[i], earlier])) for earlier in windows[:i]]
        for i in suffixes
    ]
    assert longest_previous_factors(suffixes, lcp).tolist() == [
        max(lengths, default=0) for lengths in prefix_lengths
    ]


@pytest.mark.parametrize("width, block_bytes", [(50, 4 << 20), (50, 1500), (5, 3000)])
def test_remove_repeats_matches_brute_force_with_skewed_buckets(
    spark, width, block_bytes
):
    line = "This line of boilerplate stands in a third of all the documents here."
    texts = [
        (
            f"{generate_text(n, 20)} {line[n % 30 :]} {generate_text(n % 7, 8)}"
            if n % 3
            else generate_text(n, 50)
        )
        for n in range(150)
    ]
    texts += (
        [mutate_text(generate_text(500, 80), n, 3) for n in range(20)]
        + [generate_text(501, 30)] * 20
        + ["ab" * 400, "ba" * 30]
    )
    rows = list(
        zip(random.Random(0).sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    assert run_remove_repeats(
        create_documents_df(spark, rows), width, block_bytes=block_bytes
    ) == reference_remove_repeats(rows, width)


def test_match_requires_full_window_in_single_earlier_document(spark):
    rows = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "cdef"),
        (4, "abc-abcdefgh"),
        (5, "wxyz wxyz"),
        (6, "cdef!"),
        (7, "bcde"),
    ]
    retained_bytes = [
        row[-1] for row in run_remove_repeats(create_documents_df(spark, rows), 4)
    ]
    assert retained_bytes == [
        b"abcd",
        b"efgh",
        b"cdef",
        b"abc-",
        b"wxyz wxyz",
        b"!",
        b"",
    ]


def test_handles_nulls_duplicate_ids_long_texts_and_column_name_collisions(spark):
    text = generate_text(1, 30)
    long_text = generate_text(2, 60_000)
    rows = [
        (None, text),
        (None, None),
        (1, ""),
        (2, text),
        (2, text),
        (3, long_text),
        (4, "new " + long_text[-300_000:]),
    ]
    rows += [(5, "z" * 70_000), (6, "z" * 50)]
    df = with_extra_columns(create_documents_df(spark, rows), "kept", "block")
    assert run_remove_repeats(df, 50, block_bytes=100_000) == reference_remove_repeats(
        rows, 50
    )


def test_handles_many_duplicate_rows_and_self_repeating_text(spark):
    line = generate_text(1, 20)
    rows = [(1, line[10:90]), (3, f"{line} " * 200), *[(2, line)] * 500]
    assert run_remove_repeats(
        create_documents_df(spark, rows), 50, block_bytes=20_000
    ) == reference_remove_repeats(rows, 50)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_handles_input_with_no_full_window(spark, rows):
    assert run_remove_repeats(
        create_documents_df(spark, rows), 50
    ) == reference_remove_repeats(rows, 50)
