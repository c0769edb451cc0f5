"""Tests for the built-in corpus queries on sample exports, reusing the operator tests' brute-force references."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import get_tokenizer_path
from tests.llm.test_credentials import find_strong_spans
from tests.llm.test_near_duplicates import brute_force_components
from tests.llm.test_packing import get_sequence_lengths
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_searches import brute_force_top_k, cosine
from tests.llm.test_sharding import get_shard_sizes
from tests.support import assert_matches_sql, collect_sorted
from tillhouse.llm import queries


def column(exports_dir, table, name):
    return pq.read_table(f"{exports_dir}/{table}.parquet")[name].to_pylist()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(medium_exports):
    table = pq.read_table(f"{medium_exports}/documents.parquet").sort_by("doc_id")
    assert table["doc_id"].to_pylist() == list(range(len(table)))
    return table["text"].to_pylist()


def test_similar_embeddings(spark, medium_exports):
    rows = list(
        zip(
            *[
                column(medium_exports, "embeddings", name)
                for name in ("vec_id", "embedding")
            ],
            strict=True,
        )
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(rows, 50, 5, cosine)
    }
    actual = collect_sorted(
        queries.similar_embeddings(spark, medium_exports), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_best_inner_products(spark, medium_exports):
    result = queries.best_inner_products(spark, medium_exports)
    assert_matches_sql(result, queries.BEST_INNER_PRODUCTS_SQL, medium_exports)


def test_document_licenses(spark, medium_exports, texts):
    license_by_notice = {
        "Apache License": "Apache-2.0",
        "MIT License": "MIT",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "rights reserved": "All-Rights-Reserved",
    }
    expected = [
        ",".join(name for notice, name in license_by_notice.items() if notice in text)
        for text in texts
    ]
    assert collect_sorted(
        queries.document_licenses(spark, medium_exports), "doc_id", "licenses"
    ) == list(enumerate(expected))


def test_document_shards(spark, medium_exports, texts):
    rows = sorted(queries.document_shards(spark, medium_exports).collect())
    shard_sizes = get_shard_sizes(rows)
    assert (
        sorted(shard_sizes) == list(range(24))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    expected = [(len(data) + 8, zlib.crc32(data)) for data in map(str.encode, texts)]
    assert [(row.size, row.text_crc32) for row in rows] == expected
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(set(texts))


def test_document_secrets(spark, medium_exports, texts):
    serialized_spans = [
        ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_strong_spans(text)
        )
        for text in texts
    ]
    expected = [
        (
            doc_id,
            spans.count("assign"),
            spans.count("access"),
            spans.count("hex"),
            sha256(spans.encode()),
        )
        for doc_id, spans in enumerate(serialized_spans)
    ]
    assert (
        any(serialized_spans)
        and collect_sorted(
            queries.document_secrets(spark, medium_exports).drop("spans")
        )
        == expected
    )


def test_source_mixture(spark, medium_exports, texts):
    rows = queries.source_mixture(spark, medium_exports).collect()
    assert all(row.text == texts[row.doc_id] for row in rows) and len(
        rows
    ) == pytest.approx(len(texts), rel=0.15)


def test_near_duplicate_components(spark, medium_exports, texts):
    assert collect_sorted(
        queries.near_duplicate_components(spark, medium_exports)
    ) == brute_force_components(texts, 2)


def test_packed_pieces(spark, medium_exports, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    token_ids = [
        encoding.ids + [0]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    rows = queries.packed_pieces(spark, medium_exports).collect()
    for row in rows:
        piece = token_ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in piece)
        )
    sequence_lengths = get_sequence_lengths(rows, 2048)
    assert (
        sum(sequence_lengths) == sum(map(len, token_ids))
        and len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 2048
    )


def test_toxicity_scores(spark, medium_exports, texts):
    labels = dict(
        zip(
            *[column(medium_exports, "labels", name) for name in ("doc_id", "toxic")],
            strict=True,
        )
    )
    rows = queries.toxicity_scores(spark, medium_exports).collect()
    assert len(rows) == len(texts) and all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_repeated_passages(spark, medium_exports, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            sha256(retained_bytes),
        )
        for doc_id, size, removed_spans, retained_bytes in reference_remove_repeats(
            enumerate(texts), 50
        )
    ]
    assert collect_sorted(queries.repeated_passages(spark, medium_exports)) == expected
