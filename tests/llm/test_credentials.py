"""Tests for secret detection and redaction. All credentials are fake.

Strong patterns are checked against Python regex matches, and weak patterns against hand-written cases.
"""

import random
import re

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_operators,
    create_documents_df,
    max_partition_fraction,
    with_extra_columns,
)
from tests.support import collect_sorted, session_with_conf
from tillhouse.llm.credentials import find_secrets, redact_secrets

ACCESS = "AKIA" + "TEST" * 4
OPAQUE = "madeUp0Key" * 4
HEX = "0123456789abcdef" * 2
STRONG_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def find_strong_spans(text):
    spans = [
        (kind, match.start(), match.end())
        for kind, pattern, group, min_length in STRONG_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_patterns_return_leftmost_matches_with_code_point_offsets(any_session):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é",
        "😀",
        "abc",
        "AKIA",
        "K",
        ACCESS,
        HEX,
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(300)
    ] + ["token=token = abcdefgh"]
    secrets_df = find_secrets(create_documents_df(any_session, enumerate(texts)))
    for row in secrets_df.collect():
        spans = [
            (secret.kind, secret.start, secret.end)
            for secret in row.secrets
            if secret.kind in ("assign", "access", "hex")
        ]
        assert spans == find_strong_spans(row.text)
    assert_no_python_operators(secrets_df)


def test_weak_patterns_require_nearby_complementary_match(spark):
    cases = {
        f"checksum {OPAQUE}": [],
        "user=ann host=db.example.test https://example.test/": [],
        f"{ACCESS} {OPAQUE}": ["access", "opaque"],
        f"{ACCESS}{' ' * 200}{OPAQUE}": ["access", "opaque"],
        f"{OPAQUE}{' ' * 201}{ACCESS}": ["access"],
        f"{ACCESS}\n \n{OPAQUE}": ["access"],
        f"{HEX} {OPAQUE}": ["hex"],
        "host=db.example.test\nuser=ann\npwd=x9": ["host", "account", "passphrase"],
        "[one]\nuser=ann\n[two]\npwd=x9\n": [],
        "postgres://ann:x9@db.example.test:5432/shop": ["url_login", "url_host"],
        "client_id: shop, token: abcdefgh": ["account", "assign"],
        f"user={OPAQUE}": [],
    }
    rows = find_secrets(create_documents_df(spark, enumerate(cases))).collect()
    assert {row.text: [secret.kind for secret in row.secrets] for row in rows} == cases


def test_redaction_merges_overlapping_and_adjacent_secrets(spark):
    cases = {
        f'😀 token = "{HEX}" é': '😀 token = "<SECRET>" é',
        f"{HEX}{ACCESS} and {HEX}": "<SECRET> and <SECRET>",
        "postgres://ann:x9@db.example.test/shop": "postgres://ann:<SECRET>@<SECRET>/shop",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    redacted_df = redact_secrets(create_documents_df(spark, enumerate(cases)))
    assert collect_sorted(redacted_df, "doc_id", "text") == list(
        enumerate(cases.values())
    )


def test_handles_nulls_duplicate_ids_long_texts_and_column_conflicts(spark):
    long_text = "word " * 200_000 + f"user=ann pwd=x9 {HEX}\n" * 2000
    edge_cases = [
        (None, HEX),
        (None, None),
        (1, HEX),
        (1, HEX),
        (1, "clean"),
        (2, ""),
        (3, long_text),
    ]
    redacted_df = redact_secrets(
        with_extra_columns(create_documents_df(spark, edge_cases), "secrets")
    )
    counts = collect_sorted(
        redacted_df.selectExpr(
            "doc_id", "size(secrets)", "regexp_count(text, '<SECRET>')"
        )
    )
    assert counts == [
        (None, 0, None),
        (None, 1, 1),
        (1, 0, 0),
        (1, 1, 1),
        (1, 1, 1),
        (2, 0, 0),
        (3, 6000, 6000),
    ]
    assert_extra_columns_preserved(redacted_df)


def test_duplicate_rows_do_not_skew_partitions_without_aqe(spark, strain):
    session = session_with_conf(spark, strain | {"spark.sql.adaptive.enabled": "false"})
    duplicates_df = session.range(0, 6400, 1, 32).selectExpr(
        "CAST(NULL AS BIGINT) AS doc_id", f"if(id >= 0, '{HEX}', '') text"
    )
    secrets_df = find_secrets(duplicates_df).where("size(secrets) = 1")
    assert secrets_df.count() == 6400 and max_partition_fraction(secrets_df) < 0.5


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(create_documents_df(spark, [])).count() == 0
