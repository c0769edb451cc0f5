"""End-to-end tests for the corpus pipeline. The toxic texts and the credential are synthetic."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, build_corpus, run
from tests.llm.corpus import (
    mutate_text,
    generate_text,
    get_tokenizer_path,
    with_extra_columns,
)
from tillhouse.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, TOKENIZER_FILE
from tillhouse.llm.tokens import TOKEN_ID_DTYPE
from tillhouse.sources.schemas import create_local_df
from tillhouse.sources.scratch import materialize

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(autouse=True)
def tokenizer():
    get_tokenizer_path(TOKENIZER_FILE)


def write_tables(spark, input_dir, rows, labels):
    docs = with_extra_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA),
        "toxicity",
        "kept",
        "secrets",
        "copy",
        "rate",
        "length",
    )
    docs.write.parquet(f"{input_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [
        f"{generate_text(n, 40)} {'nitwit' * (n % 4 == 0)} {generate_text(-n, 40)}"
        for n in range(200)
    ]
    texts += [
        texts[1],
        mutate_text(texts[2], 1, 1),
        "ka token=madeupvalue lo",
        None,
        "",
        generate_text(1000, 30_000),
    ]
    rows = [
        (n, text, None, ("web", "web", "books", None)[n % 7 % 4], len(text or ""))
        for n, text in enumerate(texts)
    ]
    rows += [rows[3], (None, "ka lo", None, None, None)]
    docs = write_tables(
        spark, tmp_path, rows, [(n, int(n % 4 == 0)) for n in range(150)]
    )
    input_dtypes, results = docs.dtypes, {}
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results[name] = docs.collect()
        assert (
            name == "packing"
            or docs.dtypes == input_dtypes
            and {row[5:] for row in results[name]} == {("extra",) * 17}
        )

    def count_ids(stage_name):
        return Counter(row.doc_id for row in results[stage_name])

    assert count_ids("toxicity") == Counter(
        row[0] for row in rows if "nitwit" not in (row[1] or "")
    )
    assert (
        count_ids("near_duplicates")
        == count_ids("secrets")
        == count_ids("toxicity") - Counter([200, 201, 3])
    )
    redacted_rows = set(results["secrets"]) - set(results["near_duplicates"])
    assert [(row.text, row.n_chars) for row in redacted_rows] == [
        ("ka token=<SECRET> lo", 20)
    ]
    assert (
        set(results["mixing"]) < set(results["secrets"])
        and max(count_ids("mixing").values()) > 1
    )
    assert Counter(
        row.doc_id for row in results["packing"] if row.piece == 0
    ) == count_ids("mixing")


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert run(spark, str(tmp_path)).count() == 0


def test_interrupted_build_resumes_and_sequences_decode_to_mixed_documents(
    spark, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise InterruptedError

    write_tables(
        spark,
        tmp_path,
        [(n, generate_text(n, 30 + n), "en", "web", 0) for n in range(60)],
        [],
    )
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "built")
    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [*STAGES[:2], ("secrets", failing_stage), *STAGES[3:]]
    )
    with pytest.raises(InterruptedError):
        build_corpus(spark, input_dir, output_dir)
    monkeypatch.setattr(
        "corpus_pipeline.STAGES",
        [*[(name, failing_stage) for name, _ in STAGES[:2]], *STAGES[2:]],
    )
    tables = build_corpus(spark, input_dir, output_dir)

    decode = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE)).decode
    decoded_counts = Counter()
    for sequence in tables["sequences"].collect():
        token_ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE)
        assert len(token_ids) == sequence.length <= SEQUENCE_TOKENS
        for doc_id, piece in zip(
            sequence.doc_ids, np.split(token_ids, sequence.offsets[1:]), strict=True
        ):
            assert piece[-1] == END_OF_DOCUMENT_ID
            decoded_counts[doc_id, decode(piece[:-1].tolist())] += 1
    assert decoded_counts and decoded_counts == Counter(
        (row.doc_id, row.text) for row in tables["mixing"].collect()
    )

    write_tables(spark, tmp_path / "other", [], [])
    with pytest.raises(ValueError, match="not built from"):
        build_corpus(spark, str(tmp_path / "other"), output_dir)
