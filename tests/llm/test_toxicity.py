"""Test the string kernel against its definition and the toxicity model on held-out texts.

The insults and their deliberately obfuscated spellings are synthetic test data.
"""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import collect_sorted
from tillhouse.llm.string_kernel import SubsequenceKernel
from tillhouse.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    sample_training_data,
)
from tillhouse.sources.schemas import create_local_df

INSULTS = ("idiot", "nitwit", "blockhead", "dummkopf")
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_sentence(seed, word=""):
    return f"{generate_text(seed, 4)} {word} {generate_text(-seed, 5)}."


@pytest.fixture(scope="module")
def model(spark):
    texts = [make_sentence(n, INSULTS[n % 4] if n % 3 == 0 else "") for n in range(600)]
    labels = [
        *((n, int(n % 3 == 0)) for n in range(600)),
        (None, 1),
        (1, None),
        (3, 0),
        (600, 0),
        (999, 1),
    ]
    corpus_df = with_extra_columns(
        create_documents_df(spark, [*enumerate(texts), (600, None), (3, texts[3])]),
        "toxic",
    )
    return fit_toxicity(
        corpus_df,
        with_extra_columns(create_local_df(spark, labels, LABEL_SCHEMA), "text"),
        landmarks=200,
    )


def test_kernel_sums_gap_weighted_common_subsequences():
    kernel = SubsequenceKernel()
    words = ["idiot", "idxiot", "banana", "é", "", "straße"]

    def iter_subsequences(word):
        padded = f" {word} "
        for order in kernel.orders:
            for indices in combinations(range(len(padded)), order):
                if (skips := indices[-1] - indices[0] + 1 - order) <= kernel.max_skips:
                    yield "".join(padded[i] for i in indices), kernel.decay**skips

    def extract_features(word):
        norm = math.sqrt(
            max(sum(weight**2 for _, weight in iter_subsequences(word)), 1)
        )
        weights = Counter()
        for subsequence, weight in iter_subsequences(word):
            weights[subsequence] += weight / norm
        return weights

    feature_maps = list(map(extract_features, words))
    column = pa.array(words)
    expected = np.array(
        [
            [sum(a[key] * b[key] for key in a) for b in feature_maps]
            for a in feature_maps
        ]
    )
    assert kernel.gram(column, column) == pytest.approx(expected, abs=1e-5)
    coefficients = np.arange(6.0)
    assert kernel.against(column, kernel.fold(column, coefficients)) == pytest.approx(
        expected @ coefficients, abs=1e-4
    )


def test_detects_unseen_obfuscated_insults(model):
    obfuscated = ["IDIOT!", "i.d.i.o.t", "i d i o t", "idxiot", "idiiot", "nit_wit"]
    obfuscated += ["nitqwit", "blocckheaad", "dummk0opf"]
    assert (
        model.scores(pa.array([make_sentence(1000, word) for word in obfuscated]))
        >= 0.5
    ).all()
    benign = [
        "",
        "idea",
        "radio",
        "knit",
        "wit",
        "head",
        "a b c d",
        *(generate_text(n, 30) for n in range(1000, 1200)),
    ]
    assert (
        model.scores(pa.array([make_sentence(1000, word) for word in benign])) < 0.5
    ).all()


def test_learns_from_document_labels_despite_many_near_duplicates(spark):
    def make_document(n):
        insults = random.Random(n).choices(INSULTS, k=2) if n % 4 == 0 else ["", ""]
        return " ".join(
            make_sentence(n * 10 + i, word)
            for i, word in enumerate(["", *insults, "", ""])
        )

    texts = [
        *map(make_document, range(400)),
        *(f"{make_document(0)} {n}" for n in range(200)),
    ]
    labels = [(n, int(n % 4 == 0 or n >= 400)) for n in range(600)]
    fitted_model = fit_toxicity(
        create_documents_df(spark, enumerate(texts)),
        create_local_df(spark, labels, LABEL_SCHEMA),
        landmarks=200,
    )
    is_toxic = (
        fitted_model.scores(
            pa.array([*map(make_document, range(1000, 1400)), make_sentence(0)])
        )
        >= 0.5
    )
    assert is_toxic.tolist() == [n % 4 == 0 for n in range(400)] + [False]


def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(spark, model):
    long_text = generate_text(1, 200_000)
    rows = [
        (None, "idiot"),
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} nitwit"),
        (5, "ka"),
        (5, "ka"),
    ]
    rows += [(6, "x" * 99_999)]
    corpus_df = with_extra_columns(create_documents_df(spark, rows), "toxicity")
    scores = collect_sorted(score_toxicity(corpus_df, model), "doc_id", "toxicity")
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [
        None,
        4,
    ] and 0 < scores[1][1] == scores[2][1]
    filtered_df = drop_toxic(corpus_df, model)
    assert collect_sorted(filtered_df, "doc_id", "toxicity") == [
        (doc_id, "extra") for doc_id in (1, 2, 3, 5, 5, 6)
    ]
    assert_extra_columns_preserved(filtered_df)
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0


def test_training_sample_is_deduplicated_by_doc_id(spark):
    corpus_df = create_documents_df(
        spark, [(1, "idiot"), *[(2, f"text {n}") for n in range(100)]]
    )
    sample_df = sample_training_data(
        corpus_df, create_local_df(spark, [(1, 1), (2, 0)], LABEL_SCHEMA), 1, 10_000
    )
    assert collect_sorted(sample_df) == [(1, "idiot", True), (2, "text 0", False)]


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, labels):
    corpus_df = create_documents_df(spark, [(1, "fine words"), (2, "idiot")])
    assert (
        drop_toxic(
            corpus_df,
            fit_toxicity(corpus_df, create_local_df(spark, labels, LABEL_SCHEMA)),
        ).count()
        == 2
    )
