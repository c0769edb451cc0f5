"""Score documents for toxicity: fit a string-kernel SVM on a bounded sample, then apply it to each full text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import bounded_sample, deterministic_uniform
from tillhouse.llm.string_kernel import SubsequenceKernel
from tillhouse.llm.tasks import (
    split_batches_by_text_size,
    configure_worker_pythonpath,
    release_memory,
)
from tillhouse.llm.toxicity_model import MODEL_SCHEMA, ToxicityModel, fit_model

_CHUNK_BYTES = 6 << 20
_MIN_TEXTS_PER_CLASS = 20


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    kernel: SubsequenceKernel | None = None,
    landmarks: int = 768,
    max_texts_per_class: int = 2000,
    max_chars_per_class: int = 4_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on sentences or documents, where ``labels`` maps ``doc_id`` to ``toxic`` (0 or 1).

    Training runs in a single task on a sample of whole texts, capped by ``max_texts_per_class`` and
    ``max_chars_per_class``. Texts longer than 1/20 of the character limit are excluded. Only the model is collected
    to the driver, and text is its only input.

    Rows with a null id or label are ignored. An id with conflicting labels is treated as toxic, and an id with
    several texts keeps the one that sorts first. If either class is missing, all texts get the same score; with no
    examples at all, that score is below 0.5. Extra columns are ignored.
    """
    configure_worker_pythonpath(documents.sparkSession)
    kernel = kernel or SubsequenceKernel()

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("doc_id")
        model_row = fit_model(
            sample["text"].combine_chunks(),
            sample["toxic"].to_numpy(),
            kernel,
            landmarks,
        ).as_row()
        release_memory()
        return pa.Table.from_pylist([model_row])

    sample = sample_training_data(
        documents, labels, max_texts_per_class, max_chars_per_class
    )
    if model_rows := sample.groupBy().applyInArrow(fit, MODEL_SCHEMA).collect():
        return ToxicityModel.from_row(kernel, model_rows[0].asDict())
    return fit_model(pa.array([], pa.string()), np.empty(0, bool), kernel, landmarks)


def sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    max_texts_per_class: int,
    max_chars_per_class: int,
) -> DataFrame:
    """Return the ``doc_id``, ``text`` and ``toxic`` training rows for ``fit_toxicity``, sampled by id hash."""
    doc_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
    )
    doc_labels = doc_labels.agg(F.max("toxic").alias("toxic"))
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    clean, toxic = (
        bounded_sample(
            doc_labels.where(F.col("toxic") == label),
            "doc_id",
            class_counts.get(label, 0),
            max_texts_per_class,
        )
        for label in (False, True)
    )
    texts = documents.select("doc_id", _valid_utf8_text().alias("text")).join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    class_window = Window.partitionBy("toxic").orderBy(
        deterministic_uniform("doc_id"), "text"
    )
    dedup_rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return (
        texts.where(F.length("text") <= max_chars_per_class / _MIN_TEXTS_PER_CLASS)
        .withColumn("place", dedup_rank)
        .where("place = 1")
        .withColumn("characters", F.sum(F.length("text")).over(class_window))
        .where(F.col("characters") <= max_chars_per_class)
        .select("doc_id", "text", "toxic")
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1, computed from each row's text alone.

    Long texts are not truncated. Null or empty text scores the same as text with no potentially toxic words.
    Duplicate rows and rows with a null id are scored normally. Empty input gives empty output. An existing
    ``toxicity`` column is overwritten.
    """
    return documents.withColumn("toxicity", _toxicity_column(documents, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, leaving their columns unchanged."""
    return documents.where(_toxicity_column(documents, model) < threshold)


def _toxicity_column(documents: DataFrame, model: ToxicityModel) -> Column:
    configure_worker_pythonpath(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_text_size(
            [pa.record_batch({"text": texts})], _CHUNK_BYTES
        )
        return pa.array(
            np.concatenate(
                [broadcast_model.value.scores(batch["text"]) for batch in batches]
            )
        )

    return predict_toxicity(_valid_utf8_text())


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))
