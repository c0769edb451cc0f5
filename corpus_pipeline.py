"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its result is
written as Parquet to the shared checkpoint directory and read back, so losing an executor recomputes at most one
stage. Every stage except the last preserves the document schema.

``run`` returns the packing manifest. ``build_corpus``, which also backs the CLI, persists each stage's documents
and writes the token sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.credentials import redact_secrets
from tillhouse.llm.frames import apply_preserving_columns, staged
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.queries import packing_manifest, training_labels, training_sequences
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity
from tillhouse.session import get_job_session
from tillhouse.sources.exports import read_export
from tillhouse.sources.files import qualify_path
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned_table import VersionedTable


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labels in ``sf_dir``. Empty and null texts are kept."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on five-word shingles at a Jaccard threshold of 0.8, keeping the lowest ID in each group.

    Rows with a null ID or no words are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for affected rows. No rows are dropped; null texts stay null."""

    def redact(df: DataFrame) -> DataFrame:
        updated_n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        return redact_secrets(df).withColumn("n_chars", updated_n_chars)

    return apply_preserving_columns(docs, ["doc_id", "text", "n_chars"], redact)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source is weighted by the square root of its size.

    Null is treated as its own source. Replicated rows keep their original ID.
    """
    return apply_preserving_columns(docs, ["doc_id", "text", "source"], mix_sources)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign document pieces to 2048-token sequences and return the packing manifest.

    Replicated rows are packed independently. An empty or null text yields a single end-of-document token.
    """
    return packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input returns an empty DataFrame."""
    docs = read_export(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with staged(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def build_corpus(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write each stage's documents and the final token ``sequences`` to ``output_dir``. Return the tables by name.

    Tables are created atomically and existing ones are reused, so rerunning an interrupted build resumes it.
    Use a new ``output_dir`` if the documents change. Raises ``ValueError`` if an existing table was built from
    a different input directory.
    """
    stages = [
        *STAGES[:-1],
        ("sequences", lambda spark, docs, sf_dir: training_sequences(docs)),
    ]
    metadata, docs, tables = (
        {"input": qualify_path(spark, sf_dir)},
        read_export(spark, sf_dir, "documents"),
        {},
    )
    with staged(spark):
        for name, stage in stages:
            table = VersionedTable(spark, f"{output_dir}/{name}")
            if not table.exists():
                table.create(stage(spark, docs, sf_dir), metadata)
            elif table.version().notes != metadata:
                raise ValueError(f"{table.path} was not built from {sf_dir}")
            docs = tables[name] = table.read()
    return tables


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, mix and pack documents into token sequences."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the tables of all stages; reuse it to resume",
    )
    args = parser.parse_args()
    for name, df in build_corpus(get_job_session(), args.tables, args.output).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
