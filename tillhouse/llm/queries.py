"""Queries that run each corpus operator with its production settings, given a session and a table directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.credentials import CREDENTIAL_RULES, find_secrets
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.llm.neighbours import build_index, nearest_neighbours
from tillhouse.llm.packing import assemble_sequences, pack_pieces
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.tokens import tokenize_pieces
from tillhouse.llm.top_k import top_inner_products
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.sources.exports import read_export

NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five approximate cosine neighbours of every fiftieth embedding, using the k-means tree."""
    embeddings = read_export(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.where(F.col("vec_id") % 50 == 0), k=5
    )


def best_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact top ten integer inner products between every hundredth embedding and all others."""
    embeddings = read_export(spark, sf_dir, "embeddings")
    return top_inner_products(
        embeddings, embeddings.where(F.col("vec_id") % 100 == 0), k=10, scale=1024
    )


BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive terms, and the matched licence sentences."""
    return scan_licenses(read_export(spark, sf_dir, "documents")).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "license_terms",
        F.array_join("license_sentences", ",").alias("license_sentences"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards with equal row counts, co-locating identical texts where they fit."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_export(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.xxhash64(content).alias("text_hash"),
    )
    assigned = assign_shards(records, NUM_SHARDS, key="text_hash").drop("text_hash")
    return assigned.withColumn("grown_shard", F.lit(None).cast("int"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, plus all spans, including linked findings."""
    strong_kinds = [rule.kind for rule in CREDENTIAL_RULES if rule.strong]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(spans, ",")

    return find_secrets(read_export(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample and shuffle the corpus at its original size, weighting sources by the square root of character count."""
    return mix_sources(read_export(spark, sf_dir, "documents"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and ``kept`` flag, at a Jaccard threshold of 0.8 on word bigrams."""
    return near_duplicate_groups(
        read_export(spark, sf_dir, "documents"), shingle_words=2, threshold=0.8
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    documents = read_export(spark, sf_dir, "documents")
    scored = score_toxicity(
        documents, fit_toxicity(documents, training_labels(spark, sf_dir))
    )
    score = F.col("toxicity")
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score"), predicted
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document; return removal counts and a digest of what remains."""
    return remove_repeats(read_export(spark, sf_dir, "documents"), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece after packing into 2048-token sequences."""
    return packing_manifest(read_export(spark, sf_dir, "documents"))


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed pieces with a checksum in place of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    pieces = _tokenize_documents(documents, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed sequences with token ids, in random order because packing starts with the longest pieces."""
    sequences = assemble_sequences(
        pack_pieces(_tokenize_documents(documents, tokenizer_dir), SEQUENCE_TOKENS)
    )
    return sequences.sortWithinPartitions(F.xxhash64("sequence_id"))


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labels for training, excluding the holdout set."""
    return read_export(spark, sf_dir, "labels").where(~_is_held_out())


def _tokenize_documents(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
