"""Queries that run each operator with production settings on the documents in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from shoplake.llm.corpus import read_documents, read_labels
from shoplake.llm.jaccard_join import find_similarity_groups
from shoplake.llm.language_id import fit_language_model, identify_languages
from shoplake.llm.mixing import plan_mix
from shoplake.llm.piece_codec import encode
from shoplake.llm.pii import detect_pii, fit_span_model
from shoplake.llm.pii_candidates import BASE_GENERATORS
from shoplake.llm.pii_examples import generate_synthetic_examples
from shoplake.llm.quality_classifier import score_quality
from shoplake.llm.quality_rules import COUNT_COLUMNS, apply_rules
from shoplake.llm.repeats import remove_duplicate_substrings
from shoplake.llm.token_counts import count_tokens

CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return removal counts and a hash of each remaining text."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), window=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per text, and flag texts that exceed the model's context length."""
    counts_df = count_tokens(read_documents(spark, data_dir))
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    groups = find_similarity_groups(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return groups.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "n_links"
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text as token IDs, and check that they decode back to the original."""
    return encode(read_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each text, using a model trained without the 25% `held_out` split."""
    documents = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    return identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    ).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's statistics and rule results, with thresholds per language and source."""
    return apply_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each text's strict PII matches, plus all spans to redact."""

    def count_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans_col: str) -> Column:
        fields = ("kind", "start", "stop")
        formatted = transform(
            spans_col, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(formatted, ",")

    model = fit_span_model(generate_synthetic_examples(spark))
    return detect_pii(read_documents(spark, data_dir), model).select(
        "doc_id",
        *(
            count_spans(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in BASE_GENERATORS
        ),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each text for a data mix the same size as the corpus."""
    return plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS).usage()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's probability of being high quality, with source as host and language as path."""
    return score_quality(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    ).drop("key")
