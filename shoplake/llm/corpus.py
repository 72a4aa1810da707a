"""Corpus table readers, the document join key, and scratch storage for corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from shoplake.operators.joins import broadcast_if_small
from shoplake.scratch import ScratchFolder
from shoplake.session import scoped_settings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BROADCAST_THRESHOLD_BYTES = 16 << 20

# Every step materializes its output, so its shuffle files can be cleaned up right away.
STEP_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and `quality` (1 for good, 0 for bad) for the labelled subset of documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD, so it is safe to decode."""
    return make_valid_utf8(text_or_empty())


def document_key() -> Column:
    """Return the document join key, which sorts by `doc_id` with nulls first.

    Using a struct makes the join null-safe, and the text hash distinguishes different texts that
    share an id. Duplicate rows have the same key.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("version"),
    )


def with_document_key(documents: DataFrame) -> DataFrame:
    """Add `key` and nest all input columns in a `row` struct to avoid column name collisions."""
    return documents.select(document_key().alias("key"), struct("*").alias("row"))


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize one side of a join; it is broadcast if small and shuffled otherwise."""
    return broadcast_if_small(df, BROADCAST_THRESHOLD_BYTES)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[ScratchFolder]:
    """Yield a shared scratch folder for a job's large intermediate tables, deleted on exit."""
    with scoped_settings(spark, STEP_SPARK_CONF), ScratchFolder(
        spark, purpose
    ) as scratch:
        yield scratch
