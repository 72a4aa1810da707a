"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage processes the full output of the previous one, and all but the last preserve their input
columns, regardless of name. Texts are never truncated, any column may be null, and every stage
accepts an empty table. See the operators in `shoplake.llm` for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.corpus import read_documents, read_labels
from shoplake.llm.jaccard_join import drop_near_duplicates
from shoplake.llm.mixing import plan_mix
from shoplake.llm.piece_codec import encode
from shoplake.llm.pii import fit_span_model, redact
from shoplake.llm.pii_examples import generate_synthetic_examples
from shoplake.llm.quality_classifier import filter_by_quality
from shoplake.llm.queries import SOURCE_WEIGHTS
from shoplake.scratch import ScratchFolder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the classifier or have no words. Duplicates get the same decision."""
    return filter_by_quality(docs, read_labels(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first by id. All texts without words are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with tags. No rows are dropped, and null texts remain null."""
    return redact(docs, fit_span_model(generate_synthetic_examples(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights. Texts without words are dropped."""
    return plan_mix(docs, SOURCE_WEIGHTS).select(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as token ids, verified by round-trip decoding."""
    return encode(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in `sf_dir`.

    Each stage's output is written to the shared checkpoint folder and read back, so losing an
    executor does not recompute earlier stages. Each checkpoint is deleted once the next is complete.
    """
    docs = read_documents(spark, sf_dir)
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = ScratchFolder(spark, name).remove_at_exit()
        docs = checkpoint.store(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs
