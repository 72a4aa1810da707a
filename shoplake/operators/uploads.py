"""Derive the current files in the bronze zone from its upload log."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, struct, when

from shoplake.functions.paths import parse_bronze_path
from shoplake.layout import DATE_COLUMN
from shoplake.operators.backups import get_max_row_per_key
from shoplake.operators.joins import broadcast_if_small, lookup

UPLOAD_ORDER = ("uploaded_at", "upload_id")


def filter_valid_paths(
    files_df: DataFrame, entities: Collection[str] | None = None
) -> DataFrame:
    """Keep rows whose `path` matches the bronze layout, adding the parsed tenant, date and entity."""
    parsed_df = files_df.withColumns(parse_bronze_path("path")).filter(
        col(DATE_COLUMN).isNotNull()
    )
    return (
        parsed_df
        if entities is None
        else parsed_df.filter(col("entity").isin(*entities))
    )


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload for each path.

    All columns are shuffled, so replace `content` with just the values derived from it first.
    """
    return get_max_row_per_key(uploads_df, ["path"], by=UPLOAD_ORDER)


def get_latest_uploads_with_content(uploads_df: DataFrame) -> DataFrame:
    """Like `get_latest_uploads`, for rows that keep their `content`; `upload_id` must be unique.

    The latest upload of each re-uploaded path is found without reading any content. As long as
    that list is small enough to broadcast, `content` is not shuffled.
    """
    reuploads_df = (
        uploads_df.groupBy("path")
        .agg(count("*").alias("uploads"), F.max(struct(*UPLOAD_ORDER)).alias("latest"))
        .filter("uploads > 1")
        .select("path", col("latest.upload_id").alias("winner"))
    )
    joined_df = lookup(uploads_df, broadcast_if_small(reuploads_df), ["path"])
    return joined_df.filter("winner IS NULL OR winner = upload_id").drop("winner")


def get_current_files(
    uploads_df: DataFrame, entities: Collection[str] | None = None
) -> DataFrame:
    """Return the latest upload for each valid path, including its content."""
    return get_latest_uploads_with_content(filter_valid_paths(uploads_df, entities))


def with_size(uploads_df: DataFrame) -> DataFrame:
    """Replace `content` with `size_bytes`. No content is read if the listing provided the size."""
    if "size_bytes" not in uploads_df.columns:
        uploads_df = uploads_df.withColumn(
            "size_bytes", octet_length("content").cast("bigint")
        )
    return uploads_df.drop("content")


def content_status() -> Column:
    """Classify a `describe_files` row as `empty`, `header_only` or `ok`; null for a missing file."""
    return (
        when(col("record_count") > 0, "ok")
        .when(col("columns").isNotNull(), "header_only")
        .when(col("record_count") == 0, "empty")
    )
