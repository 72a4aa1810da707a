"""Reports on the bronze zone: file inventory, missing files and upload timing.

All reports read the upload log. File contents are reduced to sizes, counts or digests before
the first shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lit,
    map_from_entries,
    regexp_extract,
    row_number,
    sha2,
    struct,
    try_element_at,
    when,
)

from shoplake.functions.paths import TENANT_PATH_PREFIX, skip_reason
from shoplake.functions.values import utc_date
from shoplake.layout import BACKUP_KEY, DATE_COLUMN, TENANT_COLUMN
from shoplake.operators.records import describe_files
from shoplake.operators.uploads import (
    UPLOAD_ORDER,
    content_status,
    get_latest_uploads,
    filter_valid_paths,
    with_size,
)
from shoplake.sources.tables import read_entities, read_uploads


def build_manifest(uploads_df: DataFrame, entities: Collection[str]) -> DataFrame:
    """Return the latest upload and the upload count for each valid bronze path."""
    path_stats_df = (
        with_size(uploads_df)
        .groupBy("path")
        .agg(
            F.max(struct(*UPLOAD_ORDER, "size_bytes")).alias("latest"),
            count("*").alias("upload_count"),
        )
    )
    return filter_valid_paths(path_stats_df).select(
        "path",
        *BACKUP_KEY,
        "entity",
        col("entity").isin(*entities).alias("is_known"),
        "latest.upload_id",
        "latest.uploaded_at",
        "latest.size_bytes",
        "upload_count",
    )


def compute_tenant_folder_sizes(uploads_df: DataFrame) -> DataFrame:
    """Return file counts and sizes per tenant folder, including files with invalid paths."""
    tenant_folder = regexp_extract("path", rf"\A{TENANT_PATH_PREFIX}([^/]+)/", 1)
    return (
        get_latest_uploads(with_size(uploads_df.filter(tenant_folder != "")))
        .groupBy(tenant_folder.alias(TENANT_COLUMN))
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
            count_if(col("size_bytes") == 0).alias("zero_byte_files"),
        )
    )


def backup_days(uploads_df: DataFrame) -> DataFrame:
    """Number each tenant's backup dates, adding the preceding gap and the running daily streak."""
    date_window = Window.partitionBy(TENANT_COLUMN).orderBy(DATE_COLUMN)
    streak_start = F.max(
        when(~col("missed_days").eqNullSafe(0), col(DATE_COLUMN))
    ).over(date_window)
    return (
        filter_valid_paths(uploads_df.select("path"))
        .groupBy(*BACKUP_KEY)
        .agg(count_distinct("entity").alias("file_count"))
        .withColumns(
            {
                "day_no": row_number().over(date_window),
                "previous_date": lag(DATE_COLUMN).over(date_window),
            }
        )
        .withColumn("missed_days", datediff(DATE_COLUMN, "previous_date") - 1)
        .withColumn("streak_days", datediff(DATE_COLUMN, streak_start) + 1)
    )


def check_expected_files(
    uploads_df: DataFrame, entities: Mapping[str, bool]
) -> DataFrame:
    """Return the file status of each expected entity for every tenant and date with an upload."""
    # The collected list is bounded: at most one entry per configured entity for each backup.
    known_file_entry = when(
        col("entity").isin(*entities),
        struct("entity", struct("status", "record_count")),
    )
    file_stats_df = describe_files(filter_valid_paths(uploads_df)).withColumn(
        "status", content_status()
    )
    file_info = try_element_at("files", "entity")
    return (
        get_latest_uploads(file_stats_df.drop("columns"))
        .groupBy(*BACKUP_KEY)
        .agg(map_from_entries(collect_list(known_file_entry)).alias("files"))
        .withColumn("entity", explode(lit(list(entities)).cast("array<string>")))
        .select(
            *BACKUP_KEY,
            "entity",
            col("entity")
            .isin([name for name in entities if entities[name]])
            .alias("curated"),
            coalesce(file_info["status"], lit("missing")).alias("status"),
            file_info["record_count"].alias("record_count"),
        )
    )


def find_skipped_files(uploads_df: DataFrame, entities: Collection[str]) -> DataFrame:
    """Return the paths skipped by the silver load, with the first validation rule each one fails."""
    flagged_df = uploads_df.withColumn("reason", skip_reason(col("path"), entities))
    return get_latest_uploads(
        with_size(flagged_df.filter(col("reason").isNotNull()))
    ).select("path", "reason", "upload_id", "size_bytes")


def find_unchanged_files(uploads_df: DataFrame, entities: Collection[str]) -> DataFrame:
    """Return files identical to the previous one for the tenant and entity, with the last change date."""
    date_window = Window.partitionBy(TENANT_COLUMN, "entity").orderBy(DATE_COLUMN)
    digests_df = with_size(uploads_df.withColumn("digest", sha2("content", 256)))
    return (
        get_latest_uploads(filter_valid_paths(digests_df, entities))
        .withColumn(
            "has_changed", ~col("digest").eqNullSafe(lag("digest").over(date_window))
        )
        .withColumn(
            "unchanged_since",
            F.max(when(col("has_changed"), col(DATE_COLUMN))).over(date_window),
        )
        .filter(~col("has_changed"))
        .select(TENANT_COLUMN, "entity", DATE_COLUMN, "unchanged_since", "size_bytes")
    )


def compute_upload_delays(uploads_df: DataFrame) -> DataFrame:
    """Compute each backup's upload delay in days and flag those that arrived after a newer backup."""
    newer_backups_window = (
        Window.partitionBy(TENANT_COLUMN)
        .orderBy(desc(DATE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_out_of_order = F.min("first_upload").over(newer_backups_window) < col(
        "first_upload"
    )
    return (
        filter_valid_paths(uploads_df)
        .groupBy(*BACKUP_KEY)
        .agg(
            count("*").alias("upload_count"),
            (count("*") - count_distinct("entity")).alias("resend_count"),
            F.min("uploaded_at").alias("first_upload"),
            F.max("uploaded_at").alias("last_upload"),
        )
        .withColumn("delay_days", datediff(utc_date("first_upload"), DATE_COLUMN))
        .withColumn("out_of_order", coalesce(is_out_of_order, lit(False)))
    )


def bronze_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV files currently in bronze."""
    return build_manifest(read_uploads(spark, data_dir), read_entities(spark, data_dir))


def files_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze storage usage per tenant."""
    return compute_tenant_folder_sizes(read_uploads(spark, data_dir))


def tenant_backup_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how regularly each tenant backs up."""
    return backup_days(read_uploads(spark, data_dir))


def entity_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which expected files are missing, empty or loadable."""
    return check_expected_files(
        read_uploads(spark, data_dir), read_entities(spark, data_dir)
    )


def ignored_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bronze files skipped by the silver load, with the reason for each."""
    return find_skipped_files(
        read_uploads(spark, data_dir), read_entities(spark, data_dir)
    )


def unchanged_backup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files unchanged since the previous backup, which suggests an inactive shop."""
    return find_unchanged_files(
        read_uploads(spark, data_dir), read_entities(spark, data_dir)
    )


def upload_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each backup took to reach bronze."""
    return compute_upload_delays(read_uploads(spark, data_dir))
