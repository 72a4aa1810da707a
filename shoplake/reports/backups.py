"""Completeness, freshness and bronze reconciliation checks for the backups in silver.

Window partitions hold at most one row per day, so their size is bounded by the number of days
rather than by a tenant's data volume.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, when

from shoplake.functions.values import fingerprint
from shoplake.layout import BACKUP_KEY, DATE_COLUMN, TENANT_COLUMN
from shoplake.operators.backups import (
    get_source_columns,
    count_rows_per_backup,
    with_backup_sequence,
)
from shoplake.operators.joins import union_with_label, union_all
from shoplake.operators.records import describe_files
from shoplake.operators.uploads import get_latest_uploads, filter_valid_paths
from shoplake.sources.tables import read_silver_tables, read_uploads

SHRINK_ALERT_PERCENT = 80
STALE_AFTER_DAYS = 14


def compare_bronze_silver_counts(
    uploads_df: DataFrame, silver_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each backup's bronze record count with its silver row count."""
    join_keys = ["entity", *BACKUP_KEY]
    file_stats_df = describe_files(filter_valid_paths(uploads_df, silver_tables)).drop(
        "columns"
    )
    bronze_df = get_latest_uploads(file_stats_df).select(
        *join_keys, col("record_count").alias("bronze_records")
    )
    silver_df = count_rows_per_backup(silver_tables, "entity").withColumnRenamed(
        "row_count", "silver_rows"
    )
    bronze_count = col("bronze_records")
    silver_count = col("silver_rows")
    return bronze_df.join(silver_df, join_keys, "full").withColumn(
        "status",
        when(bronze_count.isNull(), "silver_only")
        .when((bronze_count == 0) & silver_count.isNull(), "nothing_to_load")
        .when(bronze_count == 0, "stale")
        .when(silver_count.isNull(), "unloaded")
        .when(bronze_count == silver_count, "same_count")
        .otherwise("different_count"),
    )


def find_shrunken_backups(
    silver_tables: Mapping[str, DataFrame],
    threshold_percent: int = SHRINK_ALERT_PERCENT,
) -> DataFrame:
    """Return backups whose distinct row count is below `threshold_percent` of the tenant's previous one."""
    date_window = Window.partitionBy("table_name", TENANT_COLUMN).orderBy(DATE_COLUMN)
    current_count = col("distinct_rows")
    previous_count = col("previous_rows")
    return (
        count_rows_per_backup(
            {name: _distinct_row_fingerprints(df) for name, df in silver_tables.items()}
        )
        .withColumnRenamed("row_count", "distinct_rows")
        .withColumn("previous_date", lag(DATE_COLUMN).over(date_window))
        .withColumn("previous_rows", lag(current_count).over(date_window))
        .filter(current_count * 100 < previous_count * threshold_percent)
        .withColumn("ratio", current_count / previous_count)
    )


def compute_row_churn(df: DataFrame) -> DataFrame:
    """Count the distinct rows kept, added and dropped in each backup since the tenant's previous one.

    A high kept count indicates storage wasted on full dumps. A very low one means the shop's app
    changed its format, or was reinstalled and may now reuse old IDs for different records.
    """
    fingerprints_df = _distinct_row_fingerprints(df)
    fingerprint_window = Window.partitionBy(
        *fingerprints_df.drop(DATE_COLUMN).columns
    ).orderBy(DATE_COLUMN)
    previous_count = lag("distinct_rows", default=0).over(
        Window.partitionBy(TENANT_COLUMN).orderBy(DATE_COLUMN)
    )
    return (
        with_backup_sequence(fingerprints_df, df)
        .withColumn(
            "is_kept", lag(DATE_COLUMN).over(fingerprint_window) == col("previous_date")
        )
        .groupBy(*BACKUP_KEY, "previous_date")
        .agg(count("*").alias("distinct_rows"), count_if("is_kept").alias("kept_rows"))
        .withColumn("added_rows", col("distinct_rows") - col("kept_rows"))
        .withColumn("dropped_rows", previous_count - col("kept_rows"))
        .drop("distinct_rows")
    )


def _distinct_row_fingerprints(df: DataFrame) -> DataFrame:
    return df.select(
        *BACKUP_KEY, *fingerprint([*get_source_columns(df), "retailer_id"])
    ).distinct()


def compute_freshness(
    silver_tables: Mapping[str, DataFrame], stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return each tenant's latest backup, latest one with all tables, and lag behind the newest overall."""
    max_date_df = union_all(
        df.select(DATE_COLUMN) for df in silver_tables.values()
    ).select(F.max(DATE_COLUMN))
    return (
        count_rows_per_backup(silver_tables)
        .groupBy(*BACKUP_KEY)
        .agg((count("*") == len(silver_tables)).alias("is_complete"))
        .groupBy(TENANT_COLUMN)
        .agg(
            F.min(DATE_COLUMN).alias("first_date"),
            F.max(DATE_COLUMN).alias("last_date"),
            count("*").alias("backup_days"),
            count_if("is_complete").alias("complete_days"),
            F.max(when(col("is_complete"), col(DATE_COLUMN))).alias(
                "last_complete_date"
            ),
        )
        .withColumn("days_behind", datediff(max_date_df.scalar(), "last_date"))
        .withColumn("is_stale", col("days_behind") > stale_after_days)
    )


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which backups are not loaded, outdated or stale in silver."""
    return compare_bronze_silver_counts(
        read_uploads(spark, data_dir), read_silver_tables(spark, data_dir)
    )


def backup_shrink_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report backups that shrank sharply, which suggests a truncated export or data loss."""
    return find_shrunken_backups(read_silver_tables(spark, data_dir))


def backup_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row churn between consecutive backups of each silver table."""
    silver_tables = read_silver_tables(spark, data_dir)
    return union_with_label(
        {name: compute_row_churn(df) for name, df in silver_tables.items()}
    )


def tenant_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tenants are up to date and which have stopped sending backups."""
    return compute_freshness(read_silver_tables(spark, data_dir))
