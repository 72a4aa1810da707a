"""Retention policy for silver: keep recent and month-end full backups, and expire the rest.

The library only deletes data that it created in the same run. For a persistent lake,
`report_retention` lists the expired directories for external storage lifecycle tools;
`expire_backups` applies the policy to a working copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, format_string, lag, row_number, trunc, when

from shoplake.layout import DATE_COLUMN, TENANT_COLUMN, Lake
from shoplake.operators.joins import union_with_label
from shoplake.scratch import ScratchFolder, generate_unique_name
from shoplake.sources.partitioned import read_stored_row_counts

NUM_RECENT_BACKUPS = 3


def list_silver_backups(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return every backup stored in silver with its `table_name` and `row_count`."""
    return union_with_label(
        {
            entity: read_stored_row_counts(spark, lake.silver(entity))
            for entity in lake.entities
        }
    )


def with_retention_decision(
    backups: DataFrame, recent: int = NUM_RECENT_BACKUPS
) -> DataFrame:
    """Add a `decision` column (`recent`, `month_end` or `expired`) to `list_silver_backups` output."""
    latest_first_window = Window.partitionBy("table_name", TENANT_COLUMN).orderBy(
        desc(DATE_COLUMN)
    )
    month = trunc(DATE_COLUMN, "month")
    return backups.withColumn(
        "decision",
        when(row_number().over(latest_first_window) <= recent, "recent")
        .when(~month.eqNullSafe(lag(month).over(latest_first_window)), "month_end")
        .otherwise("expired"),
    )


def report_retention(
    spark: SparkSession, lake: Lake, recent: int = NUM_RECENT_BACKUPS
) -> DataFrame:
    """Write and return the retention decision and partition `path` for every silver backup."""
    partition_path = format_string(
        f"silver/%s/{TENANT_COLUMN}=%s/{DATE_COLUMN}=%s",
        "table_name",
        TENANT_COLUMN,
        col(DATE_COLUMN).cast("string"),
    )
    report = with_retention_decision(
        list_silver_backups(spark, lake), recent
    ).withColumn("path", partition_path)
    report_path = f"{lake.report('retention')}/{generate_unique_name()}"
    report.write.parquet(report_path)
    return spark.read.schema(report.schema).parquet(report_path)


def expire_backups(
    spark: SparkSession,
    working_copy: ScratchFolder,
    entities: tuple[str, ...],
    recent: int = NUM_RECENT_BACKUPS,
) -> DataFrame:
    """Delete expired backups from the lake in `working_copy`, and return the retention decisions."""
    decisions = report_retention(spark, Lake(working_copy.path, entities), recent)
    working_copy.remove_subfolders(decisions.filter(col("decision") == "expired"))
    return decisions
