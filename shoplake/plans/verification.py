"""Verify that the gold and snapshot tables match silver for every backup.

Each backup is reduced to a row count and an order-independent checksum over all columns.
The expected global keys are added to silver before hashing, so incorrect keys are detected too.
All zones are combined in one aggregation, so only a few values per backup are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct, when, xxhash64

from shoplake.functions.values import quoted
from shoplake.layout import (
    BACKUP_KEY,
    DATE_COLUMN,
    GOLD_PARTITIONS,
    SOURCE_SYSTEM,
    TENANT_COLUMN,
    Lake,
)
from shoplake.operators.joins import union_with_label
from shoplake.plans.gold import with_global_keys
from shoplake.session import run_concurrently
from shoplake.sources.catalog import read_whole_table
from shoplake.sources.partitioned import read_all_backups

ZONES = ("silver", "gold", "snapshot")
STATUS_IN_SYNC = "in_step"


def compare_zones(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return one row per backup of each curated table, with per-zone row counts and a `status`.

    The status is the first that applies: `left_silver`, `not_in_gold`, `gold_differs`,
    `not_in_snapshot`, `snapshot_differs`, otherwise `in_step`.
    """
    hash_dfs = run_concurrently(
        spark, lambda table: _compute_row_hashes(spark, lake, table), lake.curated
    )
    group_keys = ["table_name", *BACKUP_KEY]
    silver, gold, snapshot = map(col, ZONES)
    status = (
        when(silver.isNull(), "left_silver")
        .when(gold.isNull(), "not_in_gold")
        .when(gold != silver, "gold_differs")
        .when(snapshot.isNull(), "not_in_snapshot")
        .when(snapshot != silver, "snapshot_differs")
        .otherwise(STATUS_IN_SYNC)
    )
    return (
        union_with_label(dict(zip(lake.curated, hash_dfs)))
        .groupBy(*group_keys, "zone")
        .agg(
            struct(count("*").alias("rows"), F.sum("hash").alias("checksum")).alias(
                "totals"
            )
        )
        .groupBy(*group_keys)
        .agg(
            *[
                F.max(when(col("zone") == zone, col("totals"))).alias(zone)
                for zone in ZONES
            ]
        )
        .select(
            *group_keys,
            *[col(zone)["rows"].alias(f"{zone}_rows") for zone in ZONES],
            status.alias("status"),
        )
    )


def _compute_row_hashes(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    def hash_rows(df: DataFrame) -> DataFrame:
        return df.select(
            col(SOURCE_SYSTEM).alias(TENANT_COLUMN),
            DATE_COLUMN,
            _hash_non_null_values(df),
        )

    hashes_by_zone = {
        "silver": hash_rows(
            with_global_keys(read_all_backups(spark, lake.silver(table)))
        )
    }
    for zone, table_name in (
        ("gold", lake.gold_table(table)),
        ("snapshot", lake.snapshot_table(table)),
    ):
        if spark.catalog.tableExists(table_name):
            hashes_by_zone[zone] = hash_rows(read_whole_table(spark, table_name))
    return union_with_label(hashes_by_zone, "zone")


def _hash_non_null_values(df: DataFrame) -> Column:
    """Hash non-null values with their column names, so adding an all-null column changes no hash."""
    column_names = sorted(set(df.columns) - set(GOLD_PARTITIONS), key=str.lower)
    named_values = [
        concat(lit(f"{name.lower()}="), col(quoted(name))) for name in column_names
    ]
    return xxhash64(lit(""), *named_values).cast("decimal(28,0)").alias("hash")
