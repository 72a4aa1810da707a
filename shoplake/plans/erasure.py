"""Erase offboarded tenants from every zone without affecting other tenants' data.

From bronze onwards each tenant has its own directories, including in old snapshot versions, so no
rows are rewritten. Only archives are shared; they are rewritten without the tenant's entries.
Tenant IDs match exactly: erasing `0987` does not affect `987`. Logs and marts are not covered.

The library only deletes data that it created in the same run. For a persistent lake,
`erasure_plan` lists the paths to erase with external storage tools; `erase_tenants` executes that
plan on a working copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

from shoplake.layout import BRONZE_PREFIX, SOURCE_SYSTEM, TENANT_COLUMN, Lake
from shoplake.operators.joins import lookup, union_with_label
from shoplake.plans.snapshots import current_version, snapshot_versions, version_table
from shoplake.scratch import ScratchFolder, generate_unique_name
from shoplake.session import run_concurrently
from shoplake.sources import files, task_io
from shoplake.sources.archives import Inbox
from shoplake.sources.catalog import read_whole_table, register_table
from shoplake.sources.folders import HadoopFolder
from shoplake.sources.partitioned import overwrite_table, read_stored_row_counts

MEMBER_TENANT_PATTERN = r"\A([0-9]+)/"
PARTITION_TENANT_PATTERN = rf"\A.*?/(?:{TENANT_COLUMN}|{SOURCE_SYSTEM})=([0-9]+)/"


def erasure_plan(spark: SparkSession, lake: Lake, tenants: DataFrame) -> DataFrame:
    """Write and return the erasure plan for the tenants in the `mobile_number` column of `tenants`.

    Each row has a `zone`, a `path` relative to that zone, the tenant and an `action`:
    `remove_folder`, `rewrite_archive`, or `unreadable_archive` for an archive that cannot be
    rewritten and may contain any tenant's data.
    """
    if lake.uses_iceberg:
        raise ValueError(
            "Iceberg keeps the files of its tables itself; use its procedures"
        )
    candidates_by_zone = {
        zone: _list_tenant_folders(spark, zone, root).withColumn(
            "action", lit("remove_folder")
        )
        for zone, root in _get_zone_paths(lake).items()
    }
    if HadoopFolder(spark, lake.inbox).exists():
        action = when(col("error").isNull(), "rewrite_archive").otherwise(
            "unreadable_archive"
        )
        candidates_by_zone["archives"] = (
            Inbox(spark, lake.inbox)
            .members()
            .select(
                col("archive").alias("path"),
                _extract_tenant("member", MEMBER_TENANT_PATTERN),
                action.alias("action"),
            )
        )
    target_tenants = (
        tenants.select(TENANT_COLUMN).distinct().withColumn("is_listed", lit(True))
    )
    plan = (
        lookup(
            union_with_label(candidates_by_zone, "zone").distinct(),
            target_tenants,
            [TENANT_COLUMN],
        )
        .filter("is_listed OR action = 'unreadable_archive'")
        .drop("is_listed")
    )
    return overwrite_table(plan, f"{lake.report('erasure')}/{generate_unique_name()}")


def erase_tenants(
    working_copy: ScratchFolder, lake: Lake, tenants: DataFrame
) -> DataFrame:
    """Erase `tenants` from a lake stored entirely in `working_copy`, and return the plan."""
    spark = tenants.sparkSession
    if lake.root != working_copy.path or lake.archive_folder or lake.snapshot_warehouse:
        raise ValueError("Only a lake that this run has made can be erased from")
    plan = erasure_plan(spark, lake, tenants)

    by_archive = plan.filter("action = 'rewrite_archive'").groupBy(
        col("path").alias("archive")
    )
    Inbox(spark, lake.inbox).strip(
        by_archive.agg(collect_list(TENANT_COLUMN).alias("tenants"))
    )
    zone_dirs = {
        zone: root.removeprefix(f"{working_copy.path}/")
        for zone, root in _get_zone_paths(lake).items()
    }
    folders = plan.filter("action = 'remove_folder'").replace(zone_dirs, subset="zone")
    working_copy.remove_subfolders(
        folders.select(concat_ws("/", "zone", "path").alias("path"))
    )

    tables = [(lake.gold_table(table), lake.gold(table)) for table in lake.curated] + [
        version_table(lake, table, version)
        for table in lake.curated
        for version in snapshot_versions(spark, lake, table)
    ]
    registered_tables = [
        (name, path) for name, path in tables if spark.catalog.tableExists(name)
    ]
    run_concurrently(
        spark,
        lambda entry: register_table(spark, *entry, spark.table(entry[0]).schema),
        registered_tables,
    )
    return plan


def build_tenant_inventory(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count the stored `items` (archive members, files or rows) per `store` and tenant.

    Row counts come from file footers, so they include rows that the catalog no longer tracks.
    For snapshots, only the current version is counted.
    """
    bronze_files = _list_zone_files(spark, BRONZE_PREFIX, lake.path(BRONZE_PREFIX))
    single_item = lit(1).alias("items")
    stores = {
        "archives": Inbox(spark, lake.inbox)
        .members()
        .select(_extract_tenant("member", MEMBER_TENANT_PATTERN), single_item),
        "bronze": bronze_files.select(
            _extract_tenant("path", task_io.OWNED_PATH), single_item
        ),
    }

    def read_row_counts(path: str) -> DataFrame:
        return read_stored_row_counts(spark, path).select(
            TENANT_COLUMN, col("row_count").alias("items")
        )

    def read_snapshot_row_counts(table: str) -> DataFrame:
        if not lake.uses_iceberg and (version := current_version(spark, lake, table)):
            return read_row_counts(version_table(lake, table, version)[1])
        return read_whole_table(spark, lake.snapshot_table(table)).select(
            TENANT_COLUMN, single_item
        )

    def read_row_counts_by_store(table: str) -> dict[str, DataFrame]:
        return {
            f"silver.{table}": read_row_counts(lake.silver(table)),
            f"gold.{table}": read_row_counts(lake.gold(table)),
            f"snapshot.{table}": read_snapshot_row_counts(table),
        }

    for table_counts in run_concurrently(spark, read_row_counts_by_store, lake.curated):
        stores |= table_counts
    tenant_items = union_with_label(stores, "store").filter(
        col(TENANT_COLUMN).isNotNull()
    )
    return tenant_items.groupBy("store", TENANT_COLUMN).agg(
        F.sum("items").alias("items")
    )


def _get_zone_paths(lake: Lake) -> dict[str, str]:
    return {zone: lake.path(zone) for zone in (BRONZE_PREFIX, "silver", "gold")} | {
        "snapshots": lake.warehouse
    }


def _list_tenant_folders(spark: SparkSession, zone: str, root: str) -> DataFrame:
    pattern = task_io.OWNED_PATH if zone == BRONZE_PREFIX else PARTITION_TENANT_PATTERN
    relative_path = regexp_replace(
        regexp_extract("path", pattern, 0), r"\A[^/]*/|/\z", ""
    )
    return _list_zone_files(spark, zone, root).select(
        relative_path.alias("path"), _extract_tenant("path", pattern)
    )


def _list_zone_files(spark: SparkSession, zone: str, root: str) -> DataFrame:
    return files.list_files(spark, root).select(
        concat(lit(f"{zone}/"), "path").alias("path")
    )


def _extract_tenant(column_name: str, pattern: str) -> Column:
    return nullif(regexp_extract(column_name, pattern, 1), lit("")).alias(TENANT_COLUMN)
