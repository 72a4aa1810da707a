"""Parquet tables partitioned by tenant and date, as used by silver, gold and the snapshots.

New backups are written through `table_sink`, and overwrites go through Spark's writer. In both
cases, a failed or retried task leaves no stray rows. Silver tables keep a metadata file so that
readers don't have to open every Parquet footer.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    nullif,
    regexp_extract,
    substring_index,
)
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.functions.values import quoted
from shoplake.layout import BACKUP_KEY, DATE_COLUMN, TENANT_COLUMN
from shoplake.scratch import generate_unique_name
from shoplake.session import job_settings, scoped_settings
from shoplake.sources import files, task_io
from shoplake.sources.folders import HadoopFolder
from shoplake.sources.table_sink import (
    HIVE_DEFAULT_PARTITION,
    SUPPORTED_TYPES,
    can_write_with_arrow,
    write_partitions,
)
from shoplake.sources.table_source import read_rows

MAX_ROWS_PER_FILE = 5_000_000
MAX_EXPLICIT_FOLDERS = 100_000
# Spark's partition discovery time is quadratic in the number of partitions per scan.
FOLDERS_PER_SCAN = 2_000
# Above this many folders, listing and opening files dominates the cost of a Spark scan.
MANY_FOLDERS_THRESHOLD = 500
METADATA_FILE = "_notes.json"
DATA_FILE_PATTERN = rf"\A\w+=([^/]+)/{DATE_COLUMN}=([^/]+)/[^_.][^/]*\z"
# Spark reads every column in batches of 4,096 rows. Malformed headers can add enough columns for
# one batch to take gigabytes.
WIDE_TABLE_COLUMN_THRESHOLD = 1_000
WIDE_TABLE_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "32"}


@dataclass(frozen=True)
class TableMetadata:
    """A table's merged `schema`, and the point from which the load audit covers every change."""

    schema: StructType
    audited_since: str


def read_table_metadata(spark: SparkSession, path: str) -> TableMetadata | None:
    """Return the table metadata, or None if it is missing or a write is running or was aborted."""
    try:
        payload = json.loads(HadoopFolder(spark, path).read(METADATA_FILE))
    except json.JSONDecodeError:
        return None
    return TableMetadata(
        StructType.fromJson(payload["schema"]), payload["audited_since"]
    )


@contextmanager
def noted_change(
    spark: SparkSession, path: str, audited: bool
) -> Iterator[list[StructField]]:
    """Invalidate a table's metadata during a write, and update it afterwards.

    The caller must add the fields it writes to the yielded list.
    """
    folder = HadoopFolder(spark, path)
    old_metadata = read_table_metadata(spark, path)
    is_schema_known = old_metadata or not folder.holds_any(f"{TENANT_COLUMN}=")
    if old_metadata:
        folder.write(METADATA_FILE)
    fields = list(old_metadata.schema) if old_metadata else []
    yield fields
    fields_by_name: dict[str, StructField] = {}
    for field in (
        fields
        if is_schema_known
        else read_backups(spark, path).drop(*BACKUP_KEY).schema
    ):
        case_variants = (field, fields_by_name.get(field.name.lower(), field))
        fields_by_name[field.name.lower()] = min(
            case_variants, key=lambda variant: variant.name
        )
    if fields_by_name:
        schema = StructType(list(fields_by_name.values())).toNullable().jsonValue()
        audited_since = (
            old_metadata.audited_since
            if old_metadata and audited
            else generate_unique_name()
        )
        folder.write(
            METADATA_FILE,
            json.dumps({"schema": schema, "audited_since": audited_since}),
        )


def repartition_by_backup(rows: DataFrame) -> DataFrame:
    """Repartition by backup key, so that a write produces one file per backup, not one per task.

    A backup too large for one task is split across several. Rows read from one file per backup
    are already co-located and don't need this shuffle.
    """
    return rows.hint("rebalance", *BACKUP_KEY)


def collect_backup_keys(
    backups_df: DataFrame, limit: int = MAX_EXPLICIT_FOLDERS
) -> list[Row] | None:
    """Collect the distinct (tenant, date) keys, or return None if there are more than `limit`."""
    keys = (
        backups_df.select(TENANT_COLUMN, col(DATE_COLUMN).cast("string"))
        .distinct()
        .take(limit + 1)
    )
    return keys if len(keys) <= limit else None


def get_backup_paths(backup_keys: list[Row] | None, root: str) -> list[str]:
    """Return the partition paths to scan for `backup_keys`, or just `root` if that is None."""
    if backup_keys is None:
        return [root]
    return [
        f"{root}/{TENANT_COLUMN}={tenant}/{DATE_COLUMN}={day}"
        for tenant, day in backup_keys
    ]


def read_backups(
    spark: SparkSession,
    path: str,
    tenant_column: str = TENANT_COLUMN,
    folders: list[str] | None = None,
) -> DataFrame:
    """Read a table, or only the given `folders`, with a merged schema and tenants as strings.

    Spark treats names that differ only in case, even in non-ASCII letters, as one column. A table
    that no shop has uploaded yet is empty and has only the retailer, tenant and date columns.
    """
    scans = read_backups_by_schema(spark, path, tenant_column, folders)
    return reduce(lambda left, right: left.union(right), scans)


def read_all_backups(spark: SparkSession, path: str) -> DataFrame:
    """Read a silver table like `read_backups`, optimized for jobs that need every row and column."""
    if uses_executor_listing(spark, path):
        return read_rows(
            list_data_files(spark, path),
            path,
            read_table_metadata(spark, path).schema.fields,
        )
    return read_backups(spark, path)


def uses_executor_listing(spark: SparkSession, path: str) -> bool:
    """Return whether `read_all_backups` lists the table's files on executors, not the driver."""
    metadata = read_table_metadata(spark, path)
    if metadata is None or not is_arrow_compatible(metadata.schema.fields):
        return False
    return HadoopFolder(spark, path).child_count() > MANY_FOLDERS_THRESHOLD


def read_backups_by_schema(
    spark: SparkSession,
    path: str,
    tenant_column: str = TENANT_COLUMN,
    folders: list[str] | None = None,
) -> list[DataFrame]:
    """Read a table as scans that share one schema. A table without metadata is a single scan."""
    table_folder = HadoopFolder(spark, path)
    prefix = f"{tenant_column}="
    if folders == [] or not table_folder.holds_any(prefix):
        return [
            create_empty_df(
                spark, f"retailer_id string, {tenant_column} string, {DATE_COLUMN} date"
            )
        ]
    reader, path_groups = spark.read.options(mergeSchema=True, basePath=path), [
        folders or [path]
    ]
    if metadata := read_table_metadata(spark, path):
        partition_fields = [
            StructField(name, StringType()) for name in (tenant_column, DATE_COLUMN)
        ]
        reader = reader.schema(StructType([*metadata.schema, *partition_fields]))
        scan_paths = folders or [
            f"{path}/{name}" for name in table_folder.names() if name.startswith(prefix)
        ]
        if len(scan_paths) > FOLDERS_PER_SCAN:
            offsets = range(0, len(scan_paths), FOLDERS_PER_SCAN)
            path_groups = [
                scan_paths[offset : offset + FOLDERS_PER_SCAN] for offset in offsets
            ]
    with job_settings(spark):
        return [
            reader.parquet(*group).withColumn(
                DATE_COLUMN, col(DATE_COLUMN).cast("date")
            )
            for group in path_groups
        ]


def list_backup_files(spark: SparkSession, path: str) -> DataFrame:
    """List the tenant, date, `file_name` and `modified_at` of each data file without opening it."""
    files_df = files.list_files(spark, path).filter(
        col("path").rlike(DATA_FILE_PATTERN)
    )
    return files_df.select(
        regexp_extract("path", DATA_FILE_PATTERN, 1).alias(TENANT_COLUMN),
        regexp_extract("path", DATA_FILE_PATTERN, 2)
        .try_cast("date")
        .alias(DATE_COLUMN),
        substring_index("path", "/", -1).alias("file_name"),
        "modified_at",
    )


def with_is_stored(backups_df: DataFrame, path: str, tenant_column: str) -> DataFrame:
    """Add an `is_stored` flag for backups present in the table, listing only their partitions."""
    partition_path = format_string(
        f"{tenant_column}=%s/{DATE_COLUMN}=%s",
        TENANT_COLUMN,
        col(DATE_COLUMN).cast("string"),
    )
    folders_df = backups_df.withColumn("path", partition_path)
    files_df = files.list_files(backups_df.sparkSession, path, folders_df)
    stored_df = files_df.selectExpr(
        "substring_index(path, '/', 2) AS path", "true AS is_stored"
    )
    return (
        folders_df.join(stored_df.distinct(), "path", "left")
        .fillna({"is_stored": False})
        .drop("path")
    )


def is_arrow_compatible(fields: Sequence[StructField]) -> bool:
    """Return whether `read_rows` can replace Spark's scan for these fields."""
    is_narrow = len(fields) <= WIDE_TABLE_COLUMN_THRESHOLD
    return is_narrow and all(
        isinstance(field.dataType, SUPPORTED_TYPES) for field in fields
    )


def list_data_files(
    spark: SparkSession,
    path: str,
    tenant_column: str = TENANT_COLUMN,
    folders_df: DataFrame | None = None,
) -> DataFrame:
    """List the `path`, tenant and date of the files a scan of the table or `folders_df` reads."""
    files_df = files.list_files(spark, path, folders_df).filter(
        _is_data_file() & (col("size_bytes") > 0)
    )
    return files_df.select("path").withColumns(_parse_partition_values(tenant_column))


def _is_data_file() -> Column:
    return col("path").rlike(DATA_FILE_PATTERN) & ~col("path").endswith("._COPYING_")


def _parse_partition_values(tenant_column: str) -> dict[str, Column]:
    def extract_value(level: int) -> Column:
        return nullif(
            files.decoded(regexp_extract("path", DATA_FILE_PATTERN, level)),
            lit(HIVE_DEFAULT_PARTITION),
        )

    return {tenant_column: extract_value(1), DATE_COLUMN: extract_value(2).cast("date")}


def read_backup_footers(spark: SparkSession, path: str) -> DataFrame:
    """Return each data file's tenant, date and `path`, with its footer's `row_count` and `layout`.

    Executors list and open the files, so unlike a scan this keeps no file list on the driver.
    """
    files_df = files.list_files(spark, path).filter(_is_data_file()).select("path")
    read_footers = partial(task_io.read_footers, HadoopFolder(spark, path).uri)
    footers_df = files.run_on_partitions(
        files_df, read_footers, "path string, row_count bigint, layout string"
    )
    return footers_df.withColumns(_parse_partition_values(TENANT_COLUMN))


def read_stored_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return the `row_count` of each non-empty backup in a table."""
    non_empty_df = read_backup_footers(spark, path).filter("row_count > 0")
    return non_empty_df.groupBy(*BACKUP_KEY).agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count")
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.sql(f"SELECT inline(array(CAST(NULL AS struct<{schema}>))) LIMIT 0")


def read_or_empty(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a log or ledger table, or return an empty DataFrame if no run has created it yet."""
    if not HadoopFolder(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).format(file_format).load(path)


def append_journal_entry(rows: DataFrame, path: str) -> None:
    """Append rows to a journal, a log that stores each entry in its own timestamped folder."""
    rows.write.parquet(f"{path}/{generate_unique_name()}")


def read_journal_entries(
    spark: SparkSession, path: str, schema: str, after: str = ""
) -> DataFrame:
    """Read a journal, optionally only the entries `after` a name from `generate_unique_name`."""
    folder = HadoopFolder(spark, path)
    if entry_paths := [
        f"{folder.uri}/{name}" for name in folder.names() if name > after
    ]:
        return spark.read.schema(schema).parquet(*entry_paths)
    return create_empty_df(spark, schema)


def overwrite_table(rows: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Overwrite a job's output table and return it as read back from storage."""
    overwrite(rows, path, partitions)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*map(quoted, rows.columns))


def overwrite_backups(
    rows: DataFrame, path: str, max_rows: int = MAX_ROWS_PER_FILE
) -> int:
    """Overwrite the backup partitions present in `rows`, leaving all others untouched."""
    with noted_change(rows.sparkSession, path, audited=False) as fields:
        fields += rows.drop(*BACKUP_KEY).schema
        if not HadoopFolder(rows.sparkSession, path).holds_any(f"{TENANT_COLUMN}="):
            return append_backups(rows, path, BACKUP_KEY, max_rows)
        return overwrite(
            rows, path, BACKUP_KEY, only_written_partitions=True, max_rows=max_rows
        )


def append_backups(
    rows: DataFrame,
    path: str,
    partitions: Sequence[str],
    max_rows: int = MAX_ROWS_PER_FILE,
    *,
    gather: bool = False,
) -> int:
    """Write backups that have no files in the table yet, and return the row count.

    Setting `gather` has the same effect as `repartition_by_backup`, but is cheaper.
    """
    if not can_write_with_arrow(rows, partitions):
        rows = rows.hint("rebalance", *partitions) if gather else rows
        return overwrite(
            rows, path, partitions, only_written_partitions=True, max_rows=max_rows
        )
    HadoopFolder(rows.sparkSession, path).create()
    with job_settings(rows.sparkSession), scoped_settings(
        rows.sparkSession, _get_wide_table_settings(rows)
    ):
        return write_partitions(rows, path, partitions, max_rows, gather)


def overwrite(
    rows: DataFrame,
    path: str,
    partitions: Sequence[str],
    *,
    only_written_partitions: bool = False,
    max_rows: int = MAX_ROWS_PER_FILE,
) -> int:
    """Write Parquet files with Spark's writer in overwrite mode, and return the row count."""
    observation = Observation()
    writer = (
        rows.observe(observation, count("*").alias("rows"))
        .write.format("parquet")
        .mode("overwrite")
        .option(
            "partitionOverwriteMode", "dynamic" if only_written_partitions else "static"
        )
        .options(path=path, maxRecordsPerFile=max_rows)
        .partitionBy(*partitions)
    )
    with job_settings(rows.sparkSession), scoped_settings(
        rows.sparkSession, _get_wide_table_settings(rows)
    ):
        writer.save()
    return observation.get["rows"]


def _get_wide_table_settings(rows: DataFrame) -> dict[str, str]:
    return (
        WIDE_TABLE_SETTINGS if len(rows.columns) > WIDE_TABLE_COLUMN_THRESHOLD else {}
    )
