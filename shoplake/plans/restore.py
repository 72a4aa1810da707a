"""Rebuild each shop's latest backup from silver for disaster recovery of the shop's system.

The output matches the shop's upload format: a ZIP with one `TENANT/ddMMyyyy/ENTITY.csv` per table.
CSV quoting uses built-in expressions in the tasks that read the rows. A ZIP must be written
sequentially, so a single task streams all of a shop's lines into it, keeping memory usage low.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    date_format,
    flatten,
    format_string,
    get,
    length,
    lit,
    size,
    transform,
    when,
)

from shoplake.functions import csv
from shoplake.functions.paths import segment
from shoplake.functions.values import quoted
from shoplake.layout import DATE_COLUMN, RENAMED_TENANT_COLUMN, TENANT_COLUMN
from shoplake.operators.backups import (
    make_backup_filter,
    get_latest_backup_dates,
    get_source_columns,
)
from shoplake.operators.balance import repartition_for_parallelism
from shoplake.operators.joins import union_all
from shoplake.scratch import materialize
from shoplake.session import run_concurrently
from shoplake.sources import files, task_io
from shoplake.sources.archives import Inbox
from shoplake.sources.folders import HadoopFolder


def export_backups(
    spark: SparkSession, tables: Mapping[str, DataFrame], export_dir: str
) -> int:
    """Write `TENANT.zip` for each tenant in the silver `tables`, and return the archive count.

    Each archive contains the tenant's latest backup of every table, including duplicate rows. It
    is renamed to its final name only once complete, overwriting any previous export.
    """
    output_folder = HadoopFolder(spark, export_dir)
    output_folder.create()
    exportable_entities = [
        entity for entity, df in tables.items() if get_source_columns(df)
    ]
    if not exportable_entities:
        return 0
    lines = union_all(
        run_concurrently(
            spark, lambda entity: _lines(entity, tables[entity]), exportable_entities
        )
    )
    sorted_lines = repartition_for_parallelism(lines, "archive").sortWithinPartitions(
        "archive", "member", "is_record"
    )
    write_archives = partial(task_io.pack_archives, output_folder.uri)
    return files.run_on_partitions(
        sorted_lines, write_archives, "archive string"
    ).count()


def _lines(entity: str, df: DataFrame) -> DataFrame:
    source_columns = get_source_columns(df)
    latest_dates = materialize(get_latest_backup_dates(df))
    header = lit(
        [
            TENANT_COLUMN if name == RENAMED_TENANT_COLUMN else name
            for name in source_columns
        ]
    )
    member = concat_ws(
        "/", TENANT_COLUMN, date_format(DATE_COLUMN, "ddMMyyyy"), lit(f"{entity}.csv")
    )
    path_columns = [
        concat(TENANT_COLUMN, lit(".zip")).alias("archive"),
        member.alias("member"),
    ]
    headers = latest_dates.select(
        *path_columns, header.alias("fields"), lit(False).alias("is_record")
    )
    fields = array(*map(quoted, source_columns))
    records = make_backup_filter(latest_dates)(df).select(
        *path_columns, fields, lit(True)
    )
    # Quote a single field containing only spaces; otherwise it would be parsed as a blank line.
    line = col("line")
    non_blank_line = when(csv.is_filled(line), line).otherwise(
        format_string('"%s"', line)
    )
    return (
        headers.union(records)
        .withColumn("line", csv.join_fields(col("fields")))
        .select("archive", "member", "is_record", non_blank_line.alias("line"))
    )


def read_exported_members(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the header, record count, value statistics and size of each exported archive member."""
    records = F.filter(csv.split_records(col("content")), csv.is_filled)
    values = flatten(F.slice("records", 2, size("records")))
    return (
        Inbox(spark, export_dir)
        .members(with_text=True)
        .dropna(subset="member")
        .withColumn("records", transform(records, csv.split_fields))
        .withColumn("values", array_remove(values, ""))
        .select(
            segment("member", 0).alias(TENANT_COLUMN),
            "member",
            array_join(get("records", 0), ",").alias("header"),
            (size("records") - 1).cast("bigint").alias("record_count"),
            size("values").cast("bigint").alias("value_count"),
            length(concat_ws("", "values")).cast("bigint").alias("value_chars"),
            "size_bytes",
        )
    )
