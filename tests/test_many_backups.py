"""Tests for the write, read and row count optimizations for tables with many small backups."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import expr, lit

from shoplake.layout import BACKUP_KEY
from shoplake.plans import retention
from shoplake.sources import partitioned, table_sink
from shoplake.sources.files import write_files
from tests.support.builders import (
    DAY_1,
    DAY_2,
    create_df,
    create_lake,
    get_file_mtimes,
)
from tests.support.compare import assert_rows_equal

SCHEMA = "bill_id string, mobile_number string, entry_date date"
ROWS = [
    (bill, t, day)
    for t in ("07", "7", "8")
    for day in (DAY_1, DAY_2)
    for bill in ("1", None)
]


@pytest.fixture
def lake(tmp_path):
    return create_lake(tmp_path, entities=("bills",), curated=("bills",))


@pytest.fixture
def scanned(monkeypatch):
    """Record the paths passed to Spark's Parquet reader during the test."""
    scanned_paths = []
    original_read = DataFrameReader.parquet

    def spy_read(reader, *paths):
        scanned_paths.extend(paths)
        return original_read(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", spy_read)
    return scanned_paths


def find_spark_written_backups(folder):
    """Return the backup partitions under `folder` whose files were written by Spark's Parquet writer."""
    files = (
        Path(folder, name) for name in get_file_mtimes(folder, "entry_date=*/*.parquet")
    )
    spark_files = (
        file for file in files if "parquet-mr" in pq.read_metadata(file).created_by
    )
    return sorted(str(file.parent.relative_to(folder)) for file in spark_files)


@pytest.mark.parametrize("value", ["'x'", "1.50", "2Y", "DATE'0001-01-01'", "array(1)"])
def test_append_backups_matches_spark_writer(spark, tmp_path, value):
    edge_case_rows = [
        ("1", tenant, date(1, 1, 1)) for tenant in ("../a=b%", "x y", "", None)
    ]
    df = create_df(
        spark, SCHEMA, [*ROWS, *ROWS[:1], *edge_case_rows, ("1", "7", None)]
    ).coalesce(1)
    df = df.withColumn("a.`b` c", expr(value))
    append_path = str(tmp_path / "own")
    spark_path = str(tmp_path / "usual")
    assert partitioned.append_backups(df, append_path, BACKUP_KEY, max_rows=2) == 18
    partitioned.overwrite(df, spark_path, BACKUP_KEY, max_rows=2)

    actual_df, expected_df = (
        partitioned.read_backups(spark, path) for path in (append_path, spark_path)
    )
    assert actual_df.schema == expected_df.schema
    assert actual_df.count() == 18 and actual_df.exceptAll(expected_df).isEmpty()
    partitions = [
        sorted(Path(name).parent for name in get_file_mtimes(path))
        for path in (append_path, spark_path)
    ]
    assert partitions[0] == partitions[1]


def test_append_commits_no_files_if_any_task_fails(spark, tmp_path):
    df = spark.range(8, numPartitions=8).selectExpr(
        "if(id = 7, raise_error('a made-up fault'), 'x') AS bill_id",
        "string(id) AS mobile_number",
        "DATE'2025-07-01' AS entry_date",
    )
    with pytest.raises(Exception, match="a made-up fault"):
        partitioned.append_backups(df, str(tmp_path), BACKUP_KEY)
    assert get_file_mtimes(tmp_path, "[!.]*") == {}


def test_retention_counts_rows_in_all_files_without_table_scan(spark, lake, scanned):
    partitioned.overwrite_backups(
        create_df(spark, SCHEMA, ROWS[1:4]), lake.silver("bills"), max_rows=1
    )
    report_df = retention.report_retention(
        spark, replace(lake, entities=("bills", "news")), recent=1
    )
    expected = [
        ("bills", "07", DAY_1, 1, "expired"),
        ("bills", "07", DAY_2, 2, "recent"),
    ]
    assert_rows_equal(report_df.drop("path"), expected)
    assert lake.silver("bills") not in scanned


def test_append_preserves_arbitrary_bytes_and_nulls_in_each_column(spark, tmp_path):
    # The invalid UTF-8 is synthetic test data.
    texts_expr = (
        "array(NULL, '', 'é दुकान', string(X'00'), string(X'C3'), string(X'A9FF'))"
    )
    df = spark.range(25_000, numPartitions=1).selectExpr(
        f"{texts_expr}[id % 6] AS texts",
        "nullif(id % 5, 0) AS sizes",
        f"{texts_expr}[id DIV 6 % 6] AS folder_hash",
        "CAST(NULL AS string) AS t0",
        "string(id % 7) AS mobile_number",
        "DATE'2025-07-01' AS entry_date",
    )
    assert partitioned.append_backups(df, str(tmp_path), BACKUP_KEY) == 25_000
    actual_df = partitioned.read_backups(spark, str(tmp_path))
    assert actual_df.count() == 25_000 and actual_df.exceptAll(df).isEmpty()


def test_partition_names_match_spark_for_extreme_dates(spark, tmp_path):
    df = spark.range(1).selectExpr(
        "explode(array(-719900, -719528, -1, 0, 2932896, 2932897)) n"
    )
    df = df.selectExpr(
        "n", "'7' AS mobile_number", "date_from_unix_date(n) AS entry_date"
    )
    append_path = str(tmp_path / "own")
    spark_path = str(tmp_path / "usual")
    partitioned.append_backups(df, append_path, BACKUP_KEY)
    partitioned.overwrite(df, spark_path, BACKUP_KEY)
    partitions = [
        sorted(Path(name).parent for name in get_file_mtimes(path))
        for path in (append_path, spark_path)
    ]
    assert len(partitions[0]) == 6 and partitions[0] == partitions[1]


def test_partition_hash_collisions_do_not_drop_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_sink.F, "xxhash64", lambda *_: lit(0))
    df = create_df(spark, SCHEMA, ROWS * 2).coalesce(1)
    assert partitioned.append_backups(df, str(tmp_path), BACKUP_KEY) == 24
    assert_rows_equal(partitioned.read_backups(spark, str(tmp_path)), ROWS * 2)
