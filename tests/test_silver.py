"""Tests for the silver stage against a real filesystem."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from shoplake.reports import bronze as bronze_reports
from shoplake.reports.contents import get_current_headers
from shoplake.sources.bronze import BronzeReader, read_bronze_as_uploads
from shoplake.sources.partitioned import (
    get_backup_paths,
    collect_backup_keys,
    read_backups,
    overwrite_backups,
)
from shoplake.sources.task_io import FileTree
from tests.support.builders import (
    DAY_1,
    bronze_path,
    create_df,
    write_bronze_files,
)
from tests.support.compare import assert_rows_equal, plan_of, collect_rows
from tests.support.odd_export import EDGE_CASE_BILLS_CSV


def make_failing_storage(path_substring, error_type):
    """Storage with a made-up fault, which strikes when a matching file is all but written."""

    class FailingFileTree(FileTree):
        def publish(self, temp_path, path):
            if path_substring in path:
                raise error_type("a made-up fault")
            super().publish(temp_path, path)

    return FailingFileTree


def test_bronze_reader_returns_same_records_with_and_without_file_splitting(
    spark, lake
):
    write_bronze_files(
        lake,
        {("1", DAY_1, "bills"): EDGE_CASE_BILLS_CSV, ("2", DAY_1, "bills"): "id\n1\n"},
    )
    unsplit_df = BronzeReader(spark, lake).records()
    assert "Exchange" not in plan_of(unsplit_df)
    assert_rows_equal(
        BronzeReader(spark, replace(lake, whole_file_bytes=9)).records(),
        collect_rows(unsplit_df),
    )


def test_bronze_reports_open_only_required_files(spark, lake):
    unknown_file = ("1", DAY_1, "50% a+b é")
    write_bronze_files(
        lake,
        {
            ("1", DAY_1, "bills"): "id\n1\n",
            unknown_file: "abc",
            ("1", DAY_1, "news"): "",
        },
    )
    uploads_df = read_bronze_as_uploads(spark, lake)
    sizes_df = bronze_reports.build_manifest(uploads_df, lake.entities).select(
        "entity", "size_bytes"
    )
    assert_rows_equal(sizes_df, [("bills", 5), (unknown_file[2], 3), ("news", 0)])
    assert "ReadSchema: struct<modificationTime:timestamp,length:bigint>" in plan_of(
        sizes_df
    )

    Path(lake.path(bronze_path(*unknown_file))).unlink()
    assert_rows_equal(
        get_current_headers(uploads_df, ["bills"]).select("columns"), [(["id"],)]
    )


def test_bronze_reports_include_hidden_files(spark, lake):
    names = ("bills", "_bills", "._bills", "a\\b")
    write_bronze_files(lake, {("1", DAY_1, name): "id\n1\n" for name in names})
    paths = [bronze_path("1", DAY_1, name) for name in names]
    contents_df = read_bronze_as_uploads(spark, lake).select("path", "content")
    assert_rows_equal(contents_df, [(path, "id\n1\n") for path in paths])
    assert_rows_equal(
        bronze_reports.bronze_manifest(spark, lake.root).select("entity"), zip(names)
    )
    ignored_df = bronze_reports.ignored_bronze_files(spark, lake.root)
    assert_rows_equal(ignored_df.select("path"), zip(paths[1:]))


def test_backup_paths_fall_back_to_root_when_key_limit_is_exceeded(spark):
    keys_df = create_df(spark, "mobile_number string, entry_date date", [("2", DAY_1)])
    partition_path = "root/mobile_number=2/entry_date=2025-07-01"
    assert get_backup_paths(collect_backup_keys(keys_df), "root") == [partition_path]
    assert get_backup_paths(collect_backup_keys(keys_df, limit=0), "root") == ["root"]
