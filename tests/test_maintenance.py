"""Tests for compaction, retention and upserts."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoplake.layout import Lake
from shoplake.plans.customer_master import customer_master, to_master_updates
from shoplake.plans.retention import expire_backups
from shoplake.scratch import ScratchFolder
from shoplake.sources import keyed_table
from shoplake.sources.folders import HadoopFolder
from shoplake.sources.partitioned import read_backups, overwrite_backups
from tests.support.builders import DAY_1, DAY_2, DAY_3, silver, get_file_mtimes
from tests.support.compare import assert_rows_equal


@pytest.fixture
def scattered(spark, lake):
    """Path to a fragmented table: 25 rows in 9 files for one tenant, 2 rows in 1 file for another."""
    rows = [{"mobile_number": "01", "bill_id": str(i // 2)} for i in range(25)]
    bills_df = silver(spark, "bills", [*rows, {}, {}]).coalesce(1)
    overwrite_backups(bills_df, lake.silver("bills"), max_rows=3)
    return lake.silver("bills")


def test_retention_deletes_only_expired_backups_and_is_idempotent(spark):
    days = [date(2025, 5, 30), date(2025, 5, 31), date(2025, 6, 1), DAY_1, DAY_2, DAY_3]
    with ScratchFolder(spark, "lake") as scratch:
        path = Lake(scratch.path).silver("bills").removeprefix("file:")
        overwrite_backups(
            silver(spark, "bills", [{"entry_date": day} for day in days]), path
        )
        retained_mtimes = {
            name: mtime
            for name, mtime in get_file_mtimes(path).items()
            if "05-30" not in name
        }
        for expected_expired in ([(days[0],)], []):
            decisions_df = expire_backups(spark, scratch, ("bills",))
            assert_rows_equal(
                decisions_df.filter("decision = 'expired'").select("entry_date"),
                expected_expired,
            )
            assert get_file_mtimes(path) == retained_mtimes


def build_customer_changes(spark, origin, *customers, tenant="1"):
    columns = ("mobile_number", "customer_id", "entry_date", "name")
    rows = [dict(zip(columns, (tenant, *customer))) for customer in customers]
    return to_master_updates(silver(spark, "customers", rows), origin)


def test_late_arriving_backup_does_not_overwrite_newer_values(spark, lake):
    master = customer_master(spark, lake)
    master.merge(
        build_customer_changes(
            spark, "silver", ("1", DAY_2, "current"), ("2", DAY_2, "loaded")
        )
    )
    late_df = build_customer_changes(
        spark, "bronze", ("1", DAY_1, "old"), ("2", DAY_2, None), ("3", DAY_1, "new")
    )
    for _ in range(2):
        master.merge(late_df)
        assert_rows_equal(
            master.read().select(
                "global_customer_id", "name", "first_seen", "last_seen"
            ),
            [
                ("1_1", "current", DAY_1, DAY_2),
                ("1_2", None, DAY_2, DAY_2),
                ("1_3", "new", DAY_1, DAY_1),
            ],
        )


def test_merge_does_not_rewrite_files_of_other_tenants(spark, lake):
    master = customer_master(spark, lake)
    master.merge(build_customer_changes(spark, "silver", ("1", DAY_1, "A")))
    mtimes_before = get_file_mtimes(master.path)
    master.merge(
        build_customer_changes(spark, "silver", ("1", DAY_1, "B"), tenant="01")
    )
    assert mtimes_before.items() < get_file_mtimes(master.path).items()


def test_small_merges_are_compacted_without_rewriting_large_tenant(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MOST_PARTS", 2)
    monkeypatch.setattr(keyed_table, "FOLDERS", 4)
    master = customer_master(spark, lake)
    master.merge(
        build_customer_changes(
            spark, "silver", *((str(i), DAY_1, "old") for i in range(50))
        )
    )
    mtimes_before = get_file_mtimes(master.path)
    for i in range(4):
        master.merge(build_customer_changes(spark, "silver", (str(i), DAY_2, "new")))
    assert mtimes_before.items() < get_file_mtimes(master.path).items()
    assert len({Path(name).parent for name in master.read().inputFiles()}) == 2
    assert_rows_equal(master.read().groupBy("name").count(), [("old", 46), ("new", 4)])


def test_merge_is_atomic_and_can_be_retried_after_failure(spark, lake, monkeypatch):
    monkeypatch.setattr(keyed_table, "MOST_PARTS", 1)
    master = customer_master(spark, lake)
    master.merge(build_customer_changes(spark, "silver", ("1", DAY_1, "A")))

    def fail_after_data_write(*args, original_write=keyed_table.overwrite, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("a made-up crash")

    def fail_during_manifest_write(
        folder, name, text, original_write=HadoopFolder.write
    ):
        original_write(folder, name, text[:3])
        raise OSError("a made-up crash")

    failure_points = [
        (keyed_table, "overwrite", fail_after_data_write),
        (HadoopFolder, "write", fail_during_manifest_write),
    ]
    for failure_point in failure_points:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(*failure_point)
            master.merge(build_customer_changes(spark, "silver", ("2", DAY_1, "B")))
        assert_rows_equal(master.read().select("name"), zip("A"))
    customer_master(spark, lake).merge(
        build_customer_changes(spark, "silver", ("2", DAY_1, "B"))
    )
    assert_rows_equal(master.read().select("name"), zip("AB"))
