"""Tests for the CLI commands, using a shared lake loaded from an archive folder."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoplake.cli import main
from shoplake.sources.tables import UPLOADS_SCHEMA
from tests.support.builders import (
    DAY_1,
    at,
    bronze_path,
    create_df,
    write_archive,
    get_file_mtimes,
    build_zip,
)

BACKUP_FILES = {
    "0987/01072025/bills.csv": "bill_id,customer_id,bill_date,total\n1,7,2025-06-30,40\n",
    "0987/01072025/bill_items.csv": "bill_id,product_id,amount\n1,3,40\n",
    "0987/01072025/customers.csv": "customer_id,name\n7,A\n",
    "0987/yesterday/bills.csv": "",
}


def write_lake_config(folder, **settings):
    databases = {
        "gold_database": f"{folder.name}_gold",
        "snapshot_database": folder.name,
    }
    (folder / "config").mkdir()
    (folder / "config/lake.json").write_text(json.dumps(databases | settings))
    return str(folder)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    inbox = tmp_path_factory.mktemp("inbox")
    write_archive(inbox, 1, 0, build_zip(BACKUP_FILES))
    write_archive(inbox, 2, 0, b"")
    settings = {"archive_folder": str(inbox), "curated": ["bills", "products"]}
    root = write_lake_config(tmp_path_factory.mktemp("lake"), **settings)
    assert main(["run", root]) == 0
    return root


@pytest.fixture
def result_of(tmp_path_factory):
    def run_and_collect(*args, columns):
        output = tmp_path_factory.mktemp("output") / "rows"
        assert main([*args, "--output", str(output)]) == 0
        rows = pq.read_table(output, columns=columns.split()).to_pylist()
        return sorted(tuple(row.values()) for row in rows)

    return run_and_collect


def test_run_writes_audit_records_for_every_stage(root, result_of):
    assert result_of("show", root, "runs", columns="stage table_name row_count") == [
        ("bronze", "archives", 3),
        ("gold", "bills", 1),
        ("gold", "products", 0),
        ("silver", "bill_items", 1),
        ("silver", "bills", 1),
        ("silver", "customers", 1),
        ("snapshot", "bills", 1),
        ("snapshot", "products", 0),
    ]
    reasons = result_of("show", root, "quarantine", columns="reason")
    assert reasons == [("bad_date",), ("unreadable_archive",)]
    assert main(["verify", root]) == 0


def test_extract(root, result_of):
    command = ["extract", root, "bills", "0987", "2025-07-01", "2025-07-31"]
    assert result_of(*command, columns="global_bill_id") == [("0987_1",)]


def test_maintenance_commands_leave_healthy_tables_unchanged(root, result_of):
    mtimes_before = get_file_mtimes(root)
    assert main(["compact", root, "bills"]) == 0
    assert main(["retry", root]) == 0
    assert main(["roll-back", root, "bills"]) == 1
    assert get_file_mtimes(root) == mtimes_before
    assert result_of("retention", root, columns="path") == []


def test_restore_exports_tenant_data_and_erasure_plan_is_dry_run(
    root, result_of, tmp_path
):
    mtimes_before = get_file_mtimes(root, "*.csv")
    assert main(["restore", root, str(tmp_path), "--tenants", "0987", "987"]) == 0
    assert list(get_file_mtimes(tmp_path, "*")) == ["0987.zip"]
    zones = {
        zone for (zone,) in result_of("erasure-plan", root, "0987", columns="zone")
    }
    assert zones == {"archives", "bronze", "silver", "gold", "snapshots"}
    assert main(["expired-snapshots", root]) == 0
    assert get_file_mtimes(root, "*.csv") == mtimes_before


def test_queries_tolerate_missing_columns_and_entities(root, result_of):
    assert result_of("query", root, "files_per_tenant", columns="file_count") == [(3,)]
    assert result_of("query", root, "customer_purchase_summary", columns="spend") == [
        (40,)
    ]
    assert result_of("query", root, "credit_ageing", columns="paid") == []


def test_archive_reports_read_from_inbox(root, result_of):
    report = result_of(
        "query", root, "archive_integrity_report", columns="archive_id status"
    )
    assert report == [(1, "ok"), (2, "unreadable")]


def test_marts_are_written_to_gold(spark, root, tmp_path):
    (tmp_path / "silver").symlink_to(Path(root, "silver"))
    assert main(["marts", str(tmp_path)]) == 0
    assert spark.read.parquet(f"{tmp_path}/gold/sales").first().customer_name == "A"
    for table in ("gold/typed_bills", "gold/customer_master"):
        assert spark.read.parquet(f"{tmp_path}/{table}").count() == 1


def test_verify_fails_while_streamed_backups_are_unpublished(spark, tmp_path, capsys):
    root = write_lake_config(tmp_path, curated=["bills"])
    source = str(tmp_path / "deliveries")
    upload = (1, bronze_path("1", DAY_1, "bills"), at(0), "bill_id\n1\n")
    create_df(spark, UPLOADS_SCHEMA, [upload]).write.parquet(source)
    assert main(["stream", root, "silver", source]) == 0
    assert main(["verify", root]) == 1
    assert "1 backups differ" in capsys.readouterr().err


def test_failed_stage_returns_nonzero_exit_code(spark, tmp_path, capsys):
    args = ["--stages", "bronze", "--archives", str(tmp_path / "nowhere")]
    assert main(["run", str(tmp_path), *args]) == 1
    assert "no archive folder" in capsys.readouterr().err


def test_rejects_unknown_config_key(spark, tmp_path, capsys):
    assert main(["run", write_lake_config(tmp_path, curatd=["bills"])]) == 1
    assert "curatd" in capsys.readouterr().err


def test_list_prints_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert "revenue_rollup: Revenue by shop and month" in capsys.readouterr().out
