"""Tests for tenant data export and erasure of offboarded tenants."""

import re
import zipfile
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from shoplake.layout import CURATED_ENTITIES, EXPECTED_COLUMNS
from shoplake.plans import replays
from shoplake.plans.restore import export_backups, read_exported_members
from shoplake.sources.partitioned import read_backups
from tests.support import plain
from tests.support.builders import DAY_1, create_df, silver
from tests.support.compare import assert_rows_equal


def test_export_preserves_blank_rows_in_single_column_table(spark, tmp_path):
    rows = [("1", DAY_1, value) for value in (None, "", " ", "a\r\nb")]
    df = create_df(spark, "mobile_number string, entry_date date, note string", rows)
    export_backups(spark, {"news": df}, str(tmp_path))
    members_df = read_exported_members(spark, str(tmp_path)).drop("size_bytes")
    assert_rows_equal(members_df, [("1", "1/01072025/news.csv", "note", 4, 2, 5)])


@pytest.mark.parametrize("export", ["odd", "sf0.001"])
def test_exports_latest_backups_without_data_loss(spark, data_dirs, export):
    expected = []
    for entity, columns in EXPECTED_COLUMNS.items():
        silver_rows = plain.table(data_dirs[export], f"silver_{entity}")
        header = ",".join(columns).replace("src_mobile_number", "mobile_number")
        backup_keys = [(row["mobile_number"], row["entry_date"]) for row in silver_rows]
        for tenant, day in dict(sorted(backup_keys)).items():
            rows = [
                row
                for row, key in zip(silver_rows, backup_keys)
                if key == (tenant, day)
            ]
            values = [row[column] for row in rows for column in columns if row[column]]
            member = f"{tenant}/{day:%d%m%Y}/{entity}.csv"
            expected.append(
                (tenant, member, header, len(rows), len(values), len("".join(values)))
            )
    assert_rows_equal(
        replays.shop_backup_restore(spark, data_dirs[export]).drop("size_bytes"),
        expected,
    )


def test_erasure_replay_reports_before_and_after_counts_per_store(spark, data_dirs):
    data_dir = data_dirs["odd"]
    counts_before = Counter()
    for member in plain.members(data_dir):
        counts_before.update(
            ("archives", tenant) for tenant in re.findall(r"^([0-9]+)/", member.name)
        )
    for path in {upload["path"] for upload in plain.table(data_dir, "bronze_uploads")}:
        tenants = re.findall(r"^bronze/(?:raw/mobile_number=)?([0-9]+)/", path)
        counts_before.update(("bronze", tenant) for tenant in tenants)
    for table in CURATED_ENTITIES:
        for row in plain.table(data_dir, f"silver_{table}"):
            zones = ("silver", "gold", "snapshot")
            counts_before.update(
                (f"{zone}.{table}", row["mobile_number"]) for zone in zones
            )
    assert_rows_equal(
        replays.tenant_erasure(spark, data_dir),
        [
            (*key, key[1][0] == "0", n, 0 if key[1][0] == "0" else n)
            for key, n in counts_before.items()
        ],
    )
