"""Tests for archive reports and landing replays against a pure-Python reference."""

from collections import defaultdict

import pytest

from shoplake.layout import CURATED_ENTITIES, BUSINESS_KEY_COLUMNS
from shoplake.plans import replays
from shoplake.reports import archives
from tests.support import plain
from tests.support.compare import assert_rows_equal


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def test_member_routing(spark, data_dir):
    assert_rows_equal(
        archives.archive_member_routing(spark, data_dir),
        [
            (m.archive_id, m.name, m.verdict, m.path, len(m.data))
            for m in plain.members(data_dir)
        ],
    )


def test_csv_lines(spark, data_dir):
    expected = []
    for member in plain.members(data_dir):
        lines = (
            plain.split_numbered_records(member.data.decode(errors="replace"))
            if member.path
            else []
        )
        for line_number, line in lines[1:]:
            expected.append(
                (member.archive_id, member.name, line_number, lines[0][1], line)
            )
    assert_rows_equal(archives.archive_csv_lines(spark, data_dir), expected)


def test_folder_dates(spark, data_dir):
    tenants_by_folder = defaultdict(list)
    for member in plain.members(data_dir):
        tenant, *subpath = member.segments
        if len(subpath) >= 2 and tenant.isascii() and tenant.isdigit():
            tenants_by_folder[subpath[0]].append(tenant)
    expected = []
    for folder, tenants in tenants_by_folder.items():
        day = plain.folder_date(folder)
        is_standard = bool(day) and len(folder) == 8 and folder.isdigit()
        expected.append(
            (folder, day and str(day), is_standard, len(tenants), len(set(tenants)))
        )
    assert_rows_equal(archives.backup_folder_dates(spark, data_dir), expected)


def test_superseded_members(spark, data_dir):
    assert_rows_equal(
        archives.superseded_members(spark, data_dir),
        [
            (
                old.archive_id,
                old.name,
                *old.key,
                latest.archive_id,
                latest.name,
                old.data == latest.data,
            )
            for *superseded, latest in plain.group_members_by_path(data_dir).values()
            for old in superseded
        ],
    )


def test_integrity_report(spark, data_dir):
    expected, first_id_by_content = [], {}
    archive_rows = plain.table(data_dir, "backup_archives")
    for archive in sorted(
        archive_rows, key=lambda row: (row["received_at"], row["archive_id"])
    ):
        content, members = archive["content"], plain.extract_members(archive)
        status = "unreadable" if members is None else "ok" if members else "empty"
        sizes = [len(member.data) for member in members or ()]
        tenants = [member.segments[0] for member in members or () if member.path]
        counts = (len(content), len(sizes), len(tenants), len(set(tenants)), sum(sizes))
        expected.append(
            (archive["archive_id"], status, *counts, first_id_by_content.get(content))
        )
        first_id_by_content.setdefault(content, archive["archive_id"])
    assert_rows_equal(archives.archive_integrity_report(spark, data_dir), expected)


def test_bronze_reconciliation(spark, data_dir):
    upload_log = plain.table(data_dir, "bronze_uploads")
    latest_uploads = {
        upload["path"]: (upload["upload_id"], upload["content"].encode())
        for upload in sorted(
            upload_log, key=lambda row: (row["uploaded_at"], row["upload_id"])
        )
    }
    expected = []
    for path, (*_, latest) in plain.group_members_by_path(data_dir).items():
        outcome = (None, None, "new")
        if path in latest_uploads:
            upload_id, data = latest_uploads[path]
            outcome = (
                upload_id,
                len(data),
                "identical" if data == latest.data else "changed",
            )
        expected.append((path, latest.archive_id, len(latest.data), *outcome))
    assert_rows_equal(archives.archive_bronze_reconciliation(spark, data_dir), expected)


def test_raw_landing(spark, data_dir):
    latest_by_path = {
        f"bronze/{member.name}": member for member in sorted(plain.members(data_dir))
    }
    assert_rows_equal(
        replays.archive_raw_landing(spark, data_dir),
        [
            (path, m.archive_id, len(m.data), m.sha256)
            for path, m in latest_by_path.items()
        ],
    )


def test_validated_landing(spark, data_dir):
    assert_rows_equal(
        replays.archive_to_bronze(spark, data_dir),
        [
            (
                path,
                *latest.key,
                latest.archive_id,
                latest.name,
                len(latest.data),
                latest.sha256,
            )
            for path, (*_, latest) in plain.group_members_by_path(data_dir).items()
        ],
    )


def test_quarantine(spark, data_dirs):
    expected = []
    for archive in plain.table(data_dirs["odd"], "backup_archives"):
        members = plain.extract_members(archive)
        if not members:
            reason = "unreadable_archive" if members is None else "empty_archive"
            expected.append((archive["archive_id"], None, reason))
        expected += [
            (m.archive_id, m.name, m.verdict) for m in members or () if not m.path
        ]
    quarantine_df = replays.archive_quarantine(spark, data_dirs["odd"])
    assert_rows_equal(quarantine_df.select("archive_id", "member", "reason"), expected)


def test_archive_to_snapshot_end_to_end(spark, data_dir):
    expected = []
    for *_, latest in plain.group_members_by_path(data_dir).values():
        tenant, day, entity = latest.key
        lines = [
            line
            for _, line in plain.split_numbered_records(
                latest.data.decode(errors="replace")
            )
        ]
        if entity in CURATED_ENTITIES and len(lines) > 1:
            header = plain.fields(lines[0].lower())
            columns = [name if header.count(name) == 1 else None for name in header]
            records = [dict(zip(columns, plain.fields(line))) for line in lines[1:]]
            distinct_counts = [
                len({row.get(name) for row in records} - {None, ""})
                for name in BUSINESS_KEY_COLUMNS
            ]
            expected.append((entity, tenant, day, len(records), *distinct_counts))
    assert_rows_equal(replays.backup_to_snapshot(spark, data_dir), expected)
