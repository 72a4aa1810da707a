"""Tests for the bronze stage against a real filesystem."""

import io
import random
import shutil
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from shoplake.reports import archives as archive_reports
from shoplake.sources import task_io
from shoplake.sources.archives import Inbox
from tests.support.builders import (
    write_archive,
    build_zip,
)
from tests.support.compare import assert_rows_equal, collect_rows


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def build_corrupt_archive(padding_bytes):
    """Build a deliberately corrupted archive that makes the decompressor raise a plain `OSError`."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("2/01072025/bills.csv", "id\n1\n", zipfile.ZIP_BZIP2)
        archive.writestr(
            "2/01072025/photo.jpg", random.Random(0).randbytes(padding_bytes)
        )
    return buffer.getvalue().replace(b"BZh9", b"XZh9", 1)


def test_storage_error_fails_task_and_is_not_treated_as_corruption(inbox, monkeypatch):
    class FailingReader(pa.BufferReader):
        def read_at(self, *_):
            raise OSError("a made-up timeout")

    monkeypatch.setattr(
        task_io.FileTree,
        "open",
        lambda *_: FailingReader(build_corrupt_archive(3 << 20)),
    )
    slices = iter([{"archive": "a.zip", "slice": 0, "slices": 1}])
    with pytest.raises(task_io.StorageError):
        list(task_io.index_slices(f"file:{inbox}", 1 << 30, False, slices))


@pytest.mark.parametrize("name", ["member_routes", "member_lines", "archive_health"])
def test_reports_return_same_rows_when_archives_are_split_across_tasks(
    spark, inbox, name
):
    content = build_zip(
        {f"{shop}/01072025/bills.csv": f"id\n{shop}\n" for shop in range(30)}
    )
    for index, archive_bytes in enumerate(
        [content, content, content[:-9], build_zip({}), b""]
    ):
        write_archive(inbox, index, index, archive_bytes)
    report = getattr(archive_reports, name)
    sliced_inbox = Inbox(spark, str(inbox), slice_bytes=500)
    assert_rows_equal(
        report(sliced_inbox), collect_rows(report(sliced_inbox.as_table()))
    )
