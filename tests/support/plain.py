"""Pure-Python reference implementations of the CSV dialect and the archive rules."""

from __future__ import annotations

import hashlib
import io
import re
import zipfile
import zlib
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime

import pyarrow.parquet as pq

from tests.support.builders import bronze_path


def fields(line: str) -> list[str]:
    values, position = [], 0
    while position <= len(line):
        value, position = _parse_field(line, position)
        values.append(value)
        position += 1
    return values


def _parse_field(line: str, start: int) -> tuple[str, int]:
    """Parse the field that begins at `start` and return its value and end position."""
    position = start
    value = ""
    is_valid_quoted = line.startswith('"', start)
    if is_valid_quoted:
        position += 1
        while position < len(line):
            lookahead = line[position : position + 2]
            if lookahead == '""':
                position, is_valid_quoted = position + 2, False
            elif lookahead in ('\\"', "\\\\"):
                position = position + 2
                value = value + lookahead[1]
            elif lookahead[0] == '"':
                position += 1
                break
            else:
                position = position + 1
                value = value + lookahead[0]
    end = (line + ",").index(",", position)
    return (value if is_valid_quoted and end == position else line[start:end]), end


def split_numbered_records(text: str) -> list[tuple[int, str]]:
    """Return (line number, line) for the header and each record, skipping blank lines."""
    lines = (
        text.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .split("\n")
    )
    return [
        (line_number, line)
        for line_number, line in enumerate(lines, 1)
        if line.strip(" \t")
    ]


def folder_date(folder: str) -> date | None:
    try:
        return datetime.strptime(folder, "%d%m%Y").date() if folder.isascii() else None
    except ValueError:
        return None


@dataclass(frozen=True, order=True)
class ArchiveMember:
    """A file in an archive. Among duplicates, the member that sorts last takes precedence."""

    received_at: datetime
    archive_id: int
    name: str
    data: bytes

    @property
    def segments(self) -> list[str]:
        return self.name.split("/")

    @property
    def verdict(self) -> str:
        if len(self.segments) != 3:
            return "bad_depth"
        if not re.fullmatch("[0-9]+", self.segments[0]):
            return "bad_tenant"
        if not folder_date(self.segments[1]):
            return "bad_date"
        return "accepted" if self.name.endswith(".csv") else "not_csv"

    @property
    def key(self) -> tuple[str, date, str]:
        tenant, folder, file_name = self.segments
        return tenant, folder_date(folder), file_name.removesuffix(".csv")

    @property
    def path(self) -> str | None:
        return bronze_path(*self.key) if self.verdict == "accepted" else None

    @property
    def sha256(self) -> str:
        return hashlib.sha256(self.data).hexdigest()


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def extract_members(archive: dict) -> list[ArchiveMember] | None:
    """Return the archive's members, or None if it is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(archive["content"])) as zip_file:
            entries = [
                (entry.filename, zip_file.read(entry)) for entry in zip_file.infolist()
            ]
    except (zipfile.BadZipFile, zlib.error, EOFError, ValueError):
        return None
    files = {
        "/".join(
            part for part in name.split("/") if part.strip(".") or len(part) > 2
        ): data
        for name, data in entries
        if not name.endswith("/")
    }
    return [
        ArchiveMember(archive["received_at"], archive["archive_id"], *file)
        for file in files.items()
    ]


def members(data_dir: str) -> list[ArchiveMember]:
    return [
        member
        for archive in table(data_dir, "backup_archives")
        for member in extract_members(archive) or ()
    ]


def group_members_by_path(data_dir: str) -> dict[str, list[ArchiveMember]]:
    """Group accepted members by bronze path, with the latest member last in each group."""
    members_by_path = defaultdict(list)
    for member in sorted(members(data_dir)):
        if member.path:
            members_by_path[member.path].append(member)
    return members_by_path
