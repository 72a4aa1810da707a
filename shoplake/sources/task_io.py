"""Low-level file I/O for executor tasks, since Spark has neither a ZIP codec nor a raw file sink.

Each task function maps an iterator of input rows to output rows. This module is serialized with
the tasks, so it must not import anything from this package. Executors only need PyArrow.
"""

from __future__ import annotations

import copy
import errno
import hashlib
import io
import itertools
import posixpath
import re
import shutil
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 2 << 20
ROW_OVERHEAD_BYTES = 1 << 10

# Files with an unsafe or invalid path are stored here, keyed by tenant and a hash of that path.
OVERFLOW_FOLDER = "bronze/_overflow"
OWNED_PATH = r"\Abronze/(?:raw/mobile_number=|_overflow/)?([0-9]+)/"
UNSAFE_PATH = re.compile(
    r"""
      (?:\A|/) \.{0,2} (?:/|\Z)    # empty and dot segments
    | \x00                         # read as the end of the name
    """,
    re.VERBOSE,
)
# Unexpected paths that would conflict with other files.
OBSTRUCTING_PATH = re.compile(
    rf"""
      \A bronze/raw (?:/.*=[0-9-]+)? \Z    # a file where a folder of backups belongs
    | \A bronze/raw/.*\.csv/               # a folder where a backup belongs
    | \A bronze/raw/_spark_metadata/       # Spark would take this for the list of all files
    | \A {OVERFLOW_FOLDER} (?:/|\Z)
    """,
    re.VERBOSE,
)
NAME_ERRORS = (errno.EEXIST, errno.EISDIR, errno.ENOTDIR, errno.ENAMETOOLONG)


class StorageError(Exception):
    """A read from storage failed. This does not imply that the data is corrupt."""


def format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def to_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pack rows into Arrow batches of bounded size."""
    batch, size_bytes = [], 0
    for row in rows:
        batch.append(row)
        size_bytes += ROW_OVERHEAD_BYTES + len(row.get("content") or "")
        if size_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def make_arrow_mapper(
    map_rows: Callable[[Iterator[dict]], Iterable[dict]], schema: pa.Schema
) -> Callable:
    """Wrap a function over row iterators for use with `mapInArrow`."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(
            map_rows(row for batch in batches for row in batch.to_pylist()), schema
        )

    return map_batches


class FileTree:
    """File access under a root directory, using relative paths that cannot escape it."""

    def __init__(self, root: str):
        scheme, authority, path = re.fullmatch(
            r"([^:]+):(?://([^/]*))?(.*)", root
        ).groups()
        if scheme == "file":
            self.system, bucket = fs.LocalFileSystem(), ""
        else:
            scheme = "s3" if scheme in ("s3a", "s3n") else scheme
            self.system, bucket = fs.FileSystem.from_uri(
                f"{scheme}://{authority or ''}/"
            )
        self.base = (bucket.rstrip("/") + path).rstrip("/")

    def list(self, folder: str, recursive: bool) -> Iterator[dict]:
        full_path = f"{self.base}/{folder}".rstrip("/")
        selector = fs.FileSelector(full_path, allow_not_found=True, recursive=recursive)
        for info in self.system.get_file_info(selector):
            if info.is_file or not recursive:
                yield {
                    "path": info.path[len(self.base) + 1 :],
                    "is_folder": not info.is_file,
                    "size_bytes": info.size,
                    "modified_at": info.mtime,
                }

    def names(self, folder: str) -> set[str]:
        return {
            posixpath.basename(entry["path"])
            for entry in self.list(folder, recursive=False)
        }

    def write(self, path: str, open_source: Callable[[], BinaryIO]) -> str:
        """Copy a stream to `path`, falling back to the overflow folder, and return the path used."""
        if not (UNSAFE_PATH.search(path) or OBSTRUCTING_PATH.search(path)):
            try:
                return self._copy(path, open_source)
            except OSError as error:
                if error.errno not in NAME_ERRORS:
                    raise
        return self._copy(_get_overflow_path(path), open_source)

    def locate(self, path: str) -> str:
        """Resolve `path` to the location where `write` stored the file."""
        overflow_path = _get_overflow_path(path)
        overflow_exists = self.system.get_file_info(
            f"{self.base}/{overflow_path}"
        ).is_file
        return overflow_path if overflow_exists or UNSAFE_PATH.search(path) else path

    def open(self, path: str) -> pa.NativeFile:
        return self.system.open_input_file(f"{self.base}/{path}")

    @contextmanager
    def create(self, path: str) -> Iterator[BinaryIO]:
        """Write to a staging file and rename it on success, so failed or retried tasks are safe."""
        folder = posixpath.dirname(f"{self.base}/{path}")
        staging_path = f"{folder}/.{uuid.uuid4().hex}.part"
        self.system.create_dir(folder)
        try:
            with self.system.open_output_stream(staging_path, None) as sink:
                yield sink
            self.publish(staging_path, path)
        except OSError:
            with suppress(OSError):
                self.system.delete_file(staging_path)
            raise

    def publish(self, unfinished: str, path: str) -> None:
        self.system.move(unfinished, f"{self.base}/{path}")

    def _copy(self, path: str, open_source: Callable[[], BinaryIO]) -> str:
        with open_source() as source, self.create(path) as sink:
            shutil.copyfileobj(source, sink, CHUNK_BYTES)
        return path


def _get_overflow_path(path: str) -> str:
    tenants = re.findall(OWNED_PATH, path)
    return "/".join(
        [OVERFLOW_FOLDER, *tenants, hashlib.sha256(path.encode()).hexdigest()]
    )


class _StorageReader(io.RawIOBase):
    """A file reader that raises `StorageError`, to distinguish I/O failures from decoder errors."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError(
                errno.EINVAL, "The position lies before the start of the file"
            )
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        num_bytes = min(len(buffer), self._size - self._position)
        try:
            data = (
                self._file.read_at(num_bytes, self._position) if num_bytes > 0 else b""
            )
        except OSError as error:
            raise StorageError(format_error(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def fingerprint(stream: BinaryIO) -> dict:
    digest, size_bytes = hashlib.sha256(), 0
    with stream:
        while chunk := stream.read(CHUNK_BYTES):
            digest.update(chunk)
            size_bytes += len(chunk)
    return {"size_bytes": size_bytes, "sha256": digest.hexdigest()}


def list_folders(root: str, rows: Iterator[dict], recursive: bool) -> Iterator[dict]:
    tree = FileTree(root)
    for row in rows:
        yield from tree.list(row["path"], recursive) if row["is_folder"] else [row]


def write_files(root: str, rows: Iterator[dict]) -> Iterator[dict]:
    tree = FileTree(root)
    for row in rows:
        tree.write(row["path"], lambda content=row["content"]: io.BytesIO(content))
        yield {"path": row["path"]}


def fingerprint_files(root: str, rows: Iterator[dict]) -> Iterator[dict]:
    tree = FileTree(root)
    for row in rows:
        stored_path = tree.locate(row["path"])
        yield row | {"stored_path": stored_path} | fingerprint(tree.open(stored_path))


def read_contents(root: str, rows: Iterator[dict]) -> Iterator[dict]:
    tree = FileTree(root)
    for row in rows:
        with tree.open(row["path"]) as file:
            yield row | {"content": file.read()}


def read_footers(root: str, rows: Iterator[dict]) -> Iterator[dict]:
    """Add each Parquet file's `row_count` and schema hash (`layout`), read from its footer."""
    tree = FileTree(root)
    for row in rows:
        with tree.open(row["path"]) as file:
            footer = pq.read_metadata(file)
        schema_hash = hashlib.sha256(
            footer.schema.to_arrow_schema().serialize()
        ).hexdigest()
        yield row | {"row_count": footer.num_rows, "layout": schema_hash}


def remove_folders(root: str, rows: Iterator[dict]) -> Iterator[dict]:
    tree = FileTree(root)
    for row in rows:
        if UNSAFE_PATH.search(row["path"]):
            raise ValueError(f"{row['path']!r} does not lie inside {root}")
        full_path = f"{tree.base}/{row['path']}"
        if tree.system.get_file_info(full_path).type == fs.FileType.Directory:
            tree.system.delete_dir(full_path)
        yield row


def _normalize_member_name(entry: zipfile.ZipInfo) -> str:
    return "/".join(
        part for part in entry.filename.split("/") if part not in ("", ".", "..")
    )


def _get_member_entries(archive: zipfile.ZipFile) -> dict[int, str]:
    """Map entry index to member name, skipping directories and keeping the last of any duplicates."""
    entries = enumerate(archive.infolist())
    index_by_name = {
        _normalize_member_name(entry): i
        for i, entry in entries
        if not entry.filename.endswith("/")
    }
    return {index: name for name, index in index_by_name.items()}


def _validate_archive(
    stream: BinaryIO, is_assigned: Callable[[zipfile.ZipInfo], bool]
) -> list[dict]:
    """Verify the checksums of the entries assigned to this task, and return their member metadata.

    A corrupt archive returns one row with an `error`. One with no members returns one empty row.
    """
    try:
        archive = zipfile.ZipFile(stream)
        members, rows = _get_member_entries(archive), []
        for index, entry in enumerate(archive.infolist()):
            if is_assigned(entry):
                entry_fingerprint = fingerprint(archive.open(entry))
                if index in members:
                    rows.append(
                        {
                            "entry_no": index,
                            "member": members[index],
                            **entry_fingerprint,
                        }
                    )
        return rows if members else [{}]
    except (StorageError, MemoryError):
        # These don't indicate corruption. Fail the task so that Spark retries it.
        raise
    except Exception as error:
        return [{"error": format_error(error)}]


def _describe_members(
    stream: BinaryIO, is_assigned: Callable[[zipfile.ZipInfo], bool], with_text: bool
) -> Iterator[dict]:
    """Yield the rows of `_validate_archive`, with decoded `content` for CSVs if `with_text` is set."""
    archive = None
    for member in _validate_archive(stream, is_assigned):
        text = None
        if with_text and member.get("member", "").endswith(".csv"):
            archive = archive or zipfile.ZipFile(stream)
            text = archive.read(archive.infolist()[member["entry_no"]]).decode(
                errors="replace"
            )
        yield member | {"content": text}


def index_contents(with_text: bool, rows: Iterator[dict]) -> Iterator[dict]:
    """List the members of archives passed as bytes in the `content` column."""
    for row in rows:
        stream = io.BytesIO(row.pop("content"))
        yield from (
            row | member
            for member in _describe_members(stream, lambda _: True, with_text)
        )


@contextmanager
def _open_archive(inbox: FileTree, row: dict) -> Iterator[BinaryIO]:
    """Open an archive directly from storage, fetching it in one request if it fits the buffer."""
    with inbox.open(row["archive"]) as file:
        source = pa.BufferReader(file.read()) if file.size() <= CHUNK_BYTES else file
        yield io.BufferedReader(_StorageReader(source), CHUNK_BYTES)


def index_slices(
    root: str, slice_bytes: int, with_text: bool, rows: Iterator[dict]
) -> Iterator[dict]:
    """List the members of archive files. Each input row covers entries starting in one byte range."""
    inbox = FileTree(root)
    for row in rows:
        if not row["archive"].lower().endswith(".zip"):
            yield row | {"error": "The name doesn't end in .zip"}
            continue

        def is_in_slice(entry: zipfile.ZipInfo, row: dict = row) -> bool:
            slice_index = max(entry.header_offset, 0) // slice_bytes
            return min(slice_index, row["slices"] - 1) == row["slice"]

        with _open_archive(inbox, row) as stream:
            yield from (
                row | member
                for member in _describe_members(stream, is_in_slice, with_text)
            )


def digest_slices(root: str, slice_bytes: int, rows: Iterator[dict]) -> Iterator[dict]:
    inbox = FileTree(root)
    for row in rows:
        with inbox.open(row["archive"]) as file:
            slice_stream = file.get_stream(row["slice"] * slice_bytes, slice_bytes)
            yield row | {"digest": fingerprint(slice_stream)["sha256"]}


def extract_members(
    inbox_root: str, lake_root: str, rows: Iterator[dict]
) -> Iterator[dict]:
    """Extract each member directly from its ZIP to its `path`. Rows must be sorted by archive."""
    inbox = FileTree(inbox_root)
    lake = FileTree(lake_root)
    for _, members in itertools.groupby(rows, key=lambda row: row["archive"]):
        first_member = next(members)
        with (
            _open_archive(inbox, first_member) as stream,
            zipfile.ZipFile(stream) as archive,
        ):
            for member in itertools.chain([first_member], members):
                entry = archive.infolist()[member["entry_no"]]
                stored_path = lake.write(
                    member["path"], lambda entry=entry: archive.open(entry)
                )
                yield {"path": member["path"], "stored_path": stored_path}


def strip_archives(root: str, rows: Iterator[dict]) -> Iterator[dict]:
    """Rewrite each archive without the entries that belong to the row's `tenants`."""
    inbox = FileTree(root)
    for row in rows:
        tenants = set(row["tenants"])
        with (
            _open_archive(inbox, row) as stream,
            zipfile.ZipFile(stream) as source_zip,
            inbox.create(row["archive"]) as sink,
            zipfile.ZipFile(sink, "w") as target_zip,
        ):
            target_zip.comment = source_zip.comment
            for entry in source_zip.infolist():
                tenant, separator, _ = _normalize_member_name(entry).partition("/")
                if tenant not in tenants or not (separator or entry.is_dir()):
                    with (
                        source_zip.open(entry) as source,
                        target_zip.open(copy.copy(entry), "w") as target,
                    ):
                        shutil.copyfileobj(source, target, CHUNK_BYTES)
        yield {"archive": row["archive"]}


def pack_archives(root: str, rows: Iterator[dict]) -> Iterator[dict]:
    """Stream lines into ZIP files. Rows must be sorted by `archive` and `member`."""
    tree = FileTree(root)
    for archive_name, archive_rows in itertools.groupby(
        rows, key=lambda row: row["archive"]
    ):
        with (
            tree.create(archive_name) as sink,
            zipfile.ZipFile(sink, "w", zipfile.ZIP_DEFLATED) as archive,
        ):
            for member_name, member_rows in itertools.groupby(
                archive_rows, key=lambda row: row["member"]
            ):
                member_stream = archive.open(member_name, "w", force_zip64=True)
                with io.TextIOWrapper(member_stream, "utf-8", newline="") as writer:
                    writer.writelines(f"{row['line']}\n" for row in member_rows)
        yield {"archive": archive_name}
