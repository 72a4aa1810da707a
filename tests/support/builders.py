"""Builders for small test inputs. All names and phone numbers in the tests are synthetic."""

from __future__ import annotations

import io
import uuid
import warnings
import zipfile
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplake.layout import EXPECTED_COLUMNS, Lake
from shoplake.sources.tables import UPLOADS_SCHEMA

DAY_1, DAY_2, DAY_3 = (date(2025, 7, day) for day in (1, 2, 3))


def at(minutes: float) -> datetime:
    return datetime(2025, 7, 2, 23, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def create_lake(folder: Path, **settings: object) -> Lake:
    """Create a two-entity lake with isolated databases. The space in its path tests URI handling."""
    suffix = uuid.uuid4().hex
    defaults = {
        "entities": ("bills", "customers"),
        "curated": ("bills", "customers"),
        "gold_database": f"gold_{suffix}",
        "snapshot_database": f"snapshots_{suffix}",
    }
    return Lake(str(folder / "shop lake"), **defaults | settings)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def silver(spark: SparkSession, entity: str, rows: Iterable[dict]) -> DataFrame:
    """Build a silver DataFrame. Rows default to tenant 1 and `DAY_1`."""
    entity_ddl = ", ".join(f"{name} string" for name in EXPECTED_COLUMNS[entity])
    rows_with_defaults = (
        {"mobile_number": "1", "entry_date": DAY_1} | row for row in rows
    )
    return create_df(
        spark,
        f"{entity_ddl}, retailer_id string, entry_date date, mobile_number string",
        [row | {"retailer_id": row["mobile_number"]} for row in rows_with_defaults],
    )


def bronze_path(tenant: str, day: date | str, entity: str) -> str:
    return f"bronze/raw/mobile_number={tenant}/entry_date={day}/{entity}.csv"


def uploads(
    spark: SparkSession, files: Mapping[tuple[str, date, str], str]
) -> DataFrame:
    """Build an upload log with one upload per file. `files` is keyed by (tenant, day, entity)."""
    rows = [
        (n, bronze_path(*key), at(n), text)
        for n, (key, text) in enumerate(files.items())
    ]
    return create_df(spark, UPLOADS_SCHEMA, rows)


def write_bronze_files(
    lake: Lake, files: Mapping[tuple[str, date, str], str | bytes]
) -> None:
    for key, content in files.items():
        path = Path(lake.path(bronze_path(*key)))
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())


def build_zip(
    entries: Mapping[str, str | bytes] | list[tuple[str, str | bytes]],
) -> bytes:
    """Build an uncompressed ZIP archive. Pass a list of entries to allow duplicate names."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings():
        warnings.simplefilter("ignore")
        for name, data in entries.items() if isinstance(entries, Mapping) else entries:
            archive.writestr(zipfile.ZipInfo(name), data)
    return buffer.getvalue()


def write_archive(inbox: Path, archive_id: int, minutes: int, content: bytes) -> None:
    inbox.mkdir(exist_ok=True)
    micros = int(at(minutes).timestamp()) * 1_000_000
    (inbox / f"archive_{archive_id}_at_{micros}.zip").write_bytes(content)


def get_file_mtimes(folder: str | Path, pattern: str = "*.parquet") -> dict[str, int]:
    """Map the relative path of each matching file under `folder` to its modification time."""
    files = (path for path in Path(folder).rglob(pattern) if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}
