"""Parse and validate the paths of archive members and bronze files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    translate,
    when,
)

from shoplake.layout import DATE_COLUMN, RAW_PREFIX, TENANT_COLUMN

TENANT_PATH_PREFIX = f"{RAW_PREFIX}/{TENANT_COLUMN}="
CSV_EXTENSION = ".csv"

TENANT_NAME_PATTERN = r"\A[0-9]+\z"
# Day, month and year without separators. Day and month may have one digit. A two-digit day takes
# precedence, so 1122025 is parsed as 11 February 2025.
FOLDER_DATE_PATTERN = (
    r"\A(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])(1[0-2]|0[1-9]|[1-9])(?!0000)([0-9]{4})\z"
)
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
BRONZE_PATH_PATTERN = (
    rf"\A{TENANT_PATH_PREFIX}([0-9]+)/{DATE_COLUMN}=({ISO_DATE_PATTERN})/([^/]*)\.csv\z"
)


def segment(path: Column | str, index: int) -> Column:
    """Return the path segment at the 0-based `index`, or null if it is out of range."""
    return get(split(path, "/"), index)


def depth(path: Column | str) -> Column:
    return size(split(path, "/"))


def parse_folder_date(folder: Column) -> Column:
    """Parse the name of an archive's date folder, returning null if it is invalid."""
    year_first = translate(
        regexp_replace(folder, FOLDER_DATE_PATTERN, "$3-$2-$1"), " ", ""
    )
    return when(folder.rlike(FOLDER_DATE_PATTERN), year_first.try_cast("date"))


def validate_member_path(member_path: Column) -> Column:
    """Return `accepted` if the path matches TENANT/DATE/ENTITY.csv, else the first failed rule."""
    return (
        when(depth(member_path) != 3, "bad_depth")
        .when(~segment(member_path, 0).rlike(TENANT_NAME_PATTERN), "bad_tenant")
        .when(parse_folder_date(segment(member_path, 1)).isNull(), "bad_date")
        .when(~member_path.endswith(CSV_EXTENSION), "not_csv")
        .otherwise("accepted")
    )


def member_bronze_path(member_path: Column) -> Column:
    """Build the bronze destination path for an accepted archive member."""
    return concat(
        lit(TENANT_PATH_PREFIX),
        segment(member_path, 0),
        lit(f"/{DATE_COLUMN}="),
        parse_folder_date(segment(member_path, 1)).cast("string"),
        lit("/"),
        segment(member_path, 2),
    )


def parse_bronze_path(path: Column | str) -> dict[str, Column]:
    """Extract tenant, date and entity from a bronze path. The date is null for malformed paths."""
    return {
        TENANT_COLUMN: regexp_extract(path, BRONZE_PATH_PATTERN, 1),
        DATE_COLUMN: regexp_extract(path, BRONZE_PATH_PATTERN, 2).try_cast("date"),
        "entity": regexp_extract(path, BRONZE_PATH_PATTERN, 3),
    }


def skip_reason(path: Column, entities: Collection[str]) -> Column:
    """Return why the silver load skips a bronze path, or null for a known entity's valid path."""
    entry_date = regexp_extract(
        segment(path, 3), rf"\A{DATE_COLUMN}=({ISO_DATE_PATTERN})\z", 1
    ).try_cast("date")
    return (
        when(~path.startswith(TENANT_PATH_PREFIX), "outside_tenant_folders")
        .when(
            (depth(path) != 5) | ~segment(path, 3).startswith(f"{DATE_COLUMN}="),
            "bad_layout",
        )
        .when(~segment(path, 2).rlike(rf"\A{TENANT_COLUMN}=[0-9]+\z"), "bad_tenant")
        .when(entry_date.isNull(), "bad_date")
        .when(~path.endswith(CSV_EXTENSION), "not_csv")
        .when(
            ~segment(path, 4).isin([name + CSV_EXTENSION for name in entities]),
            "unknown_entity",
        )
    )
