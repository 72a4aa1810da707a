"""Parse whole CSV files, one per row in the `content` column, into lines, records and columns.

Each record carries its file's header, so no shuffle is needed. The `multiline` argument lists
the entities whose quoted fields may contain line breaks; it requires an `entity` column.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    greatest,
    inline_outer,
    lit,
    posexplode_outer,
    sequence,
    struct,
    transform,
    when,
)

from shoplake.functions import csv
from shoplake.functions.values import with_pushdown_barrier

LINES_PER_BLOCK = 5_000


def describe_files(files: DataFrame, multiline: Collection[str] = ()) -> DataFrame:
    """Replace `content` with `columns` (null if there is no header) and `record_count`."""
    return (
        files.withColumn("lines", F.filter(_lines(multiline), csv.is_filled))
        .withColumns(
            {
                "columns": csv.column_names(get("lines", 0)),
                "record_count": greatest(F.size("lines") - 1, lit(0)).cast("bigint"),
            }
        )
        .drop("content", "lines")
    )


def explode_csv_lines(
    files: DataFrame, multiline: Collection[str] = (), **per_file_cols: Column
) -> DataFrame:
    """Explode `content` into one row per record, with `header`, `columns`, `line_no` and `line`.

    `line_no` is 1-based and counts the header and blank lines. The extra columns in
    `per_file_cols` may reference `columns`, and are computed once per file instead of per record.
    """
    return explode_line_blocks(
        _to_single_blocks(files, multiline).withColumns(per_file_cols)
    )


def split_into_line_blocks(
    files: DataFrame, multiline: Collection[str] = (), size: int = LINES_PER_BLOCK
) -> DataFrame:
    """Split files into blocks of lines, each with its file's `header` and `columns`.

    Blocks can be filtered by header before any line is parsed. Pass them to `explode_line_blocks`.
    """

    def build_block(offset: Column) -> Column:
        lines = F.slice("lines", offset + 1, size)
        return struct(offset.alias("skipped"), lines.alias("lines"))

    file_lines_df = _to_single_blocks(files, multiline)
    blocks = transform(sequence(lit(0), F.size("lines") - 1, lit(size)), build_block)
    return file_lines_df.select(
        *file_lines_df.drop("skipped", "lines").columns, inline_outer(blocks)
    )


def split_into_record_blocks(
    files: DataFrame, multiline: Collection[str], size: int
) -> DataFrame:
    """Split `content` into consecutive rows, each holding the `records` parsed from `size` lines.

    A record is an array of fields. Every row has the file's `columns` and the block's line offset,
    `skipped`. A file with no content still produces one row.
    """

    def is_record(line: Column, index: Column) -> Column:
        return (col("skipped") + index >= col("header_no")) & csv.is_filled(line)

    records = transform(F.filter("lines", is_record), csv.split_fields)
    blocks_df = split_into_line_blocks(files.fillna({"content": ""}), multiline, size)
    return blocks_df.withColumn("records", records).drop("lines", "header", "header_no")


def explode_line_blocks(blocks_df: DataFrame) -> DataFrame:
    """Explode the output of `split_into_line_blocks` into the same rows as `explode_csv_lines`."""
    # Use posexplode_outer so Spark doesn't split each file again just to check for an empty array.
    return (
        blocks_df.select("*", posexplode_outer("lines").alias("line_no", "line"))
        .withColumn("line_no", col("line_no").cast("bigint") + col("skipped") + 1)
        .filter((col("line_no") > col("header_no")) & csv.is_filled(col("line")))
        .drop("skipped", "lines", "header_no")
    )


def parse_csv_records(
    files: DataFrame, multiline: Collection[str] = (), **per_file_cols: Column
) -> DataFrame:
    """Return the output of `explode_csv_lines` with each line's parsed `fields` added."""
    lines_df = explode_csv_lines(files, multiline, **per_file_cols)
    return lines_df.withColumn("fields", csv.split_fields(col("line")))


def validate_records(lines_df: DataFrame) -> DataFrame:
    """Add each line's `fields` and the `reason` it is invalid for its header (null if valid)."""
    actual_count = F.size("fields")
    expected_count = F.size("columns")
    reason = (
        when(col("line") == col("header"), "repeated_header")
        .when(actual_count < expected_count, "too_few_fields")
        .when(actual_count > expected_count, "too_many_fields")
    )
    records_df = lines_df.withColumn("fields", csv.split_fields(col("line")))
    return records_df.withColumn("reason", with_pushdown_barrier(reason))


def field_positions(
    names: Sequence[str] | Column, columns: Column | str = "columns"
) -> Column:
    """Return the 0-based index of each of `names` in a file's `columns`, or -1 if it is missing.

    Pass the result to `parse_csv_records` as `positions`, then select `named_fields`.
    """
    names_array = names if isinstance(names, Column) else lit(list(names))
    return transform(
        names_array, lambda name: (array_position(columns, name) - 1).cast("int")
    )


def named_fields(names: Sequence[str]) -> list[Column]:
    """Return columns that extract a record's fields at the file's `positions`, aliased as `names`.

    A value is null if the field is empty, the record is too short or the file lacks the column.
    """
    return [
        expr(f"nullif(get(fields, positions[{index}]), '')").alias(name)
        for index, name in enumerate(names)
    ]


def read_columns(
    files: DataFrame,
    names: Sequence[str],
    keep: Sequence[str],
    multiline: Collection[str] = (),
) -> DataFrame:
    """Read files of any schema by column name, returning the `keep` columns, then fields `names`."""
    records_df = parse_csv_records(files, multiline, positions=field_positions(names))
    return records_df.select(*keep, *named_fields(names))


def _to_single_blocks(files: DataFrame, multiline: Collection[str]) -> DataFrame:
    return (
        files.withColumns({"skipped": lit(0), "lines": _lines(multiline)})
        .withColumn("header_no", csv.header_line_no(col("lines")))
        .withColumn("header", get("lines", col("header_no") - 1))
        .withColumn("columns", csv.column_names(col("header")))
        .drop("content")
    )


def _lines(multiline: Collection[str]) -> Column:
    lines = csv.split_lines(col("content"))
    if not multiline:
        return lines
    multiline_records = csv.split_lines(col("content"), multiline=True)
    return when(col("entity").isin(*multiline), multiline_records).otherwise(lines)
