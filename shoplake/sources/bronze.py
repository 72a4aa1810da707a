"""The bronze layer: one raw CSV file per tenant, day and entity, exactly as the shop sent it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    substring_index,
    when,
    xxhash64,
)

from shoplake.functions import csv
from shoplake.functions.paths import CSV_EXTENSION
from shoplake.layout import BRONZE_PREFIX, FILE_KEY, RAW_PREFIX, Lake
from shoplake.operators.joins import broadcast_if_small, lookup
from shoplake.operators.records import parse_csv_records
from shoplake.operators.uploads import (
    get_latest_uploads_with_content,
    filter_valid_paths,
)
from shoplake.scratch import materialize
from shoplake.session import job_settings
from shoplake.sources import files
from shoplake.sources.fetching import fetch_texts
from shoplake.sources.folders import HadoopFolder

# The segments of the raw prefix, plus one each for tenant, day and file name.
PATH_SEGMENTS = len(RAW_PREFIX.split("/")) + 3


def restore_bronze(uploads_df: DataFrame, lake: Lake) -> int:
    """Rebuild the bronze layer from its upload log, and return the number of files written."""
    bronze_uploads_df = uploads_df.filter(col("path").startswith(f"{BRONZE_PREFIX}/"))
    with job_settings(uploads_df.sparkSession):
        return files.write_files(
            get_latest_uploads_with_content(bronze_uploads_df), lake.root
        )


def list_bronze_files(
    spark: SparkSession, lake: Lake, paths_df: DataFrame | None = None
) -> DataFrame:
    """List all bronze files, including empty and unexpected ones, relative to the lake root.

    If `paths_df` is given, only the parent folders of the files in its `path` column are listed.
    """
    if paths_df is not None:
        folders_df = paths_df.select(
            regexp_replace("path", r"/[^/]*\z", "").alias("path")
        )
        return files.list_files(spark, lake.root, folders_df.distinct())
    listing_df = files.list_files(spark, lake.path(RAW_PREFIX))
    return listing_df.withColumn("path", _to_lake_path(col("path")))


def read_bronze_as_uploads(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the current bronze files as an upload log, with one upload per file."""
    return files.read_files(spark, lake.path(RAW_PREFIX)).select(
        xxhash64("path").alias("upload_id"),
        _to_lake_path(col("path")),
        col("modified_at").alias("uploaded_at"),
        col("content").cast("string"),
        "size_bytes",
    )


def is_large(lake: Lake, entity: Column, size_bytes: Column) -> Column:
    """Return whether a file should be split across tasks.

    Multiline files are not splittable: record boundaries can only be found from the file's start.
    """
    return ~entity.isin(list(lake.multiline_entities)) & (
        size_bytes > lake.whole_file_bytes
    )


class BronzeReader:
    """Reads the CSV files of all entities in the lake, parsing each with its own header.

    Most files are read whole, so the header and records are in the same row. Large files are read
    with `LargeCsvReader`. Both use the same parsing expressions.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        self._multiline = lake.multiline_entities
        folder = HadoopFolder(spark, lake.path(RAW_PREFIX))
        folder.create()
        with job_settings(spark):
            binary_files_df = spark.read.load(
                folder.uri, "binaryFile", recursiveFileLookup=True
            )
        file_name = col("_metadata.file_name")
        entity_files_df = binary_files_df.filter(
            file_name.isin([entity + CSV_EXTENSION for entity in lake.entities])
        )
        file_size = col("_metadata.file_size")
        should_split = is_large(
            lake, substring_index(file_name, CSV_EXTENSION, 1), file_size
        )
        path = _to_lake_path(folder.relative(col("_metadata.file_path")))
        content = col("content").cast("string")
        self._whole = filter_valid_paths(
            entity_files_df.filter(~should_split).select(path, content)
        )
        # Safe to collect: these paths are a small subset of the file index already on the driver.
        large_files = (
            filter_valid_paths(entity_files_df.filter(should_split).select(path))
            .select("path")
            .collect()
        )
        self._large = (
            LargeCsvReader(spark, lake, [row.path for row in large_files])
            if large_files
            else None
        )

    def records(self, **per_file_columns: Column) -> DataFrame:
        """Return each record's `entity`, tenant, day and `fields`.

        See `explode_csv_lines` for how `per_file_columns` are evaluated.
        """
        parsed_df = parse_csv_records(self._whole, self._multiline, **per_file_columns)
        records_df = parsed_df.select(*FILE_KEY, "fields", *per_file_columns)
        return (
            records_df.union(self._large.records(**per_file_columns))
            if self._large
            else records_df
        )


class LargeCsvReader:
    """Reads large CSV files with Spark's text source, which splits them across tasks.

    Headers are fetched up front and joined to the lines.
    """

    def __init__(self, spark: SparkSession, lake: Lake, paths: Sequence[str]):
        root = HadoopFolder(spark, lake.root)
        line = col("line")
        with job_settings(spark):
            text_df = spark.read.text([f"{root.uri}/{path}" for path in paths])
        relative_path = substring_index("_metadata.file_path", "/", -PATH_SEGMENTS)
        self._lines = text_df.select(files.decoded(relative_path), "value").toDF(
            "path", "line"
        )

        paths_df = spark.createDataFrame(zip(paths), ["path"]).withColumn(
            "is_large", lit(True)
        )
        first_line = get(csv.non_blank_lines(col("content")), 0)
        header = when(isnull("error"), first_line).otherwise(raise_error(col("error")))
        headers_df = broadcast_if_small(
            fetch_texts(paths_df, lake).select("path", header.alias("header"))
        )
        counts_df = (
            lookup(self._lines, headers_df, ["path"], "inner")
            .filter(csv.is_filled(line))
            .groupBy("path")
            .agg(
                (count("*") - 1).alias("record_count"),
                (count_if(line == col("header")) - 1).cast("int").alias("repeats"),
            )
        )
        self._files = materialize(
            filter_valid_paths(counts_df.join(headers_df, "path"))
        )

    def record_counts(self) -> dict[str, int]:
        """Return the record count of each non-blank file, keyed by path."""
        return dict(self._files.select("path", "record_count").collect())

    def records(self, **per_file_columns: Column) -> DataFrame:
        """Return records in the same schema as `BronzeReader.records`."""
        line = col("line")
        files_df = self._files.withColumn("columns", csv.column_names(col("header")))
        metadata_df = broadcast_if_small(files_df.withColumns(per_file_columns))
        # Tasks can't tell the header from its duplicates, so drop all and add the duplicates back.
        non_header_df = lookup(self._lines, metadata_df, ["path"], "inner").filter(
            line != col("header")
        )
        duplicate_headers_df = metadata_df.withColumn(
            "line", explode(array_repeat("header", "repeats"))
        )
        lines_df = non_header_df.filter(csv.is_filled(line)).unionByName(
            duplicate_headers_df
        )
        return lines_df.select(
            *FILE_KEY, csv.split_fields(line).alias("fields"), *per_file_columns
        )


def _to_lake_path(relative_path: Column) -> Column:
    return concat(lit(f"{RAW_PREFIX}/"), relative_path).alias("path")
