"""List, read, write and checksum plain files on the executors.

The `path` column is always relative to the `root` folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplake.operators.balance import repartition_for_parallelism
from shoplake.session import job_settings, scoped_settings
from shoplake.sources import task_io
from shoplake.sources.folders import HadoopFolder

cloudpickle.register_pickle_by_value(task_io)

LISTING_SCHEMA = (
    "path string, is_folder boolean, size_bytes bigint, modified_at timestamp"
)
# By default, file streams skip files that are more than a week older than the newest one.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
# Paths that Spark's file sources treat as hidden, or that Hadoop can't open.
HIDDEN_PATH_PATTERN = r"(?:\A|/)[_.]|\._COPYING_(?:/|\z)|[\\:]"


def run_on_partitions(
    df: DataFrame, partition_fn: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply a `task_io` function to each partition of `df`."""
    output_schema = StructType.fromDDL(schema).toNullable()
    return df.mapInArrow(
        task_io.make_arrow_mapper(partition_fn, to_arrow_schema(output_schema)),
        output_schema,
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few megabytes, for jobs whose rows contain whole files.

    By default Spark sends up to 10,000 rows per batch, and a Python worker holds several copies.
    """
    batch_settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(task_io.BATCH_BYTES)
    }
    return scoped_settings(spark, batch_settings)


def list_files(
    spark: SparkSession, root: str, folders_df: DataFrame | None = None
) -> DataFrame:
    """List `path`, `size_bytes` and `modified_at` of all files under `root`, or in `folders_df`.

    Spark's file sources skip empty files, but audits must distinguish them from missing ones. The
    folders (by default the children of `root`) are distributed to executors and listed recursively.
    """
    if folders_df is None:
        children_df = list_children(spark, root)
    else:
        children_df = folders_df.selectExpr("path", "true AS is_folder")
    list_fn = partial(
        task_io.list_folders, HadoopFolder(spark, root).uri, recursive=True
    )
    return run_on_partitions(
        repartition_for_parallelism(children_df, "path"), list_fn, LISTING_SCHEMA
    ).drop("is_folder")


def list_children(spark: SparkSession, root: str, subfolder: str = "") -> DataFrame:
    """List the files and folders directly in `root`, or in the given `subfolder` of it."""
    parent_df = spark.range(1, numPartitions=1).select(lit(subfolder), lit(True))
    list_fn = partial(
        task_io.list_folders, HadoopFolder(spark, root).uri, recursive=False
    )
    return run_on_partitions(
        parent_df.toDF("path", "is_folder"), list_fn, LISTING_SCHEMA
    )


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Like `list_files`, but with each file's `content`. Spark limits a single value to 2 GB.

    Empty and hidden files, which the `binaryFile` source skips, are read directly by tasks.
    """
    folder = HadoopFolder(spark, root)
    is_hidden = col("path").rlike(HIDDEN_PATH_PATTERN)
    with job_settings(spark):
        binary_files_df = spark.read.load(
            folder.uri, "binaryFile", recursiveFileLookup=True
        )
    skipped_df = list_files(spark, root).where(is_hidden | (col("size_bytes") == 0))
    read_fn = partial(task_io.read_contents, folder.uri)
    fetched_df = run_on_partitions(
        skipped_df, read_fn, f"{skipped_df.schema.toDDL()}, content binary"
    )
    return (
        to_file_listing(binary_files_df, folder)
        .where(~is_hidden)
        .unionByName(fetched_df)
    )


def to_file_listing(binary_files_df: DataFrame, root: HadoopFolder) -> DataFrame:
    """Convert rows from Spark's `binaryFile` source to the schema of `read_files`.

    The path is derived from file metadata, so filters on it prune files without opening them.
    """
    path = decoded(root.relative(col("_metadata.file_path")))
    return binary_files_df.withColumn("path", path).withColumnsRenamed(
        {"length": "size_bytes", "modificationTime": "modified_at"}
    )


def decoded(uri_part: Column) -> Column:
    """Percent-decode part of a URI."""
    unescaped = url_decode(replace(uri_part, lit("+"), lit("%2B")))
    return when(uri_part.contains("%"), unescaped).otherwise(uri_part)


def write_files(files_df: DataFrame, root: str) -> int:
    """Write each `content` to its `path`, byte for byte, and return the number of files."""
    write_fn = partial(
        task_io.write_files, HadoopFolder(files_df.sparkSession, root).uri
    )
    contents_df = files_df.select("path", col("content").cast("binary"))
    with limit_arrow_batch_size(files_df.sparkSession):
        return run_on_partitions(contents_df, write_fn, "path string").count()


def fingerprint_files(files_df: DataFrame, root: str) -> DataFrame:
    """Read each `path` from storage, and add its `stored_path`, `size_bytes` and `sha256`."""
    fingerprint_fn = partial(
        task_io.fingerprint_files, HadoopFolder(files_df.sparkSession, root).uri
    )
    schema = f"{files_df.schema.toDDL()}, stored_path string, size_bytes bigint, sha256 string"
    return run_on_partitions(
        repartition_for_parallelism(files_df, "path"), fingerprint_fn, schema
    )


def remove_folders(folders_df: DataFrame, root: str) -> int:
    """Delete folders on the executors for `ScratchFolder.remove_subfolders`, which sets `root`."""
    paths_df = repartition_for_parallelism(folders_df.select("path"), "path")
    return run_on_partitions(
        paths_df, partial(task_io.remove_folders, root), "path string"
    ).count()
