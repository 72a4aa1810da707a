"""Temporary storage in the cluster's shared checkpoint folder.

Data stored here survives executor loss. A `ScratchFolder` can only delete within the folder that
it created.
"""

from __future__ import annotations

import functools
import itertools
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shoplake.session import is_local, job_settings
from shoplake.sources import files
from shoplake.sources.folders import HadoopFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_owned_folders: set[str] = set()


def generate_unique_name() -> str:
    """Return a unique name that sorts by creation time and is valid in paths and table names."""
    return f"{datetime.now(timezone.utc):%Y%m%dt%H%M%S%f}_{uuid.uuid4().hex[:8]}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return _get_local_temp_folder()


@functools.cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="shoplake-")


class ScratchFolder:
    """A uniquely named temporary folder owned by the current run.

    As a context manager, it is deleted on exit. Otherwise it persists until `remove` is called.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = HadoopFolder(
            spark, f"{get_shared_folder(spark)}/{prefix}-{generate_unique_name()}"
        )
        self._folder.create()
        self.path = self._folder.uri
        _owned_folders.add(self.path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()

    def store(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        """Write `df` to this folder as Parquet and read it back, truncating its lineage."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        with job_settings(self._spark):
            df.write.partitionBy(*partition_columns).parquet(path)
            return self._spark.read.schema(df.schema).parquet(path)

    def store_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
        """Like `store`, but also return `metric`, a count or sum observed in the same pass."""
        observation = Observation()
        return (
            self.store(df.observe(observation, metric.alias("value"))),
            observation.get["value"] or 0,
        )

    def remove_subfolders(self, subfolders_df: DataFrame) -> None:
        """Delete the subfolders listed in the `path` column (relative paths) on the executors."""
        files.remove_folders(subfolders_df, self.path)

    def remove(self, relative_path: str = "") -> None:
        """Delete this folder, or only `relative_path` within it."""
        if ".." in relative_path.split("/"):
            raise ValueError(f"{relative_path!r} does not lie inside {self.path}")
        target = HadoopFolder(self._spark, f"{self.path}/{relative_path}")
        target.file_system.delete(target.location, True)

    def remove_at_exit(self) -> ScratchFolder:
        """Delete the folder when the application exits; use for results that are read lazily."""
        self._folder.file_system.deleteOnExit(self._folder.location)
        return self


def clear_if_owned(spark: SparkSession, path: str) -> None:
    """Delete a table's subfolders on the executors if it is in a `ScratchFolder` of this run.

    Any other path is left untouched.
    """
    uri = HadoopFolder(spark, path).uri
    ancestors = itertools.accumulate(uri.split("/")[:-1], "{}/{}".format)
    if scratch_root := next(filter(_owned_folders.__contains__, ancestors), None):
        files.remove_folders(
            files.list_children(
                spark, scratch_root, uri.removeprefix(f"{scratch_root}/")
            ),
            scratch_root,
        )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a reused intermediate result to truncate its lineage."""
    return ScratchFolder(df.sparkSession, "checkpoint").remove_at_exit().store(df)
