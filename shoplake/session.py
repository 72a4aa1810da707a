"""Spark session creation and runtime configuration for lake jobs."""

from __future__ import annotations

import sys
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every expression slows plan building noticeably.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles one plan per entity and stage, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming queries run in cloned sessions, which would each recompile the same code.
    "spark.sql.artifact.isolation.enabled": "false",
}

LOCAL_SESSION_SETTINGS = {
    # Without its native library, Hadoop spawns a `chmod` process for every local file and folder.
    # The first option makes that cheaper; the others favour throughput over short GC pauses.
    "spark.driver.defaultJavaOptions": (
        "-Djdk.lang.Process.launchMechanism=VFORK -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    ),
}

JOB_SETTINGS = {
    # Type inference would read the tenant partitions 0987 and 987 as the same number.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Per-file overhead dominates when writing many small backups, so keep those writes parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Gathering per-partition file counts would require an extra listing of every registered table.
    "spark.sql.hive.gatherFastStats": "false",
    # Column names come from the shops' CSV headers and must not be substituted in SQL text.
    "spark.sql.variable.substitute": "false",
}

LOCAL_DISK_SETTINGS = {
    # By default Hadoop writes a checksum file next to each local file. Parquet pages have their own
    # checksums, and with one file per shop and day the extra files are expensive.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    # The default open cost assumes remote storage. It would assign most tasks to the many small
    # backups and pack all the large ones into a single task.
    "spark.sql.files.openCostInBytes": "64k",
}

CLUSTER_SETTINGS = {
    # By default a task gets at most 32 small backups, so task startup takes longer than the copy.
    "spark.sql.files.openCostInBytes": "256k",
}

_settings_lock = threading.Lock()
_scope_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("shoplake")
    if master:
        builder = builder.master(master)
    if master and master.startswith("local") and sys.platform == "linux":
        builder = builder.config(map=LOCAL_SESSION_SETTINGS)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the task count for work whose cost Spark cannot estimate from row size.

    With dynamic allocation a cluster initially reports few cores, so on a cluster the configured
    number of shuffle partitions is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def job_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply the lake job settings to any session for the duration of a `with` block."""
    # By default Spark launches one listing task per folder.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        )
    }
    storage_settings = LOCAL_DISK_SETTINGS if is_local(spark) else CLUSTER_SETTINGS
    return scoped_settings(spark, JOB_SETTINGS | listing_settings | storage_settings)


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit.

    Scopes may nest and overlap across threads. Keys are reference counted: the first scope to
    enter sets the value, and the last to exit restores it.
    """
    with _settings_lock:
        for key, value in settings.items():
            if not _scope_ref_counts[spark, key]:
                _original_settings[spark, key] = spark.conf.get(key, None)
                spark.conf.set(key, value)
            _scope_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                _scope_ref_counts[spark, key] -= 1
                if not _scope_ref_counts[spark, key]:
                    del _scope_ref_counts[spark, key]
                    _restore_setting(spark, key, _original_settings.pop((spark, key)))


def _restore_setting(spark: SparkSession, key: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run `action` on each item in a thread pool, so that small Spark jobs fill idle task slots."""
    if max_workers == 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
