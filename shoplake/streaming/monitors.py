"""Streaming upload monitors: backup completeness, hourly volume and connection sessions.

Each monitor is a stateful streaming aggregation. Its state holds one small row per shop and day,
hour or half hour, regardless of upload volume. No watermark is set, because shops can be offline
for weeks. To bound the state of the two windowed monitors, pass a stream with a watermark on
`uploaded_at`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat_ws,
    count,
    count_if,
    lag,
    lit,
    octet_length,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.csv import has_records
from shoplake.functions.paths import parse_bronze_path
from shoplake.functions.values import utc_date
from shoplake.layout import BACKUP_KEY, DATE_COLUMN, TENANT_COLUMN, Lake
from shoplake.operators.backups import get_max_row_per_key
from shoplake.operators.uploads import filter_valid_paths
from shoplake.sources.keyed_table import KeyedTable
from shoplake.sources.partitioned import create_empty_df
from shoplake.sources.tables import UPLOADS_SCHEMA
from shoplake.streaming.batches import each_batch

SESSION_GAP_MINUTES = 30


class UploadMonitor(ABC):
    """Base class for reports maintained incrementally from a stream of bronze uploads.

    Each micro-batch upserts its updated aggregate rows into a stored table, so replaying a batch
    is idempotent and the report can be read while the stream is stopped. The number of state
    partitions is fixed by the session's shuffle partition count when the stream first starts.
    """

    name: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake

    @abstractmethod
    def aggregate(self, uploads: DataFrame) -> DataFrame:
        """Aggregate uploads into running totals, with one row per value of `keys`."""

    @abstractmethod
    def report(self) -> DataFrame:
        """Build the report over all uploads processed so far."""

    def start(
        self, uploads: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query from its checkpoint; see `each_batch` for trigger behavior."""
        checkpoint = self.lake.checkpoint(self.name)
        return each_batch(
            self.aggregate(uploads), self._store, checkpoint, trigger_interval
        )

    def totals(self) -> DataFrame:
        """Return the stored result of `aggregate` over all uploads processed so far."""
        return self._table.read().drop("batch_id")

    @cached_property
    def _table(self) -> KeyedTable:
        schema = self.aggregate(
            create_empty_df(self.spark, UPLOADS_SCHEMA)
        ).schema.toNullable()
        return KeyedTable(
            self.spark,
            self.lake.report(self.name),
            f"{schema.toDDL()}, batch_id bigint",
            lambda updates: get_max_row_per_key(updates, self.keys, by=["batch_id"]),
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")))


class BackupCompleteness(UploadMonitor):
    """Track each backup's missing curated files and the time it became ready to publish."""

    name = "backup_completeness"
    keys = BACKUP_KEY

    @property
    def _arrivals(self) -> dict[str, str]:
        return {entity: f"{entity}_at" for entity in sorted(self.lake.curated)}

    def aggregate(self, uploads: DataFrame) -> DataFrame:
        def first_arrival_time(entity: str) -> Column:
            has_entity_records = (col("entity") == entity) & has_records(col("content"))
            return F.min(when(has_entity_records, col("uploaded_at")))

        return (
            filter_valid_paths(uploads)
            .groupBy(*BACKUP_KEY)
            .agg(
                F.min("uploaded_at").alias("first_upload"),
                *[
                    first_arrival_time(entity).alias(name)
                    for entity, name in self._arrivals.items()
                ],
            )
        )

    def report(self) -> DataFrame:
        missing = concat_ws(
            ",",
            *[
                when(col(name).isNull(), entity)
                for entity, name in self._arrivals.items()
            ],
        )
        last_arrival = array_max(array(*self._arrivals.values()))
        return self.totals().select(
            *BACKUP_KEY,
            "first_upload",
            missing.alias("missing"),
            when(missing == "", last_arrival).alias("completed_at"),
        )


class HourlyUploads(UploadMonitor):
    """Track upload volume, active tenants, late backups and invalid paths per UTC hour.

    State is keyed by hour and tenant, so the distinct tenant count is exact. Files with invalid
    paths are grouped under a null tenant and reported as `stray_count`.
    """

    name = "hourly_uploads"
    keys = (TENANT_COLUMN, "window")

    def aggregate(self, uploads: DataFrame) -> DataFrame:
        tenant = when(col(DATE_COLUMN).isNotNull(), col(TENANT_COLUMN)).alias(
            TENANT_COLUMN
        )
        return (
            uploads.withColumns(parse_bronze_path("path"))
            .groupBy(tenant, window("uploaded_at", "1 hour"))
            .agg(
                *_volume_aggregates(),
                count_if(utc_date("uploaded_at") > col(DATE_COLUMN)).alias(
                    "late_count"
                ),
            )
        )

    def report(self) -> DataFrame:
        invalid_path_count = when(
            col(TENANT_COLUMN).isNull(), col("upload_count")
        ).otherwise(0)
        return (
            self.totals()
            .groupBy(col("window.start").alias("window_start"))
            .agg(
                F.sum("upload_count").alias("upload_count"),
                F.sum("total_bytes").alias("total_bytes"),
                F.sum(invalid_path_count).alias("stray_count"),
                count(TENANT_COLUMN).alias("tenant_count"),
                F.sum("late_count").alias("late_count"),
            )
        )


class UploadSessions(UploadMonitor):
    """Sessionize each shop's uploads, starting a new session after a gap of over 30 minutes.

    Without a watermark, Spark's session windows would rewrite every session on each micro-batch,
    so uploads are pre-aggregated into 30-minute tumbling windows instead. A session boundary
    cannot fall within a window, so each session is a sequence of windows, and a late upload can
    merge two sessions without retracting any stored rows.
    """

    name = "upload_sessions"
    keys = (TENANT_COLUMN, "window")

    def aggregate(self, uploads: DataFrame) -> DataFrame:
        return (
            filter_valid_paths(uploads)
            .groupBy(
                TENANT_COLUMN, window("uploaded_at", f"{SESSION_GAP_MINUTES} minutes")
            )
            .agg(
                F.min("uploaded_at").alias("first_upload"),
                F.max("uploaded_at").alias("last_upload"),
                *_volume_aggregates(),
                F.min(DATE_COLUMN).alias("oldest_date"),
                F.max(DATE_COLUMN).alias("newest_date"),
            )
        )

    def report(self) -> DataFrame:
        tenant_window = Window.partitionBy(TENANT_COLUMN).orderBy("first_upload")
        gap_micros = unix_micros("first_upload") - unix_micros(
            lag("last_upload").over(tenant_window)
        )
        return (
            self.totals()
            .withColumn("starts_anew", gap_micros > SESSION_GAP_MINUTES * 60_000_000)
            .withColumn("session", count_if("starts_anew").over(tenant_window))
            .groupBy(TENANT_COLUMN, "session")
            .agg(
                F.min("first_upload").alias("session_start"),
                F.max("last_upload").alias("session_end"),
                F.sum("upload_count").alias("upload_count"),
                F.sum("total_bytes").alias("total_bytes"),
                F.min("oldest_date").alias("oldest_date"),
                F.max("newest_date").alias("newest_date"),
            )
            .drop("session")
        )


MONITORS = {
    cls.name: cls for cls in (BackupCompleteness, HourlyUploads, UploadSessions)
}


def _volume_aggregates() -> list[Column]:
    return [
        count("*").alias("upload_count"),
        F.sum(octet_length("content")).alias("total_bytes"),
    ]
