"""Readers for the input tables of reports, analyses and replays.

A data directory is either a lake root or an export containing `NAME.parquet` for the tables
`backup_archives`, `bronze_uploads`, `lake_entities` and `silver_ENTITY`. In a lake, archives are
read from the inbox, and only the latest upload of each path is retained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplake.layout import CURATED_ENTITIES, EXPECTED_COLUMNS, Lake
from shoplake.session import run_concurrently
from shoplake.sources.archives import Inbox
from shoplake.sources.bronze import read_bronze_as_uploads
from shoplake.sources.folders import HadoopFolder
from shoplake.sources.partitioned import create_empty_df, read_backups
from shoplake.sources.settings import load_lake

ARCHIVES_SCHEMA = (
    "archive_id bigint, archive_name string, received_at timestamp, content binary"
)
UPLOADS_SCHEMA = "upload_id bigint, path string, uploaded_at timestamp, content string"
ENTITIES_SCHEMA = "entity string, curated boolean"
MAX_ENTITIES = 1_000


def open_archives(spark: SparkSession, data_dir: str) -> DataFrame | Inbox:
    """Return an export's archives table, or a lake's inbox, whose files may not fit in a row."""
    if _is_lake(spark, data_dir):
        return Inbox(spark, load_lake(spark, data_dir).inbox)
    return spark.read.schema(ARCHIVES_SCHEMA).parquet(
        f"{data_dir}/backup_archives.parquet"
    )


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per downloaded ZIP archive."""
    archives = open_archives(spark, data_dir)
    return archives.as_table() if isinstance(archives, Inbox) else archives


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per write to the bronze zone. A path repeats if its file was re-uploaded."""
    if _is_lake(spark, data_dir):
        return read_bronze_as_uploads(spark, Lake(data_dir))
    return spark.read.schema(UPLOADS_SCHEMA).parquet(
        f"{data_dir}/bronze_uploads.parquet"
    )


def read_entities(spark: SparkSession, data_dir: str) -> dict[str, bool]:
    """Map each configured entity to whether it is curated."""
    if not HadoopFolder(spark, data_dir).holds("lake_entities.parquet"):
        lake = load_lake(spark, data_dir)
        return {entity: entity in lake.curated for entity in sorted(lake.entities)}
    entities_df = spark.read.schema(ENTITIES_SCHEMA).parquet(
        f"{data_dir}/lake_entities.parquet"
    )
    rows = entities_df.take(MAX_ENTITIES + 1)
    if len(rows) > MAX_ENTITIES:
        raise ValueError(
            f"More than {MAX_ENTITIES} entities are configured in {data_dir}"
        )
    return dict(sorted(rows))


def read_silver(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read all backups of an entity. Expected columns come first, even if no shop has sent them."""
    if not _is_lake(spark, data_dir):
        return spark.read.parquet(f"{data_dir}/silver_{entity}.parquet")
    expected_columns = (*EXPECTED_COLUMNS.get(entity, ()), "retailer_id")
    empty_df = create_empty_df(
        spark, ", ".join(f"{name} string" for name in expected_columns)
    )
    backups_df = read_backups(spark, Lake(data_dir).silver(entity))
    return empty_df.unionByName(backups_df, allowMissingColumns=True)


def read_silver_tables(
    spark: SparkSession, data_dir: str, entities: Sequence[str] = CURATED_ENTITIES
) -> dict[str, DataFrame]:
    tables = run_concurrently(
        spark, lambda entity: read_silver(spark, data_dir, entity), entities
    )
    return dict(zip(entities, tables))


def _is_lake(spark: SparkSession, data_dir: str) -> bool:
    return any(
        map(
            HadoopFolder(spark, data_dir).holds, ("config", "inbox", "bronze", "silver")
        )
    )
