"""Isolated lakes for running jobs on exported tables without affecting a live lake.

Sandboxes are created in the shared checkpoint directory and kept there for later inspection.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession

from shoplake.layout import CURATED_ENTITIES, SESSION_CATALOG, Lake
from shoplake.operators.uploads import filter_valid_paths
from shoplake.scratch import ScratchFolder, get_shared_folder
from shoplake.sources.archives import Inbox
from shoplake.sources.bronze import restore_bronze
from shoplake.sources.catalog import table_location
from shoplake.sources.folders import HadoopFolder
from shoplake.sources.tables import read_archives, read_entities, read_uploads

SANDBOX = "sandbox"


def create_sandbox_lake(
    spark: SparkSession, folder: ScratchFolder | None = None, **lake_options: object
) -> Lake:
    """Create an empty lake with unique database names; `lake_options` are passed to `Lake`."""
    suffix = uuid.uuid4().hex[:12]
    databases = {
        "gold_database": f"{Lake.gold_database}_{suffix}",
        "snapshot_database": f"{Lake.snapshot_database}_{suffix}",
    }
    return Lake(
        (folder or ScratchFolder(spark, SANDBOX)).path, **databases | lake_options
    )


def is_database_available(spark: SparkSession, gold_database: str) -> bool:
    """Return whether a sandbox can publish to this database, i.e. no live lake has a table in it."""
    table_names = (
        f"{SESSION_CATALOG}.{gold_database}.{table}" for table in CURATED_ENTITIES
    )
    sandbox_prefix = f"{HadoopFolder(spark, get_shared_folder(spark)).uri}/{SANDBOX}-"
    return all(
        (table_location(spark, name) or sandbox_prefix).startswith(sandbox_prefix)
        for name in table_names
    )


def create_sandbox_inbox(spark: SparkSession, data_dir: str) -> Inbox:
    """Create an inbox containing the exported archives as ZIP files."""
    inbox = Inbox(spark, ScratchFolder(spark, "inbox").path)
    inbox.deliver(read_archives(spark, data_dir))
    return inbox


def create_sandbox_with_bronze(
    spark: SparkSession,
    data_dir: str,
    entities: Collection[str] | None = None,
    **lake_options: object,
) -> Lake:
    """Create a sandbox lake and rebuild its bronze zone from the exported upload log.

    Restores the files of the given `entities`, or by default all files, including unrecognized ones.
    """
    uploads = read_uploads(spark, data_dir)
    if entities is None:
        entities = read_entities(spark, data_dir)
    else:
        uploads = filter_valid_paths(uploads, entities)
    lake = create_sandbox_lake(spark, entities=tuple(entities), **lake_options)
    restore_bronze(uploads, lake)
    return lake
