"""Per-lake settings, stored in the lake's config zone."""

from __future__ import annotations

import json
from dataclasses import fields

from pyspark.sql import SparkSession

from shoplake.layout import Lake
from shoplake.sources.folders import HadoopFolder

SETTINGS_FILE = "config/lake.json"


def load_lake(spark: SparkSession, root: str) -> Lake:
    """The lake at `root`. Its `config/lake.json`, if there is one, sets attributes of `Lake`."""
    folder = HadoopFolder(spark, root)
    settings = json.loads(folder.read(SETTINGS_FILE) or "{}")
    if unknown_keys := settings.keys() - (
        {field.name for field in fields(Lake)} - {"root"}
    ):
        raise ValueError(f"Unknown settings in {SETTINGS_FILE}: {sorted(unknown_keys)}")
    tuple_settings = {
        name: tuple(value)
        for name, value in settings.items()
        if isinstance(value, list)
    }
    return Lake(folder.uri, **settings | tuple_settings)
