"""Upserts into plain Parquet files."""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources.folders import HadoopFolder
from shoplake.sources.partitioned import create_empty_df, overwrite

MOST_PARTS = 8
# Part folders are reused round-robin, so an obsolete part lasts long enough for in-flight reads.
FOLDERS = 32


class TablePart(NamedTuple):
    number: int
    row_count: int


class KeyedTable:
    """A merge-on-read table with one row per key that supports batch upserts.

    A merge appends its changes as a new part, and readers combine the parts. Once there are more
    than eight, the newest are compacted into one, along with older parts that aren't much larger.
    A small batch therefore never rewrites a large table, regardless of how many tenants it touches.

    A part is committed only once it is listed in the manifest, so an interrupted merge has no
    effect. Concurrent writers are not supported.

    Args:
        schema: The schema of both the table and the changes.
        combine: Reduces rows of that schema to one row per key. The result must not depend on
            row order or on duplicates, which makes merging a batch idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.path = path
        self._spark = spark
        self._schema = schema
        self._combine = combine
        self._lists = HadoopFolder(spark, f"{path}/_parts")

    def read(self) -> DataFrame:
        return self._fold(self._latest_list()[1])

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert `changes_df`, inserting new keys and updating existing ones."""
        version, parts = self._latest_list()
        parts.append(self._write(self._combine(changes_df), parts))
        if not parts[-1].row_count:
            return
        if len(parts) > MOST_PARTS:
            start = _find_compaction_start([part.row_count for part in parts])
            parts[start:] = [self._write(self._fold(parts[start:]), parts)]
        # Alternate between two manifests, so the previous one survives an interrupted write.
        self._lists.write(f"{version % 2}.json", json.dumps([version + 1, parts]))

    def _latest_list(self) -> tuple[int, list[TablePart]]:
        manifests = [[0, []]]
        for name in ("0.json", "1.json"):
            with suppress(json.JSONDecodeError):
                manifests.append(json.loads(self._lists.read(name)))
        version, parts = max(manifests)
        return version, [TablePart(*part) for part in parts]

    def _write(self, df: DataFrame, active_parts: list[TablePart]) -> TablePart:
        used_folders = {self._folder(part.number) for part in active_parts}
        candidates = itertools.count(active_parts[-1].number if active_parts else 0)
        part_number = next(
            candidate
            for candidate in candidates
            if self._folder(candidate) not in used_folders
        )
        return TablePart(
            part_number, overwrite(df, self._folder(part_number), partitions=())
        )

    def _fold(self, parts: list[TablePart]) -> DataFrame:
        if not parts:
            return create_empty_df(self._spark, self._schema)
        folders = [self._folder(part.number) for part in parts]
        df = self._spark.read.schema(self._schema).parquet(*folders)
        return df if len(parts) == 1 else self._combine(df).select(df.columns)

    def _folder(self, part_number: int) -> str:
        return f"{self.path}/part_{part_number % FOLDERS}"


def _find_compaction_start(sizes: list[int]) -> int:
    """Return the index of the oldest part that is no larger than all newer parts combined.

    Falls back to the second-to-last part if there is none.
    """
    candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
    return next(candidates, len(sizes) - 2)
