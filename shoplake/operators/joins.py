"""Joins and unions for skewed tables, where one tenant or id may hold a third of all rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, octet_length, struct, to_json

from shoplake.scratch import ScratchFolder

# Measured as serialized JSON, which approximates the size of the rows in a hash table.
BROADCAST_THRESHOLD_BYTES = 100 << 20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to `table`, which has few rows per key.

    `how` is `left`, `inner`, `left_semi` or `left_anti`; `where` is an additional join condition.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle and no downstream operator relies on the join's partitioning. A table just grouped
    by the join key breaks the first condition, and a downstream aggregation often the second.
    Also joining on a hash of the key restores both, because no other operator partitions by it.
    It also gives the sort a numeric prefix instead of long, similar strings.
    """
    key_aliases = {name: f"_table_{name}" for name in on}
    hash_condition = f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})"
    key_condition = expr(
        " AND ".join(
            [
                hash_condition,
                *(f"{key} = {alias}" for key, alias in key_aliases.items()),
            ]
        )
    )
    condition = key_condition if where is None else key_condition & where
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(
    table: DataFrame,
    max_bytes: int = BROADCAST_THRESHOLD_BYTES,
    scratch: ScratchFolder | None = None,
) -> DataFrame:
    """Materialize a table and hint a broadcast join if it fits `max_bytes`, else a sort-merge join.

    Spark overestimates the size of aggregates over large tables, and would shuffle the large side
    of a join before detecting that the other side is small. Unless a `scratch` folder is given,
    the materialized table is retained until the application exits.
    """
    scratch = scratch or ScratchFolder(table.sparkSession, "lookup").remove_at_exit()
    materialized_df, size_bytes = scratch.store_measured(
        table, F.sum(octet_length(to_json(struct("*"))))
    )
    return materialized_df.hint("broadcast" if size_bytes <= max_bytes else "merge")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), tables)


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union tables that have the same columns, adding each table's name as the first column."""
    return union_all(
        table.select(lit(name).alias(label_col), "*") for name, table in tables.items()
    )
