"""Filter and deduplicate tables made up of repeated full backups."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    length,
    lit,
    max_by,
    row_number,
    struct,
)

from shoplake.functions.values import with_pushdown_barrier, quoted
from shoplake.layout import (
    BACKUP_KEY,
    DATE_COLUMN,
    SILVER_METADATA_COLUMNS,
    TENANT_COLUMN,
)
from shoplake.operators.joins import broadcast_if_small, lookup, union_with_label


def get_source_columns(df: DataFrame) -> list[str]:
    """Return the columns of a silver table that came from the shop's CSV file."""
    return [name for name in df.columns if name not in SILVER_METADATA_COLUMNS]


def cells(df: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot a silver table's source columns into `column_name` and `value`, keeping nulls."""
    if source_cols := get_source_columns(df):
        return df.unpivot(
            list(id_cols),
            [quoted(name) for name in source_cols],
            "column_name",
            "value",
        )
    return df.select(
        *id_cols, lit("").alias("column_name"), lit("").alias("value")
    ).limit(0)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the max row per key, ordered by `by` or else all non-key columns; nulls sort lowest.

    Uses an aggregation instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    row = struct(*[quoted(name) for name in df.columns if name not in keys])
    max_row = max_by(row, struct(*by)) if by else F.max(row)
    return df.groupBy(*keys).agg(max_row.alias("_row")).select(*keys, "_row.*")


def make_backup_filter(backups_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters rows to the backups listed in `backups_df` by tenant and date.

    If the list is small enough to broadcast, the rows aren't shuffled, and only the matching
    partitions of a partitioned table are read.
    """
    # Dynamic partition pruning needs a filter on the other side of the join, so add a no-op one.
    backup_keys_df = broadcast_if_small(backups_df.select(*BACKUP_KEY)).filter(
        length(TENANT_COLUMN) >= 0
    )
    return lambda df: lookup(df, backup_keys_df, BACKUP_KEY, "left_semi")


def get_latest_backup_dates(df: DataFrame) -> DataFrame:
    """Return the latest backup date for each tenant."""
    return df.groupBy(TENANT_COLUMN).agg(F.max(DATE_COLUMN).alias(DATE_COLUMN))


def get_latest_backup(df: DataFrame) -> DataFrame:
    """Return the rows of each tenant's latest backup."""
    return make_backup_filter(get_latest_backup_dates(df))(df)


def deduplicate_by_id(backup_df: DataFrame, id_column: str) -> DataFrame:
    """Drop null ids and keep the max row per tenant and id. Expects one backup per tenant."""
    return get_max_row_per_key(
        backup_df.filter(col(id_column).isNotNull()), [TENANT_COLUMN, id_column]
    )


def get_current_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Return an entity's current state: one row per id from each tenant's latest backup."""
    return deduplicate_by_id(get_latest_backup(df), id_column)


def parse_and_drop_invalid(
    df: DataFrame, **parsers: Callable[[str], Column]
) -> DataFrame:
    """Parse each named column with its parser, and drop rows where any parsed value is null."""
    parsed = struct(*[parse(name).alias(name) for name, parse in parsers.items()])
    return (
        df.withColumn("_parsed", with_pushdown_barrier(parsed))
        .withColumns({name: col("_parsed")[name] for name in parsers})
        .drop("_parsed")
        .dropna(subset=list(parsers))
    )


def count_rows_per_backup(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Return the `row_count` of each backup in each of the given tables."""
    backups_df = union_with_label(
        {name: df.select(*BACKUP_KEY) for name, df in tables.items()}, label_col
    )
    return backups_df.groupBy(label_col, *BACKUP_KEY).agg(count("*").alias("row_count"))


def with_backup_sequence(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add the position of each row's backup among the tenant's backups in `history_df`.

    Adds `backup_no` and the tenant's `previous_date` and `next_date`. The window runs over distinct
    backup dates, so its size is bounded by the number of days, not by the tenant's row count.
    """
    tenant_window = Window.partitionBy(TENANT_COLUMN).orderBy(DATE_COLUMN)
    sequence_cols = {
        "backup_no": row_number().over(tenant_window),
        "previous_date": lag(DATE_COLUMN).over(tenant_window),
        "next_date": lead(DATE_COLUMN).over(tenant_window),
    }
    sequence_df = history_df.select(*BACKUP_KEY).distinct().withColumns(sequence_cols)
    return lookup(df, broadcast_if_small(sequence_df), BACKUP_KEY, "inner")
