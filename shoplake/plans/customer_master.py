"""Master table of all customers ever seen. Late-arriving backups never overwrite newer values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from shoplake.functions.keys import global_key
from shoplake.layout import DATE_COLUMN, Lake
from shoplake.sources.keyed_table import KeyedTable

MASTER_VALUE_COLUMNS = ("name", "village", "balance")
MASTER_SCHEMA = (
    "global_customer_id string, name string, village string, balance string, origin string,"
    " first_seen date, last_seen date"
)


def customer_master(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the lake's customer master table; upsert the output of `to_master_updates` into it."""
    path = lake.gold("customer_master_parts")
    return KeyedTable(spark, path, MASTER_SCHEMA, _get_latest_per_customer)


def to_master_updates(customers_df: DataFrame, origin: str) -> DataFrame:
    """Convert customer records from `bronze` or `silver` to the master table's schema."""
    return customers_df.filter(col("customer_id").isNotNull()).select(
        global_key("customer_id"),
        *MASTER_VALUE_COLUMNS,
        lit(origin).alias("origin"),
        col(DATE_COLUMN).alias("first_seen"),
        col(DATE_COLUMN).alias("last_seen"),
    )


def _get_latest_per_customer(rows: DataFrame) -> DataFrame:
    """Return the latest record for each customer, with the earliest `first_seen`.

    On the same date, bronze takes precedence because it was uploaded after silver was loaded.
    """
    is_resent = (col("origin") == "bronze").alias("is_resent")
    return (
        rows.groupBy("global_customer_id")
        .agg(
            F.max(
                struct("last_seen", is_resent, *MASTER_VALUE_COLUMNS, "origin")
            ).alias("winner"),
            F.min("first_seen").alias("first_seen"),
        )
        .select(
            "global_customer_id",
            *[f"winner.{name}" for name in (*MASTER_VALUE_COLUMNS, "origin")],
            "first_seen",
            "winner.last_seen",
        )
    )
