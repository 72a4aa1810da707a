"""Column profiling, type inference and cast validation for the all-string silver tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from shoplake.functions.keys import global_key
from shoplake.functions.values import as_date, as_number, quoted
from shoplake.layout import DATE_COLUMN, Lake
from shoplake.operators.backups import get_source_columns
from shoplake.operators.joins import union_all
from shoplake.plans.sandbox import create_sandbox_lake
from shoplake.sources.partitioned import overwrite_table
from shoplake.sources.tables import read_silver, read_silver_tables

TYPE_INFERENCE_THRESHOLD_PERCENT = 95


def profile_columns(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column and suggest a type that fits at least 95% of its non-null values.

    Values are aggregated first, so each distinct value is parsed only once.
    """
    labels = [
        [table, name]
        for table, df in silver_tables.items()
        for name in get_source_columns(df)
    ]
    label = lit(labels).cast("array<array<string>>")[col("column_no")]

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    non_null_count = col("row_count") - col("null_count")
    return (
        _count_values(silver_tables)
        .groupBy("column_no")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(col("value").isNull()).alias("null_count"),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
            count_rows_where(as_number("value").isNotNull()).alias("number_count"),
            count_rows_where(as_date("value").isNotNull()).alias("date_count"),
        )
        .select(label[0].alias("table_name"), label[1].alias("column_name"), "*")
        .drop("column_no")
        .withColumn(
            "suggested_type",
            when(col("column_name").endswith("_id") | (non_null_count == 0), "string")
            .when(
                col("date_count") * 100
                >= non_null_count * TYPE_INFERENCE_THRESHOLD_PERCENT,
                "date",
            )
            .when(
                col("number_count") * 100
                >= non_null_count * TYPE_INFERENCE_THRESHOLD_PERCENT,
                "number",
            )
            .otherwise("string"),
        )
    )


def _count_values(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count `rows` per `column_no` and `value`, where `column_no` is a running index across all tables."""
    unpivoted_dfs, column_count = [], 0
    for df in silver_tables.values():
        column_names = get_source_columns(df)
        exploded_df = df.select(
            posexplode(array(*map(quoted, column_names))).alias("place", "value")
        )
        unpivoted_dfs.append(
            exploded_df.select(
                (col("place") + column_count).alias("column_no"), "value"
            )
        )
        column_count += len(column_names)
    counts_df = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "value")
        .agg(count("*").alias("rows"))
    )
    # Add a zero-count row per column so that the columns of empty tables are still reported.
    return counts_df.union(
        counts_df.sparkSession.range(column_count).selectExpr("int(id)", "NULL", "0L")
    )


def cast_and_validate_bills(bills_df: DataFrame) -> DataFrame:
    """Cast bill dates and amounts. Invalid rows get a `reject_reason` and keep their `original` values."""
    typed_df = bills_df.withColumns(
        {
            "global_bill_id": global_key("bill_id"),
            "bill_date": as_date("bill_date"),
            "total": as_number("total"),
            "paid": as_number("paid"),
            "original": struct(*map(quoted, bills_df.columns)),
        }
    )
    reject_reason = (
        when(col("bill_id").isNull(), "no_bill_id")
        .when(col("bill_date").isNull(), "bad_date")
        .when(col("total").isNull(), "bad_total")
        .when(col("paid").isNull() & col("original.paid").isNotNull(), "bad_paid")
    )
    return typed_df.withColumns(
        {
            "reject_reason": reject_reason,
            "original": when(reject_reason.isNotNull(), col("original")),
        }
    )


def store_typed_bills(bills_df: DataFrame, lake: Lake) -> DataFrame:
    """Write accepted and quarantined bills in one pass and return them as one DataFrame.

    They are stored in the `outcome=accepted` and `outcome=quarantined` partitions of `gold/typed_bills`.
    """
    outcome = when(col("reject_reason").isNull(), "accepted").otherwise("quarantined")
    typed_df = cast_and_validate_bills(bills_df).withColumn("outcome", outcome)
    return overwrite_table(typed_df, lake.gold("typed_bills"), "outcome")


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the curated tables and suggest a type for each."""
    return profile_columns(read_silver_tables(spark, data_dir))


def bills_typed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all bills, quarantine the invalid ones, and return both accepted and quarantined rows."""
    stored_df = store_typed_bills(
        read_silver(spark, data_dir, "bills"), create_sandbox_lake(spark)
    )
    return stored_df.select(
        "global_bill_id", DATE_COLUMN, "bill_date", "total", "paid", "reject_reason"
    )
