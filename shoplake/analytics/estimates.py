"""Approximate distinct counts and quantiles from fixed-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from shoplake.analytics.sales import ALL
from shoplake.functions.keys import global_key
from shoplake.functions.values import as_number, format_month
from shoplake.layout import DATE_COLUMN, TENANT_COLUMN, Lake, primary_id_column
from shoplake.operators.backups import get_latest_backup
from shoplake.operators.joins import union_with_label
from shoplake.plans.sandbox import create_sandbox_lake
from shoplake.sources.partitioned import overwrite_table
from shoplake.sources.tables import read_silver, read_silver_tables

SKETCHED_TABLES = ("customers", "bills", "products")
# 2 ** 14 registers: 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a reported quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_key_sketches(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows with a non-null id and build a HyperLogLog sketch of their keys, per table and day."""

    def select_keys(df: DataFrame, id_column: str) -> DataFrame:
        rows_with_id = df.filter(col(id_column).isNotNull())
        return rows_with_id.select(DATE_COLUMN, global_key(id_column).alias("key"))

    return (
        union_with_label(
            {
                name: select_keys(df, primary_id_column(name))
                for name, df in silver.items()
            }
        )
        .groupBy("table_name", DATE_COLUMN)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("key", SKETCH_BITS).alias("sketch"),
        )
    )


def write_key_sketches(silver: Mapping[str, DataFrame], lake: Lake) -> DataFrame:
    """Write the daily sketches to `reports/key_sketches` and return the stored table."""
    return overwrite_table(
        build_daily_key_sketches(silver), lake.report("key_sketches")
    )


def estimate_distinct_keys_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys per month and overall, without rescanning the source rows."""
    return (
        sketches.withColumn(
            "period", explode(array(format_month(DATE_COLUMN), lit(ALL)))
        )
        .groupBy("table_name", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_keys"),
        )
    )


def estimate_bill_total_quantiles(bills: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of current bill totals, per shop and for `ALL`."""
    estimates = percentile_approx("total", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        get_latest_backup(bills)
        .groupBy(TENANT_COLUMN, "bill_id")
        .agg(F.max(as_number("total")).alias("total"))
        .dropna()
        .rollup(TENANT_COLUMN)
        .agg(count("*").alias("bill_count"), estimates.alias("estimates"))
        .select(
            coalesce(TENANT_COLUMN, lit(ALL)).alias("source_system"),
            "bill_count",
            *[
                col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct customers, bills and products."""
    silver = read_silver_tables(spark, data_dir, SKETCHED_TABLES)
    return estimate_distinct_keys_by_period(
        write_key_sketches(silver, create_sandbox_lake(spark))
    )


def approx_bill_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of each shop's bill totals."""
    return estimate_bill_total_quantiles(read_silver(spark, data_dir, "bills"))
