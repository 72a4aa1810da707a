"""Forecast each shop's daily bill count.

The forecast is the shop's recent daily level times its day-of-week seasonality. Both are
exponentially weighted averages over its full history, with a three-week half-life and days without
bills counted as zero. Weekdays with few bills are shrunk towards the level. Shops are modelled
independently to avoid leakage, since one shop's history may overlap another's test week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from shoplake.functions.keys import source_system
from shoplake.functions.values import as_date, coalesce_zero
from shoplake.layout import BACKUP_KEY, DATE_COLUMN, TENANT_COLUMN
from shoplake.operators.backups import get_latest_backup
from shoplake.sources.tables import read_silver

DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 21
DAILY_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)
# Pseudo-count of bills that shrinks each weekday's seasonal factor towards 1.
PRIOR_BILL_COUNT = 2.0
# Days between each split's forecast origin (the end of its history) and the backup date.
SPLIT_OFFSET_DAYS = {"test": DAYS_PER_WEEK, "future": 0}


def forecast_bills(bills: DataFrame) -> DataFrame:
    """Backtest the week up to each shop's latest backup and forecast the following week."""
    week_window = Window.partitionBy(TENANT_COLUMN, "split", "origin")
    level = F.sum("weighted_bills").over(week_window) / F.sum("weight").over(
        week_window
    )
    seasonality = (col("weighted_bills") + PRIOR_BILL_COUNT) / (
        level * col("weight") + PRIOR_BILL_COUNT
    )
    return _aggregate_weekday_history(bills).select(
        source_system(),
        date_add("origin", "ahead").alias("bill_date"),
        "split",
        when(col("split") == "test", col("actual_bills")).alias("actual_bills"),
        (level * seasonality).alias("forecast"),
    )


def _aggregate_weekday_history(bills: DataFrame) -> DataFrame:
    """For each forecast horizon (`ahead`), aggregate the weighted history of the same weekday."""
    # Age is the number of days before the forecast origin, so it is negative for forecast days.
    age = col("age")
    is_history = (age >= 0) & (col("bills") > 0)

    def aggregate_weekday(horizon: int) -> Column:
        weight = when(
            is_history & ((age + horizon) % DAYS_PER_WEEK == 0), F.pow(DAILY_DECAY, age)
        )
        return struct(
            lit(horizon).alias("ahead"),
            coalesce_zero(F.sum(weight * col("bills"))).alias("weighted_bills"),
            coalesce_zero(F.sum(when(age == -horizon, col("bills")))).alias(
                "actual_bills"
            ),
        )

    # The weights of a weekday's past occurrences, with or without bills, form a geometric series.
    num_weeks = floor((col("oldest_age") + col("ahead")) / DAYS_PER_WEEK)
    geometric_sum = (1 - F.pow(DAILY_DECAY**DAYS_PER_WEEK, num_weeks)) / (
        1 - DAILY_DECAY**DAYS_PER_WEEK
    )
    split_offsets = map_from_arrays(
        lit(list(SPLIT_OFFSET_DAYS)), lit(list(SPLIT_OFFSET_DAYS.values()))
    )
    return (
        get_latest_backup(bills)
        .groupBy(*BACKUP_KEY, as_date("bill_date").alias("bill_date"))
        .agg(count_distinct("bill_id").alias("bills"))
        .select("*", explode(split_offsets).alias("split", "held_back"))
        .withColumn("origin", date_sub(DATE_COLUMN, "held_back"))
        .withColumn("age", datediff("origin", "bill_date"))
        .groupBy(TENANT_COLUMN, "split", "origin")
        .agg(
            coalesce_zero(F.max(when(is_history, age))).alias("oldest_age"),
            array(*map(aggregate_weekday, range(1, DAYS_PER_WEEK + 1))).alias(
                "weekdays"
            ),
        )
        .select(TENANT_COLUMN, "split", "origin", "oldest_age", inline("weekdays"))
        .withColumn(
            "weight", F.pow(DAILY_DECAY, DAYS_PER_WEEK - col("ahead")) * geometric_sum
        )
    )


def daily_bills_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each shop's daily bill count for the coming week, with a backtest."""
    return forecast_bills(read_silver(spark, data_dir, "bills"))
