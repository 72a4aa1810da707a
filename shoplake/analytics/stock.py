"""Alerts for expired and soon-to-expire stock in farm-supply shops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from shoplake.functions.csv import has_records
from shoplake.functions.keys import global_key
from shoplake.functions.values import MONEY_TYPE, as_date, as_number
from shoplake.layout import BACKUP_KEY, DATE_COLUMN
from shoplake.operators.backups import get_latest_backup, parse_and_drop_invalid
from shoplake.operators.records import read_columns
from shoplake.operators.uploads import get_current_files
from shoplake.sources.tables import read_uploads

STOCK_COLUMNS = ("product_id", "batch_no", "qty", "expiry_date")
WARNING_DAYS = 90


def find_expiring_stock(
    uploads: DataFrame, warning_days: int = WARNING_DAYS
) -> DataFrame:
    """Return each product's expired quantity and the quantity expiring within `warning_days`.

    Uses each shop's latest non-empty stock file, evaluated as of its backup date. A batch is valid
    through its expiry date. Batches are deduplicated, and those without a product id, a valid
    date or a positive quantity are dropped.
    """
    files = get_latest_backup(
        get_current_files(uploads, ["stock"]).filter(has_records(col("content")))
    )
    batches = read_columns(files, STOCK_COLUMNS, BACKUP_KEY).dropna(subset="product_id")
    days_to_expiry = datediff("expiry_date", DATE_COLUMN)

    def sum_qty_where(condition: Column) -> Column:
        return F.sum(when(condition, col("qty")).otherwise(0)).cast(MONEY_TYPE)

    return (
        parse_and_drop_invalid(batches, qty=as_number, expiry_date=as_date)
        .filter((col("qty") > 0) & (days_to_expiry <= warning_days))
        .distinct()
        .groupBy(global_key("product_id"), DATE_COLUMN)
        .agg(
            sum_qty_where(days_to_expiry < 0).alias("expired_qty"),
            sum_qty_where(days_to_expiry >= 0).alias("expiring_qty"),
            F.min("expiry_date").alias("first_expiry"),
        )
    )


def stock_expiry_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's products with batches that have expired or will expire within 90 days."""
    return find_expiring_stock(read_uploads(spark, data_dir))
