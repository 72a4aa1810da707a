"""Current state and change history, derived from successive full backups.

Rows are first deduplicated by id and backup, so each window partition has at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from shoplake.functions.keys import global_key, source_system
from shoplake.functions.values import as_number
from shoplake.layout import (
    BACKUP_KEY,
    BILL_VALUE_COLUMNS,
    CUSTOMER_VALUE_COLUMNS,
    DATE_COLUMN,
    TENANT_COLUMN,
)
from shoplake.operators.backups import (
    get_current_rows,
    get_max_row_per_key,
    with_backup_sequence,
)
from shoplake.sources.tables import read_silver


def get_current_customers(customers: DataFrame) -> DataFrame:
    """Return one row per customer in each shop's latest backup, ignoring older backups."""
    return get_current_rows(customers, "customer_id").select(
        global_key("customer_id"), source_system(), DATE_COLUMN, *CUSTOMER_VALUE_COLUMNS
    )


def compute_bill_changes(bills: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes between each tenant's consecutive backups."""
    bills_with_id = bills.filter(col("bill_id").isNotNull()).select(
        *BACKUP_KEY, "bill_id", *BILL_VALUE_COLUMNS
    )
    versions = get_max_row_per_key(bills_with_id, [*BACKUP_KEY, "bill_id"])
    bill_window = Window.partitionBy(TENANT_COLUMN, "bill_id").orderBy(DATE_COLUMN)
    changed_columns = concat_ws(
        ",",
        *[
            when(~col(name).eqNullSafe(lag(name).over(bill_window)), name)
            for name in BILL_VALUE_COLUMNS
        ],
    )
    version_diffs = with_backup_sequence(versions, bills).withColumns(
        {
            "was_there": lag(DATE_COLUMN).over(bill_window) == col("previous_date"),
            "vanishes": ~lead(DATE_COLUMN)
            .over(bill_window)
            .eqNullSafe(col("next_date")),
            "differing": changed_columns,
        }
    )

    def build_event(
        date_column: str, change_type: str, columns: Column | None = None
    ) -> Column:
        return struct(
            col(date_column).alias(DATE_COLUMN),
            lit(change_type).alias("change_type"),
            lit(columns).cast("string").alias("changed_columns"),
        )

    update_event = when(
        col("differing") != "", build_event(DATE_COLUMN, "update", col("differing"))
    )
    upsert_event = when(col("was_there"), update_event).otherwise(
        build_event(DATE_COLUMN, "insert")
    )
    delete_event = when(col("vanishes"), build_event("next_date", "delete"))
    return version_diffs.select(
        global_key("bill_id"),
        inline(array(upsert_event, delete_event)),
        "total",
        "status",
    ).filter(col("change_type").isNotNull())


def build_price_history(products: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows from consecutive backups with the same price; `valid_to` is exclusive."""
    prices = (
        products.filter(col("product_id").isNotNull())
        .groupBy(*BACKUP_KEY, "product_id")
        .agg(F.max(as_number("price")).alias("price"))
    )
    price_window = Window.partitionBy(TENANT_COLUMN, "product_id", "price").orderBy(
        DATE_COLUMN
    )
    return (
        with_backup_sequence(prices, products)
        # Gaps and islands: both numbers increment within a run, so their difference identifies it.
        .withColumn("run", col("backup_no") - row_number().over(price_window))
        .groupBy(TENANT_COLUMN, "product_id", "price", "run")
        .agg(
            F.min(DATE_COLUMN).alias("valid_from"),
            max_by("next_date", DATE_COLUMN).alias("valid_to"),
            count("*").alias("backup_count"),
        )
        .select(
            global_key("product_id"), "valid_from", "valid_to", "price", "backup_count"
        )
    )


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current snapshot of each shop's customers."""
    return get_current_customers(read_silver(spark, data_dir, "customers"))


def bill_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change data feed of bills across consecutive backups."""
    return compute_bill_changes(read_silver(spark, data_dir, "bills"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's list prices with their validity periods."""
    return build_price_history(read_silver(spark, data_dir, "products"))
