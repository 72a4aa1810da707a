"""Outstanding customer balances, computed from the shops' credit ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, trim, when

from shoplake.functions.keys import global_key
from shoplake.functions.values import MONEY_TYPE, as_date, as_number, ascii_lower
from shoplake.layout import DATE_COLUMN, TENANT_COLUMN
from shoplake.operators.backups import get_latest_backup, parse_and_drop_invalid
from shoplake.sources.tables import read_silver


def get_valid_ledger_entries(records: DataFrame) -> DataFrame:
    """Return the current credits and payments that have a valid date and a positive amount."""
    entries = (
        get_latest_backup(records)
        .distinct()
        .withColumn("kind", ascii_lower(trim("kind")))
        .filter(col("kind").isin("credit", "payment"))
    )
    return parse_and_drop_invalid(
        entries, record_date=as_date, amount=as_number
    ).filter("amount > 0")


def sum_amount_where(condition: Column) -> Column:
    """Sum `amount` over the entries that match `condition`, returning zero if none match."""
    return F.sum(when(condition, col("amount")).otherwise(0)).cast(MONEY_TYPE)


def compute_credit_ageing(records: DataFrame) -> DataFrame:
    """Bucket each customer's unpaid credit by age, applying payments to the oldest debts first.

    The unpaid balance older than a given age is the sum of those credits minus all payments,
    floored at zero. Aggregates are therefore enough, and no per-customer sort is needed.
    """
    is_credit = col("kind") == "credit"
    age_days = datediff(DATE_COLUMN, "record_date")

    def excess_amount(column: str, baseline: str = "paid") -> Column:
        return greatest(col(column) - col(baseline), lit(0))

    return (
        get_valid_ledger_entries(records)
        .filter(col("customer_id").isNotNull())
        .groupBy(TENANT_COLUMN, "customer_id")
        .agg(
            sum_amount_where(is_credit).alias("credited"),
            sum_amount_where(is_credit & (age_days > 30)).alias("beyond_30"),
            sum_amount_where(is_credit & (age_days > 90)).alias("beyond_90"),
            sum_amount_where(~is_credit).alias("paid"),
        )
        .select(
            global_key("customer_id"),
            "credited",
            "paid",
            (excess_amount("credited") - excess_amount("beyond_30"))
            .cast(MONEY_TYPE)
            .alias("due_0_30"),
            (excess_amount("beyond_30") - excess_amount("beyond_90"))
            .cast(MONEY_TYPE)
            .alias("due_31_90"),
            excess_amount("beyond_90").cast(MONEY_TYPE).alias("due_over_90"),
            excess_amount("paid", baseline="credited")
            .cast(MONEY_TYPE)
            .alias("advance"),
        )
    )


def credit_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's outstanding balance by ageing bucket."""
    return compute_credit_ageing(read_silver(spark, data_dir, "udhari_records"))
