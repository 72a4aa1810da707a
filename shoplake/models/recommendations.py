"""Recommend to each customer the most popular products they have not yet bought.

Customers are never joined to their shop's full catalogue. For a customer with `n` products, the
top five unpurchased ones are within the shop's top `n + 5`, so the work is linear in the purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from shoplake.functions.keys import global_key
from shoplake.functions.values import as_date
from shoplake.layout import TENANT_COLUMN
from shoplake.operators.backups import get_latest_backup
from shoplake.operators.balance import repartition_for_parallelism
from shoplake.operators.joins import broadcast_if_small, lookup
from shoplake.operators.ranking import rank_within_group
from shoplake.scratch import materialize
from shoplake.sources.tables import read_silver_tables

NUM_RECOMMENDATIONS = 5
# Customers with at least this many purchases have their latest one held out for evaluation.
MIN_PURCHASES_FOR_HOLDOUT = 3
CUSTOMER_KEY = (TENANT_COLUMN, "customer_id")


def get_first_purchases(bills: DataFrame, bill_items: DataFrame) -> DataFrame:
    """Return each customer's distinct products, with the first purchase date as `bought`."""
    bill_customers = (
        get_latest_backup(bills)
        .groupBy(TENANT_COLUMN, "bill_id", "customer_id")
        .agg(F.min(as_date("bill_date")).alias("bought"))
        .dropna()
    )
    line_items = (
        get_latest_backup(bill_items)
        .select(TENANT_COLUMN, "bill_id", "product_id")
        .dropna()
        .distinct()
    )
    return (
        lookup(line_items, bill_customers, [TENANT_COLUMN, "bill_id"], "inner")
        .groupBy(*CUSTOMER_KEY, "product_id")
        .agg(F.min("bought").alias("bought"))
    )


def recommend_products(
    bills: DataFrame, bill_items: DataFrame, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend up to `top_k` products per customer; `hit` flags their held-out latest purchase.

    `score` is the fraction of the shop's customers who bought the product.
    """
    purchases = materialize(get_first_purchases(bills, bill_items))
    latest_product = F.max(struct("bought", "product_id"))["product_id"]
    customers = materialize(
        purchases.groupBy(*CUSTOMER_KEY).agg(
            count("*").alias("purchases"),
            when(count("*") >= MIN_PURCHASES_FOR_HOLDOUT, latest_product).alias(
                "hidden"
            ),
        )
    )
    purchase_key = [*CUSTOMER_KEY, "product_id"]
    holdout_purchases = customers.select(
        *CUSTOMER_KEY, col("hidden").alias("product_id")
    )
    train_purchases = purchases.join(holdout_purchases, purchase_key, "left_anti")

    popularity = train_purchases.groupBy(TENANT_COLUMN, "product_id").agg(
        count("*").alias("buyers")
    )
    customer_counts = customers.groupBy(TENANT_COLUMN).agg(
        count("*").alias("shop_customers")
    )
    ranked_products = broadcast_if_small(
        rank_within_group(popularity, TENANT_COLUMN, -col("buyers"), "product_id")
        .transform(lookup, customer_counts, [TENANT_COLUMN])
        .selectExpr(
            TENANT_COLUMN, "rank", "product_id", "buyers / shop_customers AS score"
        )
    )
    rank_window = Window.partitionBy(*CUSTOMER_KEY).orderBy("rank")
    return (
        repartition_for_parallelism(customers, *CUSTOMER_KEY)
        .withColumn("rank", explode(sequence(lit(1), col("purchases") + top_k)))
        .transform(lookup, ranked_products, [TENANT_COLUMN, "rank"], "inner")
        .join(train_purchases, purchase_key, "left_anti")
        .withColumn("pick_no", row_number().over(rank_window))
        .filter(col("pick_no") <= top_k)
        .select(
            global_key("customer_id"),
            "pick_no",
            global_key("product_id"),
            "score",
            col("product_id").eqNullSafe(col("hidden")).alias("hit"),
        )
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per customer, evaluated against a held-out purchase."""
    return recommend_products(
        **read_silver_tables(spark, data_dir, ["bills", "bill_items"])
    )
