"""Product analytics: market basket analysis, name standardization and category hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    regexp_replace,
    trim,
    when,
)

from shoplake.functions.keys import global_key, local_id
from shoplake.functions.values import ascii_lower
from shoplake.layout import TENANT_COLUMN
from shoplake.operators.backups import get_current_rows, get_latest_backup
from shoplake.operators.graphs import root_paths
from shoplake.operators.joins import lookup
from shoplake.operators.pairs import find_frequent_pairs
from shoplake.operators.spellings import find_best_within_one_edit
from shoplake.scratch import materialize
from shoplake.sources.tables import read_silver

MIN_PAIR_BILLS = 3


def find_basket_pairs(
    bill_items: DataFrame, min_bills: int = MIN_PAIR_BILLS
) -> DataFrame:
    """Find each shop's product pairs that co-occur in at least `min_bills` bills, with their lift."""
    items = materialize(
        get_latest_backup(bill_items)
        .select(
            TENANT_COLUMN,
            col("bill_id").alias("basket"),
            col("product_id").alias("item"),
        )
        .dropna()
        .distinct()
    )
    bills_per_product = items.groupBy(TENANT_COLUMN, "item").count()
    bills_per_shop = items.groupBy(TENANT_COLUMN).agg(
        count_distinct("basket").alias("shop_bills")
    )
    lift_denominator = col("a_bills").cast("double") * col("b_bills")
    return (
        find_frequent_pairs(items, TENANT_COLUMN, min_bills)
        .transform(
            lookup,
            bills_per_product.toDF(TENANT_COLUMN, "a", "a_bills"),
            [TENANT_COLUMN, "a"],
        )
        .transform(
            lookup,
            bills_per_product.toDF(TENANT_COLUMN, "b", "b_bills"),
            [TENANT_COLUMN, "b"],
        )
        .transform(lookup, bills_per_shop, [TENANT_COLUMN])
        .select(
            global_key("a").alias("product_a"),
            global_key("b").alias("product_b"),
            col("baskets").alias("pair_bills"),
            "a_bills",
            "b_bills",
            (
                col("baskets").cast("double") * col("shop_bills") / lift_denominator
            ).alias("lift"),
        )
    )


def standardize_product_names(products: DataFrame) -> DataFrame:
    """Map each normalized product name to the one used by the most shops within edit distance 1.

    Names with different digits never match, so that pack sizes aren't merged.
    """
    normalized_name = trim(regexp_replace(ascii_lower("name"), " +", " "))
    # Names repeat in every backup, so deduplicate first to normalize each only once per shop.
    names = (
        products.filter(trim("name") != "")
        .select(TENANT_COLUMN, "name")
        .distinct()
        .groupBy(normalized_name.alias("text"))
        .agg(count_distinct(TENANT_COLUMN).alias("weight"))
        .withColumn("family", regexp_replace("text", "[^0-9]+", ""))
    )
    return find_best_within_one_edit(names).toDF(
        "clean_name", "tenant_count", "standard_name", "standard_tenant_count"
    )


def build_category_paths(categories: DataFrame) -> DataFrame:
    """Return each current category's root, depth and name path, or nulls if it cannot reach a root."""
    nodes = get_current_rows(categories, "category_id").select(
        global_key("category_id").alias("node"),
        when(col("parent_id").isNotNull(), global_key("parent_id")).alias("parent"),
        coalesce("name", lit("?")).alias("label"),
    )
    return root_paths(nodes, " > ").select(
        col("node").alias("global_category_id"),
        "status",
        local_id("root").alias("root_id"),
        "depth",
        "path",
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs frequently bought together in each shop."""
    return find_basket_pairs(read_silver(spark, data_dir, "bill_items"))


def product_name_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map product names to a canonical spelling, for comparing products across shops."""
    return standardize_product_names(read_silver(spark, data_dir, "products"))


def category_tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each shop's category hierarchy, flagging cycles and orphans."""
    return build_category_paths(read_silver(spark, data_dir, "categories"))
