"""Key uniqueness and referential integrity audits for the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, regexp_replace, when

from shoplake.functions.keys import global_key
from shoplake.functions.values import fingerprint
from shoplake.layout import BACKUP_KEY, DATE_COLUMN, TENANT_COLUMN, primary_id_column
from shoplake.operators.joins import broadcast_if_small, lookup, union_with_label
from shoplake.sources.tables import read_silver, read_silver_tables

# Relation name -> (child table, parent table). The child references the parent's primary id.
FOREIGN_KEY_RELATIONS = {
    "bill_customer": ("bills", "customers"),
    "item_bill": ("bill_items", "bills"),
    "item_product": ("bill_items", "products"),
}


def find_null_or_duplicate_keys(df: DataFrame, id_column: str) -> DataFrame:
    """Return the keys that are null or duplicated within a backup."""
    is_null_id = col(id_column).isNull()
    problem_type = (
        when(is_null_id, "null_id")
        .when(col("variant_count") == 1, "repeated")
        .otherwise("conflict")
    )
    return (
        df.groupBy(*BACKUP_KEY, id_column, *fingerprint(df.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(*BACKUP_KEY, id_column)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("variant_count"))
        .filter(is_null_id | (col("row_count") > 1))
        .select(
            global_key(id_column).alias("global_key"),
            DATE_COLUMN,
            TENANT_COLUMN,
            "row_count",
            "variant_count",
            problem_type.alias("problem"),
        )
    )


def find_numeric_tenant_collisions(bills_df: DataFrame) -> DataFrame:
    """Return tenants that differ only by leading zeros, with counts of their shared bill ids."""
    numeric_form = regexp_replace(TENANT_COLUMN, r"\A0+(?=.)", "")
    tenants_df = (
        bills_df.select(TENANT_COLUMN)
        .distinct()
        .withColumn("numeric_form", numeric_form)
    )
    group_sizes_df = tenants_df.groupBy("numeric_form").agg(
        count("*").alias("group_size")
    )
    colliding_df = lookup(
        tenants_df, group_sizes_df.filter("group_size > 1"), ["numeric_form"], "inner"
    )
    bill_ids_df = (
        lookup(bills_df, broadcast_if_small(colliding_df), [TENANT_COLUMN], "inner")
        .groupBy(TENANT_COLUMN, "numeric_form", "group_size", "bill_id")
        .agg(count("*").alias("row_count"))
    )
    tenant_counts_df = bill_ids_df.groupBy("numeric_form", "bill_id").agg(
        count("*").alias("owners")
    )
    return (
        lookup(
            bill_ids_df,
            tenant_counts_df.filter("owners > 1"),
            ["numeric_form", "bill_id"],
        )
        .groupBy(TENANT_COLUMN, "numeric_form", "group_size")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("bill_id").alias("bill_ids"),
            count("owners").alias("clashing_bill_ids"),
        )
    )


def count_orphan_rows(
    child_df: DataFrame, parent_df: DataFrame, id_column: str
) -> DataFrame:
    """Count, per backup, the child rows whose foreign key has no parent in the same backup.

    Uses a union and aggregation instead of a join, so partial aggregation reduces skewed keys
    before the shuffle.
    """
    key_columns = [*BACKUP_KEY, id_column]
    combined_df = union_with_label(
        {
            "child": child_df.select(*key_columns),
            "parent": parent_df.select(*key_columns),
        },
        "side",
    )
    row_count = col("rows")
    is_orphan = col(id_column).isNotNull() & ~col("has_parent")
    return (
        combined_df.groupBy(*key_columns)
        .agg(
            count_if(col("side") == "child").alias("rows"),
            bool_or(col("side") == "parent").alias("has_parent"),
        )
        .groupBy(*BACKUP_KEY)
        .agg(
            F.sum(row_count).alias("child_rows"),
            F.sum(when(col(id_column).isNull(), row_count).otherwise(0)).alias(
                "null_rows"
            ),
            F.sum(when(is_orphan, row_count).otherwise(0)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
            (~bool_or("has_parent")).alias("parent_backup_missing"),
        )
        .filter("child_rows > 0")
    )


def global_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report global keys that do not uniquely identify a row within a backup."""
    tables = read_silver_tables(spark, data_dir, ["customers", "bills", "products"])
    return union_with_label(
        {
            name: find_null_or_duplicate_keys(df, primary_id_column(name))
            for name, df in tables.items()
        }
    )


def tenant_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tenants that would collide if their numbers were cast to integers."""
    return find_numeric_tenant_collisions(read_silver(spark, data_dir, "bills"))


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bills with a missing customer, and bill items with a missing bill or product."""
    tables = read_silver_tables(spark, data_dir)
    return union_with_label(
        {
            relation: count_orphan_rows(
                tables[child], tables[parent], primary_id_column(parent)
            )
            for relation, (child, parent) in FOREIGN_KEY_RELATIONS.items()
        },
        "link",
    )
