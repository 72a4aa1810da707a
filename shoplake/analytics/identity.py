"""Entity resolution for customers across shops, and for shops that use two mobile numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    length,
    lit,
    regexp_replace,
    regexp_substr,
    right,
)

from shoplake.functions.keys import global_key, tenant_of
from shoplake.layout import TENANT_COLUMN
from shoplake.operators.graphs import connected_components
from shoplake.operators.joins import lookup
from shoplake.operators.similar_sets import find_similar_sets
from shoplake.scratch import materialize
from shoplake.sources.tables import read_silver

PHONE_DIGITS = 10
NEAR_DUPLICATE_PERCENT = 70


def normalize_phone(phone: Column | str) -> Column:
    """Return the last ten digits of a phone number, or null if there are fewer or all are identical."""
    digits = right(regexp_replace(phone, "[^0-9]+", ""), lit(PHONE_DIGITS))
    return regexp_substr(digits, lit(rf"\A(?!(.)\1*\z).{{{PHONE_DIGITS}}}"))


def cluster_customers_by_phone(customers: DataFrame) -> DataFrame:
    """Cluster the customers of all backups into connected components by shared phone number.

    Customers that share a number are linked to a single representative, so the number of
    edges grows linearly rather than quadratically with the size of the group.
    """
    phones = materialize(
        customers.filter(col("customer_id").isNotNull())
        .select(
            global_key("customer_id").alias("node"),
            explode(array("src_mobile_number", "alt_mobile")).alias("phone"),
        )
        .distinct()
        .withColumn("phone", normalize_phone("phone"))
    )
    valid_phones = phones.dropna()
    representatives = valid_phones.groupBy("phone").agg(F.min("node").alias("b"))
    edges = lookup(valid_phones, representatives, ["phone"], "inner").selectExpr(
        "node AS a", "b"
    )
    members = materialize(
        phones.select("node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .select("node", coalesce("component", "node").alias("component"))
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_distinct(tenant_of("node")).alias("tenant_count"),
    )
    return (
        lookup(members, clusters, ["component"], "inner")
        .withColumnRenamed("node", "global_customer_id")
        .drop("component")
    )


def find_near_duplicate_tenants(
    customers: DataFrame, min_percent: int = NEAR_DUPLICATE_PERCENT
) -> DataFrame:
    """Find tenant pairs whose customers (name and phone) have Jaccard similarity >= `min_percent`%."""
    # The length prefix prevents different (name, phone) pairs from concatenating to the same key.
    customer_key = concat_ws(" ", length("name"), "name", "src_mobile_number")
    tenant_customers = (
        customers.dropna(subset=["name", "src_mobile_number"])
        .select(col(TENANT_COLUMN).alias("owner"), customer_key.alias("element"))
        .distinct()
    )
    return find_similar_sets(tenant_customers, min_percent).withColumnsRenamed(
        {"a": "tenant_a", "b": "tenant_b"}
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers across all shops into households by shared phone number."""
    return cluster_customers_by_phone(read_silver(spark, data_dir, "customers"))


def near_copy_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate tenants: shops that upload backups under two mobile numbers."""
    return find_near_duplicate_tenants(read_silver(spark, data_dir, "customers"))
