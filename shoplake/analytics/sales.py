"""Sales tables and reports. Each bill is counted once, even if it appears in several backups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    lead,
    row_number,
    when,
)

from shoplake.functions.keys import global_key, source_system
from shoplake.functions.values import (
    MONEY_TYPE,
    as_date,
    as_number,
    format_month,
    coalesce_zero,
)
from shoplake.layout import DATE_COLUMN, SOURCE_SYSTEM, TENANT_COLUMN, Lake
from shoplake.operators.backups import (
    make_backup_filter,
    get_current_rows,
    get_latest_backup,
    get_latest_backup_dates,
    deduplicate_by_id,
    parse_and_drop_invalid,
)
from shoplake.operators.joins import lookup
from shoplake.plans.sandbox import create_sandbox_lake
from shoplake.sources.partitioned import overwrite_table
from shoplake.sources.tables import read_silver, read_silver_tables

ALL = "ALL"
TOP_PRODUCTS = 10


def build_sales_facts(
    bill_items: DataFrame, bills: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per current line item, left-joined to its bill, customer and product."""
    customer_names = get_current_rows(customers, "customer_id").select(
        TENANT_COLUMN, "customer_id", col("name").alias("customer_name")
    )
    product_names = get_current_rows(products, "product_id").select(
        TENANT_COLUMN, "product_id", col("name").alias("product_name")
    )
    # Join customers to bills first to avoid an extra shuffle of the much larger line item table.
    bill_headers = (
        get_current_rows(bills, "bill_id")
        .transform(lookup, customer_names, [TENANT_COLUMN, "customer_id"])
        .select(
            TENANT_COLUMN,
            "bill_id",
            global_key("customer_id"),
            as_date("bill_date").alias("bill_date"),
            col("status").alias("bill_status"),
            "customer_name",
        )
    )
    return (
        get_latest_backup(bill_items)
        .distinct()
        .select(TENANT_COLUMN, "bill_id", "product_id", "line_no", "qty", "amount")
        .transform(lookup, bill_headers, [TENANT_COLUMN, "bill_id"])
        .transform(lookup, product_names, [TENANT_COLUMN, "product_id"])
        .select(
            source_system(),
            global_key("bill_id"),
            "line_no",
            global_key("product_id"),
            "global_customer_id",
            "bill_date",
            "bill_status",
            "customer_name",
            "product_name",
            as_number("qty").alias("qty"),
            as_number("amount").alias("amount"),
        )
    )


def write_sales_facts(silver: Mapping[str, DataFrame], lake: Lake) -> DataFrame:
    """Write the `gold/sales` fact table from the four curated tables and return the stored table."""
    return overwrite_table(build_sales_facts(**silver), lake.gold("sales"))


def get_active_bills(bills: DataFrame) -> DataFrame:
    """Return current bills that aren't cancelled, with `bill_date` and `total` parsed."""
    active_bills = get_current_rows(bills, "bill_id").filter(
        ~col("status").eqNullSafe("cancelled")
    )
    return parse_and_drop_invalid(active_bills, bill_date=as_date, total=as_number)


def aggregate_revenue_by_shop_and_month(bills: DataFrame) -> DataFrame:
    """Aggregate bills, revenue and customers by shop and month, labelling subtotals `ALL`."""
    customer_key = when(col("customer_id").isNotNull(), global_key("customer_id"))
    # Pre-aggregate by customer so that the cube has fewer rows to expand.
    return (
        get_active_bills(bills)
        .groupBy(
            TENANT_COLUMN,
            format_month("bill_date").alias("bill_month"),
            customer_key.alias("customer"),
        )
        .agg(count("*").alias("bill_count"), F.sum("total").alias("revenue"))
        .cube(TENANT_COLUMN, "bill_month")
        .agg(
            F.sum("bill_count").alias("bill_count"),
            F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
            count_distinct("customer").alias("customer_count"),
        )
        .fillna(ALL, [TENANT_COLUMN, "bill_month"])
        .withColumnRenamed(TENANT_COLUMN, SOURCE_SYSTEM)
    )


def rank_top_products(
    bill_items: DataFrame, products: DataFrame, top: int = TOP_PRODUCTS
) -> DataFrame:
    """Rank each shop's `top` products by billed amount, net of returns."""
    line_items = (
        get_latest_backup(bill_items).filter(col("product_id").isNotNull()).distinct()
    )
    revenue_window = Window.partitionBy(TENANT_COLUMN).orderBy(
        desc("revenue"), "product_id"
    )
    # Spark applies the rank limit in each task before the shuffle, so no task gets all of a shop's rows.
    ranked = (
        parse_and_drop_invalid(line_items, amount=as_number)
        .groupBy(TENANT_COLUMN, "product_id")
        .agg(
            F.sum("amount").cast(MONEY_TYPE).alias("revenue"),
            count("*").alias("line_count"),
        )
        .withColumn("sales_rank", row_number().over(revenue_window))
        .filter(col("sales_rank") <= top)
    )
    product_names = (
        get_latest_backup(products)
        .groupBy(TENANT_COLUMN, "product_id")
        .agg(F.max("name").alias("product_name"))
    )
    return ranked.join(product_names, [TENANT_COLUMN, "product_id"], "left").select(
        source_system(),
        "sales_rank",
        global_key("product_id"),
        "product_name",
        "revenue",
        "line_count",
    )


def find_bill_total_mismatches(bills: DataFrame, bill_items: DataFrame) -> DataFrame:
    """Find current bills whose total doesn't reconcile with their line items in the same backup."""
    filter_to_bill_backups = make_backup_filter(get_latest_backup_dates(bills))
    bill_totals = deduplicate_by_id(filter_to_bill_backups(bills), "bill_id").select(
        TENANT_COLUMN, "bill_id", DATE_COLUMN, as_number("total").alias("total")
    )
    line_sums = (
        filter_to_bill_backups(bill_items)
        .distinct()
        .withColumn("amount", as_number("amount"))
        .groupBy(TENANT_COLUMN, "bill_id")
        .agg(
            count("*").alias("line_count"),
            count("amount").alias("readable_count"),
            F.sum("amount").cast(MONEY_TYPE).alias("line_sum"),
        )
    )
    has_invalid_amount = col("total").isNull() | (
        col("readable_count") < col("line_count")
    )
    problem = (
        when(col("line_count").isNull(), "no_lines")
        .when(has_invalid_amount, "unreadable")
        .when(col("total") != col("line_sum"), "mismatch")
    )
    return (
        bill_totals.join(line_sums, [TENANT_COLUMN, "bill_id"], "left")
        .filter(problem.isNotNull())
        .select(
            global_key("bill_id"),
            DATE_COLUMN,
            "total",
            coalesce_zero("line_count").alias("line_count"),
            "line_sum",
            (col("total") - col("line_sum")).cast(MONEY_TYPE).alias("difference"),
            problem.alias("problem"),
        )
    )


def summarize_customer_purchases(customers: DataFrame, bills: DataFrame) -> DataFrame:
    """Return each current customer's bill count, total spend and days since the last purchase."""
    purchases = (
        get_active_bills(bills)
        .groupBy(TENANT_COLUMN, "customer_id")
        .agg(
            count("*").alias("bill_count"),
            F.sum("total").alias("spend"),
            F.min("bill_date").alias("first_bill"),
            F.max("bill_date").alias("last_bill"),
        )
    )
    return (
        get_current_rows(customers, "customer_id")
        .select(TENANT_COLUMN, "customer_id", "name", DATE_COLUMN)
        .join(purchases, [TENANT_COLUMN, "customer_id"], "left")
        .select(
            global_key("customer_id"),
            "name",
            coalesce_zero("bill_count").alias("bill_count"),
            coalesce_zero("spend").cast(MONEY_TYPE).alias("spend"),
            "first_bill",
            "last_bill",
            datediff(DATE_COLUMN, "last_bill").alias("days_since_last"),
        )
    )


def join_list_prices_asof(
    bill_items: DataFrame, bills: DataFrame, products: DataFrame
) -> DataFrame:
    """Join each current line item to the latest list price backed up on or before its bill date.

    A price is valid until the product's next price date, so the as-of join is an equi-join on the
    product with a range condition, and each line item matches at most one price.
    """
    bill_dates = (
        get_latest_backup(bills)
        .groupBy(TENANT_COLUMN, "bill_id")
        .agg(F.max(as_date("bill_date")).alias("bill_date"))
    )
    product_window = Window.partitionBy(TENANT_COLUMN, "product_id").orderBy(
        "price_date"
    )
    prices = (
        products.filter(col("product_id").isNotNull())
        .groupBy(TENANT_COLUMN, "product_id", col(DATE_COLUMN).alias("price_date"))
        .agg(F.max(as_number("price")).alias("list_price"))
        .filter(col("list_price").isNotNull())
        .withColumn("next_price_date", lead("price_date").over(product_window))
    )
    bill_date = col("bill_date")
    valid_to = col("next_price_date")
    is_effective = (col("price_date") <= bill_date) & (
        valid_to.isNull() | (bill_date < valid_to)
    )
    return (
        get_latest_backup(bill_items)
        .dropna(subset=["bill_id", "product_id"])
        .distinct()
        .select(
            TENANT_COLUMN,
            "bill_id",
            "product_id",
            "line_no",
            as_number("rate").alias("rate"),
        )
        .transform(lookup, bill_dates, [TENANT_COLUMN, "bill_id"])
        .transform(lookup, prices, [TENANT_COLUMN, "product_id"], where=is_effective)
        .select(
            global_key("bill_id"),
            "line_no",
            global_key("product_id"),
            "bill_date",
            "rate",
            "price_date",
            "list_price",
            (col("rate") - col("list_price")).cast(MONEY_TYPE).alias("price_gap"),
        )
    )


def sales_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sales fact table for all shops."""
    return write_sales_facts(
        read_silver_tables(spark, data_dir), create_sandbox_lake(spark)
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by shop and month, with subtotals."""
    return aggregate_revenue_by_shop_and_month(read_silver(spark, data_dir, "bills"))


def top_products_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's top ten products by revenue."""
    return rank_top_products(
        **read_silver_tables(spark, data_dir, ["bill_items", "products"])
    )


def bill_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills whose total doesn't reconcile with their line items."""
    return find_bill_total_mismatches(
        **read_silver_tables(spark, data_dir, ["bills", "bill_items"])
    )


def customer_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase recency, frequency and total spend."""
    return summarize_customer_purchases(
        **read_silver_tables(spark, data_dir, ["customers", "bills"])
    )


def sale_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price charged with the list price as of the bill date."""
    tables = read_silver_tables(spark, data_dir, ["bill_items", "bills", "products"])
    return join_list_prices_asof(**tables)
