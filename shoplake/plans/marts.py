"""Data marts derived from the silver zone and published alongside the standard tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from shoplake.analytics.estimates import SKETCHED_TABLES, write_key_sketches
from shoplake.analytics.sales import write_sales_facts
from shoplake.layout import Lake
from shoplake.plans.customer_master import customer_master, to_master_updates
from shoplake.plans.run_log import PipelineRun
from shoplake.reports.column_types import store_typed_bills
from shoplake.sources.partitioned import overwrite_table
from shoplake.sources.tables import read_silver, read_silver_tables


def _publish_sales(spark: SparkSession, lake: Lake) -> DataFrame:
    return write_sales_facts(read_silver_tables(spark, lake.root), lake)


def _publish_typed_bills(spark: SparkSession, lake: Lake) -> DataFrame:
    return store_typed_bills(read_silver(spark, lake.root, "bills"), lake)


def _publish_key_sketches(spark: SparkSession, lake: Lake) -> DataFrame:
    return write_key_sketches(
        read_silver_tables(spark, lake.root, SKETCHED_TABLES), lake
    )


def _publish_customer_master(spark: SparkSession, lake: Lake) -> DataFrame:
    master = customer_master(spark, lake)
    master.merge(
        to_master_updates(read_silver(spark, lake.root, "customers"), "silver")
    )
    return overwrite_table(master.read(), lake.gold("customer_master"))


MARTS: dict[str, Callable[[SparkSession, Lake], DataFrame]] = {
    "sales": _publish_sales,
    "typed_bills": _publish_typed_bills,
    "key_sketches": _publish_key_sketches,
    "customer_master": _publish_customer_master,
}


def publish_marts(run: PipelineRun, mart_names: Iterable[str] = tuple(MARTS)) -> None:
    """Refresh the given marts. A failure in one does not block the others."""
    run.each_table(
        "marts", mart_names, lambda name: MARTS[name](run.spark, run.lake).count()
    )
