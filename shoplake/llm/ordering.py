"""Running totals over groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from shoplake.operators.joins import lookup
from shoplake.scratch import ScratchFolder


def with_offsets(
    df: DataFrame,
    amount: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
    scratch: ScratchFolder,
) -> DataFrame:
    """Add `offset`, the exclusive running sum of `amount` per `group_by`, sorted by `order_by`.

    Rows are range-partitioned, so a skewed group is spread over many partitions. Each partition is
    summed independently, and only a group's partition totals are combined in a single task. Range
    boundaries are sampled, so the partitioned data is materialized to keep them stable; the result
    does not depend on them. The `group_by` columns must not contain nulls.
    """
    partition_keys = [*group_by, "_range"]
    partitioned = scratch.store(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {"_range": spark_partition_id(), "_amount": amount}
        )
    )
    totals = partitioned.groupBy(*partition_keys).agg(F.sum("_amount").alias("_amount"))
    start_offsets = totals.select(
        *partition_keys, _exclusive_running_sum(group_by, ["_range"]).alias("_start")
    )
    return (
        partitioned.withColumn(
            "offset", _exclusive_running_sum(partition_keys, order_by)
        )
        .transform(lookup, start_offsets, partition_keys, "inner")
        .withColumn("offset", col("_start") + col("offset"))
        .drop("_range", "_amount", "_start")
    )


def _exclusive_running_sum(group_by: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_amount").over(window) - col("_amount")
