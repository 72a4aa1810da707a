"""Repartition workloads whose cost Spark cannot estimate from row size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplake.session import parallelism


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Spread small but expensive-to-process rows across all task slots.

    Examples are file paths and rows that are about to be exploded. Adaptive query execution
    sizes partitions by bytes, and would coalesce all such rows into a single task.
    """
    return df.repartition(parallelism(df.sparkSession), *keys)
