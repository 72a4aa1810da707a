"""Mergeable quantile sketches, stored as DataFrames of counts per logarithmic bucket.

Implements DDSketch (Masson, Rim and Lee, 2019). Sketches merge by summing their counts, so the
result is independent of partitioning, and skewed groups are partially aggregated before any
shuffle. A group has at most about 2,500 buckets for values up to a billion.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log, when

RELATIVE_ERROR = 0.007
MIN_VALUE = 1e-6
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count non-negative values per group and `bucket`. Bucket 0 represents zero."""
    scaled = greatest(col(value_col) / MIN_VALUE, lit(1.0))
    bucket = ceil(log(scaled) / math.log(BUCKET_GROWTH_FACTOR))
    return df.groupBy(*group_cols, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge finer-grained sketches, or the union of several loads' sketches, into one per group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's `count` and one column of estimates for each of the named `quantiles`."""
    group_window = Window.partitionBy(*group_cols)
    bucket_value = (
        MIN_VALUE
        * 2
        / (1 + BUCKET_GROWTH_FACTOR)
        * F.pow(BUCKET_GROWTH_FACTOR, "bucket")
    )
    cumulative_df = sketches.withColumns(
        {
            "reached": F.sum("count").over(group_window.orderBy("bucket"))
            / F.sum("count").over(group_window),
            "value": when(col("bucket") > 0, bucket_value).otherwise(0.0),
        }
    )
    estimates = [
        F.min(when(col("reached") >= quantile, col("value"))).alias(name)
        for name, quantile in quantiles.items()
    ]
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("count").alias("count"), *estimates
    )
