"""Rank rows within groups that may be too large for a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, row_number, xxhash64

from shoplake.operators.joins import lookup

TIE_BUCKETS = 256


def rank_within_group(
    df: DataFrame, group_col: str, sort_key: Column, item_col: str
) -> DataFrame:
    """Add a 1-based `rank` within each group, by ascending `sort_key`, and the `group_size`.

    `sort_key` should have low cardinality, such as a count. Ties are broken by a hash of
    `item_col` and then by its value, consistently across groups.

    No task sorts a whole group. Rows are ranked within small blocks that share a sort key and hash
    bucket, and only the block sizes are accumulated per group to compute rank offsets.
    """
    block_keys = [group_col, "_level", "_bucket"]
    bucketed_df = df.withColumns(
        {"_level": sort_key, "_bucket": pmod(xxhash64(item_col), lit(TIE_BUCKETS))}
    )
    group_window = Window.partitionBy(group_col)
    cumulative_size = F.sum("_size").over(group_window.orderBy("_level", "_bucket"))
    offsets_df = (
        bucketed_df.groupBy(*block_keys)
        .agg(count("*").alias("_size"))
        .select(
            *block_keys,
            (cumulative_size - col("_size")).alias("_offset"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    return (
        bucketed_df.withColumn(
            "rank", row_number().over(Window.partitionBy(*block_keys).orderBy(item_col))
        )
        .transform(lookup, offsets_df, block_keys, "inner")
        .withColumn("rank", col("_offset") + col("rank"))
        .drop("_level", "_bucket", "_offset")
    )
