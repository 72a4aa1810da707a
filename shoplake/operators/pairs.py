"""Exact item co-occurrence counts that tolerate a few very large baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from shoplake.operators.joins import lookup
from shoplake.scratch import materialize

# Approximate number of items per block when generating pairs.
ITEMS_PER_BLOCK = 128


def generate_pairs_by_block(
    df: DataFrame,
    group_cols: Sequence[str],
    item: Column,
    size_bound: Column,
    block_size: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Generate all item pairs `a` < `b` within each group. Groups should already be pruned.

    Each group is hashed into blocks of about `block_size` items, based on its `size_bound`. Each
    pair of blocks is a separate shuffle key, so no single row or task holds a whole large group.
    """
    num_blocks = ceil(size_bound / block_size)
    item_block = col("own")
    other_block = col("other")
    block_pairs_df = (
        df.select(
            *group_cols,
            item.alias("item"),
            pmod(xxhash64(item), num_blocks).alias("own"),
            explode(sequence(lit(0), num_blocks - 1)).alias("other"),
        )
        .groupBy(
            *group_cols,
            least(item_block, other_block).alias("low"),
            greatest(item_block, other_block).alias("high"),
        )
        .agg(
            collect_list(when(item_block <= other_block, col("item"))).alias("lows"),
            collect_list(when(item_block >= other_block, col("item"))).alias("highs"),
        )
    )
    return (
        block_pairs_df.withColumn("x", explode("lows"))
        .withColumn("y", explode("highs"))
        .filter("low < high OR x < y")
        .select(*group_cols, least("x", "y").alias("a"), greatest("x", "y").alias("b"))
    )


def find_frequent_pairs(
    items_df: DataFrame,
    scope_col: str,
    min_baskets: int,
    block_size: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Find item pairs `a` < `b` per scope that co-occur in at least `min_baskets` baskets.

    `items_df` must hold distinct rows of `scope_col`, `basket` and `item`. The co-occurrence count
    is returned as `baskets`.

    Infrequent items are dropped first. Each item's `min_baskets - 1` largest oversized baskets are
    then withheld from pair generation. A frequent pair is still generated from its smallest shared
    basket, and withheld baskets are only checked for candidate pairs generated elsewhere.
    This avoids exploding a basket that holds a shop's whole catalogue into all of its pairs.
    """
    basket_keys = [scope_col, "basket"]
    frequent_df = (
        items_df.groupBy(scope_col, "item").count().filter(col("count") >= min_baskets)
    )
    pruned_df = lookup(items_df, frequent_df, [scope_col, "item"], "left_semi")
    basket_sizes_df = pruned_df.groupBy(*basket_keys).agg(count("*").alias("size"))
    oversized_df = materialize(basket_sizes_df.filter(col("size") > block_size))

    def count_cooccurrences(df: DataFrame, size_bound: Column) -> DataFrame:
        pairs_df = generate_pairs_by_block(
            df, basket_keys, col("item"), size_bound, block_size
        )
        return pairs_df.groupBy(scope_col, "a", "b").agg(count("*").alias("baskets"))

    if oversized_df.isEmpty():
        counts_df = count_cooccurrences(pruned_df, lit(block_size))
    else:
        with_size_df = lookup(pruned_df, oversized_df, basket_keys)
        withheld_df = materialize(
            _get_largest_baskets(with_size_df.dropna(), scope_col, min_baskets - 1)
        )
        remaining_df = lookup(
            with_size_df, withheld_df, [*basket_keys, "item"], "left_anti"
        )
        candidates_df = materialize(
            count_cooccurrences(remaining_df, coalesce("size", lit(block_size)))
        )
        counts_df = (
            candidates_df.unionByName(
                _find_withheld_cooccurrences(
                    candidates_df, withheld_df, with_size_df.dropna(), scope_col
                )
            )
            .groupBy(scope_col, "a", "b")
            .agg(F.sum("baskets").alias("baskets"))
        )
    return counts_df.filter(col("baskets") >= min_baskets)


def _get_largest_baskets(items_df: DataFrame, scope_col: str, top_n: int) -> DataFrame:
    size_window = Window.partitionBy(scope_col, "item").orderBy(desc("size"), "basket")
    ranked_df = items_df.withColumn("place", row_number().over(size_window))
    return ranked_df.filter(col("place") <= top_n).select(scope_col, "basket", "item")


def _find_withheld_cooccurrences(
    pairs_df: DataFrame, withheld_df: DataFrame, items_df: DataFrame, scope_col: str
) -> DataFrame:
    """Return one row per pair and basket that contains both items but was withheld for either."""

    def match_withheld_baskets(item_col: str, other_col: str) -> DataFrame:
        other_items_df = items_df.select(
            scope_col, "basket", col("item").alias(other_col)
        )
        return (
            pairs_df.drop("baskets")
            .transform(
                lookup,
                withheld_df.withColumnRenamed("item", item_col),
                [scope_col, item_col],
                "inner",
            )
            .transform(
                lookup, other_items_df, [scope_col, "basket", other_col], "left_semi"
            )
        )

    cooccurrences_df = (
        match_withheld_baskets("a", "b")
        .unionByName(match_withheld_baskets("b", "a"))
        .distinct()
    )
    return cooccurrences_df.select(scope_col, "a", "b", lit(1).alias("baskets"))
