"""Find all strings within edit distance 1 of each other without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    left,
    length,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from shoplake.operators.balance import repartition_for_parallelism
from shoplake.scratch import materialize


def find_best_within_one_edit(texts_df: DataFrame) -> DataFrame:
    """Map each text to the `best` text in its family within edit distance 1, possibly itself.

    `texts_df` must hold one row per `text`, with its `family` and `weight`. The result has `text`,
    `weight`, `best` and `best_weight`. The best match has the highest weight, with ties broken by
    ascending text.

    Each text yields one (prefix, suffix) pattern per character and per insertion point. Two texts
    are within one edit if and only if they share a pattern. Such texts differ only at that
    position, so the alphabet size bounds each pattern's window partition.

    Most patterns occur in only one text. They are filtered out by hash, without shuffling the text.
    """
    texts_df = materialize(texts_df.withColumn("text_hash", xxhash64("text")))
    text = col("text")
    position = col("place")
    width = col("width")
    pattern = [col("family"), left(text, position), substr(text, position + width + 1)]
    shared_patterns_df = (
        repartition_for_parallelism(texts_df, "text")
        .withColumn("width", explode(lit([0, 1])))
        .withColumn("place", explode(sequence(lit(0), length(text) - width)))
        .select("text_hash", "place", "width", xxhash64(*pattern).alias("pattern_hash"))
        .withColumn("holders", count("*").over(Window.partitionBy("pattern_hash")))
        .filter("holders > 1")
    )
    sort_key = struct((-col("weight")).alias("lightness"), text)
    candidates_df = (
        shared_patterns_df.join(texts_df.hint("merge"), "text_hash")
        .select(
            text,
            "weight",
            F.min(sort_key).over(Window.partitionBy(*pattern)).alias("offer"),
        )
        .union(texts_df.select(text, "weight", sort_key))
    )
    return (
        candidates_df.groupBy(text, "weight")
        .agg(F.min("offer").alias("offer"))
        .selectExpr(
            "text", "weight", "offer.text AS best", "-offer.lightness AS best_weight"
        )
    )
