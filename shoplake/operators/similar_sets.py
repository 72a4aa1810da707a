"""Exact set similarity join that avoids an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, struct, xxhash64

from shoplake.operators.joins import lookup
from shoplake.operators.pairs import generate_pairs_by_block
from shoplake.operators.ranking import rank_within_group
from shoplake.scratch import materialize


def find_similar_sets(elements_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Find all owner pairs whose sets have a Jaccard similarity of at least `threshold_pct` percent.

    `elements_df` must hold distinct rows of `owner` and `element`. The result has `a` < `b`, their
    `size_a` and `size_b`, and the exact `similarity`.

    Identical sets are deduplicated before any comparison. The rest are matched by prefix
    filtering (Chaudhuri, Ganti and Kaushik, 2006): with elements sorted by ascending frequency,
    two similar sets must share an element in their prefixes. The most common elements sort last,
    so they generate no candidate pairs.
    """
    elements_df = materialize(elements_df)
    owners_df = materialize(_deduplicate_sets(elements_df))
    canonical_df = owners_df.filter(col("owner") == col("original")).select(
        "owner", "size"
    )
    distinct_sets_df = lookup(elements_df, canonical_df, ["owner"], "inner")

    frequencies_df = distinct_sets_df.groupBy("element").agg(
        count("*").alias("holders")
    )
    shared_df = materialize(
        lookup(
            distinct_sets_df, frequencies_df.filter("holders > 1"), ["element"], "inner"
        )
    )
    similar_df = _verify_candidate_pairs(
        _generate_candidate_pairs(shared_df, threshold_pct), shared_df, threshold_pct
    )
    return _expand_to_owner_pairs(similar_df, owners_df)


def _deduplicate_sets(elements_df: DataFrame) -> DataFrame:
    """Return each owner's set `size`, and the min owner (`original`) and count of identical sets."""
    digest = struct(*[bit_xor(xxhash64(lit(seed), "element")) for seed in (1, 2)])
    sets_df = elements_df.groupBy("owner").agg(
        count("*").alias("size"), digest.alias("digest")
    )
    canonical_df = sets_df.groupBy("size", "digest").agg(
        F.min("owner").alias("original"), count("*").alias("copies")
    )
    return lookup(sets_df, canonical_df, ["size", "digest"], "inner").drop("digest")


def _generate_candidate_pairs(shared_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return pairs whose prefixes overlap. Elements unique to one set implicitly rank first."""
    ranked_df = rank_within_group(shared_df, "owner", col("holders"), "element")
    suffix_length = col("group_size") - col("rank") + 1
    prefixes_df = ranked_df.filter(suffix_length * 100 >= col("size") * threshold_pct)
    pairs_df = generate_pairs_by_block(
        prefixes_df, ["element"], struct("size", "owner"), col("holders")
    )
    return (
        pairs_df.filter(col("a.size") * 100 >= col("b.size") * threshold_pct)
        .selectExpr("a.owner AS a", "b.owner AS b", "a.size + b.size AS both_sizes")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates_df: DataFrame, shared_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep pairs that meet the threshold, looking up each element of the smaller set `a` in `b`."""
    elements_df = shared_df.select("owner", "element")
    union_size = col("both_sizes") - col("overlap")
    return (
        lookup(elements_df.toDF("a", "element"), candidates_df, ["a"], "inner")
        .transform(
            lookup, elements_df.toDF("b", "element"), ["b", "element"], "left_semi"
        )
        .groupBy("a", "b", "both_sizes")
        .agg(count("*").alias("overlap"))
        .filter(col("overlap") * 100 >= union_size * threshold_pct)
        .select("a", "b", (col("overlap") / union_size).alias("similarity"))
    )


def _expand_to_owner_pairs(similar_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Expand pairs of deduplicated sets into owner pairs, and add the pairs with identical sets."""
    owner_struct = struct("owner", "size")
    owner_mapping_df = owners_df.select("original", owner_struct)
    expanded_df = (
        lookup(similar_df, owner_mapping_df.toDF("a", "one"), ["a"], "inner")
        .transform(lookup, owner_mapping_df.toDF("b", "other"), ["b"], "inner")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b", "similarity")
    )
    identical_df = generate_pairs_by_block(
        owners_df.filter("copies > 1"), ["original"], owner_struct, col("copies")
    )
    return expanded_df.unionByName(
        identical_df.selectExpr("a", "b", "1D AS similarity")
    ).selectExpr(
        "a.owner AS a",
        "b.owner AS b",
        "a.size AS size_a",
        "b.size AS size_b",
        "similarity",
    )
