"""Match renamed, duplicated and unnamed CSV columns to each entity's standard columns.

A column is standard if at least half of the entity's tenants have it. Every other column in a
header is compared, by name and by value profile, with the standard columns missing from that
header. Values are aggregated per header rather than per file, so the comparison itself is cheap.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    bround,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    log2,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    row_number,
    sqrt,
    when,
    xxhash64,
)

from shoplake.functions.values import coalesce_zero, value_shape
from shoplake.layout import TENANT_COLUMN
from shoplake.operators.joins import broadcast_if_small, lookup
from shoplake.operators.records import (
    explode_line_blocks,
    validate_records,
    split_into_line_blocks,
)
from shoplake.operators.uploads import get_current_files
from shoplake.reports.contents import get_current_headers
from shoplake.scratch import materialize
from shoplake.sources.tables import read_entities, read_uploads

STANDARD_COLUMN_TENANT_PERCENT = 50
NAME_SIMILARITY_WEIGHT = 0.3
# A match needs either very similar values, or fairly similar values and a similar name.
MIN_MATCH_SCORE = 0.55
# Value features are hashed into this many buckets, which bounds the size of a column's profile.
FEATURE_BUCKETS = 4_096
HEADER_COLUMN_KEY = ("entity", "columns", "position")


def match_columns(uploads: DataFrame, entities: Collection[str]) -> DataFrame:
    """Return one row per non-standard column of each distinct header (`shape`).

    `status` is `matched` if a `matched_column` was found; `empty` if the column never has a value,
    e.g. after a trailing comma; or `new` if it has no standard equivalent. Matches are one-to-one
    within a header.
    """
    headers = materialize(
        get_current_headers(uploads, entities).select(
            "entity", TENANT_COLUMN, "columns"
        )
    )
    nonstandard_columns = materialize(
        headers.groupBy("entity", "columns")
        .agg(
            count("*").alias("file_count"),
            count_distinct(TENANT_COLUMN).alias("tenant_count"),
        )
        .transform(lookup, _get_standard_columns(headers), ["entity"], "inner")
        .select("*", posexplode("columns").alias("position", "column_name"))
        .filter(~array_contains("usual", col("column_name")))
    )
    candidate_positions = broadcast_if_small(
        _get_candidate_positions(headers, nonstandard_columns)
    )
    profiles = materialize(
        _build_value_profiles(get_current_files(uploads, entities), candidate_positions)
    )
    non_empty_columns = profiles.select(
        *HEADER_COLUMN_KEY, lit(True).alias("has_values")
    ).distinct()
    status = (
        when(col("matched_column").isNotNull(), "matched")
        .when(col("has_values"), "new")
        .otherwise("empty")
    )
    return (
        nonstandard_columns.join(
            _select_mutual_best_matches(
                _score_column_pairs(nonstandard_columns, profiles)
            ),
            list(HEADER_COLUMN_KEY),
            "left",
        )
        .join(non_empty_columns, list(HEADER_COLUMN_KEY), "left")
        .select(
            "entity",
            array_join("columns", ",").alias("shape"),
            "position",
            "column_name",
            status.alias("status"),
            "matched_column",
            "name_similarity",
            "value_similarity",
            "file_count",
            "tenant_count",
        )
    )


def _get_standard_columns(headers: DataFrame) -> DataFrame:
    tenant_counts = headers.groupBy("entity").agg(
        count_distinct(TENANT_COLUMN).alias("tenants")
    )
    meets_threshold = (
        col("users") * 100 >= col("tenants") * STANDARD_COLUMN_TENANT_PERCENT
    )
    is_standard = meets_threshold & ~col("name").rlike(r"\A_c[0-9]+\z")
    return (
        headers.select("entity", TENANT_COLUMN, explode("columns").alias("name"))
        .groupBy("entity", "name")
        .agg(count_distinct(TENANT_COLUMN).alias("users"))
        .transform(lookup, tenant_counts, ["entity"], "inner")
        .groupBy("entity")
        .agg(collect_list(when(is_standard, col("name"))).alias("usual"))
    )


def _get_candidate_positions(
    headers: DataFrame, nonstandard_columns: DataFrame
) -> DataFrame:
    """Return the `positions` of the columns to profile in each header.

    These are its non-standard columns and the standard columns missing from other headers.
    """
    names = array_append(array_except("usual", "columns"), col("column_name"))
    candidate_names = nonstandard_columns.select(
        "entity", explode(names).alias("name")
    ).distinct()
    return (
        headers.select("entity", "columns")
        .distinct()
        .select("*", posexplode("columns").alias("position", "name"))
        .transform(lookup, candidate_names, ["entity", "name"], "left_semi")
        .groupBy("entity", "columns")
        .agg(collect_list("position").alias("positions"))
        .withColumn("header_id", xxhash64("entity", "columns"))
    )


def _build_value_profiles(
    files: DataFrame, candidate_positions: DataFrame
) -> DataFrame:
    """Count each candidate column's values by pattern and length bucket, and by last character."""
    value = col("value")
    length_bucket = floor(log2(length(value)) * 2)
    features = array(
        xxhash64(value_shape(value), length_bucket),
        xxhash64(lower(value.substr(-1, 1))),
    )
    blocks = lookup(
        split_into_line_blocks(files),
        candidate_positions,
        ["entity", "columns"],
        "inner",
    )
    return (
        validate_records(explode_line_blocks(blocks))
        .filter(col("reason").isNull())
        .withColumn("position", explode("positions"))
        .withColumn("value", get("fields", col("position")))
        .filter(value != "")
        .withColumn("feature", explode(features))
        .withColumn("feature", pmod("feature", lit(FEATURE_BUCKETS)))
        .groupBy("header_id", "position", "feature")
        .count()
        .transform(lookup, candidate_positions, ["header_id"], "inner")
        .select(*HEADER_COLUMN_KEY, "feature", "count")
    )


def _score_column_pairs(
    nonstandard_columns: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Score each non-empty, non-standard column against the standard columns its header lacks.

    Value similarity is the Bhattacharyya coefficient of the two profiles.
    """

    def normalize_counts(
        counts: DataFrame, keys: tuple[str, ...], output_col: str
    ) -> DataFrame:
        total = F.sum("count").over(Window.partitionBy(*keys))
        return counts.select(*keys, "feature", (col("count") / total).alias(output_col))

    profiles_by_name = (
        profiles.withColumn("matched_column", get("columns", col("position")))
        .groupBy("entity", "matched_column", "feature")
        .agg(F.sum("count").alias("count"))
    )
    standard_frequencies = normalize_counts(
        profiles_by_name, ("entity", "matched_column"), "usual_share"
    )
    value_similarity = coalesce_zero(F.sum(sqrt(col("share") * col("usual_share"))))
    return (
        nonstandard_columns.withColumn(
            "matched_column", explode(array_except("usual", "columns"))
        )
        .join(
            normalize_counts(profiles, HEADER_COLUMN_KEY, "share"),
            list(HEADER_COLUMN_KEY),
        )
        .transform(
            lookup, standard_frequencies, ["entity", "matched_column", "feature"]
        )
        .groupBy(*HEADER_COLUMN_KEY, "column_name", "matched_column")
        .agg(bround(value_similarity, 4).alias("value_similarity"))
        .withColumn(
            "name_similarity", _name_similarity("column_name", "matched_column")
        )
        .drop("column_name")
    )


def _name_similarity(left_col: str, right_col: str) -> Column:
    """Return 1 if one name contains the other, else their normalised Levenshtein similarity.

    Digits and punctuation are ignored.
    """
    a, b = (
        regexp_replace(name, r"\A_c[0-9]+\z|[^\p{L}\p{M}]", "")
        for name in (left_col, right_col)
    )
    return (
        when((a == "") | (b == ""), 0.0)
        .when(a.contains(b) | b.contains(a), 1.0)
        .otherwise(1 - levenshtein(a, b) / greatest(length(a), length(b)))
    )


def _select_mutual_best_matches(pairs: DataFrame) -> DataFrame:
    """Keep pairs that reach `MIN_MATCH_SCORE` and in which each column is the other's best match."""
    score = NAME_SIMILARITY_WEIGHT * col("name_similarity") + (
        1 - NAME_SIMILARITY_WEIGHT
    ) * col("value_similarity")

    def is_best_for(column: str) -> Column:
        window = Window.partitionBy("entity", "columns", column)
        return (
            row_number().over(
                window.orderBy(score.desc(), "position", "matched_column")
            )
            == 1
        )

    return (
        pairs.filter(score >= MIN_MATCH_SCORE)
        .withColumn(
            "is_mutual", is_best_for("position") & is_best_for("matched_column")
        )
        .filter("is_mutual")
        .drop("is_mutual")
    )


def header_column_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the non-standard CSV columns that are renamed standard columns."""
    return match_columns(read_uploads(spark, data_dir), read_entities(spark, data_dir))
