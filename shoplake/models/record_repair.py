"""Repair malformed CSV records by realigning their fields with the header.

A record split by a quoted line break is simply `rejoined`. For a record with too many or too few
fields, every candidate repair that assumes a single error is tried:

* `surplus_dropped`: adjacent fields don't belong to the record;
* `fields_merged`: a value contained commas but was not quoted;
* `gap_filled`: adjacent fields are missing, or the line was truncated, possibly mid-value.

Candidates are scored by how well their values fit each column's typical patterns, and by how many
match the donor: the same record in the shop's nearest other backup. The donor also supplies missing
values. It may be older or newer, so the output includes its date and the columns taken from it.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_repeat,
    bround,
    coalesce,
    col,
    concat,
    datediff,
    explode,
    forall,
    get,
    least,
    lit,
    log,
    map_from_arrays,
    nullif,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from shoplake.functions import csv
from shoplake.functions.values import (
    with_pushdown_barrier,
    literal_array_map,
    coalesce_zero,
    value_shape,
)
from shoplake.layout import DATE_COLUMN, FREE_TEXT_ENTITIES, RECORD_KEYS, TENANT_COLUMN
from shoplake.operators.backups import get_max_row_per_key
from shoplake.operators.balance import repartition_for_parallelism
from shoplake.operators.joins import broadcast_if_small, lookup
from shoplake.operators.records import (
    validate_records,
    explode_csv_lines,
    field_positions,
)
from shoplake.operators.uploads import UPLOAD_ORDER, get_current_files
from shoplake.scratch import materialize
from shoplake.sources.tables import read_entities, read_uploads

LINE_KEY = ("path", "line_no")
CANDIDATE_KEY = (*LINE_KEY, "repair", "place")
RECORD_IDENTITY_KEY = (TENANT_COLUMN, "entity", "record_key")
# Scores are log-likelihoods. A pattern never seen in a column is given this probability.
UNSEEN_PATTERN_PROBABILITY = 1e-4
AGREEMENT_BONUS = 4.0
# Most errors are at the end of a line, so prefer that candidate unless the values suggest otherwise.
LINE_END_BONUS = 1.0


def repair_records(uploads: DataFrame, entities: Collection[str]) -> DataFrame:
    """Return one row per malformed record, with its `repair` and header-aligned `repaired_line`.

    `restored_columns` lists the columns filled from the backup of `donor_date`. Repeated header
    lines are not records and are excluded. Only malformed records, their donors and the pattern
    counts leave the tasks that read the files.
    """
    files = get_current_files(uploads, entities).drop(*UPLOAD_ORDER)
    lines = _lines(files)
    is_ragged = col("reason").isin("too_few_fields", "too_many_fields")
    malformed = materialize(
        validate_records(lines).filter(is_ragged | col("line").contains("\n"))
    )

    candidates = materialize(
        _generate_repair_candidates(
            repartition_for_parallelism(malformed.filter(is_ragged), *LINE_KEY)
        )
    )
    affected_entities = broadcast_if_small(
        candidates.select(TENANT_COLUMN, "entity").distinct()
    )
    donor_lines = _lines(
        lookup(files, affected_entities, [TENANT_COLUMN, "entity"], "left_semi")
    )
    scored = _score_candidates(
        candidates,
        _score_pattern_fit(candidates, lines),
        _find_donor_records(candidates, donor_lines),
    )
    repaired = _fill_from_donor(
        get_max_row_per_key(scored, LINE_KEY, by=["score", "place", "repair"])
    )
    rejoined = (
        malformed.filter(col("reason").isNull())
        .withColumns({"reason": lit("split_by_line_break"), "repair": lit("rejoined")})
        .withColumnRenamed("fields", "completed")
    )
    return repaired.unionByName(rejoined, allowMissingColumns=True).select(
        *LINE_KEY,
        "entity",
        "reason",
        "repair",
        "line",
        csv.join_fields(col("completed")).alias("repaired_line"),
        "restored_columns",
        "donor_date",
    )


def _lines(files: DataFrame) -> DataFrame:
    key_positions = field_positions(
        try_element_at(literal_array_map(RECORD_KEYS), "entity")
    )
    return explode_csv_lines(files, FREE_TEXT_ENTITIES, key_positions=key_positions)


def _generate_repair_candidates(malformed: DataFrame) -> DataFrame:
    """Generate candidate `values` for each single error at each position (`place`) of a record.

    Missing values are null.
    """
    num_columns = size("columns")
    position = col("place")
    surplus = size("fields") - num_columns

    def slice_fields(start: Column, count: Column = num_columns) -> Column:
        return F.slice("fields", start + 1, count)

    prefix = slice_fields(lit(0), position)
    merged = array(array_join(slice_fields(position, surplus + 1), ","))
    null_padding = array_repeat(lit(None).cast("string"), -surplus)
    repairs = {
        "surplus_dropped": when(
            surplus > 0, concat(prefix, slice_fields(position + surplus))
        ),
        "fields_merged": when(
            (surplus > 0) & (position < num_columns),
            concat(prefix, merged, slice_fields(position + surplus + 1)),
        ),
        "gap_filled": when(
            surplus < 0, concat(prefix, null_padding, slice_fields(position))
        ),
    }
    last_position = least(num_columns, size("fields"))
    values_by_repair = map_from_arrays(lit(list(repairs)), array(*repairs.values()))
    return (
        malformed.withColumn("place", explode(sequence(lit(0), last_position)))
        .select("*", explode(values_by_repair).alias("repair", "values"))
        .filter(col("values").isNotNull())
        .withColumns(
            {
                "at_line_end": position == last_position,
                "record_key": _record_key("values"),
            }
        )
        .drop("fields", "header")
    )


def _get_value_by_name(values_col: str, names_col: str, name: Column) -> Column:
    return get(values_col, (array_position(names_col, name) - 1).cast("int"))


def _record_key(values_col: str) -> Column:
    """Return the key values that identify a record within its backup."""
    return transform("key_positions", lambda position: get(values_col, position))


def _filter_valid_records(lines: DataFrame) -> DataFrame:
    return validate_records(lines).filter(col("reason").isNull())


def _extract_value_patterns(
    records: DataFrame, values_col: str, *keep_cols: str
) -> DataFrame:
    cells = records.select(
        *keep_cols, "entity", "columns", posexplode(values_col).alias("index", "value")
    )
    name = get("columns", col("index")).alias("name")
    return cells.select(*keep_cols, "entity", name, value_shape("value").alias("shape"))


def _count_value_patterns(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each value pattern per column across the valid records.

    A line's pattern preserves its commas and quotes, so only distinct line patterns are parsed.
    """
    line_patterns = (
        lines.filter(col("line") != col("header"))
        .groupBy("entity", "header", value_shape("line").alias("line"))
        .count()
        .withColumn("columns", csv.column_names(col("header")))
    )
    cells = _extract_value_patterns(
        _filter_valid_records(line_patterns), "fields", "count"
    )
    return cells.groupBy("entity", "name", "shape").agg(F.sum("count").alias("count"))


def _score_pattern_fit(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Score each candidate by its value patterns' frequency, relative to each column's most common."""
    counts = materialize(_count_value_patterns(lines))
    max_counts = counts.groupBy("entity", "name").agg(F.max("count").alias("commonest"))
    pattern_stats = broadcast_if_small(
        lookup(counts, max_counts, ["entity", "name"], "inner")
    )
    likelihood = (
        coalesce_zero(col("count") / col("commonest")) + UNSEEN_PATTERN_PROBABILITY
    )
    return (
        lookup(
            _extract_value_patterns(candidates, "values", *CANDIDATE_KEY),
            pattern_stats,
            ["entity", "name", "shape"],
        )
        .groupBy(*CANDIDATE_KEY)
        .agg(F.sum(when(col("shape").isNotNull(), log(likelihood))).alias("fit"))
    )


def _find_donor_records(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """For each candidate key and date, find a valid `copy` in the shop's nearest other backup."""
    has_key = forall("record_key", lambda part: part != "")
    candidate_keys = (
        candidates.filter(has_key).select(*RECORD_IDENTITY_KEY, DATE_COLUMN).distinct()
    )
    matching_records = (
        _filter_valid_records(lines)
        .select(
            TENANT_COLUMN,
            "entity",
            with_pushdown_barrier(_record_key("fields")).alias("record_key"),
            col(DATE_COLUMN).alias("donor_date"),
            struct("columns", "fields").alias("copy"),
        )
        .transform(
            lookup,
            broadcast_if_small(candidate_keys.drop(DATE_COLUMN)),
            RECORD_IDENTITY_KEY,
            "left_semi",
        )
    )
    # Deduplicate per record and date, so the number of dates bounds each key on both join sides.
    donors = get_max_row_per_key(matching_records, [*RECORD_IDENTITY_KEY, "donor_date"])
    donor_matches = lookup(
        candidate_keys,
        donors,
        RECORD_IDENTITY_KEY,
        "inner",
        where=col("donor_date") != col(DATE_COLUMN),
    )
    date_proximity = -F.abs(datediff("donor_date", DATE_COLUMN))
    return get_max_row_per_key(
        donor_matches.withColumn("nearness", date_proximity),
        [*RECORD_IDENTITY_KEY, DATE_COLUMN],
        by=["nearness", "donor_date"],
    )


def _score_candidates(
    candidates: DataFrame, fit_scores: DataFrame, donors: DataFrame
) -> DataFrame:
    """Add each candidate's `score`, and its donor's values aligned to its columns as `copied`."""

    def count_pairs(condition: Callable[[Column, Column], Column]) -> Column:
        return size(
            F.filter(zip_with("values", "copied", condition), lambda is_match: is_match)
        )

    match_count = count_pairs(
        lambda value, donor_value: (value != "") & (value == donor_value)
    )
    # A misparsed id can match an unrelated record, in which case most of the values conflict.
    is_same_record = match_count > count_pairs(
        lambda value, donor_value: ~donor_value.startswith(value)
    )
    score = (
        col("fit")
        + when(is_same_record, match_count * AGREEMENT_BONUS).otherwise(0)
        + when(col("at_line_end"), LINE_END_BONUS).otherwise(0)
    )
    donor_values = transform(
        "columns", lambda name: _get_value_by_name("copy.fields", "copy.columns", name)
    )
    return (
        lookup(candidates, donors, [*RECORD_IDENTITY_KEY, DATE_COLUMN])
        .join(fit_scores, list(CANDIDATE_KEY))
        .withColumn("copied", donor_values)
        .withColumns(
            {
                "score": bround(score, 6),
                "copied": when(is_same_record, col("copied")),
                "donor_date": when(is_same_record, col("donor_date")),
            }
        )
        .drop("copy")
    )


def _fill_from_donor(best_candidates: DataFrame) -> DataFrame:
    """Fill missing values, and complete a truncated last value, from the donor record."""
    is_line_truncated = col("at_line_end") & (col("repair") == "gap_filled")

    def fill_value(value: Column, position: Column) -> Column:
        donor_value = get("copied", position)
        is_value_truncated = (
            is_line_truncated
            & (position == col("place") - 1)
            & donor_value.startswith(value)
        )
        return when(value.isNull() | is_value_truncated, donor_value).otherwise(value)

    def name_if_restored(name: Column, position: Column) -> Column:
        original_value = coalesce(get("values", position), lit(""))
        return when(get("completed", position) != original_value, name)

    restored_columns = array_join(transform("columns", name_if_restored), ",")
    return best_candidates.withColumn(
        "completed", transform("values", fill_value)
    ).withColumn("restored_columns", nullif(restored_columns, lit("")))


def broken_record_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed bronze records using each shop's other backups."""
    return repair_records(read_uploads(spark, data_dir), read_entities(spark, data_dir))
