"""Quality filters with adaptive thresholds per language and source, using only built-in functions.

Text statistics are computed once per row and aggregated into quantile sketches per language and
source. Each group's quartiles determine its thresholds, which are joined back to the documents.
The thresholds are Tukey fences, based on a multiple of the interquartile range (IQR), rather than
percentiles, so a group without outliers loses no documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shoplake.functions.values import let
from shoplake.llm import quantile_sketch
from shoplake.llm.corpus import (
    WORD_PATTERN,
    document_key,
    with_document_key,
    materialize_join_side,
    text_or_empty,
)
from shoplake.llm.expressions import positions, share
from shoplake.operators.joins import lookup
from shoplake.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
QUARTILES = {"lower": 0.25, "upper": 0.75}


@dataclass(frozen=True)
class Rule:
    """An outlier check on the ratio `part / whole`. Flags high values, and low ones if `two_sided`.

    `least_spread` is a floor for the IQR, needed for example when the ratio is zero in most
    documents.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return share(col(self.part), col(self.whole))


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", 0.025),
    Rule("capitals", "n_capitals", "word_chars", 0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.1),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    fence: float = 4.0,
    min_group: int = 30,
    min_words: int = 50,
) -> DataFrame:
    """Evaluate the quality rules for each row.

    Returns `key`, `doc_id`, the count columns, `base_failed`, `failed_rules` and `kept`.

    A text fails the base check if it has fewer than `min_words` words (including null and empty
    texts), or if over half its words are in repeated trigrams. These texts are excluded when
    computing thresholds. A rule fails if its ratio is more than `fence` IQRs beyond the group's
    quartiles; a value exactly on the threshold passes. A group with fewer than `min_group` texts
    falls back to its language's thresholds, or to the corpus's if the language is also too small.

    A null language or source is treated as a regular group. Duplicate rows are each counted and get
    the same result. IDs may be null, and other columns are ignored. Long texts are not truncated,
    and empty input returns no rows.
    """
    stats_df = materialize(compute_text_stats(documents)).withColumn(
        "base_failed",
        (col("n_words") < min_words) | (2 * col("n_repeat_words") > col("n_words")),
    )
    quartiles_df = _compute_group_quartiles(
        stats_df.filter(~col("base_failed")), rules, min_group
    )
    failed_rules = array_compact(
        array(*(when(_violates_rule(rule, fence), rule.name) for rule in rules))
    )
    return (
        lookup(stats_df, materialize_join_side(quartiles_df), ["group"])
        .select(
            "key",
            "key.doc_id",
            *COUNT_COLUMNS,
            "base_failed",
            failed_rules.alias("failed_rules"),
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def filter_by_rules(documents: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that pass `apply_rules`, with all their original columns."""
    rejected_keys = apply_rules(documents, **kwargs).filter(~col("kept")).select("key")
    return (
        with_document_key(documents)
        .join(materialize_join_side(rejected_keys), "key", "left_anti")
        .select("row.*")
    )


def compute_text_stats(documents: DataFrame) -> DataFrame:
    """Return each row's `key`, `group` and count columns, in O(n log n) for a text of n words."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized_df = documents.select(
        document_key().alias("key"),
        struct("lang", "source").alias("group"),
        text_or_empty().alias("text"),
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0).alias("words"),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(_sorted_windows(words), _count_repeated_words),
    }
    return tokenized_df.withColumn(
        "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    ).select(
        "key",
        "group",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _sorted_windows(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""

    def build_trigram(pos: Column) -> Column:
        phrase = concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return struct(phrase.alias("phrase"), pos.alias("at"))

    return sort_array(transform(positions(size(words) - 2), build_trigram))


def _count_repeated_words(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(windows, index - 1)
        next_window = get(windows, index + 1)
        return (window["phrase"] == prev_window["phrase"]) | (
            window["phrase"] == next_window["phrase"]
        )

    starts = F.filter(windows, is_duplicate)["at"]
    covered_positions = flatten(
        transform(starts, lambda pos: array(pos, pos + 1, pos + 2))
    )
    return size(array_distinct(covered_positions))


def _compute_group_quartiles(
    stats_df: DataFrame, rules: Sequence[Rule], min_group: int
) -> DataFrame:
    """Return a map of `quartiles` by rule per `group`, from the finest level with enough texts."""
    ratios = create_map(
        *(item for rule in rules for item in (lit(rule.name), rule.value))
    )
    values_df = stats_df.select("group", explode(ratios).alias("rule", "value"))
    sketches = materialize(
        quantile_sketch.sketch(values_df, ["group", "rule"], "value")
    ).withColumns(
        {"language": struct("group.lang"), "corpus": col("group").isNotNull()}
    )
    min_count_by_level = {"group": min_group, "language": min_group, "corpus": 1}
    groups = sketches.select(*min_count_by_level).distinct()
    for level, min_count in min_count_by_level.items():
        merged = quantile_sketch.merge(sketches, [level, "rule"])
        quartiles_by_rule = map_from_entries(
            collect_list(struct("rule", struct(*QUARTILES)))
        )
        level_quartiles = (
            quantile_sketch.estimate_quantiles(merged, [level, "rule"], QUARTILES)
            .filter(col("count") >= min_count)
            .groupBy(level)
            .agg(quartiles_by_rule.alias(f"of_{level}"))
        )
        groups = lookup(groups, level_quartiles, [level])
    finest_quartiles = coalesce(*(f"of_{level}" for level in min_count_by_level))
    return groups.select("group", finest_quartiles.alias("quartiles"))


def _violates_rule(rule: Rule, fence: float) -> Column:
    lower, upper = (col("quartiles")[rule.name][name] for name in QUARTILES)
    margin = fence * greatest(upper - lower, lit(rule.least_spread))
    too_high = rule.value > upper + margin
    return too_high | (rule.value < lower - margin) if rule.two_sided else too_high
