"""Finding and redacting personal data, in built-in functions only.

Strict patterns find the plain cases. Loose ones propose many more spans, boosted trees score each
by its format and context, and a calibrated threshold per kind selects among them. The trees are
part of the query's expression, so a corpus is cleaned in one pass with no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    explode,
    greatest,
    inline,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shoplake.functions.values import let
from shoplake.llm.boosting import Tree, fit_trees, predict_margin
from shoplake.llm.corpus import valid_utf8_text
from shoplake.llm.expressions import prefix_scan, sigmoid
from shoplake.llm.fitting import fit_logistic, find_precision_threshold, probability
from shoplake.llm.pii_candidates import (
    BASE_GENERATORS,
    PII_KINDS,
    utf32_substring,
    encode_utf32,
    loose_candidates,
    find_candidate_spans,
)

CALIBRATION_FOLDS = 4
MIN_THRESHOLD = 0.5


@dataclass(frozen=True)
class SpanModel:
    """Trees, the line that turns their margin into log odds, and a threshold for each kind."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: list[float]

    def accepts(self, candidate: Column) -> Column:
        chance = sigmoid(
            self.slope * predict_margin(self.trees, candidate["features"])
            + self.intercept
        )
        return chance >= lit(self.thresholds)[candidate["span"]["kind"]]


def fit_span_model(
    examples: DataFrame,
    sample_size: int = 50_000,
    precision: float = 0.95,
    tree_count: int = 40,
) -> SpanModel:
    """Learn from rows of `text` and its true `spans`, each a `kind`, a `start` and a `stop`.

    At most `sample_size` proposed spans are used. Those from a quarter of the texts calibrate the
    scores, and set each kind's threshold so that `precision` of its selected spans are true.
    """

    def label(candidate: Column) -> Column:
        span = candidate["span"]
        is_true = exists(
            coalesce("spans", array()),
            lambda true: (true["kind"] == _kind_name(span))
            & (true["start"] == span["start"])
            & (true["stop"] == span["stop"]),
        )
        fold = pmod(F.hash("text"), lit(CALIBRATION_FOLDS))
        return concat(
            array(fold, span["kind"], is_true.cast("int")), candidate["features"]
        )

    labelled = transform(let(valid_utf8_text(), loose_candidates), label)
    sample = examples.select(explode(labelled).alias("row"), "text")
    drawn = (
        sample.orderBy(xxhash64("text"), "row")
        .limit(sample_size)
        .select("row")
        .collect()
    )
    table = np.array([found.row for found in drawn], np.int64, ndmin=2)
    if not drawn or len(np.unique(table[:, 0])) < CALIBRATION_FOLDS:
        raise ValueError("There are too few examples to fit and calibrate a model")

    is_spare = table[:, 0] == 0
    trees = fit_trees(table[~is_spare, 3:], table[~is_spare, 2], tree_count)
    kinds = table[is_spare, 1]
    is_true = table[is_spare, 2]
    features = table[is_spare, 3:]
    margins = sum(tree.predict(features) for tree in trees)
    (slope,), intercept = fit_logistic(margins[:, None], is_true)
    chances = probability(slope * margins + intercept)
    thresholds = [
        _select_threshold(chances[kinds == kind], is_true[kinds == kind], precision)
        for kind in range(len(PII_KINDS))
    ]
    return SpanModel(trees, float(slope), intercept, thresholds)


def _select_threshold(
    chances: np.ndarray, is_true: np.ndarray, precision: float
) -> float:
    """Even odds, unless the spans selected that way are right too seldom."""
    is_likely = chances >= MIN_THRESHOLD
    if is_true[is_likely].sum() >= precision * is_likely.sum():
        return MIN_THRESHOLD
    return find_precision_threshold(chances[is_likely], is_true[is_likely], precision)


def detect_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Per row, its `doc_id`, the `base` spans of the strict patterns, and all `spans`.

    A span is a `kind`, a `start` and an exclusive `stop` in code points; they are sorted by start,
    and then in the order of `KINDS`. Base spans always stay, also where kinds overlap. A span of
    the model is added unless it lies within another. Null and empty texts have none, and long ones
    are searched whole. Rows are searched one by one, so ids may be null or repeated, and other
    columns are ignored. An empty table gives no rows.
    """

    def named(span: Column) -> Column:
        place = [span[end].alias(end) for end in ("start", "stop")]
        return struct(_kind_name(span).alias("kind"), *place)

    found = _with_spans(
        documents.select("doc_id", valid_utf8_text().alias("text")), model
    )
    return found.select(
        "doc_id", *(transform(it, named).alias(it) for it in ("base", "spans"))
    )


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """All rows and columns, with a tag such as `[EMAIL]` in the text for each span.

    Overlapping spans become one tag, that of the first. A text without spans stays as it is, null
    included. Where a text changes, so does `n_chars`, if there is such a column.
    """
    packed = documents.select(struct("*").alias("row"), valid_utf8_text().alias("text"))

    def updated(text: Column) -> Column:
        row = col("row").withField("text", text)
        if "n_chars" not in documents.columns:
            return row
        return row.withField(
            "n_chars", length(text).cast(documents.schema["n_chars"].dataType)
        )

    changed = let(_replace_spans_with_tags(col("text"), col("spans")), updated)
    cleaned = when(size("spans") > 0, changed).otherwise(col("row"))
    return _with_spans(packed, model).select(inline(array(cleaned)))


def _kind_name(span: Column) -> Column:
    return lit(list(PII_KINDS))[span["kind"]]


def _with_spans(rows: DataFrame, model: SpanModel) -> DataFrame:
    text = col("text")
    accepted = F.filter(loose_candidates(text), model.accepts)["span"]
    return rows.withColumn(
        "base", sort_array(find_candidate_spans(text, BASE_GENERATORS))
    ).withColumn(
        "spans",
        sort_array(concat("base", _drop_contained_spans(accepted, col("base")))),
    )


def _drop_contained_spans(added: Column, base: Column) -> Column:
    """In order of start, longest first, a span is within another if an earlier reaches as far."""

    def lined_up(spans: Column, is_added: bool) -> Column:
        return transform(
            spans,
            lambda span: struct(
                span["start"].alias("start"),
                (-span["stop"]).alias("shortness"),
                lit(is_added).alias("is_added"),
                span.alias("span"),
            ),
        )

    def reaching_further(line: Column) -> Column:
        def select(reach: Column) -> Column:
            return F.filter(
                line, lambda it, at: it["is_added"] & (it["span"]["stop"] > reach[at])
            )

        return let(_running_max_stop(line["span"]), select)["span"]

    all_spans = concat(lined_up(base, False), lined_up(added, True))
    return let(sort_array(all_spans), reaching_further)


def _running_max_stop(spans: Column) -> Column:
    """How far the spans before each one reach, and as a last element how far all do."""
    return array_prepend(prefix_scan(spans["stop"], greatest), 0)


def _replace_spans_with_tags(text: Column, spans: Column) -> Column:
    def splice(given: Column) -> Column:
        wide, reach = given["wide"], given["reach"]

        def gap_and_tag(span: Column, at: Column) -> Column:
            tag = lit([f"[{kind.upper()}]" for kind in PII_KINDS])[span["kind"]]
            gap = utf32_substring(wide, reach[at], span["start"])
            return when(span["start"] >= reach[at], concat(gap, tag))

        rest = utf32_substring(wide, element_at(reach, -1), length(text))
        return concat_ws("", transform(spans, gap_and_tag), rest)

    prepared = struct(
        encode_utf32(text).alias("wide"), _running_max_stop(spans).alias("reach")
    )
    return let(prepared, splice)
