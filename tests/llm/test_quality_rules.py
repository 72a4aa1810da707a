"""Tests for the quality rules: text statistics, quantile sketches and adaptive thresholds."""

import random
from collections import Counter

import pytest

from shoplake.llm import quantile_sketch, queries
from shoplake.llm.corpus import read_labels
from shoplake.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_rules,
    filter_by_rules,
    compute_text_stats,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_corpus_rows,
    generate_text,
    split_words,
)
from tests.support.builders import create_df
from tests.support.compare import assert_rows_equal, plan_of, collect_rows


def reference_counts(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return (doc_id, *counts, len(words) < 50 or 2 * n_repeat_words > len(words))


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    rng = random.Random(0)
    values = sorted([0.0] * 100 + [rng.lognormvariate(0, 3) for _ in range(900)])
    df = create_df(
        spark,
        "whole int, part int, value double",
        [(0, rng.randrange(7), v) for v in values],
    )
    merged = quantile_sketch.merge(
        quantile_sketch.sketch(df, ["whole", "part"], "value"), ["whole"]
    )
    assert_rows_equal(
        merged, collect_rows(quantile_sketch.sketch(df, ["whole"], "value"))
    )
    estimates = quantile_sketch.estimate_quantiles(
        merged, ["whole"], {"low": 0.1, "middle": 0.5, "top": 1.0}
    ).first()
    assert estimates[1:] == pytest.approx(
        (1000, 0, values[499], values[-1]), rel=quantile_sketch.RELATIVE_ERROR
    )


def test_base_rules_reject_under_50_words_or_over_half_repeated_words(spark):
    def make_text(n_unique, n_repeated):
        return " ".join([*(f"w{i}" for i in range(n_unique)), *["x"] * n_repeated])

    rows = enumerate(
        [
            make_text(49, 0),
            make_text(50, 0),
            make_text(25, 25),
            make_text(25, 26),
            make_text(47, 3),
        ]
    )
    result = apply_rules(documents(spark, rows)).select(
        "doc_id", "n_repeat_words", "base_failed"
    )
    assert_rows_equal(
        result,
        [(0, 0, True), (1, 0, False), (2, 25, False), (3, 26, True), (4, 0, False)],
    )


def test_thresholds_adapt_per_source_with_fallback_for_small_sources(spark):
    def make_symbol_heavy_text(seed):
        return generate_text(seed).replace(" ", "* ")

    rows = [(n, generate_text(n), "en", "essays") for n in range(200)]
    rows += [(n, make_symbol_heavy_text(n), "en", None) for n in range(200, 240)]
    rows += [
        (240, make_symbol_heavy_text(0), "en", "essays"),
        (241, make_symbol_heavy_text(1), "en", "tiny"),
    ]
    rows += [(242, generate_text(0), "xx", "tiny")]
    rejected_df = apply_rules(documents(spark, rows)).filter("NOT kept")
    assert_rows_equal(
        rejected_df.select("doc_id", "failed_rules"),
        [(240, ["symbols"]), (241, ["symbols"])],
    )


def test_handles_edge_cases_and_empty_input(odd, empty):
    result = apply_rules(odd).select("doc_id", *COUNT_COLUMNS, "base_failed")
    assert_rows_equal(result, [reference_counts(*row) for row in EDGE_CASE_ROWS])
    assert "Exchange" not in plan_of(
        compute_text_stats(odd)
    ) and "Python" not in plan_of(compute_text_stats(odd))
    filtered_df = filter_by_rules(odd)
    assert filtered_df.columns == odd.columns
    assert_rows_equal(
        filtered_df.select("doc_id"), zip([1, 1, 1, None, 2, 9, -(2**63)])
    )
    assert_rows_equal(filter_by_rules(empty), [])


def test_quality_rules_query_matches_reference_counts_and_labels(spark, data_dir):
    result = queries.quality_rules(spark, data_dir)
    assert_rows_equal(
        result.drop("kept", "failed_rules"),
        [reference_counts(*row) for row in read_corpus_rows(data_dir)],
    )
    labelled_df = result.join(read_labels(spark, data_dir), "doc_id").filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(collect_rows(labelled_df.select("quality", "kept")))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
