"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoplake.llm import queries
from shoplake.llm.boosting import fit_trees, predict_margin
from shoplake.llm.fitting import find_precision_threshold
from shoplake.llm.pii import detect_pii, fit_span_model, redact
from shoplake.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support.builders import create_df
from tests.support.compare import assert_rows_equal, plan_of, collect_rows


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def collect_spans(spark, model, texts, column):
    spans_df = detect_pii(documents(spark, enumerate(texts)), model).select(
        "doc_id", column
    )
    return [[tuple(span) for span in spans] for _, spans in sorted(spans_df.collect())]


def test_trees_learn_xor_and_spark_expression_matches_predictions(spark):
    features = np.random.default_rng(0).integers(0, 90, (600, 3))
    labels = (features[:, 0] > 30) ^ (features[:, 2] > 50)
    trees = fit_trees(features, labels, 10)
    margins = sum(tree.predict(features) for tree in trees)
    assert ((margins > 0) == labels).all()
    df = create_df(spark, "features array<int>", zip(features.tolist()))
    assert_rows_equal(
        df.select("features", predict_margin(trees, col("features"))),
        zip(features.tolist(), margins.tolist()),
    )


def test_finds_lowest_threshold_meeting_target_precision():
    scores = np.array([0.9, 0.8, 0.7, 0.7, 0.6])
    is_correct = np.array([1, 1, 1, 0, 0])
    assert [
        find_precision_threshold(scores, is_correct, target) for target in (1, 0.75)
    ] == [0.8, 0.7]
    assert find_precision_threshold(scores, 0 * is_correct, 0.5) == 1


def test_base_spans_match_reference_regexes_and_are_kept_in_final_spans(spark, model):
    fragments = [
        *"a@.-_+ ()%0\U0001f600",
        *"b.c|@x.y|1.2|.255|.256|.007|+1 |4111| 1111".split("|"),
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, "4111111111111111"], k=25))
        for _ in range(3_000)
    ]
    base_spans = collect_spans(spark, model, texts, "base")
    assert base_spans == [reference_base_spans(text) for text in texts]
    assert {span[0] for spans in base_spans for span in spans} == set(
        REFERENCE_PATTERNS
    )
    assert all(
        set(base) <= set(final)
        for base, final in zip(base_spans, collect_spans(spark, model, texts, "spans"))
    )


def test_model_has_high_recall_and_precision_on_held_out_examples(spark, model):
    held_out = generate_synthetic_examples(spark, 1_500, seed=1).collect()
    texts = [row.text for row in held_out]
    detected, base_spans = (
        collect_spans(spark, model, texts, column) for column in ("spans", "base")
    )
    true_spans = {(n, *span) for n, row in enumerate(held_out) for span in row.spans}
    model_spans = {
        (n, *span)
        for n, spans in enumerate(detected)
        for span in spans
        if span not in base_spans[n]
    }
    covered = [
        any(s <= start and stop <= e for _, s, e in detected[n])
        for n, _, start, stop in true_spans
    ]
    assert np.mean(covered) >= 0.95
    assert len(model_spans & true_spans) >= 0.93 * len(model_spans)


def test_redacts_based_on_format_and_context(spark, model):
    cases = {
        "\U0001f600 write to ann [at] example [dot] org now": "\U0001f600 write to [EMAIL] now",
        "\ufeffmail a@example.com\ufeff, 10.0.0.1": "\ufeffmail [EMAIL]\ufeff, [IP]",
        "Please call 2025550143 today": "Please call [PHONE] today",
        "or (202) 555-0143.": "or [PHONE].",
        "see 1234567812345678 4111111111111111 here": "see 1234567812345678 [CARD] here",
        f'the token = "{"3fa9c1" * 6}07be" is set': 'the token = "[SECRET]" is set',
        "x 4111111111111111@example.com": "x [EMAIL]",
        "Order 2025550143 was sent": None,
        "On 2024-03-17 we sold 1.250.000 units of version 2.0.": None,
        f"commit {'3fa9c1' * 6}07be": None,
    }
    df = with_conflicting_columns(documents(spark, enumerate(cases)))
    redacted_df = redact(df, model)
    assert redacted_df.dtypes == df.dtypes
    expected = [after or before for before, after in cases.items()]
    assert_rows_equal(
        redacted_df.select("text", "n_chars"), [(text, len(text)) for text in expected]
    )


def test_long_runs_and_many_spans_do_not_overflow_stack_or_hang(spark, model):
    runs = [fragment * 100_000 for fragment in ("7", "a", "a.", "a-")]
    texts = [f"{run} @ 1 x@example.com" for run in runs]
    texts += ["at 10.0.0.1 é " * 10_000, "1 " * 50_000]
    counts = [len(spans) for spans in collect_spans(spark, model, texts, "base")]
    assert counts == [1, 1, 1, 1, 10_000, 0]
    redacted_by_id = dict(
        collect_rows(
            redact(documents(spark, enumerate(texts)), model).select("doc_id", "text")
        )
    )
    assert redacted_by_id[4] == "at [IP] é " * 10_000


def test_handles_edge_cases_and_empty_input(spark, odd, empty, model):
    assert_rows_equal(
        detect_pii(odd, model), [(row[0], [], []) for row in EDGE_CASE_ROWS]
    )
    assert_rows_equal(redact(odd, model), collect_rows(odd))
    assert_rows_equal(redact(empty, model), [])
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(generate_synthetic_examples(spark, 0))


def test_personal_data_query_matches_reference(spark, data_dir):
    expected = []
    for doc_id, text, *_ in read_corpus_rows(data_dir):
        base_spans = reference_base_spans(text)
        serialized = ",".join(
            f"{pii_type}:{start}:{stop}" for pii_type, start, stop in base_spans
        )
        counts = [
            sum(span[0] == pii_type for span in base_spans)
            for pii_type in REFERENCE_PATTERNS
        ]
        is_clean = not base_spans and not re.search(r'(?i)token = "', text)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), is_clean)
        )
    result = queries.personal_data(spark, data_dir)
    assert "Python" not in plan_of(result) and "Exchange" not in plan_of(result)
    assert_rows_equal(result.withColumn("spans", col("spans") == ""), expected)
