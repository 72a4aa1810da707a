"""Tests for document fingerprints, checked against exact paragraph sets."""

from pyspark.sql.functions import array_size, col, sort_array, transform

from shoplake.llm.fingerprints import (
    compare_fingerprinted_texts,
    compare_versions,
    fingerprint_text,
    fingerprint_difference,
    fingerprint_documents,
    paragraph_digest,
)
from tests.llm.corpora import EDGE_CASE_ROWS, paragraph_jaccard, split_paragraphs
from tests.support.builders import create_df
from tests.support.compare import assert_rows_equal, plan_of, collect_rows


def lines(start, stop):
    return "\n".join(f"line {i}" for i in range(start, stop))


def test_peeling_recovers_exact_paragraph_diff(spark):
    pairs = [
        (lines(0, size), lines(shift, size + 2 * shift))
        for size in (0, 3, 400)
        for shift in range(40)
    ]
    pairs += [(a[1], b[1]) for a, b in zip(EDGE_CASE_ROWS, EDGE_CASE_ROWS[1:])] + [
        (lines(0, 20_000), "other")
    ]
    rows = [
        (
            doc_id,
            a,
            b,
            [*split_paragraphs(a) - split_paragraphs(b)],
            [*split_paragraphs(b) - split_paragraphs(a)],
        )
        for doc_id, (a, b) in enumerate(pairs)
    ]
    schema = "doc_id long, old string, new string, removed array<string>, added array<string>"
    df = create_df(spark, schema, rows)
    digests = [
        sort_array(transform(name, paragraph_digest)) for name in ("removed", "added")
    ]
    expected = [
        (*row, paragraph_jaccard(*pairs[row[0]]))
        for row in collect_rows(df.select("doc_id", *digests))
    ]

    result = compare_versions(df, "old", "new")
    assert_rows_equal(result.drop("cells"), expected)
    assert "Python" not in plan_of(result) and "Exchange" not in plan_of(result)


def test_small_diff_decodes_from_fingerprints_and_large_diff_requires_retry(spark):
    pairs = [(lines(0, 3_000), lines(shift, 3_000 + shift)) for shift in (1, 40)]
    fingerprinted_df = create_df(spark, "old string, new string", pairs).select(
        fingerprint_text(col("old")).alias("old"),
        fingerprint_text(col("new")).alias("new"),
    )
    diff = fingerprint_difference(col("old")["fingerprint"], col("new")["fingerprint"])
    assert_rows_equal(
        fingerprinted_df.select(
            array_size(diff), compare_fingerprinted_texts("old", "new")["cells"]
        ),
        [(2, 24), (None, 216)],
    )


def test_fingerprints_match_iff_paragraph_sets_match(odd, empty):
    rows = collect_rows(
        odd.select("text", fingerprint_text(col("text"))["fingerprint"])
    )
    for text, fingerprint in rows:
        assert all(
            (split_paragraphs(text) == split_paragraphs(t)) == (fingerprint == f)
            for t, f in rows
        )
        assert len(fingerprint) < 800
    assert_rows_equal(
        fingerprint_documents(odd).select("doc_id"), [row[:1] for row in EDGE_CASE_ROWS]
    )
    assert_rows_equal(fingerprint_documents(empty), [])
