"""Tests for the quality classifier: held-out accuracy and the effect of host and path priors."""

import pytest
from pyspark.sql.functions import avg, col

from shoplake.llm import queries
from shoplake.llm.corpus import read_documents, read_labels
from shoplake.llm.quality_classifier import (
    filter_by_quality,
    score_quality,
    parse_url_site,
)
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, split_words
from tests.support.builders import create_df
from tests.support.compare import assert_rows_equal, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def compute_accuracy(scores, labels):
    is_correct = col("kept") == (col("quality") == 1)
    return scores.join(labels, "doc_id").agg(avg(is_correct.cast("int"))).first()[0]


def test_predicts_held_out_labels(spark, data_dir):
    labels = read_labels(spark, data_dir)
    scores = score_quality(
        read_documents(spark, data_dir), labels.filter("doc_id % 2 = 0")
    )
    assert compute_accuracy(scores, labels.filter("doc_id % 2 = 1")) >= 0.97
    assert compute_accuracy(queries.quality_scores(spark, data_dir), labels) >= 0.99


def score_unlabelled_pages(spark, label_counts):
    """Score one unlabelled page per site, given each site's (positive, negative) label counts.

    All pages have identical text, so only the site priors can distinguish them.
    """
    pages = [
        (f"https://{site}/page", quality)
        for site, (n_positive, n_negative) in label_counts.items()
        for quality in [None, *[1] * n_positive, *[0] * n_negative]
    ]
    rows = [
        (doc_id, quality, url, generate_text(0))
        for doc_id, (url, quality) in enumerate(pages)
    ]
    df = create_df(spark, f"{LABELS_SCHEMA}, url string, text string", rows)
    scores = score_quality(df, df, **parse_url_site(col("url"))).join(df, "doc_id")
    return scores.filter("quality IS NULL").orderBy("doc_id").collect()


def test_uninformative_text_falls_back_to_path_prior_then_host_prior(spark):
    sites = {
        "good.example/news": (57, 3),
        "good.example/spam": (2, 28),
        "good.example/new": (0, 0),
        "bad.example/news": (3, 57),
        "tiny.example/news": (0, 1),
    }
    news, spam, new, bad, tiny = score_unlabelled_pages(spark, sites)
    assert abs(news.evidence) < 0.01
    assert news.score > 0.85 > new.score > 0.5 > tiny.score > max(spam.score, bad.score)
    assert new.path_prior == pytest.approx(new.host_prior)
    assert [row.kept for row in (news, spam, new, bad)] == [True, False, True, False]


def test_small_site_shrinks_to_corpus_mean_when_site_variance_is_low(spark):
    sites = {
        f"site{n_positive}.example/news": (n_positive, 40 - n_positive)
        for n_positive in range(24, 34)
    }
    *_, tiny = score_unlabelled_pages(spark, sites | {"tiny.example/news": (0, 2)})
    assert tiny.kept and tiny.score == pytest.approx(0.71, abs=0.05)


def test_handles_edge_cases_and_empty_input(spark, odd, empty):
    label_rows = [(1, 1), (1, 1), (1, 0), (2, None), (None, 0), (9, 1)]
    label_rows += [(doc_id, 0) for doc_id in (6, 8, 10, 11, 2**63 - 1)]
    labels = create_df(spark, LABELS_SCHEMA, label_rows)
    scores = score_quality(odd, labels).select("doc_id", col("score").between(0, 1))
    assert_rows_equal(scores, [(row[0], True) for row in EDGE_CASE_ROWS])
    filtered_df = filter_by_quality(odd, labels)
    assert filtered_df.columns == odd.columns
    assert_rows_equal(
        filtered_df.select("doc_id"), zip([1, 1, 1, None, 2, 9, -(2**63)])
    )
    assert_rows_equal(filter_by_quality(empty, labels), [])


def test_single_class_labels_keep_all_non_blank_documents(spark, odd):
    filtered_df = filter_by_quality(odd, create_df(spark, LABELS_SCHEMA, [(1, 0)]))
    assert_rows_equal(
        filtered_df, [row for row in collect_rows(odd) if split_words(row[1])]
    )
