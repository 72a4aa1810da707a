"""Tests for language identification, evaluated on held-out documents."""

import zlib

import pytest
from pyspark.sql.functions import avg, col, when

from shoplake.llm import queries
from shoplake.llm.corpus import read_documents
from shoplake.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_corpus_rows,
    generate_text,
    split_words,
)
from tests.support.compare import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def model(spark, data_dirs):
    return fit_language_model(
        read_documents(spark, data_dirs["sf0.01"]).filter("doc_id % 2 = 0")
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    languages = {doc_id: lang for doc_id, _, lang, _ in read_corpus_rows(data_dir)}
    held_out = [
        doc_id for doc_id in languages if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    result = collect_rows(queries.language_id(spark, data_dir))
    assert sorted(row[0] for row in result if row[1]) == sorted(held_out)
    assert sum(row[2] == languages[row[0]] for row in result if row[1]) >= 0.98 * len(
        held_out
    )

    corrupted_lang = when(col("doc_id").isin(held_out), "xx").otherwise(col("lang"))
    mislabeled_df = read_documents(spark, data_dir).withColumn("lang", corrupted_lang)
    mislabeled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(queries.language_id(spark, str(tmp_path)), result)


def test_short_text_scores_are_calibrated_and_rejection_improves_accuracy(
    spark, data_dir, model
):
    held_out = [row for row in read_corpus_rows(data_dir) if row[0] % 2]
    rows = [
        (doc_id, " ".join(split_words(text)[:2]), lang)
        for doc_id, text, lang, _ in held_out
    ]
    df = documents(spark, rows)
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    is_correct_if_accepted = when(~col("rejected"), is_correct)
    predictions = identify_languages(df, model).join(df, "doc_id")
    metrics = predictions.agg(
        avg(is_correct), avg("score"), avg(is_correct_if_accepted)
    )
    accuracy, mean_score, accepted_accuracy = metrics.first()
    assert mean_score == pytest.approx(accuracy, abs=0.1)
    assert accepted_accuracy > max(accuracy, 0.95)


def test_unknown_script_is_assigned_known_language_but_rejected(spark, model):
    cyrillic_df = documents(
        spark, [(1, generate_text(1, syllables="ка ло ми рен ту са".split()))]
    )
    (result,) = identify_languages(cyrillic_df, model).collect()
    assert result.rejected and result.lang_pred in model.languages


def test_learns_rare_language_from_small_sample(spark):
    rare_syllables = "zy qwo xch bj gg".split()
    rows = [(n, generate_text(n, 30), "common") for n in range(600)] + [
        (600, generate_text(0, 30, rare_syllables), "rare")
    ]
    small_sample_model = fit_language_model(documents(spark, rows), sample_size=40)
    test_df = documents(
        spark,
        [(1, generate_text(999, 30, rare_syllables)), (2, generate_text(999, 30))],
    )
    assert_rows_equal(
        identify_languages(test_df, small_sample_model).select("doc_id", "lang_pred"),
        [(1, "rare"), (2, "common")],
    )


def test_handles_edge_cases_and_empty_input(odd, empty):
    result = identify_languages(odd, fit_language_model(odd))
    assert_rows_equal(
        result.select(
            "doc_id", col("lang_pred").isin("en", "fr"), col("score").between(0, 1)
        ),
        [
            (doc_id, any(map(str.isalpha, text or "")), True)
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ],
    )
    assert fit_language_model(empty) is None
    assert_rows_equal(
        identify_languages(odd, None),
        [(row[0], "und", 0.0, True) for row in EDGE_CASE_ROWS],
    )
    assert_rows_equal(
        identify_languages(empty, fit_language_model(odd.filter("doc_id = 6"))), []
    )
