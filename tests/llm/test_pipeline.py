"""End-to-end tests for the corpus pipeline, where each stage's output feeds the next."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.builders import create_df
from tests.support.compare import assert_rows_equal, collect_rows


def write_labels(spark, data_dir, labels):
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )


def test_pipeline_filters_deduplicates_redacts_and_mixes(spark, tmp_path):
    high_quality = [
        (100 + n, generate_text(100 + n, 300), "en", "xyz"[n % 3]) for n in range(30)
    ]
    low_quality = [
        (200 + n, generate_text(n).upper().replace(" ", "!! "), "en", "x")
        for n in range(10)
    ]
    duplicates = [
        (300, high_quality[0][1], "en", "y"),
        (301, f"{high_quality[1][1]} one more line", "en", "z"),
    ]
    # The email address is synthetic.
    pii_row = (400, f"{generate_text(400, 300)} ann@example.com", "en", "x")
    labels = [(row[0], 1) for row in high_quality[:15]] + [
        (row[0], 0) for row in low_quality[:5]
    ]
    write_labels(spark, tmp_path, labels)

    input_df = docs = with_conflicting_columns(
        documents(
            spark, [*high_quality, *low_quality, *duplicates, pii_row, *EDGE_CASE_ROWS]
        )
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_df.dtypes
        stage_outputs.append(
            collect_rows(
                docs.filter("doc_id BETWEEN 100 AND 400").select("doc_id", "text")
            )
        )
    filtered, deduped, redacted, mixed = stage_outputs

    assert sorted(filtered) == [
        row[:2] for row in (*high_quality, *duplicates, pii_row)
    ]
    assert sorted(deduped) == [row[:2] for row in (*high_quality, pii_row)]
    assert sorted(redacted) == [
        *(row[:2] for row in high_quality),
        (400, f"{generate_text(400, 300)} [EMAIL]"),
    ]
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 3
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert_rows_equal(
        encoded.select("doc_id", "round_trip"),
        [(row.doc_id, True) for row in docs.collect()],
    )
    assert all(split_words(row.text) for row in docs.collect())


def test_pipeline_handles_empty_corpus(spark, empty, tmp_path):
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    write_labels(spark, tmp_path, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "n_tokens", "token_ids", "round_trip"]
    assert_rows_equal(result, [])
