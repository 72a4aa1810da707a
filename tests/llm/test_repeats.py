"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.llm import queries
from shoplake.llm.corpus import document_key
from shoplake.llm.repeats import remove_duplicate_substrings
from shoplake.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_corpus_rows, generate_text
from tests.support.compare import assert_rows_equal, collect_rows


def brute_force_remove_repeats(ordered_rows, window):
    """Map each (doc_id, text) to its byte size, removed span starts and stops, and kept bytes."""
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(row[:2] for row in ordered_rows):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        results[doc_id, text] = (
            len(data),
            [s for s, _ in spans],
            [s for _, s in spans],
            kept_bytes,
        )
    return results


def assert_matches_brute_force(df, rows, window, **options):
    expected = brute_force_remove_repeats(
        collect_rows(df.orderBy(document_key()).select("doc_id", "text")), window
    )
    deduped_df = remove_duplicate_substrings(df, window, **options)
    actual_df = deduped_df.select(
        "doc_id", "n_bytes", "spans.start", "spans.stop", "kept"
    )
    assert_rows_equal(actual_df, [(row[0], *expected[row[:2]]) for row in rows])


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"abab", b"a" * 19]), max_size=60
    )
)
def test_suffix_array_and_lcp_match_brute_force(parts):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def test_suffix_array_handles_deep_recursion_on_fibonacci_word():
    previous, text = b"a", b"ab"
    while len(text) < 4_000:
        previous, text = text, text + previous
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8)).tolist()
    assert suffix_array == sorted(range(len(text)), key=lambda start: text[start:])


def test_duplicate_requires_full_window_match_within_one_document(spark):
    text = generate_text(1)[:100]
    rows = list(
        enumerate(
            [text, f"!{text[:99]}", text[99:] + text[:50], text[50:], f"<{text}>"], 5
        )
    )
    expected = [
        *((doc_id, doc_text.encode()) for doc_id, doc_text in rows[:4]),
        (9, b"<>"),
    ]
    assert_rows_equal(
        remove_duplicate_substrings(documents(spark, rows)).select("doc_id", "kept"),
        expected,
    )


@pytest.mark.parametrize("window", [1, 9])
def test_removes_dense_overlapping_duplicates(spark, window):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("abé", k=rng.randrange(120)))) for n in range(60)]
    assert_matches_brute_force(documents(spark, rows), rows, window)


def test_substring_common_to_all_documents_is_deduplicated_across_shards(spark):
    rows = [
        (n, f"{generate_text(n, 9)} {generate_text(0, 11)} {generate_text(n % 40, 9)}")
        for n in range(1, 150)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, 100, shard_bytes=8_000)


def test_handles_edge_cases_and_empty_input(odd, empty):
    assert_matches_brute_force(odd, EDGE_CASE_ROWS, 100)
    assert_rows_equal(remove_duplicate_substrings(empty), [])


def test_dedup_query_matches_brute_force_on_sample_corpus(spark, data_dir):
    reference = brute_force_remove_repeats(sorted(read_corpus_rows(data_dir)), 100)
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(starts),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, _), (size, starts, _, kept_bytes) in reference.items()
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, data_dir), expected)
