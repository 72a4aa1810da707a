"""Tests for T-occurrence search and the Jaccard similarity join, checked against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.llm import queries
from shoplake.llm.divide_skip import InvertedIndex, merge_skip
from shoplake.llm.jaccard_join import drop_near_duplicates, find_similarity_groups
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_corpus_rows, generate_text
from tests.support.compare import assert_rows_equal

small_sets = st.sets(st.integers(0, 15), min_size=1)


def brute_force_jaccard_join(rows, width, threshold_pct):
    """Return each row's ID, shingle count, first ID in its group and neighbor count."""
    shingle_sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[i : i + width]) for i in starts})

    def is_similar(a, b):
        is_candidate = a and 100 * min(len(a), len(b)) >= threshold_pct * max(
            len(a), len(b)
        )
        return is_candidate and 100 * len(a & b) >= threshold_pct * (
            len(a) + len(b) - len(a & b)
        )

    neighbors = [
        [j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)]
        for i, a in enumerate(shingle_sets)
    ]
    results = []
    for idx, row in enumerate(rows):
        component, frontier = set(), {idx}
        while frontier:
            component |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in neighbors[node]
            } - component
        ids = [rows[node][0] for node in component]
        results.append(
            (
                row[0],
                len(shingle_sets[idx]),
                None if None in ids else min(ids),
                len(neighbors[idx]),
            )
        )
    return results


def assert_matches_brute_force(df, rows, width, threshold_pct, **options):
    groups = find_similarity_groups(df, width, threshold_pct / 100, **options)
    actual = groups.select(
        "doc_id", "n_shingles", groups["first.doc_id"].alias("first"), "n_links"
    )
    assert_rows_equal(actual, brute_force_jaccard_join(rows, width, threshold_pct))


@settings(deadline=None, database=None)
@given(st.lists(small_sets, max_size=12), st.integers(1, 6))
def test_merge_skip_matches_naive_counts(posting_lists, min_count):
    counts = Counter(value for values in posting_lists for value in values)
    expected = sorted(item for item in counts.items() if item[1] >= min_count)
    assert (
        merge_skip([sorted(values) for values in posting_lists], min_count) == expected
    )


@settings(deadline=None, database=None)
@given(st.lists(small_sets, min_size=1, max_size=25), small_sets, st.integers(1, 8))
def test_inverted_index_returns_exactly_the_sets_meeting_min_overlap(
    sets, query, min_overlap
):
    index = InvertedIndex(
        np.array([t for tokens in sets for t in tokens]), np.array([*map(len, sets)])
    )
    matches = index.search(np.array([*query]), min_overlap, np.arange(len(sets)) != 1)
    overlaps = [(i, len(tokens & query)) for i, tokens in enumerate(sets) if i != 1]
    assert list(zip(*matches)) == [pair for pair in overlaps if pair[1] >= min_overlap]


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(start, stop):
        return " ".join(f"w{i}" for i in range(start, stop))

    rows = [
        (1, make_text(0, 17)),
        (2, make_text(0, 20)),
        (3, make_text(100, 116)),
        (4, make_text(100, 119)),
    ]
    rows += [(90 - step, make_text(200 + step, 220 + step)) for step in range(25)]
    assert [row[2] for row in brute_force_jaccard_join(rows, 1, 85)] == [
        1,
        1,
        3,
        4,
        *[66] * 25,
    ]
    assert_matches_brute_force(documents(spark, rows), rows, 1, 85)


@pytest.mark.parametrize("block_shingles", [150, 50_000])
def test_dense_group_links_are_independent_of_block_size(spark, block_shingles):
    rng = random.Random(0)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(5, 12))) for _ in range(150)
    ]
    near_duplicates = [f"{generate_text(1, 40)} name{i}" for i in range(40)]
    distant_variants = [f"{generate_text(2, 9)} x{i} y{i}" for i in range(20)]
    singletons = [f"p q r s t u v w z s{i} t{i}" for i in range(5)]
    rows = list(
        enumerate(
            [
                *texts,
                *near_duplicates * 2,
                *distant_variants,
                generate_text(2, 9),
                *singletons,
            ]
        )
    )
    assert_matches_brute_force(
        documents(spark, rows), rows, 1, 80, block_shingles=block_shingles
    )


def test_dedup_without_link_counts_keeps_outliers_of_dense_cluster(spark):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(40)]
    texts = [
        " ".join(rng.sample(vocabulary, rng.choice([38, 38, 37, 33, 30])))
        for _ in range(400)
    ]
    rows = list(enumerate(texts))
    expected_ids = {row[2] for row in brute_force_jaccard_join(rows, 1, 85)}
    assert 20 < len(expected_ids) < 150
    options = {"shingle_words": 1, "threshold": 0.85, "block_shingles": 400}
    deduped_df = drop_near_duplicates(documents(spark, rows), **options)
    assert_rows_equal(deduped_df.select("doc_id"), zip(expected_ids))


def test_handles_edge_cases_and_empty_input(odd, empty):
    assert_matches_brute_force(odd, EDGE_CASE_ROWS, 4, 85)
    assert_rows_equal(drop_near_duplicates(empty), [])


def test_dedup_keeps_one_row_per_group_and_preserves_columns(odd):
    deduped_df = drop_near_duplicates(odd)
    assert deduped_df.columns == odd.columns
    assert_rows_equal(
        deduped_df.select("doc_id"),
        zip([None, None, 1, 1, 3, 4, 5, 6, 8, 9, 10, 11, 2**63 - 1]),
    )


def test_jaccard_groups_query_matches_brute_force(spark, data_dir):
    assert_rows_equal(
        queries.jaccard_groups(spark, data_dir),
        brute_force_jaccard_join(read_corpus_rows(data_dir), 4, 85),
    )
