"""Tests for source mixing: per-source targets, scheduling and block packing."""

from collections import Counter
from itertools import cycle

import pytest

from shoplake.llm import queries
from shoplake.llm.mixing import plan_mix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_corpus_rows,
    generate_text,
    split_words,
)
from tests.support.compare import assert_rows_equal, collect_rows


def reference_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        remaining = sizes.total() - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return sizes, targets | capped
        capped |= newly_capped


def assert_matches_targets(usage_df, rows):
    (sizes, targets), sampled_words = reference_targets(rows), Counter()
    assert_rows_equal(
        usage_df.select("doc_id", "size"),
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    for row in usage_df.collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5001)


def test_blocks_are_full_and_every_prefix_approximates_source_weights(spark):
    rows = [
        (n, generate_text(n, 5 + n % 90), "en", "aaaaabcd"[n % 8]) for n in range(400)
    ]
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    pieces = plan_mix(documents(spark, rows), weights, block_words=20).pieces
    sorted_pieces = sorted(
        pieces.collect(), key=lambda piece: (piece.slot, piece.slot_offset)
    )

    slot_sizes = Counter()
    read_offsets = Counter()
    slot_sources = {}
    for piece in sorted_pieces:
        assert piece.slot_offset == slot_sizes[piece.slot]
        assert piece.first_word == read_offsets[piece.item, piece.epoch]
        assert (
            slot_sources.setdefault(piece.slot, piece.item.origin.source)
            == piece.item.origin.source
        )
        slot_sizes[piece.slot] += piece.n_words
        read_offsets[piece.item, piece.epoch] += piece.n_words
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    assert sum(size != 20 for size in slot_sizes.values()) <= len(weights)
    running_counts = Counter()
    for slot, source in slot_sources.items():
        running_counts[source] += 1
        assert abs(running_counts[source] - weights[source] * (slot + 1)) < 6

    reordered_mix = plan_mix(
        documents(spark, rows[::-1]).repartition(5), weights, block_words=20
    )
    assert set(reordered_mix.pieces.collect()) == set(sorted_pieces)


def test_select_upsamples_small_sources_and_downsamples_large_sources(spark):
    rows = [(n, generate_text(n, 10), "en", "a" if n < 4 else "b") for n in range(40)]
    df = documents(spark, rows)
    counts = Counter(collect_rows(plan_mix(df, [1]).select(df).drop("n_chars")))
    assert [counts[row] for row in rows[:4]] == [3] * 4
    assert Counter(counts[row] for row in rows[4:]) == {1: 28, 0: 8}


def test_handles_edge_cases_and_empty_input(odd, empty):
    mix = plan_mix(odd, (5, 2, 1))
    assert_matches_targets(mix.usage(), EDGE_CASE_ROWS)
    assert set(collect_rows(mix.select(odd))) < set(collect_rows(odd))
    for df in (empty, odd.filter("text IS NULL")):
        empty_mix = plan_mix(df, (5, 2, 1))
        assert_rows_equal(empty_mix.select(df), [])
        assert_rows_equal(
            empty_mix.usage().select("target", "taken"), [(0.0, 0)] * df.count()
        )


def test_source_mix_query_matches_reference_targets(spark, data_dir):
    assert_matches_targets(
        queries.source_mix(spark, data_dir), read_corpus_rows(data_dir)
    )
