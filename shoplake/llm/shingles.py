"""Word shingle sets for texts, represented as 64-bit hashes."""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from shoplake.llm.arrays import (
    GOLDEN_GAMMA,
    IS_WORD_BYTE,
    counts_to_bounds,
    chunked_udf,
    enumerate_groups,
    hash_spans,
    make_list_array,
    find_run_starts,
    splitmix64_mix,
    make_struct_array,
    find_true_runs,
    unpack_bytes,
)

CHUNK_BYTES = 512 << 10
SHINGLE_SET_SCHEMA = "struct<size: long, digest: binary, shingles: array<long>>"


def shingle_set(text: Column, width: int, sample_fraction: float = 1.0) -> Column:
    """Compute the distinct shingles of `width` words in a text, after ASCII lowercasing.

    A text with fewer words yields one shingle containing all of them. Returns the `size` and
    128-bit `digest` of the full set, and the `shingles` in the lowest `sample_fraction` of the hash
    range. Sampling is consistent: a sampled shingle is listed for every text that contains it.
    """
    highest = min(int(sample_fraction * 2**64), 2**64 - 1)
    build_sets = partial(_build_shingle_sets, width=width, highest=highest)
    return chunked_udf(build_sets, SHINGLE_SET_SCHEMA, CHUNK_BYTES)(text.cast("binary"))


def _build_shingle_sets(texts: pa.Array, width: int, highest: int) -> pa.Array:
    data, bounds = unpack_bytes(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts, stops = find_true_runs(IS_WORD_BYTE.take(data), bounds)
    word_counts = np.diff(np.searchsorted(starts, bounds))
    shingles, counts = hash_shingles(
        hash_spans(data, starts, stops), word_counts, width
    )

    sorted_hashes = map(np.sort, np.split(shingles, counts_to_bounds(counts)[1:-1]))
    shingle_sets = [hashes[find_run_starts(hashes)] for hashes in sorted_hashes]
    sampled = [hashes[hashes <= highest] for hashes in shingle_sets]
    return make_struct_array(
        size=np.array([len(hashes) for hashes in shingle_sets]),
        digest=pa.array(
            [hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets]
        ),
        shingles=make_list_array(
            np.concatenate(sampled).view(np.int64),
            counts_to_bounds([*map(len, sampled)]),
        ),
    )


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of a batch of texts, in order, and the shingle count per text."""
    padded_starts = counts_to_bounds(word_counts + width)
    text_indices, positions = enumerate_groups(word_counts)
    padded = np.zeros(padded_starts[-1], np.uint64)
    padded[padded_starts[text_indices] + positions] = word_hashes
    combined = padded[:-width]
    for step in range(1, width):
        combined = combined * GOLDEN_GAMMA + padded[step : step - width]
    counts = np.maximum(word_counts - (width - 1), word_counts > 0)
    text_indices, positions = enumerate_groups(counts)
    return splitmix64_mix(combined[padded_starts[text_indices] + positions]), counts
