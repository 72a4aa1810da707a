"""A compact feature vector that describes the style of a text, independent of its topic."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from shoplake.llm.arrays import (
    IS_WORD_BYTE,
    chunked_udf,
    hash_spans,
    make_list_array,
    find_run_starts,
    find_true_runs,
    unpack_bytes,
)
from shoplake.llm.shingles import hash_shingles

CHUNK_BYTES = 512 << 10

# All other bytes, such as lowercase letters and non-ASCII bytes, form one additional class.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
BYTE_TO_CLASS = sum(
    class_id * np.isin(np.arange(256), list(chars.encode()))
    for class_id, chars in enumerate(CHARACTER_CLASSES, 1)
)
WORD_LENGTH_BIN_EDGES = (2, 3, 4, 6, 9, 13, 21)


def text_profile(text: Column) -> Column:
    """Compute character class, word length, repetition and length features over the full text."""
    return chunked_udf(_compute_profiles, "array<float>", CHUNK_BYTES)(
        text.cast("binary")
    )


def _compute_profiles(texts: pa.Array) -> pa.Array:
    data, bounds = unpack_bytes(texts)
    starts, stops = find_true_runs(IS_WORD_BYTE.take(data), bounds)
    word_hashes = hash_spans(data, starts, stops)
    word_counts = np.diff(np.searchsorted(starts, bounds))
    length_bins = np.searchsorted(WORD_LENGTH_BIN_EDGES, stops - starts, "right")
    line_spans = find_true_runs(data != ord("\n"), bounds)
    features = np.column_stack(
        [
            _normalized_histograms(
                BYTE_TO_CLASS.take(data), np.diff(bounds), len(CHARACTER_CLASSES) + 1
            ),
            _normalized_histograms(
                length_bins, word_counts, len(WORD_LENGTH_BIN_EDGES) + 1
            ),
            _duplicate_ratio(word_hashes, word_counts),
            _duplicate_ratio(*hash_shingles(word_hashes, word_counts, 3)),
            _duplicate_ratio(
                hash_spans(data, *line_spans),
                np.diff(np.searchsorted(line_spans[0], bounds)),
            ),
            10 / (10 + word_counts),
        ]
    )
    profiles = np.column_stack([features, np.sqrt(features)]).astype(np.float32)
    return make_list_array(
        profiles.ravel(), np.arange(len(texts) + 1) * profiles.shape[1]
    )


def _normalized_histograms(
    classes: np.ndarray, counts: np.ndarray, class_count: int
) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(counts)) * class_count, counts) + classes
    histograms = np.bincount(flat_indices, minlength=len(counts) * class_count).reshape(
        -1, class_count
    )
    return histograms / np.maximum(counts, 1)[:, None]


def _duplicate_ratio(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's `hashes` that duplicate an earlier hash in that text."""
    text_indices = np.repeat(np.arange(len(counts)), counts)
    packed_keys = np.sort(text_indices << 36 | (hashes >> 28).view(np.int64))
    distinct_counts = np.bincount(
        packed_keys[find_run_starts(packed_keys)] >> 36, minlength=len(counts)
    )
    return (counts - distinct_counts) / np.maximum(counts, 1)
