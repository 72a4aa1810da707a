"""Exact substring deduplication of a corpus using sharded suffix arrays.

A window is any substring of `window` bytes. Identical windows must end up in the same suffix
array, so they are sharded by content: a window's anchor (its minimizer) is the minimum hash of its
fixed-length n-grams. Identical windows share an anchor, and adjacent windows usually do too, so
consecutive windows are shuffled together as one passage.

1. Exact duplicates of an earlier text are handled separately. In the remaining texts, runs of
   windows whose anchor occurs only once cannot be duplicates. All other runs are candidates.
2. Identical passages are reduced to the earliest before the shuffle, so a million copies cost the
   same as one. Anchors that are still skewed are split again using longer n-grams.
3. Each shard's suffix array groups identical windows and identifies their first occurrence.
4. Candidates that are not a first occurrence in any shard are removed.

Anchors are used only for partitioning. Windows are compared on their actual bytes.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    get,
    inline,
    inline_outer,
    lit,
    pmod,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from shoplake.functions.values import let
from shoplake.llm.arrays import (
    GOLDEN_GAMMA,
    chunked_udf,
    make_list_array,
    find_run_starts,
    splitmix64_mix,
    make_struct_array,
    find_true_runs,
    unpack_bytes,
)
from shoplake.llm.corpus import (
    document_key,
    materialize_join_side,
    text_or_empty,
    workspace,
)
from shoplake.llm.expressions import positions
from shoplake.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from shoplake.operators.joins import lookup, union_all
from shoplake.scratch import ScratchFolder, materialize
from shoplake.session import parallelism

CHUNK_BYTES = 128 << 10
RUNS_SCHEMA = "array<struct<anchor: long, start: int, stop: int>>"
SPANS_SCHEMA = "array<struct<start: int, stop: int>>"
CLEARED_RUNS_SCHEMA = "doc_id long, version long, start int, stop int"


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of `window` bytes that also occurs earlier.

    Earlier means in a document with a smaller ID, or at a lower offset in the same document.
    Matches may overlap but never cross documents, and all are evaluated against the original input.
    Returns `doc_id`, `n_bytes`, the maximal removed `spans` as byte offsets, and the remaining
    bytes as `kept`. A span may end inside a multi-byte character.

    Texts shorter than the window, including null texts, are unchanged. Null IDs sort first, and
    different texts with the same ID are ordered by hash. Duplicate rows count as one document, and
    each gets its result. Long texts are not truncated, other columns are ignored, and empty input
    returns no rows. `shard_bytes` controls task memory (about 100 times its value) and doesn't
    affect the result.
    """
    if window < 1:
        raise ValueError("The window must be at least one byte")
    texts = documents.select(document_key(), text_or_empty().cast("binary")).toDF(
        "key", "bytes"
    )
    with workspace(documents.sparkSession, "repeats") as scratch:
        gram = math.ceil(window / 3)
        exact_duplicates = materialize_join_side(
            _find_exact_duplicates(texts, window, scratch)
        )
        with workspace(documents.sparkSession, "anchors") as anchor_scratch:
            originals = texts.join(exact_duplicates, "key", "left_anti")
            candidates = scratch.store(
                _find_candidate_runs(originals, window, gram, anchor_scratch)
            )
        passages = _extract_distinct_passages(
            texts.join(candidates, "key").withColumn("offset", lit(0)), window
        )
        first_occurrences = (
            _assign_shards(passages, window, gram, shard_bytes, scratch)
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _find_first_occurrences(shard, window),
                CLEARED_RUNS_SCHEMA,
            )
            .groupBy(struct("doc_id", "version").alias("key"))
            .agg(collect_list(struct("start", "stop")).alias("runs"))
        )
        removed_spans = materialize(
            _compute_removed_spans(candidates, first_occurrences, window).union(
                exact_duplicates
            )
        )
    spans = coalesce("spans", array().cast(SPANS_SCHEMA))
    return texts.join(removed_spans, "key", "left").select(
        "key.doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(col("bytes"), spans).alias("kept"),
    )


def _find_exact_duplicates(
    texts: DataFrame, window: int, scratch: ScratchFolder
) -> DataFrame:
    """Find exact duplicates of earlier texts of at least `window` bytes, with full-text `spans`."""
    digests = scratch.store(
        texts.select(
            "key", F.length("bytes").alias("size"), sha2("bytes", 256).alias("digest")
        )
    ).filter(col("size") >= window)
    first_keys = digests.groupBy("digest").agg(F.min("key").alias("first"))
    return (
        lookup(digests, first_keys, ["digest"], "inner", col("key") != col("first"))
        .select("key", array(struct(lit(0), "size")).cast(SPANS_SCHEMA).alias("spans"))
        .distinct()
    )


def _find_candidate_runs(
    texts: DataFrame, window: int, gram: int, scratch: ScratchFolder
) -> DataFrame:
    """Return, per `key`, the `runs` of window start offsets whose anchor occurs more than once.

    A run can contain an internal duplicate only if its anchor recurs within it. Such runs are split
    at each occurrence, so the anchor is counted more than once.
    """
    runs = scratch.store(
        texts.select("key", inline(_anchor_runs(col("bytes"), window, gram)))
    )
    repeated_anchors = (
        runs.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return (
        lookup(runs, repeated_anchors, ["anchor"], "left_semi")
        .groupBy("key")
        .agg(collect_set(struct("anchor", "start", "stop")).alias("runs"))
    )


def _extract_distinct_passages(texts: DataFrame, window: int) -> DataFrame:
    """Extract a passage for each of the `runs` and deduplicate them, keeping the earliest.

    `offset` is the position of `bytes` within the original document.
    """
    length = col("stop") - col("start") + (window - 1)
    location = struct("key", (col("offset") + col("start")).alias("offset"))
    # Use inline_outer so that Spark doesn't compute the runs twice just to check for emptiness.
    return (
        texts.select("key", "offset", "bytes", inline_outer("runs"))
        .groupBy("anchor", substring("bytes", col("start") + 1, length).alias("bytes"))
        .agg(F.min(location).alias("place"))
        .select("anchor", "bytes", "place.*")
    )


def _assign_shards(
    passages: DataFrame,
    window: int,
    gram: int,
    shard_bytes: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Assign each passage a `shard`, splitting skewed anchors with progressively longer n-grams.

    The loop ends at the latest when `gram` equals `window`, as each anchor then has one passage.
    """
    size = F.sum(F.length("bytes"))
    balanced_dfs, total_bytes = [], 0
    while True:
        passages, stored_bytes = scratch.store_measured(passages, size)
        total_bytes += stored_bytes
        anchor_sizes = passages.groupBy("anchor").agg(size.alias("size"))
        skewed_anchors, skewed_count = scratch.store_measured(
            anchor_sizes.filter(col("size") > shard_bytes // 2).select("anchor"),
            count("*"),
        )
        if not skewed_count or gram == window:
            break
        balanced_dfs.append(lookup(passages, skewed_anchors, ["anchor"], "left_anti"))
        gram = window - (window - gram) // 3
        passages = (
            lookup(passages, skewed_anchors, ["anchor"], "left_semi")
            .withColumn("runs", _anchor_runs(col("bytes"), window, gram))
            .transform(_extract_distinct_passages, window)
        )
    shard_count = max(
        total_bytes // shard_bytes + 1, parallelism(passages.sparkSession)
    )
    shard = pmod(xxhash64("anchor"), lit(shard_count))
    return union_all([*balanced_dfs, passages]).select(
        shard.alias("shard"), "key.*", "offset", "bytes"
    )


def _find_first_occurrences(shard: pa.Table, window: int) -> pa.Table:
    """Return the runs of window start offsets that are first occurrences within a shard."""
    shard = shard.sort_by(
        [(name, "ascending") for name in ("doc_id", "version", "offset")],
        null_placement="at_start",
    )
    data, bounds = unpack_bytes(shard["bytes"].combine_chunks())
    suffix_array = build_suffix_array(data)
    is_group_start = compute_permuted_lcp(data, suffix_array) < window
    group_ids = np.cumsum(is_group_start.take(suffix_array), dtype=np.int32)

    fits_in_passage = (
        np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data)) >= window
    )
    window_ranks = np.flatnonzero(fits_in_passage.take(suffix_array))
    is_first = np.zeros(len(data), bool)
    is_first[
        np.minimum.reduceat(
            suffix_array[window_ranks], find_run_starts(group_ids[window_ranks])
        )
    ] = True

    starts, stops = find_true_runs(is_first, bounds)
    passage_indices = np.searchsorted(bounds, starts, "right") - 1
    shifts = (shard["offset"].to_numpy() - bounds[:-1])[passage_indices]
    return (
        shard.select(["doc_id", "version"])
        .take(passage_indices)
        .append_column("start", pa.array(starts + shifts, pa.int32()))
        .append_column("stop", pa.array(stops + shifts, pa.int32()))
    )


def _compute_removed_spans(
    candidates: DataFrame, first_occurrences: DataFrame, window: int
) -> DataFrame:
    """Return, per `key`, the byte `spans` covered by candidates that are not first occurrences.

    Disjoint runs are represented by their start and stop boundaries. First-occurrence runs lie
    within candidate runs, so subtracting them is the symmetric difference of the two boundary sets.
    """

    def symmetric_difference(left: Column, right: Column) -> Column:
        return concat(array_except(left, right), array_except(right, left))

    def to_merged_spans(boundaries: Column) -> Column:
        def is_span_boundary(boundary: Column, index: Column) -> Column:
            adjacent_run_boundary = get(boundaries, index - 1 + 2 * (index % 2))
            return adjacent_run_boundary.isNull() | (
                F.abs(boundary - adjacent_run_boundary) >= window
            )

        return let(F.filter(boundaries, is_span_boundary), pair_boundaries)

    def pair_boundaries(boundaries: Column) -> Column:
        return transform(
            positions(shiftright(F.size(boundaries), 1)),
            lambda i: struct(boundaries[2 * i], boundaries[2 * i + 1] + (window - 1)),
        )

    run_boundaries = symmetric_difference(col("runs.start"), col("runs.stop"))
    joined_df = candidates.select("key", run_boundaries.alias("suspect")).join(
        first_occurrences.select("key", run_boundaries.alias("cleared")), "key", "left"
    )
    boundaries = sort_array(
        symmetric_difference(col("suspect"), coalesce("cleared", array()))
    )
    return joined_df.select(
        "key", let(boundaries, to_merged_spans).cast(SPANS_SCHEMA).alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], F.length(data))
    parts = zip_with(
        starts, stops, lambda start, end: substring(data, start + 1, end - start)
    )
    return concat_ws("", parts.cast("array<string>")).cast("binary")


def _anchor_runs(data: Column, window: int, gram: int) -> Column:
    return chunked_udf(
        partial(_split_into_runs, window=window, gram=gram), RUNS_SCHEMA, CHUNK_BYTES
    )(data)


def _split_into_runs(texts: pa.Array, window: int, gram: int) -> pa.Array:
    """Split each text into runs of window start offsets that share the same anchor occurrence."""
    data, bounds = unpack_bytes(texts)
    hashes = splitmix64_mix(
        _sliding_reduce(data.astype(np.uint64), gram, _combine_hashes)
    )
    anchors = _sliding_reduce(hashes, window - gram + 1, np.minimum)
    is_run_end = anchors == hashes[: len(anchors)]
    is_run_end[:-1] |= anchors[:-1] != anchors[1:]

    start_limits = np.maximum(bounds[1:] - (window - 1), bounds[:-1])
    split_points = np.sort(
        np.concatenate([np.flatnonzero(is_run_end) + 1, bounds[:-1], start_limits])
    )
    starts = split_points[:-1]
    stops = split_points[1:]
    text_indices = np.searchsorted(bounds[:-1], starts, "right") - 1
    is_valid = (starts < stops) & (starts < start_limits[text_indices])
    starts = starts[is_valid]
    stops = stops[is_valid]
    text_indices = text_indices[is_valid]
    runs = make_struct_array(
        anchor=anchors[starts].view(np.int64),
        start=(starts - bounds[text_indices]).astype(np.int32),
        stop=(stops - bounds[text_indices]).astype(np.int32),
    )
    return make_list_array(runs, np.searchsorted(starts, bounds))


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width on each pass."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * GOLDEN_GAMMA
    combined ^= combined >> 29
    combined += right
    return combined
