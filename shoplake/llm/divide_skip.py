"""T-occurrence search over the inverted index of one block of sets (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from shoplake.llm.arrays import counts_to_bounds, enumerate_groups, find_sorted

# Cost of a binary search probe relative to a heap operation, as tuned in the paper.
PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each token to a sorted posting list of the ids of the sets that contain it.

    All posting lists are stored in one sorted array, encoded as `list_id * set_count + set_id`,
    so that a single vectorised binary search can probe many lists for many sets.
    """

    def __init__(self, tokens: np.ndarray, set_sizes: np.ndarray):
        self._set_count = len(set_sizes)
        self._tokens, list_ids, self._lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._starts = counts_to_bounds(self._lengths)
        self._postings = np.sort(
            list_ids * self._set_count + enumerate_groups(set_sizes)[0]
        )

    def search(
        self, query: np.ndarray, min_overlap: int, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlap counts of eligible sets with `min_overlap` or more `query` tokens.

        Uses DivideSkip: a set that appears in `min_overlap` posting lists must appear in
        `min_overlap` - L lists other than the L longest. Only the short lists are merged; the long
        ones are then probed for the resulting candidates.
        """
        indices, found = find_sorted(self._tokens, query)
        list_ids = indices[found]
        if len(list_ids) < min_overlap:
            return np.empty((2, 0), np.int64)
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        max_length = self._lengths[list_ids[0]]
        num_long = min(
            int(min_overlap / (PROBE_COST * math.log2(max_length) + 1)), min_overlap - 1
        )

        candidates = merge_skip(
            self._members(list_ids[num_long:], is_eligible), min_overlap - num_long
        )
        set_ids, counts = np.array(candidates, np.int64).reshape(-1, 2).T
        probes = list_ids[:num_long, None] * self._set_count + set_ids
        counts = counts + find_sorted(self._postings, probes)[1].sum(axis=0)
        return set_ids[counts >= min_overlap], counts[counts >= min_overlap]

    def _members(
        self, list_ids: np.ndarray, is_eligible: np.ndarray
    ) -> list[list[int]]:
        group_ids, offsets = enumerate_groups(self._lengths[list_ids])
        set_ids = (
            self._postings[self._starts[list_ids][group_ids] + offsets]
            % self._set_count
        )
        eligible_mask = is_eligible[set_ids]
        eligible_ids = set_ids[eligible_mask].tolist()
        bounds = counts_to_bounds(np.bincount(group_ids[eligible_mask])).tolist()
        return [eligible_ids[start:stop] for start, stop in zip(bounds, bounds[1:])]


def merge_skip(
    posting_lists: Sequence[Sequence[int]], min_count: int
) -> list[tuple[int, int]]:
    """Return `(value, count)` for values in at least `min_count` of the sorted `posting_lists`.

    If the smallest value on the heap occurs too few times, `min_count` - 1 lists are popped in
    total. They can't produce a match on their own, so they all skip ahead to the new heap minimum.
    """
    heap = [
        (values[0], list_id, 0)
        for list_id, values in enumerate(posting_lists)
        if values
    ]
    heapify(heap)
    results = []
    while len(heap) >= min_count:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            results.append((value, len(popped)))
            target = value + 1
        else:
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, list_id, position in popped:
            values = posting_lists[list_id]
            if (position := bisect_left(values, target, position)) < len(values):
                heappush(heap, (values[position], list_id, position))
    return results
