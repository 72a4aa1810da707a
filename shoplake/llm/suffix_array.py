"""Suffix array and permuted longest common prefix (PLCP) array construction for a single shard.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, 2009). The PLCP array follows Kärkkäinen,
Manzini and Puglisi (2009). A suffix is S-type if it is smaller than the next suffix and L-type if
it is larger. An LMS (leftmost S-type) suffix is an S-type suffix preceded by an L-type suffix.
"""

from __future__ import annotations

import numpy as np

from shoplake.llm.arrays import counts_to_bounds, sliding_uint64

BLOCK_BITS = 14
SCAN_BLOCK_SIZE = 1 << BLOCK_BITS


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of the bytes `data`, in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int32)
    symbols[:-1] = data
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:] if len(data) else np.empty(0, np.int32)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes with SA-IS. `symbols` must end with a unique zero sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(symbols, is_s_type)

    by_symbol = np.sort(
        symbols[lms_positions].astype(np.int64) << 32 | lms_positions
    ).astype(np.int32)
    by_substring = buckets.induce(by_symbol)
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1).take(
        by_substring.compress(is_lms.take(by_substring))
    )
    _break_ties(lms_order, _rank_lms_substrings(symbols, lms_positions, lms_order))
    return buckets.induce(lms_positions[lms_order])


def _break_ties(order: np.ndarray, ranks: np.ndarray) -> None:
    """Refine `order` in place from LMS substring order to LMS suffix order, using recursion.

    A unique rank ends any comparison, so the recursion only needs the unique ranks that directly
    follow a tied one.
    """
    is_tied = np.bincount(ranks)[ranks] > 1
    if is_tied.any():
        required_indices = np.flatnonzero(is_tied | np.roll(is_tied, 1) | (ranks == 0))
        by_suffix = required_indices[_sort_suffixes(ranks[required_indices])]
        order[is_tied[order]] = by_suffix[is_tied[by_suffix]]


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols has the type of its last symbol."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_type_run = (symbols[:-1] < symbols[1:])[run_ends]
    return np.append(np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the LMS substrings, given their sorted `order`. Equal substrings share a rank."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order]
    is_new_rank = np.concatenate([[False], lengths[1:] != lengths[:-1]])
    unresolved = np.flatnonzero(~is_new_rank)[1:]
    depth = 0
    while len(unresolved):
        differs = (
            symbols[depth:][starts[unresolved]]
            != symbols[depth:][starts[unresolved - 1]]
        )
        is_new_rank[unresolved[differs]] = True
        unresolved = unresolved.compress(~differs & (lengths[unresolved] > depth))
        depth += 1
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new_rank)
    return ranks


class _Buckets:
    """Suffixes bucketed by first symbol. In each bucket, L-type suffixes precede S-type ones."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray):
        self._symbols = symbols
        alphabet_size = int(symbols.max()) + 1
        counts = np.bincount(2 * symbols + is_s_type, minlength=2 * alphabet_size)
        self._bounds = counts_to_bounds(counts)[::2]
        self._holds_larger = np.repeat(np.arange(len(counts)) % 2 == 0, counts)
        key_dtype = np.int32 if alphabet_size * SCAN_BLOCK_SIZE < 2**31 else np.int64
        self._forward, self._backward = np.zeros((2, len(symbols)), key_dtype)
        prev_symbols = symbols[:-1].astype(key_dtype)
        self._forward[1:] = prev_symbols * ~is_s_type[:-1] << BLOCK_BITS
        self._backward[1:] = (alphabet_size - prev_symbols) * is_s_type[
            :-1
        ] << BLOCK_BITS

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the order of the LMS suffixes."""
        size, ends = len(self._symbols), self._bounds[1:]
        first_symbols = self._symbols[sorted_lms]
        shifts = ends - np.cumsum(np.bincount(first_symbols, minlength=len(ends)))
        order = np.zeros(size, np.int32)
        order[shifts[first_symbols] + np.arange(len(sorted_lms))] = sorted_lms
        _induce_sort(order, self._forward, self._bounds.copy(), self._holds_larger)
        tails = np.concatenate([[0], size - ends[::-1]])
        _induce_sort(order[:0:-1], self._backward, tails, ~self._holds_larger[:0:-1])
        return order


def _induce_sort(
    order: np.ndarray,
    bucket_keys: np.ndarray,
    heads: np.ndarray,
    is_unfilled: np.ndarray,
) -> None:
    """Scan `order` and insert each suffix's predecessor at the head of its bucket.

    A suffix's key stores that bucket in its high bits, numbered in scan direction, or is 0 if this
    scan doesn't place the predecessor. All entries before the next unfilled slot are final, so they
    are processed as one vectorized block, with the same result as a sequential scan.
    """
    unfilled_slots = bytearray(is_unfilled)
    is_unfilled = np.frombuffer(unfilled_slots, np.uint8)
    block_offsets = np.arange(SCAN_BLOCK_SIZE, dtype=bucket_keys.dtype)
    start = 0
    while start < len(order):
        stop = unfilled_slots.find(1, start, start + SCAN_BLOCK_SIZE)
        block = order[start : stop if stop >= 0 else start + SCAN_BLOCK_SIZE]
        start += len(block)
        sort_keys = bucket_keys.take(block) + block_offsets[: len(block)]
        sort_keys = sort_keys.compress(sort_keys >= SCAN_BLOCK_SIZE)
        sort_keys.sort()
        buckets = sort_keys >> BLOCK_BITS
        ranks = block_offsets[: len(sort_keys)]
        # Heads grow at least as fast as ranks, so each bucket's first entry sets the running maximum.
        slots = np.maximum.accumulate(heads.take(buckets) - ranks) + ranks
        order[slots] = block.take(sort_keys & (SCAN_BLOCK_SIZE - 1)) - 1
        is_unfilled[slots] = 0
        heads.put(buckets, slots + 1)


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffix_array`, by text position.

    If both suffixes are preceded by the same byte, the value is that of the previous position minus
    one. Only the remaining (irreducible) positions are compared directly.
    """
    size = len(data)
    prev_suffix = np.full(size, size, np.int32)
    prev_suffix[suffix_array[1:]] = suffix_array[:-1]
    prev_byte = np.concatenate([[-1], data], dtype=np.int16)
    prev_byte_differs = prev_byte[:-1] != prev_byte.take(prev_suffix)
    irreducible = np.flatnonzero(prev_byte_differs | (prev_suffix == size))
    match_ends = np.zeros(size, np.int32)
    for start in range(0, len(irreducible), SCAN_BLOCK_SIZE):
        block = irreducible[start : start + SCAN_BLOCK_SIZE]
        match_ends[block] = block + _compute_match_lengths(
            data, block, prev_suffix[block].astype(np.int64)
        )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _compute_match_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    words = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    matching, depth = np.arange(len(left)), 0
    while len(matching):
        diff_bits = words[depth:][left[matching]] ^ words[depth:][right[matching]]
        lengths[matching] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        depth += 8
        matching = matching.compress((diff_bits == 0) & (max_lengths[matching] > depth))
    return np.minimum(lengths, max_lengths)
