"""Batched Viterbi segmentation of words into vocabulary pieces, vectorised across words."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np

from shoplake.llm.arrays import GOLDEN_GAMMA, find_sorted, find_run_starts
from shoplake.llm.vocabulary import Vocabulary

NO_PIECE = -1
NO_MERGE_RANK = np.iinfo(np.int32).max
UNKNOWN_PENALTY = 10.0
MAX_BATCH_WORDS = 8192
# Longer words rarely share a length, and vectorising over a batch of one is wasteful.
LONG_WORD_THRESHOLD = 512
FILTER_BITS = 20
PAIR_CACHE_BITS = 20


class PieceTable:
    """Piece lookup table sorted by hash. The id `unknown` marks an out-of-vocabulary character.

    Appending a character c updates the hash h to (h + c + 1) * GOLDEN_GAMMA, modulo 2 ** 64.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.unknown = len(vocabulary.surfaces)
        self.lengths = np.ones(self.unknown + 1, np.int64)
        self.scores = np.full(
            self.unknown + 1, min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        )
        self.hashes = np.zeros(self.unknown + 1, np.uint64)
        for piece, piece_id in vocabulary.ids.items():
            piece_hash = 0
            for char in piece:
                piece_hash = (piece_hash + ord(char) + 1) * int(GOLDEN_GAMMA) % 2**64
            self.hashes[piece_id] = piece_hash
            self.lengths[piece_id], self.scores[piece_id] = (
                len(piece),
                vocabulary.scores[piece],
            )
        self.longest = int(self.lengths.max())
        ids = np.fromiter(vocabulary.ids.values(), np.int64)
        self._ids = ids[np.argsort(self.hashes[ids])]
        self._keys = self.hashes[self._ids]
        self._may_hold = np.zeros(1 << FILTER_BITS, bool)
        self._may_hold[self._keys >> (64 - FILTER_BITS)] = True

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `hashes` that match a piece, and the matching piece ids.

        A bitmap prefilter avoids most of the searches.
        """
        hits = self._may_hold.take(
            (hashes >> (64 - FILTER_BITS)).view(np.int64)
        ).nonzero()[0]
        positions, found = find_sorted(self._keys, hashes[hits])
        return hits[found], self._ids[positions[found]]

    def ending_at_each(self, chars: np.ndarray) -> Iterator[list[int]]:
        """Yield the ids of the pieces ending at each character of a word, shortest first."""
        for chunk_start in range(0, len(chars), MAX_BATCH_WORDS):
            overlap = min(chunk_start, self.longest)
            chunk = chars[chunk_start - overlap : chunk_start + MAX_BATCH_WORDS]
            matches = np.full((len(chunk), self.longest), NO_PIECE)
            hashes = np.zeros(len(chunk) + 1, np.uint64)
            for offset in range(self.longest):
                hashes = (hashes[:-1] + (chunk[offset:] + 1)) * GOLDEN_GAMMA
                starts, pieces = self.probe(hashes)
                matches[starts + offset, offset] = pieces
            for pieces in matches[overlap:].tolist():
                yield [piece for piece in pieces if piece != NO_PIECE]

    def probe_joined(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run `probe` on the element-wise concatenation of two arrays of pieces."""
        shift = GOLDEN_GAMMA ** self.lengths[right].astype(np.uint64)
        return self.probe(self.hashes[left] * shift + self.hashes[right])


class BpePairValidator:
    """Checks which pieces can be adjacent under a byte-pair encoding (BPE) model.

    A pair is valid if applying BPE to its characters yields the same two pieces. A word has exactly
    one segmentation in which all adjacent pairs are valid, and it is the one BPE produces. The
    merge order can therefore be expressed as forbidden transitions in the Viterbi search.
    """

    def __init__(self, vocabulary: Vocabulary, table: PieceTable):
        self._table = table
        shape = (table.unknown + 1, table.longest)
        self._next_rank = np.full(shape, NO_MERGE_RANK, np.int32)
        self._first, self._last = np.full((2, *shape), table.unknown, np.int32)
        self._is_reached = np.ones(table.unknown + 1, bool)
        self._verdicts: np.ndarray | None = None
        ids = vocabulary.ids
        ranks = vocabulary.merge_ranks
        for piece, piece_id in ids.items():
            symbols = list(piece)
            for step in range(len(piece)):
                self._first[piece_id, step] = ids[symbols[0]]
                self._last[piece_id, step] = ids[symbols[-1]]
                pair_ranks = [
                    ranks.get(left + right, NO_MERGE_RANK)
                    for left, right in pairwise(symbols)
                ]
                if (rank := min(pair_ranks, default=NO_MERGE_RANK)) == NO_MERGE_RANK:
                    break
                idx = pair_ranks.index(rank)
                symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
                self._next_rank[piece_id, step] = rank
            self._is_reached[piece_id] = len(symbols) == 1

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of ids is valid. Recent results are kept in a fixed-size cache."""
        if self._verdicts is None:
            self._verdicts = np.full(1 << PAIR_CACHE_BITS, -1, np.int64)
        pair_keys = left << 31 | right
        slots = (
            pair_keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - PAIR_CACHE_BITS)
        ).view(np.int64)
        entries = self._verdicts.take(slots)
        misses = (entries >> 1 != pair_keys).nonzero()[0]
        if len(misses):
            entries[misses] = pair_keys[misses] << 1 | self._stay_apart(
                left[misses], right[misses]
            )
            self._verdicts[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in order and check that no cross-boundary merge comes first."""
        is_valid = self._is_reached[right]
        active = np.flatnonzero(
            is_valid & (np.maximum(left, right) < self._table.unknown)
        )
        left_steps, right_steps = np.zeros((2, len(left)), np.int64)
        while len(active):
            left_idx = (left[active], left_steps[active])
            right_idx = (right[active], right_steps[active])
            left_rank = self._next_rank[left_idx]
            right_rank = self._next_rank[right_idx]
            hits, merged_ids = self._table.probe_joined(
                self._last[left_idx], self._first[right_idx]
            )
            boundary_rank = -self._table.scores[merged_ids]
            is_valid[active[hits]] = (boundary_rank >= left_rank[hits]) | (
                boundary_rank > right_rank[hits]
            )
            left_steps[active] += left_rank <= right_rank
            right_steps[active] += left_rank > right_rank
            active = active[
                is_valid[active] & (np.minimum(left_rank, right_rank) < NO_MERGE_RANK)
            ]
        return is_valid


class ViterbiSegmenter:
    """Viterbi search over batches of equal-length words, with one word per array column."""

    def __init__(self, vocabulary: Vocabulary):
        self.table = PieceTable(vocabulary)
        self._merge_order = (
            BpePairValidator(vocabulary, self.table)
            if vocabulary.is_byte_pair
            else None
        )

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each character of the words, or `NO_PIECE`."""
        piece_ids = np.empty(len(code_points), np.int32)
        lengths = np.diff(offsets)
        by_length = np.argsort(lengths, kind="stable")
        for length_group in np.split(
            by_length, find_run_starts(lengths[by_length])[1:]
        ):
            for batch_start in range(0, len(length_group), MAX_BATCH_WORDS):
                batch = length_group[batch_start : batch_start + MAX_BATCH_WORDS]
                positions = np.arange(lengths[batch[0]])[:, None] + offsets[batch]
                if len(positions) > LONG_WORD_THRESHOLD:
                    for word_positions in positions.T:
                        piece_ids[word_positions] = self._segment_alone(
                            code_points[word_positions]
                        )
                else:
                    piece_ids[positions] = self._trace_back(
                        self._search(code_points[positions])
                    )
        return piece_ids

    def _search(self, chars: np.ndarray) -> np.ndarray:
        """Return the backpointers: the last piece of the best path to each position of each word."""
        table, (length, batch_size) = self.table, chars.shape
        best_scores = np.zeros((length + 1, batch_size))
        backpointers = np.full((length + 1, batch_size), table.unknown)
        suffix_hashes = np.zeros(
            (min(length, table.longest) + 1, batch_size), np.uint64
        )
        for end in range(1, length + 1):
            max_len = min(end, table.longest)
            suffix_hashes[1 : max_len + 1] = (
                suffix_hashes[:max_len] + (chars[end - 1] + 1)
            ) * GOLDEN_GAMMA
            hits, pieces = table.probe(suffix_hashes[1 : max_len + 1].ravel())

            candidate_scores = np.full((max_len, batch_size), -np.inf)
            candidate_scores[0] = best_scores[end - 1] + table.scores[table.unknown]
            starts = (end - 1 - hits // batch_size) * batch_size + hits % batch_size
            path_scores = best_scores.take(starts) + table.scores[pieces]
            if self._merge_order:
                is_allowed = self._merge_order.allows(backpointers.take(starts), pieces)
                path_scores = np.where(is_allowed, path_scores, -np.inf)
            candidate_scores.put(hits, path_scores)

            best_scores[end] = candidate_scores.max(axis=0)
            best_idx = (
                path_scores == best_scores[end].take(hits % batch_size)
            ).nonzero()[0]
            backpointers[end].put(hits[best_idx] % batch_size, pieces[best_idx])
        return backpointers[1:]

    def _trace_back(self, backpointers: np.ndarray) -> np.ndarray:
        length, batch_size = backpointers.shape
        path = np.full(backpointers.shape, NO_PIECE)
        positions = np.arange((length - 1) * batch_size, length * batch_size)
        while len(positions):
            pieces = backpointers.take(positions)
            path.put(positions, pieces)
            positions = positions - self.table.lengths[pieces] * batch_size
            positions = positions[positions >= 0]
        return path

    def _segment_alone(self, chars: np.ndarray) -> np.ndarray:
        """Segment a single long word, vectorising the lookups across its positions instead."""
        table, validator = self.table, self._merge_order
        lengths = table.lengths.tolist()
        scores = table.scores.tolist()

        @cache
        def is_valid_pair(*pair: int) -> bool:
            return validator is None or validator.allows(*np.array(pair)[:, None])[0]

        best_scores = deque([0.0], table.longest)
        backpointers = [table.unknown]
        for pieces in table.ending_at_each(chars):
            best_score = best_scores[-1] + scores[table.unknown]
            best_piece = table.unknown
            for piece in pieces:
                path_score = best_scores[-lengths[piece]] + scores[piece]
                if path_score >= best_score and is_valid_pair(
                    backpointers[-lengths[piece]], piece
                ):
                    best_score, best_piece = path_score, piece
            best_scores.append(best_score)
            backpointers.append(best_piece)
        path = np.full(len(chars), NO_PIECE)
        end = len(chars)
        while end:
            path[end - 1] = backpointers[end]
            end -= lengths[backpointers[end]]
        return path
