"""Exact token counts for a byte-pair encoding (BPE) model, without materializing the tokens.

Counting takes a single pass with no shuffle. Each task splits its texts into words, runs the BPE
merges once per distinct word, and sums the counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from shoplake.llm.arrays import chunked_udf, group_sums
from shoplake.llm.corpus import valid_utf8_text, text_or_empty
from shoplake.llm.vocabulary import Vocabulary, load_vocabulary, normalize_model_input

CHUNK_BYTES = 4 << 20
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 64


def count_tokens(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, matching SentencePiece's counts.

    No BOS or EOS token is added, and special token names are treated as ordinary text. Null and
    empty texts have zero tokens. Rows are counted independently, so IDs may be null or duplicated,
    and other columns are ignored. A word of n characters takes O(n log n) time, even if it is very
    long. Empty input returns no rows.
    """
    vocabulary = load_vocabulary(model_path)
    if not vocabulary.is_byte_pair:
        raise ValueError("Counting by merges needs a byte-pair model")
    count_udf = chunked_udf(_TokenCounter(vocabulary), "long", CHUNK_BYTES)
    return documents.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        count_udf(normalize_model_input(valid_utf8_text())).alias("n_tokens"),
    )


class _TokenCounter:
    """Counts tokens in a task's texts, using a bounded cache of per-word counts."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ranks = vocabulary.merge_ranks
        self._alphabet = frozenset(piece for piece in vocabulary.ids if len(piece) == 1)
        self._known: dict[str, int] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self._known) > MAX_CACHED_WORDS:
            self._known.clear()
        words = self._vocabulary.split(texts)
        counts = [
            self._known.get(word) or self._count(word)
            for word in words.distinct.tolist()
        ]
        return pa.array(
            group_sums(np.array(counts, np.int64)[words.sequence], words.text_bounds)
        )

    def _count(self, word: str) -> int:
        count = self._initial_symbols(word) - count_bpe_tokens(word, self._ranks)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self._known[word] = count
        return count

    def _initial_symbols(self, word: str) -> int:
        """Count symbols before merging: one per character, or one per byte if out of vocabulary."""
        if self._alphabet.issuperset(word):
            return len(word)
        return sum(1 if char in self._alphabet else len(char.encode()) for char in word)


def count_bpe_tokens(word: str, ranks: Mapping[str, int]) -> int:
    """Apply BPE merges to `word` and return the number of merges performed.

    Merges the lowest-ranked adjacent pair, leftmost first, until no mergeable pair remains. Symbols
    are identified by their start position and form a doubly linked list. The heap holds
    `(rank, left, right, end)`; an entry is stale once either symbol has been part of another merge.
    """
    size, get_rank = len(word), ranks.get
    heap = [
        (rank, left, left + 1, left + 2)
        for left, rank in enumerate(map(get_rank, map(add, word, word[1:])))
        if rank is not None
    ]
    heapify(heap)
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    merge_count = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_pos[left] != right or next_pos[right] != end:
            continue
        next_pos[left], next_pos[right], prev_pos[end] = end, -1, left
        merge_count += 1
        if left and (rank := get_rank(word[prev_pos[left] : end])) is not None:
            heappush(heap, (rank, prev_pos[left], left, end))
        if end < size and (rank := get_rank(word[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, end, next_pos[end]))
    return merge_count
