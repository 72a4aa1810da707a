"""NumPy views of Arrow columns for vectorized text processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_size: int
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `func` on chunks of about `chunk_size` bytes or list items.

    This bounds a task's working memory by the chunk size or the longest value. The input column
    must not contain nulls.

    Arrow batches are buffered off-heap in both the JVM and the Python worker, so the batch size is
    lowered from 64 MB unless the session already sets it. The setting persists after this call
    because plans are evaluated lazily.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_SIZE_CONFIG_KEY, None) is None:
        conf.set(BATCH_SIZE_CONFIG_KEY, BATCH_SIZE)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            starts = find_run_starts(get_offsets(batch)[:-1] // chunk_size)
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                yield func(batch[start:stop])
            # Workers are reused, so Arrow's allocator would otherwise hold its peak memory for
            # all later tasks.
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list, followed by the end offset of the last."""
    is_large = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64 if is_large else np.int32)
    return offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)


def unpack_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets that delimit each text."""
    offsets = get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from the bytes in `data`, split at `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def unpack_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `unpack_bytes`, but return Unicode code points and character offsets."""
    data, byte_offsets = unpack_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return code_points, counts_to_bounds(data & 0xC0 != 0x80)[byte_offsets]


def make_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to the offsets that delimit them."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within its group, given the group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_bounds(counts)[group_ids]


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive `offsets` along the last axis; empty groups sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[..., non_empty] = np.add.reduceat(values, offsets[non_empty], axis=-1)
    return sums


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start.nonzero()[0]


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of true values in `mask`, split at `offsets`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def find_sorted(keys: np.ndarray, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search sorted, non-empty `keys`, returning an index and a found flag per probe."""
    indices = np.minimum(np.searchsorted(keys, probes), len(keys) - 1)
    return indices, keys[indices] == probes


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the bytes in each span."""
    lengths = stops - starts
    block_counts = (lengths + 7) // 8
    span_ids, block_indices = enumerate_groups(block_counts)
    block_starts = starts[span_ids] + 8 * block_indices
    excess_bits = 8 * np.maximum(block_starts + 8 - stops[span_ids], 0).astype(
        np.uint64
    )
    block_hashes = splitmix64_mix(sliding_uint64(data)[block_starts] << excess_bits)
    positional_hashes = splitmix64_mix(
        block_hashes + (block_indices + 1).astype(np.uint64) * GOLDEN_GAMMA
    )
    return splitmix64_mix(
        group_sums(positional_hashes, counts_to_bounds(block_counts))
        + lengths.astype(np.uint64)
    )
