"""Utilities for processing Arrow text batches as flat NumPy arrays in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Added to each row's size so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def compute_chunk_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices that each total at most ``limit``, excluding their last item."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            find_run_bounds(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    ]


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[pa.Array]:
    """Group texts into chunks of about ``limit`` bytes. Even oversized texts are never split."""
    return [
        texts[rows] for rows in compute_chunk_slices(_estimate_row_sizes(texts), limit)
    ]


def chunk_batches(
    batches: Iterable[pa.RecordBatch],
    limit: int = CHUNK_BYTES,
    column: str | int = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``limit`` bytes in the given text or list column."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in compute_chunk_slices(_estimate_row_sizes(batch[column]), limit)
        )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets, treating null as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets, treating null as empty. Inverse of `to_list_array`."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), sizes_to_offsets(sizes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the final end index."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within that group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - np.repeat(
        sizes_to_offsets(sizes)[:-1], sizes
    )


def find_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return starts and ends of the True runs within each text, and per-text offsets into them."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(mask > continues[:-1])
    ends = np.flatnonzero(mask > continues[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find words delimited by ASCII whitespace, in the format returned by `find_spans`."""
    return find_spans((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight-byte window at each position as a zero-padded little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    blocks = sliding_uint64(data)
    sizes = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.view(
        np.uint64
    )
    long_spans = np.flatnonzero(sizes > 8)
    group_ids, positions = expand_indices((sizes[long_spans] - 1) // 8)
    span = long_spans[group_ids]
    offset = 8 * (positions + 1)
    tail = (
        blocks[starts[span] + offset]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span] - offset, 8)]
    )
    np.add.at(hashes, span, mix64(mix64(tail) + offset.view(np.uint64)))
    return mix64(hashes)


def _estimate_row_sizes(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
