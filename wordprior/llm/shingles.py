"""Convert texts to sorted sets of hashed word shingles and build their bitmap signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordprior.llm import batches

_SIGNATURE_BITS_PER_SHINGLE = 4


def build_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle, and
    a text with no words produces none.
    """
    for chunk in batches.chunk_texts(texts):
        data, offsets = batches.flatten_bytes(pc.ascii_lower(chunk))
        starts, ends, bounds = batches.find_word_spans(data, offsets)
        # Zero-pad each text so its sliding windows do not cross into the next text.
        word_hashes = np.insert(
            batches.hash_spans(data, starts, ends), np.repeat(bounds[1:], width), 0
        )
        window_hashes = word_hashes[: len(word_hashes) - width]
        for shift in range(1, width):
            window_hashes = (
                batches.mix64(window_hashes)
                + word_hashes[shift : shift + len(window_hashes)]
            )
        window_hashes = batches.mix64(window_hashes).view(np.int64)
        text_starts = bounds[:-1] + width * np.arange(len(chunk))
        for start, n_words in zip(text_starts.tolist(), np.diff(bounds).tolist()):
            shingles = np.sort(
                window_hashes[start : start + max(n_words - width + 1, min(n_words, 1))]
            )
            yield shingles[batches.find_run_bounds(shingles)[:-1]]


def to_arrow_lists(shingle_sets: list[np.ndarray]) -> pa.Array:
    """Combine arrays of hashes into one Arrow list array."""
    values = np.concatenate([np.empty(0, np.int64), *shingle_sets])
    return batches.to_list_array(
        values, batches.sizes_to_offsets([len(shingles) for shingles in shingle_sets])
    )


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the exact intersection size of two sorted, non-empty sets."""
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)


def is_similar(overlap, size_sum, percent: int):
    """Check if Jaccard similarity is at least ``percent``, given the overlap and summed sizes."""
    return 100 * overlap >= percent * (size_sum - overlap)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle toggles one bit. Its width is a power of two."""
    n_bits = 64 << (len(shingles) * _SIGNATURE_BITS_PER_SHINGLE // 64).bit_length()
    return np.packbits(np.bincount(shingles & (n_bits - 1), minlength=n_bits) & 1).view(
        np.int64
    )


class Signatures:
    """Bitmap signatures of similarly sized sets, XOR-folded to the smallest width among them.

    Shared shingles cancel under XOR, so the Hamming distance between two signatures is at most the
    size of their sets' symmetric difference (Sandes, Teodoro and Melo, 2020). This gives an upper
    bound on the overlap. Signature ``i`` is stored in ``words[offsets[i]:offsets[i + 1]]``.
    """

    def __init__(self, words: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        width = (offsets[1:] - offsets[:-1]).min()
        rows = words[offsets[0] : offsets[-1]].view(np.uint64).reshape(-1, width)
        self._bitmaps = np.bitwise_xor.reduceat(
            rows, (offsets[:-1] - offsets[0]) // width
        )
        self._sizes = sizes

    def may_link(self, probe: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return the ``candidates`` that pass the size and bitmap filters, likeliest first."""
        differing_bits = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[probe]
        )
        size_sum = self._sizes[candidates] + self._sizes[probe]
        min_size = np.minimum(self._sizes[candidates], self._sizes[probe])
        max_overlap = np.minimum(
            (size_sum - differing_bits.sum(axis=1, dtype=np.int64)) // 2, min_size
        )
        passing = np.flatnonzero(is_similar(max_overlap, size_sum, percent))
        return candidates[
            passing[
                np.argsort(-max_overlap[passing] / size_sum[passing], kind="stable")
            ]
        ]
