"""Feature extraction for the two views used in document quality scoring: content and page."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wordprior.llm import batches

_WORD_BUCKETS = 128
_METADATA_BUCKETS = 64
_WORD_LENGTH_BINS = 16

VIEW_WIDTHS = {
    "content": 256 + _WORD_BUCKETS + 4,
    "page": _METADATA_BUCKETS + _WORD_LENGTH_BINS + 4,
}


def extract_view_features(
    texts: pa.Array, metadata: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the content and page feature matrices, one row per full text, quantized to 0-255.

    Content features are byte frequencies, hashed word frequencies and word repetition ratios. Page
    features exclude lexical content and use only the hashes in ``metadata`` and layout statistics:
    page size, line and word lengths, and word length uniformity.
    """
    data, offsets = batches.flatten_bytes(texts)
    starts, ends, bounds = batches.find_word_spans(data, offsets)
    n_bytes = np.diff(offsets)
    n_words = np.diff(bounds)
    byte_counts = _histograms(data, n_bytes, 256)
    hashes = batches.hash_spans(data, starts, ends)
    buckets = (hashes % np.uint64(_WORD_BUCKETS)).view(np.int64)
    content_features = [
        np.sqrt(_safe_ratio(byte_counts, n_bytes[:, None])),
        _safe_ratio(_histograms(buckets, n_words, _WORD_BUCKETS), n_words[:, None]),
        *_repetition_ratios(hashes, n_words),
        *_repetition_ratios(batches.mix64(hashes) + _lag(hashes, bounds), n_words),
    ]

    word_lengths = ends - starts
    n_lines = byte_counts[:, ord("\n")] + 1
    length_counts = _histograms(
        np.minimum(word_lengths, _WORD_LENGTH_BINS) - 1, n_words, _WORD_LENGTH_BINS
    )
    meta_hashes, meta_offsets = batches.flatten_lists(metadata)
    page_features = [
        _histograms(
            meta_hashes % _METADATA_BUCKETS, np.diff(meta_offsets), _METADATA_BUCKETS
        )
        / 8,
        *(np.log1p(n) / 16 for n in (n_bytes, n_lines, n_bytes / n_lines)),
        np.sqrt(_safe_ratio(length_counts, n_words[:, None])),
        _safe_ratio(
            _histograms(word_lengths == _lag(word_lengths, bounds), n_words, 2)[:, 1],
            n_words,
        ),
    ]
    return _quantize(content_features), _quantize(page_features)


def _histograms(values: np.ndarray, sizes: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute one histogram per text from flattened ``values`` and per-text ``sizes``."""
    flat_bins = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + values
    return np.bincount(flat_bins, minlength=len(sizes) * n_bins).reshape(-1, n_bins)


def _lag(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the previous word's value within each text, or 0 for the first word."""
    shifted = np.insert(values, 0, 0)
    shifted[bounds] = 0
    return shifted[:-1]


def _repetition_ratios(
    hashes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate items, overall and for its most frequent item."""
    text_idx = np.repeat(np.arange(len(sizes)), sizes)
    run_bounds = batches.find_run_bounds(
        np.sort(text_idx << 40 | (hashes >> np.uint64(24)).view(np.int64))
    )
    run_text_idx = text_idx[run_bounds[:-1]]
    repeats = np.diff(run_bounds) - 1
    max_repeats = np.zeros(len(sizes), np.int64)
    np.maximum.at(max_repeats, run_text_idx, repeats)
    return _safe_ratio(
        np.bincount(run_text_idx, repeats, len(sizes)), sizes
    ), _safe_ratio(max_repeats, sizes)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _quantize(columns: list[np.ndarray]) -> np.ndarray:
    return np.rint(np.column_stack(columns).clip(0, 1) * 255).astype(np.uint8)
