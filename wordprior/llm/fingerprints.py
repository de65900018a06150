"""Text and span fingerprints based on polynomial prefix hashes.

The prefix array is built in one pass over a text. Any span can then be hashed in constant time, and
the longest common extension of two texts is found by binary search. Positions are zero-based code
point offsets, ends are exclusive, and null text is treated as empty. All operators work row by row
on whole texts, so other columns may contain nulls or duplicates.

The collision probability for distinct spans of n code points is below (n / 2^31)^3, unless the
input was crafted by an adversary who knows the bases.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordprior.llm.steps import map_chunks

# Three primes below 2^31, and a base for each.
MODULI = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (1_618_033_989, 1_414_213_562, 1_732_050_807)

_MODULI = np.array(MODULI, np.uint64)[:, None]


class PrefixHasher:
    """Builds prefix hash arrays, caching the powers of the bases for the longest text seen."""

    def __init__(self):
        self.powers = np.ones((len(MODULI), 1), np.uint32)

    def __call__(self, text: str | None) -> PrefixHashes:
        code_points = np.frombuffer(
            (text or "").encode("utf-32-le"), np.uint32
        ) + np.uint64(1)
        while (n_powers := self.powers.shape[1]) <= len(code_points):
            factors = np.array(
                [[pow(b, n_powers, m)] for b, m in zip(BASES, MODULI)], np.uint64
            )
            next_powers = (self.powers * factors % _MODULI).astype(np.uint32)
            self.powers = np.hstack([self.powers, next_powers])
        sums = np.zeros((len(MODULI), len(code_points) + 1), np.uint64)
        for row, powers, modulus in zip(sums, self.powers, MODULI):
            terms = code_points * powers[: len(code_points)]
            np.cumsum(terms - terms // modulus * modulus, out=row[1:])
        return PrefixHashes(sums, self.powers)


class PrefixHashes:
    """Prefix hashes: entry i sums (code point + 1) * base^position over the first i positions."""

    def __init__(self, sums: np.ndarray, powers: np.ndarray):
        self._sums, self._powers = sums, powers

    def __len__(self) -> int:
        return self._sums.shape[1] - 1

    def fingerprint(self, start: int = 0, end: int | None = None) -> str:
        """Return a span's length and hashes as a hex string, independent of its position."""
        end = len(self) if end is None else end
        hashes = (
            self._span(k, start, end) * pow(base, -start, modulus) % modulus
            for k, (base, modulus) in enumerate(zip(BASES, MODULI))
        )
        return "".join(f"{value:08x}" for value in (end - start, *hashes))

    def equals(
        self, start: int, other: PrefixHashes, other_start: int, length: int
    ) -> bool:
        """Compare two spans by hash, scaling each by the base power at the other's start."""
        for k, modulus in enumerate(MODULI):
            left = self._span(k, start, start + length) * other._powers.item(
                k, other_start
            )
            right = other._span(
                k, other_start, other_start + length
            ) * self._powers.item(k, start)
            if (left - right) % modulus:
                return False
        return True

    def extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Return the longest common extension from the given positions, in code points."""
        max_length = min(len(self) - start, len(other) - other_start)
        return _longest_match_length(
            max_length, lambda n: self.equals(start, other, other_start, n)
        )

    def likeness(self, other: PrefixHashes) -> float:
        """Return the fraction of the longer text covered by the common prefix and suffix."""
        prefix_len = self.extension(0, other, 0)
        remaining = min(len(self), len(other)) - prefix_len
        suffix_len = _longest_match_length(
            remaining, lambda n: self.equals(len(self) - n, other, len(other) - n, n)
        )
        return (
            (prefix_len + suffix_len) / max_length
            if (max_length := max(len(self), len(other)))
            else 1.0
        )

    def holds(self, *positions: int | None) -> bool:
        """Check whether the positions are non-null, sorted and within bounds."""
        bounds = [0, *positions, len(self)]
        return None not in positions and bounds == sorted(bounds)

    def _span(self, k: int, start: int, end: int) -> int:
        return self._sums.item(k, end) - self._sums.item(k, start)


def fingerprint_texts(docs: DataFrame, *other_cols: str) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare it with the text columns ``other_cols``.

    For each of these, add ``<name>_fingerprint`` and ``near_<name>``, its similarity to ``text``
    (see `PrefixHashes.likeness`). Similarity is 1 only for equal texts, including two empty ones.
    """

    def fingerprint_row(hasher: PrefixHasher, *texts: str | None) -> list:
        hashes, *others = map(hasher, texts)
        comparisons = (
            value
            for other in others
            for value in (other.fingerprint(), hashes.likeness(other))
        )
        return [hashes.fingerprint(), *comparisons]

    output_types = {"fingerprint": pa.string()}
    for name in other_cols:
        output_types |= {
            f"{name}_fingerprint": pa.string(),
            f"near_{name}": pa.float64(),
        }
    return _map_rows(docs, ["text", *other_cols], fingerprint_row, output_types)


def fingerprint_spans(docs: DataFrame) -> DataFrame:
    """Add ``span_fingerprints``, one for each ``start`` and ``end`` pair in the ``spans`` array.

    Equal fingerprints identify equal spans, within a document or in a join across documents. A null
    or out-of-bounds span yields null, and a null array yields an empty array.
    """

    def fingerprint_row(
        hasher: PrefixHasher, text: str | None, spans: list[dict] | None
    ) -> list:
        hashes = hasher(text)
        bounds = (
            (span["start"], span["end"]) if span else (None,) for span in spans or ()
        )
        return [
            [
                hashes.fingerprint(*pair) if hashes.holds(*pair) else None
                for pair in bounds
            ]
        ]

    output_types = {"span_fingerprints": pa.list_(pa.string())}
    return _map_rows(docs, ["text", "spans"], fingerprint_row, output_types)


def compute_common_extensions(pairs: DataFrame) -> DataFrame:
    """Add ``extension``, the match length of ``text`` at ``start`` and ``other`` at ``other_start``.

    The result is null if either position is null or out of bounds.
    """

    def compute_extension(
        hasher: PrefixHasher, text: str, start: int, other: str, other_start: int
    ) -> list:
        hashes, other_hashes = hasher(text), hasher(other)
        valid = hashes.holds(start) and other_hashes.holds(other_start)
        return [hashes.extension(start, other_hashes, other_start) if valid else None]

    input_cols = ["text", "start", "other", "other_start"]
    return _map_rows(pairs, input_cols, compute_extension, {"extension": pa.int64()})


def _longest_match_length(max_length: int, is_match: Callable[[int], bool]) -> int:
    return bisect_left(
        range(1, max_length + 1), True, key=lambda length: not is_match(length)
    )


def _map_rows(
    df: DataFrame,
    input_cols: list[str],
    row_fn: Callable[..., list],
    output_types: dict[str, pa.DataType],
) -> DataFrame:
    hasher = PrefixHasher()

    def process_chunk(*columns: pa.Array) -> list[pa.Array]:
        rows = [
            row_fn(hasher, *row)
            for row in zip(*(column.to_pylist() for column in columns))
        ]
        return [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*rows), output_types.values())
        ]

    return map_chunks(df, input_cols, process_chunk, output_types)
