"""A sparse, block-partitioned document-term matrix for repeated multiplication.

Each block has its own local word index and is not shuffled once stored. A multiplication sends a
word's vector once to each block containing the word, regardless of its document frequency there,
and gets one vector back. Each task processes at most one block, so neither the corpus size nor the
vocabulary size is limited.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from wordprior.operators.vectors import as_matrix, sum_vectors
from wordprior.operators.word_space import WordSpace
from wordprior.runtime import preserve_partitioning
from wordprior.scratch import ScratchTable

BLOCK_BYTES = 128 << 20

_MIN_BLOCK_BYTES = 8 << 20
_BYTES_PER_NONZERO = 12
# Small enough for the gathered vectors to fit in the CPU cache.
_GATHER_CHUNK_SIZE = 1 << 16
_BLOCK_SCHEMA = "block int, tokens array<string>, words binary, sizes binary, copies binary, masses binary"


class WordBlocks:
    """The documents of a `WordSpace`, weighted by ``mass``, in blocks of about `BLOCK_BYTES`."""

    def __init__(self, space: WordSpace, mass: Column, width: int):
        spark = space.docs.sparkSession
        n_words, n_nonzero = space.vocabulary.rows.agg(
            count("*"), F.sum("uses")
        ).first()
        n_bytes = _BYTES_PER_NONZERO * n_nonzero + 8 * width * (
            n_words + space.docs.count()
        )
        cores = min(
            spark.sparkContext.defaultParallelism, n_bytes // _MIN_BLOCK_BYTES + 1
        )
        self._n_blocks = cores * math.ceil(n_bytes / BLOCK_BYTES / cores)
        self._width, self._shelf = width, ScratchTable()
        block = pmod(xxhash64("doc_id"), self._n_blocks).cast("int").alias("block")
        docs = space.docs.select(
            block, "doc_id", "words", zeroifnull(mass).alias("mass")
        )
        packed = (
            self._by_block(docs)
            .groupBy("block")
            .applyInArrow(_pack_block, _BLOCK_SCHEMA)
        )
        with preserve_partitioning(spark):
            self._blocks, _ = self._shelf.store(self._by_block(packed))

    def places(self) -> DataFrame:
        """Return ``(token, places)``: the blocks containing each word and its index in each."""
        block_tokens = self._blocks.select(
            "block", posexplode("tokens").alias("number", "token")
        )
        locations = collect_list(struct("block", "number")).alias("places")
        return (
            block_tokens.repartition(self._n_blocks, "token")
            .groupBy("token")
            .agg(locations)
        )

    def by_token(self, df: DataFrame) -> DataFrame:
        """Co-partition rows with the output of `multiply` so the two join without a shuffle."""
        return df.repartition(self._n_blocks, "token").sortWithinPartitions("token")

    def multiply(
        self, words: DataFrame, vector_col: str, diagonal_col: str, output_col: str
    ) -> DataFrame:
        """Multiply the word vectors in ``vector_col`` by ``X' * mass * X + diag(diagonal_col)``.

        X is the binary document-term matrix. ``words`` must include every row and column of
        `places`. Returns ``(token, output_col, dot)``, where ``dot`` is the dot product of a word's
        input and output vectors.
        """
        block_diagonal = (col(diagonal_col) / size("places")).alias("diagonal")
        block_vectors = self._by_block(
            words.select(
                inline("places"), col(vector_col).alias("sent"), block_diagonal
            )
        )
        cogrouped = self._blocks.groupBy("block").cogroup(
            block_vectors.groupBy("block")
        )
        partials = cogrouped.applyInArrow(
            _multiply_block, "token string, part array<double>, dot double"
        )
        partitioned = partials.repartition(self._n_blocks, "token")
        return sum_vectors(
            partitioned,
            ["token"],
            self._width,
            "get(part, {i})",
            output_col,
            dot=F.sum("dot"),
        )

    def clear(self) -> None:
        """Remove the stored blocks."""
        self._shelf.clear()

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_blocks, "block").sortWithinPartitions("block")


def _pack_block(docs: pa.Table) -> pa.Table:
    """Pack a block into one row. Rows sharing a ``doc_id`` are adjacent, as they score as one."""
    docs = docs.sort_by("doc_id")
    encoded = pc.list_flatten(docs["words"]).combine_chunks().dictionary_encode()
    arrays = {
        "words": encoded.indices,
        "sizes": pc.list_value_length(docs["words"]).cast(pa.int32()),
        "copies": np.unique(docs["doc_id"], return_counts=True)[1].astype(np.int32),
        "masses": docs["mass"],
    }
    tokens = pa.ListArray.from_arrays([0, len(encoded.dictionary)], encoded.dictionary)
    packed = {name: [np.asarray(values).tobytes()] for name, values in arrays.items()}
    return pa.table({"block": docs["block"][:1], "tokens": tokens} | packed)


def _multiply_block(block: pa.Table, sent: pa.Table) -> pa.Table:
    """Compute a block's partial product for each of its words."""
    word_indices, doc_lengths, rows_per_id = (
        np.frombuffer(block[name][0].as_buffer(), np.int32)
        for name in ("words", "sizes", "copies")
    )
    sent = sent.sort_by("number")
    vectors = as_matrix(sent["sent"].combine_chunks(), len(sent["sent"][0]))
    scores = _sum_rows(
        vectors,
        word_indices,
        np.add.reduceat(doc_lengths, np.cumsum(rows_per_id) - rows_per_id),
    )
    scores = np.repeat(scores, rows_per_id, axis=0)
    scores *= np.frombuffer(block["masses"][0].as_buffer())[:, None]
    partials = _sum_rows(
        scores, _build_postings(word_indices, doc_lengths), np.bincount(word_indices)
    )
    partials += sent["diagonal"].to_numpy()[:, None] * vectors
    offsets = np.arange(0, partials.size + 1, partials.shape[1], dtype=np.int32)
    partials_array = pa.ListArray.from_arrays(offsets, partials.ravel())
    dot_products = np.einsum("ij,ij->i", vectors, partials)
    return pa.table(
        {
            "token": block["tokens"][0].values,
            "part": partials_array,
            "dot": dot_products,
        }
    )


def _build_postings(word_indices: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
    """Return each word's posting list of document indices, concatenated in word order."""
    pairs = np.left_shift(word_indices, 32, dtype=np.int64)
    pairs |= np.repeat(np.arange(len(doc_lengths), dtype=np.int32), doc_lengths)
    pairs.sort()
    return pairs.astype(np.int32)


def _sum_rows(matrix: np.ndarray, indices: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the matrix rows for each consecutive segment of ``indices``, with lengths ``sizes``."""
    sums = np.empty((len(sizes), matrix.shape[1]))
    starts = np.cumsum(sizes) - sizes
    by_size = np.argsort(sizes, kind="stable")
    for size_group in np.split(by_size, np.flatnonzero(np.diff(sizes[by_size])) + 1):
        offsets = np.arange(sizes[size_group[0]])[:, None]
        step = _GATHER_CHUNK_SIZE // (offsets.size * matrix.shape[1] + 1) + 1
        for chunk_start in range(0, len(size_group), step):
            segments = size_group[chunk_start : chunk_start + step]
            sums[segments] = matrix.take(
                indices.take(starts[segments] + offsets), axis=0
            ).sum(axis=0)
    return sums
