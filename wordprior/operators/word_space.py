"""Represent documents as L2-normalized, IDF-weighted vectors over their distinct words.

The document-term matrix is never materialized. Multiplying by it or its transpose is a join and an
aggregation, and all per-word values stay in DataFrames, so the vocabulary size is not limited.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode_outer, log

from wordprior.operators.lookup import LookupTable, count_key_frequencies
from wordprior.scratch import ScratchTable


@dataclass(frozen=True)
class WordSpace:
    """A vector space weighting each word by its IDF (``rarity``) times the document's ``scale``.

    Attributes:
        docs: Materialized ``(doc_id, words, scale)`` rows, plus any additional columns.
        vocabulary: Materialized ``(token, uses, rarity)`` lookup table.
        shelf: Scratch table backing ``docs``; clear it once they are no longer needed.
    """

    docs: DataFrame
    vocabulary: LookupTable
    shelf: ScratchTable

    @classmethod
    def of(cls, docs: DataFrame, tokens: Column) -> WordSpace:
        """Build the space from each document's distinct ``tokens``, reading ``text`` only once."""
        tokenized = docs.withColumn("words", array_distinct(tokens)).drop("text")
        scratch = ScratchTable()
        tokenized, metrics = scratch.store(tokenized, n_docs=count("*"))
        idf = 1 + log(metrics["n_docs"] / col("uses"))
        doc_tokens = explode_words(tokenized)
        vocabulary = LookupTable(
            count_key_frequencies(doc_tokens).withColumn("rarity", idf)
        ).stored()
        scales = (
            vocabulary.look_up(doc_tokens)
            .groupBy("doc_id")
            .agg((F.sum(col("rarity") ** 2) ** -0.5).alias("scale"))
        )
        scaled, _ = scratch.store(tokenized.join(scales, "doc_id"))
        return cls(scaled, vocabulary, scratch)

    def project(self, table: LookupTable, width: int) -> DataFrame:
        """Return ``docs`` with ``scores``: the table's word ``weights`` summed per document."""
        sums = table.sum_weights(explode_words(self.docs), ["doc_id"], width).drop(
            "n_tokens"
        )
        return self.docs.join(sums, "doc_id")


def explode_words(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode ``words`` into ``(doc_id, *keep, token)``; an empty array yields a null token."""
    return docs.select("doc_id", *keep, explode_outer("words").alias("token"))
