"""A DataFrame-backed blocked Bloom filter, and a lookup join that uses it to reduce shuffle."""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from wordprior.llm.columns import unique_column_name
from wordprior.runtime import broadcast_budget, materialize, materialize_with_metrics

BITS_PER_KEY = 16

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_BROADCAST_BYTES_PER_BLOCK = 128


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter that hashes each key to a block of eight 64-bit words and sets a bit in each.

    A probe is therefore a single lookup in ``blocks``, which has one row per non-empty block.
    """

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, bits_per_key: float = BITS_PER_KEY
    ) -> BlockedBloomFilter:
        """Build a filter from the ``key`` column; 16 bits per key give about 0.1% false positives.

        The size is capped by the broadcast budget. Extra keys only raise the false positive rate.
        """
        max_blocks = broadcast_budget(keys.sparkSession) // _BROADCAST_BYTES_PER_BLOCK
        n_blocks = max(
            1, min(math.ceil(n_keys * bits_per_key / _BLOCK_BITS), max_blocks)
        )
        digest = col("digest")
        blocks = (
            keys.select(xxhash64("key").alias("digest"))
            .groupBy(_block_index(digest, n_blocks).alias("block"))
            .agg(array(*map(bit_or, _bit_masks(digest))).alias("bits"))
        )
        return cls(materialize(blocks), n_blocks)

    def probe(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add the boolean ``output_col``, which is false only if the key is definitely absent."""
        digest, block, bits = (
            unique_column_name(df, name) for name in ("digest", "block", "bits")
        )
        blocks = broadcast(self.blocks.toDF(block, bits))
        masks = enumerate(_bit_masks(col(digest)))
        all_set = reduce(
            operator.and_, (col(bits)[i].bitwiseAND(m) != 0 for i, m in masks)
        )
        return (
            df.withColumn(digest, xxhash64(key))
            .join(
                blocks, _block_index(col(digest), self.n_blocks) == col(block), "left"
            )
            .withColumn(output_col, coalesce(all_set, lit(False)))
            .drop(digest, block, bits)
        )


def look_up(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_col: str,
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Left join ``lookup_df`` on ``key``, adding ``value`` as ``output_col`` (null if unmatched).

    Keys in ``lookup_df`` must be unique, and null keys never match. Only rows that pass a Bloom
    filter of the lookup keys are shuffled for the exact hash join, where Spark splits skewed
    partitions. Other rows bypass the shuffle. ``df`` is scanned twice, so it should be cheap to read.
    """
    entries, metrics = materialize_with_metrics(
        lookup_df.select("key", "value"), n_keys=count("*")
    )
    bloom = BlockedBloomFilter.of(entries, metrics["n_keys"], bits_per_key)
    join_key, may_match, lookup_key, value = (
        unique_column_name(df, f"{output_col}_{suffix}")
        for suffix in ("wanted", "passes", "listed", "value")
    )
    keyed = df.withColumn(join_key, key.cast(entries.schema["key"].dataType))
    probed = bloom.probe(keyed, col(join_key), may_match)
    build_side = entries.toDF(lookup_key, value).hint("shuffle_hash")
    joined = probed.where(col(may_match)).join(
        build_side, col(join_key) == col(lookup_key), "left"
    )
    combined = joined.unionByName(
        probed.where(~col(may_match)), allowMissingColumns=True
    )
    return combined.withColumn(output_col, col(value)).drop(
        join_key, may_match, lookup_key, value
    )


def _block_index(digest: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(digest), lit(n_blocks))


def _bit_masks(digest: Column) -> list[Column]:
    """Return a single-bit mask per word of a block, each selected by six bits of the digest."""
    one = lit(1).cast("long")
    shifts = (shiftright(digest, 6 * i).bitwiseAND(63) for i in range(_WORDS_PER_BLOCK))
    return [call_function("shiftleft", one, shift.cast("int")) for shift in shifts]
