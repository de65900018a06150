"""Approximate word statistics, with memory usage independent of vocabulary size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    posexplode,
    shiftright,
    xxhash64,
)

from wordprior.functions.arrays import array_literal
from wordprior.functions.text import words
from wordprior.operators.tokens import tokenize
from wordprior.operators.vectors import class_vectors
from wordprior.runtime import broadcast_if_small, collect_summary, materialize

# 2^14 registers give a HyperLogLog a standard error below 1%.
HLL_LOG_REGISTERS = 14

# A count-min sketch of this shape overestimates by more than 1/10,000 of a class's token count
# with a probability of at most (10,000 / width) ^ depth, about 0.4%.
SKETCH_DEPTH = 3
SKETCH_WIDTH_BITS = 16


def vocabulary_sizes(docs: DataFrame) -> DataFrame:
    """Estimate vocabulary sizes with HyperLogLog.

    Returns ``(scope, label, total_tokens, vocab_estimate)``, with one ``class`` row per label and
    one merged ``total`` row.
    """
    class_sketches = materialize(
        tokenize(docs, words(), keep_empty=True)
        .groupBy("label")
        .agg(
            count("token").alias("total_tokens"),
            hll_sketch_agg("token", HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    total = class_sketches.agg(
        coalesce(F.sum("total_tokens"), lit(0)).alias("total_tokens"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return (
        class_sketches.withColumn("scope", lit("class"))
        .unionByName(total.withColumn("scope", lit("total")), allowMissingColumns=True)
        .withColumn("vocab_estimate", hll_sketch_estimate("sketch"))
        .select("scope", "label", "total_tokens", "vocab_estimate")
    )


def frequent_words(
    docs: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return ``(label, token, n_estimate, total_tokens)`` for the heavy hitters in each class.

    Includes every word with at least ``min_share`` of its class's tokens, and none below
    ``min_share - error``. The sketch's error is at most 3.5 / max_tracked of the total, which is
    kept below half of ``error``.
    """
    threshold = min_share - error / 2
    k = math.ceil(1 / (min_share - error))
    max_tracked = math.ceil(8 / error)
    sketches = (
        tokenize(docs, words())
        .groupBy("label")
        .agg(
            count("*").alias("total_tokens"),
            expr(f"approx_top_k(token, {k}, {max_tracked})").alias("top"),
        )
    )
    return sketches.select(
        "label", inline("top").alias("token", "n_estimate"), "total_tokens"
    ).where(col("n_estimate") >= threshold * col("total_tokens"))


def build_count_sketches(docs: DataFrame) -> DataFrame:
    """Build a count-min sketch per class, as ``(label, cell, n)``. Sum ``n`` to merge sketches."""
    cells = array(*(_cell_index(row) for row in range(SKETCH_DEPTH)))
    return (
        tokenize(docs, words())
        .select("label", explode(cells).alias("cell"))
        .groupBy("label", "cell")
        .agg(count("*").alias("n"))
    )


def estimate_counts(sketches: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return ``(label, token, n_estimate)`` for the given distinct tokens in every class.

    Counts are never underestimated.
    """
    labels = sorted(
        label for (label,) in collect_summary(sketches.select("label").distinct())
    )
    entries = sketches.withColumnRenamed("cell", "token")
    cells = broadcast_if_small(
        class_vectors(entries, labels, col("n"), "counts").drop("uses")
    )
    joined = tokens.select("token")
    for row in range(SKETCH_DEPTH):
        counts = cells.toDF(f"cell_{row}", f"counts_{row}")
        joined = joined.join(counts, _cell_index(row) == col(f"cell_{row}"), "left")
    upper_bounds = (
        coalesce(get(f"counts_{row}", "position"), lit(0))
        for row in range(SKETCH_DEPTH)
    )
    return joined.select(
        "*", posexplode(array_literal(labels, "string")).alias("position", "label")
    ).select("label", "token", least(*upper_bounds).cast("long").alias("n_estimate"))


def _cell_index(row: int) -> Column:
    """Return a token's cell index for a sketch row. Rows use disjoint bits of one 64-bit hash."""
    hash_bits = shiftright(xxhash64("token"), row * SKETCH_WIDTH_BITS)
    width = 1 << SKETCH_WIDTH_BITS
    return (hash_bits.bitwiseAND(width - 1) + row * width).cast("int")
