"""Mix sources to target weights by upsampling or downsampling their documents.

`plan_mix` computes a sampling rate per source from sizes and weights. `with_copy_counts` and
`resample_docs` apply the plan row by row, so a dominant source does not cause skew. No step
collects the sources into one task, so they can have high cardinality, such as the hosts of a crawl.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    floor,
    greatest,
    inline,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wordprior.llm.columns import (
    WORD_PATTERN,
    count_matches,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from wordprior.operators.groups import running_totals
from wordprior.operators.lookup import LookupTable
from wordprior.runtime import materialize_with_metrics

_PLAN_COLUMNS = ("source_size", "target", "rate", "seed")


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add ``size``, the word count of the full text, or 0 for a null text."""
    return docs.withColumn("size", count_matches(text_or_empty(), WORD_PATTERN))


def assign_weights_round_robin(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, with null last."""
    sources = docs.select("source").distinct().withColumn("one", lit(1))
    ranked = running_totals(sources, [], asc_nulls_last("source"), rank="one")
    weight_idx = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", lit(list(map(float, weights)))[weight_idx].alias("weight")
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_rate: float = 2.0,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``target``, ``rate`` and ``seed``.

    ``doc_sizes`` has ``doc_id``, ``source`` and ``size``, and is scanned several times. A total of
    ``budget`` times the corpus size is allocated in proportion to each source's ``weight`` in
    ``weights``. Targets are capped at ``max_rate`` times the source size, and the excess is
    redistributed to the other sources by weight.

    A few long documents can push a small source far from its target, so each source uses the seed
    in ``seeds`` whose sample size is closest. Pass a single seed for plain independent sampling.

    Null is treated as a regular source. A source with no words or no positive weight gets rate 0.
    If a source is listed more than once, its weights are summed.
    """
    sizes_and_weights = doc_sizes.select("source", "size").unionByName(
        weights.select("source", col("weight").cast("double")), allowMissingColumns=True
    )
    sources = sizes_and_weights.groupBy("source").agg(
        coalesce(F.sum("size"), lit(0)).alias("source_size"),
        greatest(F.sum("weight"), lit(0.0)).alias("weight"),
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    rates = _allocate_budget(sources, budget, max_rate).withColumn(
        "rate", least(rate, lit(max_rate))
    )
    seed_errors = [
        struct(
            F.abs(F.sum(col("size") * _copies(lit(seed))) - col("target")).alias(
                "miss"
            ),
            lit(seed).cast("long").alias("seed"),
        )
        for seed in seeds
    ]
    return (
        _join_sources(doc_sizes, rates, ("source_size", "target", "rate"))
        .groupBy("source", "source_size", "target", "rate")
        .agg(array_min(array(*seed_errors))["seed"].alias("seed"))
    )


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``n_copies``, the stochastically rounded sampling rate.

    The rate rounds up with probability equal to its fractional part. Sampling hashes the seed and
    ``doc_id``, so it is deterministic across reruns and task retries, and rows with the same id
    (including null) share a random value. Sources missing from the plan get no copies.
    """
    docs_with_plan = _join_sources(docs, plan, _PLAN_COLUMNS)
    return docs_with_plan.withColumn("n_copies", coalesce(_copies(col("seed")), lit(0)))


def resample_docs(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row by its count from `with_copy_counts`, leaving its columns unchanged."""
    copy_counts = with_copy_counts(
        docs.select("doc_id", "source", struct("*").alias("row")), plan
    )
    return copy_counts.select(inline(array_repeat("row", col("n_copies").cast("int"))))


def _allocate_budget(sources: DataFrame, budget: float, max_rate: float) -> DataFrame:
    """Add each source's ``target`` size using non-iterative water-filling.

    Sources reach their cap in order of capacity per unit weight. Assuming all earlier sources are
    capped gives a candidate share per unit weight for the rest; the true share is the maximum.
    """
    size = col("source_size")
    weight = col("weight")
    materialized, totals = materialize_with_metrics(
        sources,
        wanted=F.sum(size) * float(budget),
        weighted_size=F.sum(when(weight > 0, size)),
    )
    size_per_weight_desc = struct(try_divide(size, weight), "source").desc()
    uncapped_totals = running_totals(
        materialized.where(weight > 0),
        [],
        size_per_weight_desc,
        sizes="source_size",
        weights="weight",
    )
    capped_size = (lit(totals["weighted_size"] or 0) - col("sizes")) * float(max_rate)
    candidate_shares = (lit(totals["wanted"] or 0.0) - capped_size) / col("weights")
    share = uncapped_totals.agg(F.max(candidate_shares)).first()[0] or 0.0
    return materialized.withColumn(
        "target", least(size * float(max_rate), weight * share)
    )


def _join_sources(
    docs: DataFrame, sources: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join source columns onto each row. With too many sources, the largest are still broadcast."""
    # Prefix non-null sources to reserve the empty join key for the null source.
    join_key = coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "key"
    )
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    joined = LookupTable(sources.select(join_key, *columns), ("key",)).look_up(
        keyed_docs
    )
    lookup_col = unique_column_name(docs, "found")
    unpacked = joined.select("row.*", struct(*columns).alias(lookup_col))
    return with_struct_fields(unpacked, col(lookup_col)).drop(lookup_col)


def _copies(seed: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64(seed.cast("long"), "doc_id"), 11) / float(
        1 << 53
    )
    return floor("rate") + (uniform < col("rate") % 1).cast("long")
