"""Report on each document's contribution to the training mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordprior.llm import mixing
from wordprior.llm.queries.inputs import documents
from wordprior.runtime import materialize

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_RATE = 2.0


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` per row so words are counted only once."""
    return materialize(mixing.with_sizes(docs).select("doc_id", "source", "size"))


def build_training_plan(sizes: DataFrame) -> DataFrame:
    """Allocate a budget of 150% of the corpus word count across sources.

    Weights 5, 2 and 1 are assigned round-robin, and each source is capped at twice its own size.
    """
    return mixing.plan_mix(
        sizes,
        mixing.assign_weights_round_robin(sizes, SOURCE_WEIGHTS),
        BUDGET,
        MAX_RATE,
    )


def words_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled word count."""
    sizes = document_sizes(documents(spark, data_dir))
    sampled_words = (col("size") * col("n_copies")).alias("taken")
    return mixing.with_copy_counts(sizes, build_training_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "n_copies"
    )
