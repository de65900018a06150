"""Count aggregations used to build a model. All are combined map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, log

from wordprior.operators.groups import with_total


def class_doc_counts(docs: DataFrame) -> DataFrame:
    """Count documents per class, returning ``(label, n_docs)``."""
    return docs.groupBy("label").agg(count("*").alias("n_docs"))


def class_split_counts(split: DataFrame) -> DataFrame:
    """Count training and test documents per class, returning ``(label, n_train, n_test)``."""
    return split.groupBy("label").agg(
        count_if(~col("is_test")).alias("n_train"), count_if("is_test").alias("n_test")
    )


def train_doc_counts(doc_counts: DataFrame, split: DataFrame) -> DataFrame:
    """Return ``(label, n_train)``: each class's document count minus its held-out documents."""
    test_counts = (
        split.where("is_test").groupBy("label").agg(count("*").alias("n_test"))
    )
    n_train = col("n_docs") - coalesce("n_test", lit(0))
    return doc_counts.join(test_counts, "label", "left").select(
        "label", n_train.alias("n_train")
    )


def class_term_counts(tokens: DataFrame) -> DataFrame:
    """Return ``(label, token, n)`` for all classes in one pass, given a row per token occurrence."""
    return tokens.groupBy("label", "token").agg(count("*").alias("n"))


def class_token_stats(term_counts: DataFrame) -> DataFrame:
    """Return ``(label, total_tokens, vocab_size)`` for each class that has tokens."""
    return term_counts.groupBy("label").agg(
        F.sum("n").alias("total_tokens"), count("*").alias("vocab_size")
    )


def log_priors(doc_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``log_prior``, the log of each class's add-one smoothed share of ``n_train``.

    ``by`` lists the columns that identify each model when the table holds several.
    """
    smoothed_count = col("n_train") + 1
    log_prior = log(smoothed_count / col("total"))
    return (
        with_total(doc_counts, smoothed_count, by)
        .withColumn("log_prior", log_prior)
        .drop("total")
    )


def add_counts(
    existing: DataFrame | None, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum all non-key columns per key. Deltas may be negative; all-zero rows are dropped."""
    count_columns = [column for column in deltas.columns if column not in keys]
    combined = (
        deltas
        if existing is None
        else deltas.unionByName(existing.select(deltas.columns))
    )
    summed = combined.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )
    return summed.where(" OR ".join(f"{column} != 0" for column in count_columns))
