"""Vocabulary analysis: discriminative words, unseen word rates, class similarity and drift."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    log,
    log1p,
    posexplode_outer,
    try_divide,
    when,
    zip_with,
)

from wordprior.functions.arrays import (
    array_literal,
    label_at,
    top_k_indices,
    label_index,
)
from wordprior.functions.numeric import (
    to_millionths,
    ratio,
    round_to_significant_digits,
)
from wordprior.functions.text import is_word, add_sentinel, words
from wordprior.operators.counts import class_doc_counts, class_term_counts
from wordprior.operators.groups import top_per_group, with_total
from wordprior.operators.model import Model
from wordprior.operators.scoring import Scorer
from wordprior.operators.tokens import tokenize
from wordprior.operators.vectors import as_matrix, class_vectors
from wordprior.runtime import broadcast_if_small, materialize, materialize_with_metrics


def chi_square_words(docs: DataFrame, top_k: int = 100) -> DataFrame:
    """Return ``(label, rank, token, n_docs, chi_square)`` for each class's top words by chi-square.

    The test uses word presence per document. Only words that are more common inside the class than
    outside it are ranked.
    """
    class_sizes = class_doc_counts(docs).withColumnRenamed("n_docs", "n_class")
    class_sizes = with_total(class_sizes, col("n_class")).withColumnRenamed(
        "total", "n_all"
    )
    # On a large corpus, these products overflow a long and exceed the precision of a double.
    excess = expr(
        "CAST(n AS DECIMAL(18)) * CAST(n_all AS DECIMAL(18))"
        " - CAST(n_word AS DECIMAL(18)) * CAST(n_class AS DECIMAL(18))"
    )
    denominator = expr(
        "double(n_word) * (n_all - n_word) * n_class * (n_all - n_class)"
    )
    scored = (
        class_term_counts(tokenize(docs, array_distinct(words())))
        .withColumn("n_word", F.sum("n").over(Window.partitionBy("token")))
        .join(broadcast_if_small(class_sizes), "label")
        .withColumn("excess", excess.cast("double"))
        .where(col("excess") > 0)
        .withColumn(
            "chi_square", col("n_all") * col("excess") * col("excess") / denominator
        )
    )
    order = [round_to_significant_digits(col("chi_square"), 9).desc(), "token"]
    return top_per_group(scored, ["label"], order, top_k).select(
        "label", "rank", "token", col("n").alias("n_docs"), "chi_square"
    )


def indicative_words(model: Model, top_k: int = 20) -> DataFrame:
    """Return ``(label, rank, token, n, rival, log_ratio)`` for each class's most indicative words.

    Words are ranked by their log likelihood in the class minus their highest in any other class.
    """
    scorer = Scorer.of(model)
    log_likelihoods = zip_with(
        "counts",
        array_literal(scorer.per_token),
        lambda n, unseen: log1p(n / model.settings.smoothing) + unseen,
    )
    best_idx = col("leaders")[0]
    runner_up_idx = col("leaders")[1]
    best_other_idx = when(col("own") == best_idx, runner_up_idx).otherwise(best_idx)
    ratios = (
        class_vectors(model.term_counts, scorer.labels, col("n"), "counts")
        .withColumn("likelihoods", log_likelihoods)
        .withColumn("leaders", top_k_indices("likelihoods", 2))
        .select("*", posexplode_outer("counts").alias("own", "n"))
        .where((col("n") > 0) & lit(len(scorer.labels) > 1))
        .select(
            label_at(scorer.labels, "own").alias("label"),
            "token",
            col("n").cast("long"),
            label_at(scorer.labels, best_other_idx).alias("rival"),
            (get("likelihoods", "own") - get("likelihoods", best_other_idx)).alias(
                "log_ratio"
            ),
        )
    )
    order = [to_millionths(col("log_ratio")).desc(), "token"]
    return top_per_group(ratios, ["label"], order, top_k).select(
        "label", "rank", "token", "n", "rival", "log_ratio"
    )


def unseen_word_rates(docs: DataFrame) -> DataFrame:
    """Count test tokens per label that are unseen in training, both in that class and overall."""
    counts = (
        tokenize(docs, add_sentinel(words()))
        .groupBy("label", "token")
        .agg(
            count_if(is_word() & ~col("is_test")).alias("trained"),
            count_if(is_word() & col("is_test")).alias("tested"),
        )
        .withColumn(
            "trained_anywhere", F.sum("trained").over(Window.partitionBy("token"))
        )
    )

    def count_unseen(train_count_col: str) -> Column:
        return F.sum(when(col(train_count_col) == 0, col("tested")).otherwise(0))

    smoothed_total = F.sum("trained") + count_if(col("trained") > 0)
    return counts.groupBy("label").agg(
        F.sum("tested").alias("n_tokens"),
        count_unseen("trained").alias("n_unseen_in_class"),
        count_unseen("trained_anywhere").alias("n_unseen_anywhere"),
        ratio(count_unseen("trained"), F.sum("tested")).alias("unseen_share"),
        (-log(smoothed_total)).alias("unseen_log_likelihood"),
    )


def class_similarity(model: Model) -> DataFrame:
    """Compute the Jensen-Shannon divergence between every pair of classes.

    Returns ``(label_a, label_b, n_shared_words, divergence)``. Each task aggregates its partition
    of the vocabulary into a class-by-class matrix, which avoids a row per word and class pair.
    """
    classes = model.candidates()
    labels = [row.label for row in classes]
    width = len(classes)
    total = get(array_literal(row.total_tokens for row in classes), label_index(labels))
    term_probs = class_vectors(model.term_counts, labels, col("n") / total, "shares")

    def aggregate_class_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_shared = np.zeros((width, width), dtype=np.int64)
        overlap = np.zeros((width, width))
        for batch in batches:
            matrix = as_matrix(batch["shares"], width)
            for a in range(width - 1):
                nonzero_rows = matrix[matrix[:, a] > 0]
                word_idx, offset = np.nonzero(nonzero_rows[:, a + 1 :])
                b = offset + a + 1
                p = nonzero_rows[word_idx, a]
                q = nonzero_rows[word_idx, b]
                terms = p * np.log(p / (p + q)) + q * np.log(q / (p + q))
                n_shared[a] += np.bincount(b, minlength=width)
                overlap[a] += np.bincount(b, terms, minlength=width)
        a, b = np.triu_indices(width, k=1)
        columns = [
            a.astype(np.int32),
            b.astype(np.int32),
            n_shared[a, b],
            overlap[a, b],
        ]
        yield pa.record_batch(columns, names=["a", "b", "n_shared", "overlap"])

    return (
        term_probs.select("shares")
        .mapInArrow(
            aggregate_class_pairs, "a int, b int, n_shared long, overlap double"
        )
        .groupBy(
            label_at(labels, "a").alias("label_a"),
            label_at(labels, "b").alias("label_b"),
        )
        .agg(
            F.sum("n_shared").alias("n_shared_words"), _js_divergence(F.sum("overlap"))
        )
    )


def word_drift(docs: DataFrame, by: Sequence[str], corpus: DataFrame) -> DataFrame:
    """Measure how far each document group's word distribution drifts from a reference corpus.

    Returns ``(*by, n_docs, n_tokens, n_unseen, divergence)``. The Jensen-Shannon divergence is null
    if either side has no words. Grouping keys must not be null.
    """
    corpus_counts, metrics = materialize_with_metrics(
        tokenize(corpus, words()).groupBy("token").agg(count("*").alias("n_corpus")),
        n_tokens=F.sum("n_corpus"),
    )
    tokens = tokenize(docs, add_sentinel(words()))
    counts = materialize(tokens.groupBy(*by, "token").agg(count("*").alias("n")))
    group_sizes = counts.groupBy(*by).agg(
        F.sum(when(~is_word(), col("n"))).alias("n_docs"),
        F.sum(when(is_word(), col("n")).otherwise(0)).alias("n_tokens"),
    )
    p = try_divide("n", "n_tokens")
    q = col("n_corpus") / lit(metrics["n_tokens"]).cast("long")
    overlap = coalesce(F.sum(p * log(p / (p + q)) + q * log(q / (p + q))), lit(0.0))
    is_unseen = is_word() & col("n_corpus").isNull()
    both_have_words = (col("n_tokens") > 0) & lit(bool(metrics["n_tokens"]))
    return (
        counts.join(broadcast_if_small(group_sizes), list(by))
        .join(corpus_counts.hint("merge"), "token", "left")
        .groupBy(*by, "n_docs", "n_tokens")
        .agg(
            F.sum(when(is_unseen, col("n")).otherwise(0)).alias("n_unseen"),
            when(both_have_words, _js_divergence(overlap)).alias("divergence"),
        )
    )


def _js_divergence(overlap: Column) -> Column:
    """Compute the Jensen-Shannon divergence from the sum of ``p ln(p/(p+q)) + q ln(q/(p+q))``.

    The term is 0 for a word missing from either side, so only shared words need to be summed.
    """
    return greatest(math.log(2) + overlap / 2, lit(0.0)).alias("divergence")
