"""Semi-supervised learning from unlabelled documents.

Each iteration materializes its result, so lineage stays short and losing an executor requires
recomputing only one step. Texts are partitioned by id once and are not reshuffled by any iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log1p, transform, when, zip_with

from wordprior.functions.arrays import array_sum, array_literal, softmax
from wordprior.functions.text import words
from wordprior.operators.lookup import LookupTable, count_key_frequencies
from wordprior.operators.model import Model
from wordprior.operators.scoring import Scorer, with_winner
from wordprior.operators.tokens import tokenize
from wordprior.operators.vectors import class_vectors, sum_vectors, vector_total
from wordprior.runtime import materialize, materialize_by, materialize_with_metrics


@dataclass(frozen=True)
class SoftCounts:
    """Fractional model counts, restricted to the vocabulary of a set of documents.

    Those documents can be added with soft labels. No other word's count can be updated or looked
    up, so the cost of an iteration depends on those documents, not on the labelled corpus size.

    Attributes:
        labels: The classes, sorted.
        n_docs, n_tokens: Weighted totals per class, over the full vocabulary.
        table: The materialized ``(token, uses, counts)`` lookup table.
    """

    labels: Sequence[str]
    n_docs: np.ndarray
    n_tokens: np.ndarray
    table: LookupTable

    @classmethod
    def of(cls, model: Model, docs: DataFrame) -> SoftCounts:
        """Extract the counts of a model's candidate classes for the words in ``docs``."""
        classes = model.candidates()
        labels = [row.label for row in classes]
        token_freqs = count_key_frequencies(tokenize(docs, words()))
        entries = token_freqs.join(model.term_counts.hint("merge"), "token", "left")
        counts = class_vectors(
            entries, labels, col("n").cast("double"), "counts", keep=["uses"]
        )
        return cls(
            labels,
            np.array([row.n_train for row in classes], dtype=float),
            np.array([row.total_tokens for row in classes], dtype=float),
            LookupTable(counts).stored(),
        )

    def plus(self, docs: DataFrame, soft_labels: DataFrame) -> SoftCounts:
        """Return new counts with ``docs`` added, weighted by their soft labels.

        ``soft_labels`` is ``(doc_id, n_tokens, shares)``, with one weight per class in ``shares``.
        """
        n_classes = len(self.labels)
        weighted = docs.join(soft_labels, "doc_id").select(
            "text", col("shares").alias("counts")
        )
        rows = self.table.rows.unionByName(
            tokenize(weighted, words()), allowMissingColumns=True
        )
        counts = sum_vectors(
            rows, ["token"], n_classes, "get(counts, {i})", "counts", uses=F.max("uses")
        )
        totals_expr = (
            f"coalesce(get(shares, {{i}}), get(shares, {{i}} - {n_classes}) * n_tokens)"
        )
        n_docs, n_tokens = np.split(
            vector_total(soft_labels, 2 * n_classes, totals_expr), 2
        )
        table = LookupTable(counts).stored()
        return SoftCounts(
            self.labels, self.n_docs + n_docs, self.n_tokens + n_tokens, table
        )

    def count_distinct(self) -> np.ndarray:
        """Return the number of words in the table with a nonzero count, per class."""
        return vector_total(self.table.rows, len(self.labels), "sign(get(counts, {i}))")

    def scorer(self, vocab_sizes: np.ndarray | int) -> Scorer:
        """Build a word-level scorer from these counts, with add-one smoothing."""
        return Scorer(
            self.labels,
            np.log1p(self.n_docs).tolist(),
            (-np.log(self.n_tokens + vocab_sizes)).tolist(),
            self.table.replacing("counts", transform("counts", log1p).alias("weights")),
            words(),
        )


def expectation_maximization(
    model: Model, docs: DataFrame, iterations: int = 5
) -> DataFrame:
    """Retrain on soft labels (Nigam et al., 2000) and return ``(doc_id, predicted, probability)``.

    Smoothing uses the combined vocabulary of the model and the documents.
    """
    docs = materialize_by(docs.select("doc_id", "text"), "doc_id")
    base_counts = SoftCounts.of(model, docs)
    unseen_words = base_counts.table.rows.where(array_sum("counts") == 0)
    vocab_size = model.count_vocabulary() + unseen_words.count()

    def compute_soft_labels(counts: SoftCounts) -> DataFrame:
        scored = counts.scorer(vocab_size).score(docs)
        return scored.select("doc_id", "n_tokens", softmax("scores").alias("shares"))

    soft_labels = compute_soft_labels(base_counts)
    for _ in range(iterations - 1):
        soft_labels = compute_soft_labels(
            base_counts.plus(docs, materialize(soft_labels))
        )
    return with_winner(
        soft_labels.withColumnRenamed("shares", "scores"), base_counts.labels
    ).select("doc_id", "predicted", col("score").alias("probability"))


def self_train(
    model: Model, docs: DataFrame, min_margin: float = 10.0, max_iterations: int = 5
) -> DataFrame:
    """Retrain on high-margin pseudo-labels and return ``(doc_id, adopted_round, predicted)``.

    Pseudo-labels are never revised, so each iteration scores only the remaining documents.
    """
    remaining = materialize_by(docs.select("doc_id", "text"), "doc_id")
    counts = SoftCounts.of(model, remaining)
    vocab_sizes = np.array([row.vocab_size for row in model.candidates()])
    n_model_only_words = vocab_sizes - counts.count_distinct()
    is_accepted = col("adopted_round").isNotNull()
    labels = array_literal(counts.labels, "string")
    one_hot = transform(
        labels, lambda label: (label == col("predicted")).cast("double")
    )
    results = []
    for iteration in range(1, max_iterations + 1):
        predictions, metrics = materialize_with_metrics(
            counts.scorer(vocab_sizes)
            .compare_leaders(remaining)
            .withColumn("adopted_round", when(col("margin") >= min_margin, iteration)),
            n_adopted=count("adopted_round"),
        )
        if metrics["n_adopted"] == 0 or iteration == max_iterations:
            results.append(predictions)
            break
        accepted = predictions.where(is_accepted)
        results.append(accepted)
        counts = counts.plus(remaining, accepted.withColumn("shares", one_hot))
        vocab_sizes = n_model_only_words + counts.count_distinct()
        remaining = materialize_by(
            remaining.join(accepted, "doc_id", "left_anti"), "doc_id"
        )
    return reduce(DataFrame.union, results).select(
        "doc_id", "adopted_round", "predicted"
    )


def estimate_class_shares(
    model: Model, docs: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Estimate the class distribution of ``docs``, as ``(label, train_share, incoming_share)``.

    This is the prior adjustment of Saerens et al. (2002) with add-one smoothing. The texts are
    scored once; each iteration is one aggregation over the materialized likelihoods.
    """
    classes = model.candidates()
    n_classes = len(classes)
    scored = replace(Scorer.of(model), base=[0.0] * n_classes).score(docs)
    likelihoods, metrics = materialize_with_metrics(
        scored.select(softmax("scores").alias("likelihoods")), n_docs=count("*")
    )
    priors, max_delta = np.ones(n_classes) / max(n_classes, 1), np.inf
    while max_delta > tolerance:
        mixture = array_sum(
            zip_with("likelihoods", array_literal(priors), lambda a, b: a * b)
        )
        with_mixture = likelihoods.withColumn("mixture", mixture)
        expected_counts = priors * vector_total(
            with_mixture, n_classes, "get(likelihoods, {i}) / mixture"
        )
        previous_priors, priors = priors, (expected_counts + 1) / (
            metrics["n_docs"] + n_classes
        )
        max_delta = np.abs(priors - previous_priors).max(initial=0)
    n_train = sum(row.n_train for row in classes)
    return docs.sparkSession.createDataFrame(
        [
            (row.label, row.n_train / n_train, prior)
            for row, prior in zip(classes, priors.tolist())
        ],
        "label string, train_share double, incoming_share double",
    )
