"""Batch training and evaluation of related models.

Term counts are computed once per *part* of the corpus, such as a fold, month or sample. Each
*trial* is trained by summing the counts of a subset of the parts, and all trials are scored in one
job. The number of Spark jobs is independent of the number of trials and classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    log1p,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from wordprior.functions.arrays import array_literal
from wordprior.functions.numeric import ratio
from wordprior.functions.text import is_word, add_sentinel, words
from wordprior.operators.lookup import LookupTable, count_key_frequencies
from wordprior.operators.metrics import is_correct
from wordprior.operators.scoring import add_base_scores, with_winner
from wordprior.operators.tokens import tokenize
from wordprior.operators.vectors import class_vectors, sum_vectors, vector_total
from wordprior.runtime import collect_summary, preserve_partitioning, materialize


@dataclass(frozen=True)
class TrialCases:
    """The labelled test documents for each trial.

    Attributes:
        occurrences: ``(doc_id, label, token, trial)``, with a null token for an empty document.
        uses: ``(token, uses, trial)``: the number of occurrences of each token in each trial.
    """

    occurrences: DataFrame
    uses: DataFrame

    @classmethod
    def shared(
        cls, docs: DataFrame, trials: Iterable[int], tokens: Column
    ) -> TrialCases:
        """Use the same test documents for all the given trials."""
        trial = explode(array_literal(trials, "int"))
        occurrences = tokenize(
            docs.select("doc_id", "label", "text"), tokens, keep_empty=True
        )
        return cls(
            occurrences.withColumn("trial", trial),
            count_key_frequencies(occurrences).withColumn("trial", trial),
        )

    @classmethod
    def by_part(
        cls, docs: DataFrame, part: Column, part_counts: DataFrame
    ) -> TrialCases:
        """Assign each document to the test set of the trial whose index equals its ``part``."""
        test_docs = docs.select("doc_id", "label", "text", part.alias("trial"))
        grouped = part_counts.where(is_word()).groupBy(
            "token", col("part").alias("trial")
        )
        token_freqs = materialize_by_token(grouped.agg(F.sum("n").alias("uses")))
        return cls(tokenize(test_docs, words(), keep_empty=True), token_freqs)

    def union(self, other: TrialCases) -> TrialCases:
        """Combine these test cases with those of other trials."""
        return TrialCases(
            self.occurrences.unionByName(other.occurrences),
            self.uses.unionByName(other.uses),
        )


@dataclass(frozen=True)
class TrialModels:
    """Term counts and class totals for several models, indexed by trial from 0.

    Attributes:
        counts: ``(label, token, n)``, where ``n`` is an array with one count per trial.
            Materialized and partitioned by token, so computing weights needs no shuffle.
        labels: All labels, sorted.
        n_docs, n_tokens, n_distinct: Class totals, with a row per trial and a column per label.
    """

    counts: DataFrame
    labels: Sequence[str]
    n_docs: np.ndarray
    n_tokens: np.ndarray
    n_distinct: np.ndarray

    @classmethod
    def of(
        cls, part_counts: DataFrame, n_trials: int, train_predicate: str
    ) -> TrialModels:
        """Aggregate the output of `count_terms_by_part` into one model per trial.

        ``train_predicate`` is a SQL condition that selects the training rows for trial ``{i}``.
        """
        element_expr = f"if({train_predicate}, n, 0)"
        keys = ["label", "token"]
        with preserve_partitioning(part_counts.sparkSession):
            repartitioned = part_counts.repartition("token")
            counts = materialize(
                sum_vectors(repartitioned, keys, n_trials, element_expr, "n")
            )
        n = col("n")
        trial_totals = array(
            F.sum(when(~is_word(), n).otherwise(0)),
            F.sum(when(is_word(), n).otherwise(0)),
            count_if(is_word() & (n > 0)),
        )
        per_class = collect_summary(
            counts.select(*keys, posexplode("n").alias("trial", "n"))
            .groupBy("trial", "label")
            .agg(trial_totals.alias("totals"))
            .groupBy("label")
            .agg(sort_array(collect_list(struct("trial", "totals"))).totals)
        )
        totals = dict(sorted(per_class))
        matrices = (
            np.array(list(totals.values()), np.int64)
            .reshape(len(totals), n_trials, 3)
            .T
        )
        return cls(counts.where(is_word()), list(totals), *matrices)

    @property
    def n_trials(self) -> int:
        """The number of models."""
        return len(self.n_docs)

    def count_vocabularies(self) -> np.ndarray:
        """Count the distinct words across all classes, per trial."""
        by_token = sum_vectors(
            self.counts, ["token"], self.n_trials, "get(n, {i})", "n"
        )
        return vector_total(by_token, self.n_trials, "sign(get(n, {i}))")

    def test(
        self,
        cases: TrialCases,
        smoothing: float | Sequence[float] = 1.0,
        vocab_sizes: np.ndarray | None = None,
        skip_unknown: bool = False,
        reread: bool = False,
    ) -> DataFrame:
        """Evaluate each trial's model on its test cases.

        Returns ``(trial, n_train, n_entries, n_test, n_correct, accuracy, macro_recall)``.

        ``smoothing`` may differ by trial, and ``vocab_sizes`` overrides ``n_distinct`` in the
        smoothing denominator. With ``skip_unknown``, tokens outside a trial's vocabulary are
        ignored. For ``reread``, see `LookupTable.sum_weights`.
        """
        alphas = np.broadcast_to(np.asarray(smoothing, dtype=float), self.n_trials)
        weight = log1p(get("n", "trial") / trial_value(alphas.tolist(), "double"))
        entries = cases.uses.join(self.counts.hint("merge"), "token", "left")
        # A token unseen in a trial has zero weight, so it needs a row only if it may be a hot key.
        entries = entries.where("get(n, trial) > 0 OR uses > 1")
        weights = class_vectors(
            entries, self.labels, weight, "weights", keep=["trial", "uses"]
        )
        weight_sums = LookupTable(weights, ("token", "trial")).sum_weights(
            cases.occurrences,
            ["trial", "doc_id", "label"],
            len(self.labels),
            counted="array_max(weights) > 0" if skip_unknown else "token IS NOT NULL",
            reread=reread,
        )
        sizes = self.n_distinct if vocab_sizes is None else vocab_sizes
        with np.errstate(divide="ignore"):
            unseen_log_probs = np.log(
                alphas[:, None] / (self.n_tokens + alphas[:, None] * sizes)
            )
        scores = add_base_scores(
            self._of_trial(np.log1p(self.n_docs)), self._of_trial(unseen_log_probs)
        )
        return self._outcomes(
            with_winner(weight_sums.withColumn("scores", scores), self.labels)
        )

    def _outcomes(self, predictions: DataFrame) -> DataFrame:
        by_label = predictions.groupBy("trial", "label").agg(
            count("*").alias("n_test"), count_if(is_correct()).alias("n_correct")
        )
        zero_counts = predictions.sparkSession.range(
            self.n_trials, numPartitions=1
        ).selectExpr("int(id) AS trial", "0 AS n_test", "0 AS n_correct")
        return (
            by_label.unionByName(zero_counts, allowMissingColumns=True)
            .groupBy("trial")
            .agg(
                trial_value(self.n_docs.sum(axis=1).tolist(), "long").alias("n_train"),
                trial_value(self.n_distinct.sum(axis=1).tolist(), "long").alias(
                    "n_entries"
                ),
                F.sum("n_test").alias("n_test"),
                F.sum("n_correct").alias("n_correct"),
                ratio(F.sum("n_correct"), F.sum("n_test")).alias("accuracy"),
                avg(try_divide("n_correct", "n_test")).alias("macro_recall"),
            )
        )

    def _of_trial(self, matrix: np.ndarray) -> Column:
        """Select the matrix row for ``trial``, with nulls for classes with no training tokens."""
        masked_values = np.where(self.n_tokens > 0, matrix, None).tolist()
        return trial_value(masked_values, "array<double>")


def count_terms_by_part(docs: DataFrame, part: Column) -> DataFrame:
    """Return ``(label, token, part, n)``. Rows for the sentinel token hold document counts."""
    return (
        tokenize(
            docs.select("label", part.alias("part"), "text"), add_sentinel(words())
        )
        .groupBy("label", "token", "part")
        .agg(count("*").alias("n"))
    )


def materialize_by_token(counts: DataFrame) -> DataFrame:
    """Repartition by token and materialize, so aggregations and joins on token avoid a shuffle.

    A token has at most one row per label and part, so even hot keys do not cause skew.
    """
    with preserve_partitioning(counts.sparkSession):
        return materialize(counts.repartition("token"))


def trial_value(values: Sequence, element_type: str) -> Column:
    """Return the element of ``values`` indexed by the ``trial`` column."""
    return get(array_literal(values, element_type), "trial")
