"""Batch scoring and classification of documents.

With smoothing ``a``, the score of a class with T total words and V distinct words is its log prior
plus ``ln((n + a) / (T + a * V))`` per token occurrence, where n is the token's count in the class.
This is computed as ``ln(1 + n / a)`` per known token plus the unseen-token log likelihood for every
token, so out-of-vocabulary tokens need no lookup row. The class with the highest score is
predicted, with ties broken by the smallest label.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    log,
    log1p,
    posexplode,
    posexplode_outer,
    transform,
    when,
)

from wordprior.functions.arrays import (
    argmax,
    array_literal,
    label_at,
    top_k_indices,
    label_index,
    softmax,
)
from wordprior.functions.numeric import to_millionths
from wordprior.functions.text import term_frequencies
from wordprior.operators.groups import top_per_group
from wordprior.operators.lookup import LookupTable, count_key_frequencies
from wordprior.operators.model import Model
from wordprior.operators.tokens import tokenize
from wordprior.operators.vectors import class_vectors
from wordprior.runtime import broadcast_if_small, materialize

NEGLIGIBLE_PROBABILITY = 1e-12


@dataclass(frozen=True)
class Scorer:
    """A linear classifier over tokens. Per-class sequences follow the order of ``labels``.

    Attributes:
        labels: The candidate classes, sorted.
        base: The intercept, which is the score of an empty document.
        per_token: The score added for every token occurrence, known or not.
        table: ``(token, uses, weights)``: the additional weight per occurrence of a known token.
        tokens: The expression that tokenizes a document's ``text``.
        reread: Whether the documents are cheap to read again; see `LookupTable.sum_weights`.
    """

    labels: Sequence[str]
    base: Sequence[float]
    per_token: Sequence[float]
    table: LookupTable
    tokens: Column
    reread: bool = False

    @classmethod
    def of(cls, model: Model, only_for: DataFrame | None = None) -> Scorer:
        """Build a scorer from a naive Bayes model.

        Pass materialized documents as ``only_for`` to build weights for their tokens only.
        """
        classes = model.candidates()
        smoothing = model.settings.smoothing
        labels = [row.label for row in classes]
        global_vocab_size = (
            model.count_vocabulary() if model.settings.vocabulary == "global" else None
        )
        tokens = model.settings.scoring_tokens()
        token_freqs = (
            None
            if only_for is None
            else count_key_frequencies(tokenize(only_for, tokens))
        )
        weights = class_vectors(
            model.term_counts,
            labels,
            log1p(col("n") / smoothing),
            "weights",
            wanted=token_freqs,
        )
        return cls(
            labels,
            [row.log_prior for row in classes],
            [
                unseen_log_likelihood(
                    row.total_tokens, global_vocab_size or row.vocab_size, smoothing
                )
                for row in classes
            ],
            LookupTable(weights),
            tokens,
            reread=only_for is not None,
        )

    def stored(self) -> Scorer:
        """Return a copy of this scorer with its weights materialized for reuse."""
        return replace(self, table=self.table.stored())

    def score(self, docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``(doc_id, *keep, scores, n_tokens)``, with an array of scores per document."""
        texts = docs.select("doc_id", *keep, "text")
        return self.score_tokens(tokenize(texts, self.tokens, keep_empty=True), keep)

    def score_tokens(
        self, occurrences: DataFrame, keep: Sequence[str] = (), amount: str = "1"
    ) -> DataFrame:
        """Like `score`, but for ``(doc_id, token)`` rows, optionally weighted by ``amount``."""
        weight_sums = self.table.sum_weights(
            occurrences, ["doc_id", *keep], len(self.labels), amount, reread=self.reread
        )
        return weight_sums.withColumn(
            "scores",
            add_base_scores(array_literal(self.base), array_literal(self.per_token)),
        )

    def predict(self, docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``(doc_id, *keep, predicted, score)``.

        Both ``predicted`` and ``score`` are null if there are no candidate classes.
        """
        return (
            self.score(docs, keep).transform(with_winner, self.labels).drop("n_tokens")
        )

    def compare_leaders(self, docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Compare the two highest-scoring classes of each document.

        Returns ``(doc_id, *keep, n_tokens, predicted, runner_up, margin)``, with nulls if there
        are too few candidate classes.
        """
        first = col("leaders")[0]
        second = col("leaders")[1]
        return (
            self.score(docs, keep)
            .withColumn("leaders", top_k_indices("scores", 2))
            .select(
                "doc_id",
                *keep,
                "n_tokens",
                label_at(self.labels, first).alias("predicted"),
                label_at(self.labels, second).alias("runner_up"),
                F.abs(get("scores", first) - get("scores", second)).alias("margin"),
            )
        )


def unseen_log_likelihood(
    total_tokens: float, vocab_size: float, smoothing: float = 1.0
) -> float:
    """Return the smoothed log likelihood of a token that never occurs in a class."""
    return math.log(smoothing / (total_tokens + smoothing * vocab_size))


def add_base_scores(base: Column, per_token: Column) -> Column:
    """Add the intercept and the document-length term to the summed weights in ``scores``."""
    return transform(
        "scores",
        lambda weight, i: get(base, i) + col("n_tokens") * get(per_token, i) + weight,
    )


def with_winner(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Replace the ``scores`` array with the ``predicted`` class and its ``score``."""
    return (
        scored.withColumn("winner", argmax("scores"))
        .withColumns(
            {"predicted": label_at(labels, "winner"), "score": get("scores", "winner")}
        )
        .drop("scores", "winner")
    )


def predict(
    docs: DataFrame, model: Model, keep: Sequence[str] = (), few_docs: bool = False
) -> DataFrame:
    """Return ``(doc_id, *keep, predicted, score)`` with each document's most likely class.

    ``few_docs`` is an optimization that does not affect results. Use it when the documents cover
    a small fraction of a large model's vocabulary: their texts are materialized, and weights are
    built only for the tokens they contain.
    """
    if few_docs:
        docs = materialize(docs.select("doc_id", *keep, "text"))
    return Scorer.of(model, docs if few_docs else None).predict(docs, keep)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Return ``(doc_id, candidate, score)`` with the log score of every document and class."""
    scorer = Scorer.of(model)
    return (
        scorer.score(docs)
        .select("doc_id", posexplode_outer("scores").alias("position", "score"))
        .where(col("position").isNotNull())
        .select(
            "doc_id", label_at(scorer.labels, "position").alias("candidate"), "score"
        )
    )


def top_classes(docs: DataFrame, model: Model, count: int = 3) -> DataFrame:
    """Return ``(doc_id, rank, candidate, probability)`` for each document's most likely classes."""
    scorer = Scorer.of(model)
    probability = get("probabilities", "position")
    return (
        scorer.score(docs)
        .withColumn("probabilities", softmax("scores"))
        .select(
            "*", posexplode(top_k_indices("scores", count)).alias("place", "position")
        )
        .where(col("position") >= 0)
        .select(
            "doc_id",
            (col("place") + 1).alias("rank"),
            label_at(scorer.labels, "position").alias("candidate"),
            when(probability < NEGLIGIBLE_PROBABILITY, 0.0)
            .otherwise(probability)
            .alias("probability"),
        )
    )


def explain_predictions(docs: DataFrame, model: Model, count: int = 5) -> DataFrame:
    """Find the tokens in each document that most favour its predicted class over the runner-up.

    Returns ``(doc_id, rank, predicted, runner_up, token, contribution)``.
    """
    scorer = Scorer.of(model).stored()
    term_freqs = materialize(
        docs.select("doc_id", term_frequencies(scorer.tokens).alias("bag"))
    )
    scored = scorer.score_tokens(
        term_freqs.select("doc_id", inline("bag")), amount="tf"
    )
    top_two = scored.select("doc_id", top_k_indices("scores", 2).alias("leaders"))
    tokens = term_freqs.join(
        top_two.where(lit(len(scorer.labels) > 1)), "doc_id"
    ).selectExpr("doc_id", "leaders[0] AS first", "leaders[1] AS second", "inline(bag)")

    def log_likelihood(index_col: str) -> Column:
        weight = coalesce(get("weights", index_col), lit(0.0))
        return weight + get(array_literal(scorer.per_token), index_col)

    contribution = col("tf") * (log_likelihood("first") - log_likelihood("second"))
    token_contributions = scorer.table.look_up(tokens).withColumn(
        "contribution", contribution
    )
    order_by = [to_millionths(col("contribution")).desc(), "token"]
    return top_per_group(token_contributions, ["doc_id"], order_by, count).select(
        "doc_id",
        "rank",
        label_at(scorer.labels, "first").alias("predicted"),
        label_at(scorer.labels, "second").alias("runner_up"),
        "token",
        "contribution",
    )


def select_uncertain_documents(
    docs: DataFrame, model: Model, count: int = 20
) -> DataFrame:
    """Return ``(predicted, rank, doc_id, runner_up, margin)`` for each class's smallest margins."""
    scorer = Scorer.of(model)
    margins = scorer.compare_leaders(docs).where(lit(len(scorer.labels) > 1))
    order_by = [to_millionths(col("margin")), "doc_id"]
    return top_per_group(margins, ["predicted"], order_by, count).select(
        "predicted", "rank", "doc_id", "runner_up", "margin"
    )


def lookup_term_counts(tokens: DataFrame, model: Model) -> DataFrame:
    """Expand each ``token`` row to one per ``candidate`` class, with count ``n`` (0 if unseen)."""
    labels = [row.label for row in model.class_rows]
    table = LookupTable(class_vectors(model.term_counts, labels, col("n"), "counts"))
    term_count = coalesce(get("counts", "position"), lit(0)).cast("long")
    return (
        table.look_up(tokens)
        .select(
            "*",
            posexplode(array_literal(labels, "string")).alias("position", "candidate"),
        )
        .select(*tokens.columns, "candidate", term_count.alias("n"))
    )


def log_likelihoods(model: Model) -> DataFrame:
    """Return ``(label, token, n, log_likelihood)``; the empty token represents unseen tokens."""
    scorer = Scorer.of(model)
    unseen_rows = model.classes.sparkSession.range(1).select(
        explode(array_literal(scorer.labels, "string")).alias("label"),
        lit("").alias("token"),
        lit(0).alias("n"),
    )
    unseen_log_prob = get(array_literal(scorer.per_token), label_index(scorer.labels))
    log_prob = log1p(col("n") / model.settings.smoothing) + unseen_log_prob
    return model.term_counts.unionByName(unseen_rows).withColumn(
        "log_likelihood", log_prob
    )


def word_parameters(model: Model) -> DataFrame:
    """Return ``(label, token, n, log_likelihood, log_prior)``, including classes with no prior."""
    smoothing = model.settings.smoothing
    is_global = model.settings.vocabulary == "global"
    vocab_size = lit(model.count_vocabulary()) if is_global else col("vocab_size")
    likelihood = (col("n") + smoothing) / (col("total_tokens") + smoothing * vocab_size)
    return model.term_counts.join(broadcast_if_small(model.classes), "label").select(
        "label", "token", "n", log(likelihood).alias("log_likelihood"), "log_prior"
    )
