"""Variants of multinomial naive Bayes that weight the same term counts differently.

Variants that use a train/test split train on the documents where ``is_test`` is false and classify
the rest. All return ``(doc_id, label, predicted, score)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expm1,
    get,
    lit,
    log,
    log1p,
    rint,
    transform,
    when,
    zip_with,
)

from wordprior.functions.arrays import array_sum, array_literal, let, label_index
from wordprior.functions.text import words
from wordprior.operators.counts import class_split_counts, class_token_stats, log_priors
from wordprior.operators.lookup import LookupTable
from wordprior.operators.model import Settings, fit
from wordprior.operators.scoring import (
    Scorer,
    add_base_scores,
    unseen_log_likelihood,
    with_winner,
)
from wordprior.operators.tokens import word_counts
from wordprior.operators.vectors import class_vectors, sum_vectors, vector_total
from wordprior.runtime import collect_summary, materialize


def predict_complement_nb(docs: DataFrame) -> DataFrame:
    """Classify documents with complement naive Bayes (Rennie et al., 2003).

    Predicts the class whose complement (all other classes) fits the document worst. Complements
    contain similar amounts of text, so class imbalance has little effect. No prior is applied, and
    out-of-vocabulary words are ignored.
    """
    model = fit(docs)
    classes = model.candidates()
    labels = [row.label for row in classes]
    zeros = [0.0] * len(classes)
    counts = LookupTable(
        class_vectors(model.term_counts, labels, col("n"), "counts")
    ).stored()
    smoothed_total = sum(row.total_tokens for row in classes) + counts.rows.count()
    complement_sizes = array_literal(
        smoothed_total - row.total_tokens for row in classes
    )
    weights = let(
        array_sum("counts"),
        lambda term_total: zip_with(
            "counts", complement_sizes, lambda n, size: log(size / (term_total - n + 1))
        ),
    )
    table = counts.replacing("counts", weights.alias("weights"))
    scorer = Scorer(labels, zeros, zeros, table, words())
    return scorer.predict(docs.where("is_test"), keep=["label"])


def predict_bernoulli_nb(docs: DataFrame, smoothing: float = 0.01) -> DataFrame:
    """Classify documents with Bernoulli naive Bayes, treating each word as present or absent.

    A baseline score with every vocabulary word absent is computed once per class. Each document
    then adds only the log odds of the words it contains.
    """
    model = fit(docs, Settings(features="distinct"))
    classes = model.candidates()
    labels = [row.label for row in classes]
    log_odds = zip_with(
        "counts",
        array_literal(row.n_train for row in classes),
        lambda doc_freq, n_docs: log(
            (doc_freq + smoothing) / (n_docs - doc_freq + smoothing)
        ),
    )
    counts = LookupTable(class_vectors(model.term_counts, labels, col("n"), "counts"))
    table = counts.replacing("counts", log_odds.alias("weights")).stored()
    baseline_scores = vector_total(
        table.rows, len(labels), "-log1p(exp(get(weights, {i})))"
    )
    scorer = Scorer(
        labels,
        [row.log_prior + baseline for row, baseline in zip(classes, baseline_scores)],
        [0.0] * len(labels),
        table,
        model.settings.scoring_tokens(),
    )
    return scorer.predict(docs.where("is_test"), keep=["label"])


def predict_tfidf_nb(docs: DataFrame) -> DataFrame:
    """Classify documents with naive Bayes, using TF-IDF weights instead of raw counts.

    The weight is ``ln(1 + tf) * ln((D + 1) / f)``, where f is the word's document frequency among
    the D training documents. Out-of-vocabulary words are ignored.
    """
    priors = {
        row.label: row for row in collect_summary(log_priors(class_split_counts(docs)))
    }
    n_train = sum(row.n_train for row in priors.values())
    log_tf = word_counts(docs, keep_empty=True).withColumn("amount", log1p("tf"))
    doc_freq = F.sum("n_docs").over(Window.partitionBy("token"))
    term_weights = materialize(
        log_tf.where("NOT is_test AND token IS NOT NULL")
        .groupBy("label", "token")
        .agg(F.sum("amount").alias("amount"), count("*").alias("n_docs"))
        .withColumn("rarity", log((n_train + 1) / doc_freq))
        .selectExpr("label", "token", "rarity", "amount * rarity AS n")
    )
    classes = sorted(collect_summary(class_token_stats(term_weights)))
    labels = [row.label for row in classes]
    weights = zip_with(
        "known",
        array_literal(
            unseen_log_likelihood(row.total_tokens, row.vocab_size) for row in classes
        ),
        lambda known, unseen: col("rarity") * (known + unseen),
    )
    table = class_vectors(term_weights, labels, log1p("n"), "known", keep=["rarity"])
    scorer = Scorer(
        labels,
        [priors[label].log_prior for label in labels],
        [0.0] * len(labels),
        LookupTable(table.select("token", "uses", weights.alias("weights"))),
        words(),
    )
    scored = scorer.score_tokens(
        log_tf.where("is_test"), keep=["label"], amount="amount"
    )
    return with_winner(scored, labels).drop("n_tokens")


def predict_leave_one_out(docs: DataFrame) -> DataFrame:
    """Classify each document with a multinomial model trained on all other documents.

    Holding out a document affects only its true class, so the model is fitted once and each
    document's counts are subtracted from that class at scoring time.
    """
    model = fit(docs.select("doc_id", "label", "text"), Settings(test_fraction=0))
    classes = model.candidates()
    labels = [row.label for row in classes]
    log_total = math.log(max(sum(row.n_train + 1 for row in model.class_rows) - 1, 1))

    def get_true_class_stat(field: str) -> Column:
        return get(array_literal((row[field] for row in classes), "long"), "own")

    counts = class_vectors(model.term_counts, labels, col("n"), "counts")
    weights = transform("counts", log1p).alias("weights")
    table = LookupTable(counts.select("token", "uses", weights))
    # Recover the count from its weight to avoid carrying a second array through the join.
    remaining_count = rint(expm1(get("weights", "own"))) - col("tf")
    sums = sum_vectors(
        table.look_up(
            word_counts(docs.withColumn("own", label_index(labels)), keep_empty=True)
        ),
        ["doc_id", "label", "own"],
        len(labels),
        "get(weights, {i}) * tf",
        "scores",
        n_tokens=coalesce(F.sum("tf"), lit(0)),
        own_known=coalesce(F.sum(col("tf") * log1p(remaining_count)), lit(0.0)),
        n_sole=count_if(remaining_count == 0),
    )
    remaining_tokens = get_true_class_stat("total_tokens") - col("n_tokens")
    unseen_log_prob = -log(
        remaining_tokens + get_true_class_stat("vocab_size") - col("n_sole")
    )
    true_class_score = when(
        remaining_tokens > 0,
        log(get_true_class_stat("n_train"))
        - log_total
        + col("n_tokens") * unseen_log_prob
        + col("own_known"),
    )
    full_model_scores = add_base_scores(
        array_literal(math.log(row.n_train + 1) - log_total for row in classes),
        array_literal(
            unseen_log_likelihood(row.total_tokens, row.vocab_size) for row in classes
        ),
    )
    scores = transform(
        full_model_scores,
        lambda score, i: when(i == col("own"), true_class_score).otherwise(score),
    )
    return with_winner(sums.select("doc_id", "label", scores.alias("scores")), labels)
