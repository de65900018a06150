"""Model validation and hyperparameter tuning.

All experiments take labelled documents; those that use a holdout set also need ``is_test``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    conv,
    date_from_unix_date,
    lit,
    max_by,
    md5,
    pmod,
    struct,
    substring,
    trunc,
    unix_date,
    when,
)

from wordprior.functions.arrays import array_literal
from wordprior.functions.dates import utc_date
from wordprior.functions.text import is_word, lines, words
from wordprior.operators.trials import (
    TrialCases,
    TrialModels,
    count_terms_by_part,
    materialize_by_token,
    trial_value,
)
from wordprior.runtime import collect_summary, materialize

_OUTCOME_COLUMNS = ("n_test", "n_correct", "accuracy")


def cross_validate(docs: DataFrame, n_folds: int = 10) -> DataFrame:
    """Run k-fold cross-validation, assigning folds by numeric ``doc_id`` modulo ``n_folds``."""
    fold = pmod("doc_id", n_folds).cast("int")
    counts = materialize_by_token(count_terms_by_part(docs, fold))
    models = TrialModels.of(counts, n_folds, "part != {i}")
    return (
        models.test(TrialCases.by_part(docs, fold, counts), reread=True)
        .where(col("n_test") > 0)
        .select(col("trial").alias("fold"), *_OUTCOME_COLUMNS, "macro_recall")
    )


def monthly_backtest(docs: DataFrame) -> DataFrame:
    """Evaluate each UTC month of ``added_at`` with a model trained on all earlier months."""
    docs = docs.where(col("added_at").isNotNull())
    month_start = unix_date(trunc(utc_date("added_at"), "month"))
    months = sorted(
        day for (day,) in collect_summary(docs.select(month_start).distinct())
    )
    month_index = (array_position(array_literal(months, "int"), month_start) - 1).cast(
        "int"
    )
    counts = materialize(count_terms_by_part(docs, month_index))
    models = TrialModels.of(counts, len(months), "part < {i}")
    return models.test(TrialCases.by_part(docs, month_index, counts)).select(
        date_from_unix_date(trial_value(months, "int")).alias("month"),
        "n_train",
        *_OUTCOME_COLUMNS,
    )


def learning_curve(
    docs: DataFrame, sixteenths: Sequence[int] = (1, 2, 4, 8, 16)
) -> DataFrame:
    """Train on nested samples and evaluate each model on the holdout set.

    Sample sizes are given in sixteenths of the training set.
    """
    bucket = conv(substring(md5(col("doc_id").cast("string")), 1, 1), 16, 10).cast(
        "int"
    )
    sample_sizes = sorted(sixteenths)
    first_trial = sum((bucket >= size).cast("int") for size in sample_sizes)
    counts = count_terms_by_part(docs.where("NOT is_test"), first_trial)
    models = TrialModels.of(counts, len(sample_sizes), "part <= {i}")
    return models.test(_shared_holdout_cases(docs, models)).select(
        trial_value(sample_sizes, "int").alias("sixteenths"),
        "n_train",
        *_OUTCOME_COLUMNS,
    )


def tune_smoothing(
    docs: DataFrame, alphas: Sequence[float] = (0.01, 0.1, 0.5, 1, 2)
) -> DataFrame:
    """Evaluate each smoothing alpha on the holdout set and flag the best (the largest on ties)."""
    models = TrialModels.of(
        count_terms_by_part(docs.where("NOT is_test"), lit(0)), len(alphas), "true"
    )
    metrics = models.test(_shared_holdout_cases(docs, models), smoothing=alphas)
    results = materialize(
        metrics.select(trial_value(alphas, "double").alias("alpha"), *_OUTCOME_COLUMNS)
    )
    best_alpha = results.agg(max_by("alpha", struct("n_correct", "alpha"))).scalar()
    return results.withColumn("is_best", col("alpha") == best_alpha)


def prune_vocabulary(
    docs: DataFrame, min_counts: Sequence[int] = (1, 2, 5, 20, 100)
) -> DataFrame:
    """Evaluate on the holdout set after pruning words below each minimum training count."""
    thresholds = sorted(min_counts)
    total = F.sum("n").over(Window.partitionBy("token"))
    n_thresholds_met = sum(
        (col("total") >= threshold).cast("int") for threshold in thresholds
    )
    counts = count_terms_by_part(docs.where("NOT is_test"), lit(0)).withColumn(
        "total", total
    )
    part = when(is_word(), n_thresholds_met).otherwise(len(thresholds))
    models = TrialModels.of(
        counts.withColumn("part", part), len(thresholds), "part > {i}"
    )
    return models.test(_shared_holdout_cases(docs, models), skip_unknown=True).select(
        trial_value(thresholds, "int").alias("min_count"),
        "n_entries",
        *_OUTCOME_COLUMNS,
    )


def compare_counting_modes(docs: DataFrame) -> DataFrame:
    """Grid search ``count_scope``, ``vocabulary`` and ``score_tokens`` on the holdout set."""
    modes = list(product(("train", "all"), ("class", "global"), ("whitespace", "line")))
    scopes, vocabularies, tokenizers = zip(*modes)
    # Holdout documents may contribute to term counts, but never to class priors.
    counts = count_terms_by_part(docs, col("is_test")).where(is_word() | ~col("part"))
    models = TrialModels.of(
        counts, len(modes), f"NOT part OR {{i}} >= {scopes.index('all')}"
    )

    is_global = np.array(vocabularies)[:, None] == "global"
    vocab_sizes = np.where(
        is_global, models.count_vocabularies()[:, None], models.n_distinct
    )
    word_cases, line_cases = (
        TrialCases.shared(
            docs.where("is_test"), range(first_trial, len(modes), 2), tokens
        )
        for first_trial, tokens in enumerate([words(), lines()])
    )
    return models.test(word_cases.union(line_cases), vocab_sizes=vocab_sizes).select(
        trial_value(scopes, "string").alias("count_scope"),
        trial_value(vocabularies, "string").alias("vocabulary"),
        trial_value(tokenizers, "string").alias("score_tokens"),
        *_OUTCOME_COLUMNS,
    )


def _shared_holdout_cases(docs: DataFrame, models: TrialModels) -> TrialCases:
    return TrialCases.shared(docs.where("is_test"), range(models.n_trials), words())
