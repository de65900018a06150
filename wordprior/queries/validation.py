"""Queries that compare multiple models for hyperparameter tuning and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordprior.operators import validation
from wordprior.queries import sql
from wordprior.queries.inputs import labelled_docs, docs_with_split

# Defines the outcomes CTE from trials(trial, alpha, is_global) and
# uses(trial, doc_id, label, trains, is_counted, is_tested, words, tokens).
_TRIAL_OUTCOMES = """
counts AS (
    SELECT trial, label AS candidate, token, count(*) AS n
    FROM (SELECT trial, label, unnest(words) AS token FROM uses WHERE is_counted) GROUP BY ALL),
classes AS (
    SELECT trial, candidate, alpha, ln(n_train + 1) AS log_prior, size,
        total + alpha * if(is_global, shared_size, size) AS denominator
    FROM (SELECT trial, candidate, sum(n) AS total, count(*) AS size FROM counts GROUP BY ALL)
    JOIN (SELECT trial, count(DISTINCT token) AS shared_size FROM counts GROUP BY ALL) USING (trial)
    JOIN (
        SELECT trial, label AS candidate, count(*) FILTER (trains) AS n_train
        FROM uses GROUP BY ALL) USING (trial, candidate)
    JOIN trials USING (trial)),
scores AS (
    SELECT trial, doc_id, candidate, any_value(log_prior)
        + sum(if(token IS NULL, 0, ln((coalesce(n, 0) + alpha) / denominator))) AS score
    FROM (SELECT trial, doc_id, unnest(tokens || [NULL]) AS token FROM uses WHERE is_tested)
    JOIN classes USING (trial)
    LEFT JOIN counts USING (trial, candidate, token)
    GROUP BY ALL),
by_label AS (
    SELECT trial, label, count(*) FILTER (trains) AS trained, count(*) FILTER (is_tested) AS tested,
        count(*) FILTER (predicted = label) AS correct
    FROM uses LEFT JOIN (
        SELECT trial, doc_id, first(candidate ORDER BY round(score, 9) DESC, candidate) AS predicted
        FROM scores GROUP BY ALL) USING (trial, doc_id)
    GROUP BY ALL),
outcomes AS (
    SELECT trial, coalesce(sum(trained), 0)::BIGINT AS n_train,
        (SELECT count(*) FROM counts WHERE counts.trial = trials.trial) AS n_entries,
        coalesce(sum(tested), 0)::BIGINT AS n_test, coalesce(sum(correct), 0)::BIGINT AS n_correct,
        n_correct / n_test AS accuracy, avg(correct / tested) FILTER (tested > 0) AS macro_recall
    FROM trials LEFT JOIN by_label USING (trial)
    GROUP BY trial)"""


def _word_trials(
    trials_sql: str, train_filter: str, test_filter: str, alpha: str = "1"
) -> str:
    """Build the ``outcomes`` CTE for trials that train and score on plain word tokens."""
    return f"""
trials AS (SELECT trial, {alpha} AS alpha, false AS is_global FROM ({trials_sql})),
uses AS (
    SELECT trial, doc_id, label, {train_filter} AS trains, trains AS is_counted,
        {test_filter} AS is_tested, {sql.WORDS} AS words, words AS tokens
    FROM trials, docs),{_TRIAL_OUTCOMES}"""


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and macro recall for each of ten folds, to show variance across splits."""
    return validation.cross_validate(labelled_docs(spark, data_dir))


_FOLD = "((doc_id % 10 + 10) % 10)::INT"
_FOLD_TRIALS = _word_trials(
    f"SELECT DISTINCT {_FOLD} AS trial FROM docs",
    f"{_FOLD} <> trial",
    f"{_FOLD} = trial",
)
CROSS_VALIDATE_SQL = f"""
WITH {sql.TRAIN_ONLY_SPLIT},{_FOLD_TRIALS}
SELECT trial AS fold, n_test, n_correct, accuracy, macro_recall FROM outcomes"""


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest retraining at the start of each month and return the monthly accuracy."""
    return validation.monthly_backtest(labelled_docs(spark, data_dir))


_MONTH = "date_trunc('month', make_timestamp(epoch_us(added_at)))::DATE"
_MONTH_TRIALS = _word_trials(
    f"SELECT DISTINCT {_MONTH} AS trial FROM docs WHERE added_at IS NOT NULL",
    f"{_MONTH} < trial",
    f"{_MONTH} = trial",
)
MONTHLY_BACKTEST_SQL = f"""
WITH {sql.TRAIN_ONLY_SPLIT},{_MONTH_TRIALS}
SELECT trial AS month, n_train, n_test, n_correct, accuracy FROM outcomes"""


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hold-out accuracy at each doubling of the training set size."""
    return validation.learning_curve(docs_with_split(spark, data_dir))


_SAMPLE_TRIALS = _word_trials(
    "SELECT unnest([1, 2, 4, 8, 16]) AS trial",
    "NOT is_test AND ('0x' || md5(doc_id::VARCHAR)[1])::INT < trial",
    "is_test",
)
LEARNING_CURVE_SQL = f"""
WITH {sql.SAVED_SPLIT},{_SAMPLE_TRIALS}
SELECT trial AS sixteenths, n_train, n_test, n_correct, accuracy FROM outcomes"""


def tune_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hold-out accuracy for five smoothing values (alpha) and flag the best one."""
    return validation.tune_smoothing(docs_with_split(spark, data_dir))


_SMOOTHING_TRIALS = _word_trials(
    "SELECT unnest([0.01, 0.1, 0.5, 1, 2])::DOUBLE AS trial",
    "NOT is_test",
    "is_test",
    "trial",
)
TUNE_SMOOTHING_SQL = f"""
WITH {sql.SAVED_SPLIT},{_SMOOTHING_TRIALS}
SELECT trial AS alpha, n_test, n_correct, accuracy,
    row_number() OVER (ORDER BY n_correct DESC, trial DESC) = 1 AS is_best
FROM outcomes"""


def prune_vocabulary_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model size and hold-out accuracy at increasing minimum term count thresholds."""
    return validation.prune_vocabulary(docs_with_split(spark, data_dir))


PRUNE_VOCABULARY_SWEEP_SQL = f"""
WITH {sql.SAVED_SPLIT},
trials AS (SELECT unnest([1, 2, 5, 20, 100]) AS trial, 1 AS alpha, false AS is_global),
occurrences AS (
    SELECT *, count(*) FILTER (NOT is_test) OVER (PARTITION BY word) AS n_trained
    FROM (SELECT doc_id, is_test, unnest({sql.WORDS}) AS word FROM docs)),
kept AS (
    SELECT trial, doc_id, list(word) AS words
    FROM trials JOIN occurrences ON n_trained >= trial GROUP BY ALL),
uses AS (
    SELECT trial, doc_id, label, NOT is_test AS trains, trains AS is_counted,
        is_test AS is_tested, words, coalesce(words, []) AS tokens
    FROM trials JOIN docs ON true LEFT JOIN kept USING (trial, doc_id)),{_TRIAL_OUTCOMES}
SELECT trial AS min_count, n_entries, n_test, n_correct, accuracy FROM outcomes"""


def compare_counting_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy across count scopes, smoothing vocabularies and scoring tokenizers."""
    return validation.compare_counting_modes(docs_with_split(spark, data_dir))


COMPARE_COUNTING_MODES_SQL = f"""
WITH {sql.SAVED_SPLIT},
trials AS (
    SELECT *, count_scope || vocabulary || score_tokens AS trial, 1 AS alpha,
        vocabulary = 'global' AS is_global
    FROM unnest(['train', 'all']) a(count_scope), unnest(['class', 'global']) b(vocabulary),
        unnest(['whitespace', 'line']) c(score_tokens)),
uses AS (
    SELECT trial, doc_id, label, NOT is_test AS trains,
        trains OR count_scope = 'all' AS is_counted, is_test AS is_tested, {sql.WORDS} AS words,
        if(score_tokens = 'line', {sql.LINES}, words) AS tokens
    FROM trials, docs),{_TRIAL_OUTCOMES}
SELECT count_scope, vocabulary, score_tokens, n_test, n_correct, accuracy
FROM outcomes JOIN trials USING (trial)"""
