"""Queries for exact and approximate vocabulary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, trunc

from wordprior.functions.dates import utc_date
from wordprior.operators import sketches, vocabulary
from wordprior.operators.tokens import tokenize_whitespace
from wordprior.plans.tables import save_count_sketches
from wordprior.queries import inputs, sql
from wordprior.runtime import new_scratch_path
from wordprior.sources.tables import read_text_table

_JS_DIVERGENCE = """
    sum(if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0)) / 2"""


def select_words_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 100 words per class by chi-square, as the vocabulary for a smaller model."""
    return vocabulary.chi_square_words(inputs.labelled_docs(spark, data_dir))


SELECT_WORDS_CHI_SQUARE_SQL = f"""
WITH {sql.TRAIN_ONLY_SPLIT},{sql.model(f"list_distinct({sql.WORDS})")},
tables AS (
    SELECT label, token, n::HUGEINT AS a, sum(n) OVER (PARTITION BY token) - a AS b,
        n_train - a AS c, (SELECT count(*) FROM docs) - a - b - c AS d
    FROM counts JOIN classes USING (label)),
tests AS (
    SELECT *, (a + b + c + d) * pow(a * d - b * c, 2) / ((a + b) * (c + d) * (a + c) * (b + d))
        AS chi_square
    FROM tables WHERE a * d > b * c)
SELECT label,
    row_number() OVER (
        PARTITION BY label ORDER BY printf('%.8e', chi_square)::DOUBLE DESC, token)::INT AS rank,
    token, a::BIGINT AS n_docs, chi_square
FROM tests QUALIFY rank <= 100"""


def indicative_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most discriminative words per class, ranked by log-likelihood ratio."""
    return vocabulary.indicative_words(inputs.serving_model(spark, data_dir))


INDICATIVE_WORDS_SQL = f"""
WITH {sql.TRAIN_ONLY_SPLIT},{sql.model()},
likelihoods AS (
    SELECT label, token, n, ln((coalesce(n, 0) + 1) / (total_tokens + vocab_size)) AS value
    FROM (SELECT DISTINCT token FROM counts) JOIN classes ON total_tokens > 0
    LEFT JOIN counts USING (label, token)),
ratios AS (
    SELECT own.label, token, own.n, other.label AS rival, own.value - other.value AS log_ratio
    FROM likelihoods own JOIN likelihoods other USING (token)
    WHERE own.n > 0 AND other.label <> own.label
    QUALIFY 1 = row_number() OVER (
        PARTITION BY own.label, token ORDER BY other.value DESC, other.label))
SELECT label,
    row_number() OVER (PARTITION BY label ORDER BY round(log_ratio, 6) DESC, token)::INT AS rank,
    token, n, rival, log_ratio
FROM ratios QUALIFY rank <= 20"""


def unseen_word_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hold-out out-of-vocabulary rates per class; unseen words favour small classes."""
    return vocabulary.unseen_word_rates(inputs.docs_with_split(spark, data_dir))


UNSEEN_WORD_RATES_SQL = f"""
WITH {sql.SAVED_SPLIT},{sql.model()}
SELECT label, count(token) AS n_tokens, count(token) FILTER (n IS NULL) AS n_unseen_in_class,
    count(token) FILTER (token NOT IN (SELECT token FROM counts)) AS n_unseen_anywhere,
    n_unseen_in_class / n_tokens AS unseen_share,
    -ln(nullif(any_value(total_tokens + vocab_size), 0)) AS unseen_log_likelihood
FROM classes
LEFT JOIN (SELECT label, unnest({sql.WORDS}) AS token FROM docs WHERE is_test) USING (label)
LEFT JOIN counts USING (label, token)
GROUP BY label"""


def class_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Jensen-Shannon divergence to find classes that are hard to distinguish."""
    return vocabulary.class_similarity(inputs.serving_model(spark, data_dir))


CLASS_SIMILARITY_SQL = f"""
WITH {sql.TRAIN_ONLY_SPLIT},{sql.model()},
shares AS (
    SELECT label, token, coalesce(n, 0) / total_tokens AS share
    FROM (SELECT DISTINCT token FROM counts) JOIN classes ON total_tokens > 0
    LEFT JOIN counts USING (label, token))
SELECT label_a, label_b, count(*) FILTER (p > 0 AND q > 0) AS n_shared_words,{_JS_DIVERGENCE}
    AS divergence
FROM (
    SELECT a.label AS label_a, b.label AS label_b, a.share AS p, b.share AS q
    FROM shares a JOIN shares b ON a.token = b.token AND a.label < b.label)
GROUP BY ALL"""


def weekly_word_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure word distribution drift from the training corpus, per feed and week."""
    docs = inputs.incoming_docs(spark, data_dir).select(
        coalesce("feed", lit("unknown")).alias("feed"),
        trunc(utc_date(coalesce("created_at", "received_at")), "week").alias("week"),
        "text",
    )
    return vocabulary.word_drift(
        docs, ["feed", "week"], inputs.labelled_docs(spark, data_dir)
    )


WEEKLY_WORD_DRIFT_SQL = f"""
WITH {sql.TRAIN_ONLY_SPLIT},{sql.model()},{sql.INCOMING},
corpus AS (SELECT token, sum(n) / sum(sum(n)) OVER () AS q FROM counts GROUP BY token),
dated AS (
    SELECT coalesce(feed, 'unknown') AS feed, {sql.WORDS} AS words, date_trunc(
        'week', make_timestamp(epoch_us(coalesce(created_at, received_at))))::DATE AS week
    FROM tested),
weeks AS (
    SELECT feed, week, count(*) AS n_docs, sum(len(words))::BIGINT AS n_tokens
    FROM dated GROUP BY ALL),
sides AS (
    SELECT feed, week, token, sum(n) AS n, sum(q) AS q
    FROM (
        SELECT feed, week, unnest(words) AS token, 1 AS n, 0 AS q FROM dated
        UNION ALL
        SELECT feed, week, token, 0, q FROM weeks, corpus)
    GROUP BY ALL)
SELECT feed, week, n_docs, n_tokens, coalesce(sum(n) FILTER (q = 0), 0)::BIGINT AS n_unseen,
    if(n_tokens > 0 AND sum(q) > 0,{_JS_DIVERGENCE}, NULL) AS divergence
FROM (SELECT *, n / nullif(n_tokens, 0) AS p FROM weeks LEFT JOIN sides USING (feed, week))
GROUP BY feed, week, n_docs, n_tokens"""


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-class and overall vocabulary sizes, to size a model before training it."""
    return sketches.vocabulary_sizes(inputs.labelled_docs(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words with at least 0.5% of a class's tokens) in fixed memory."""
    return sketches.frequent_words(inputs.labelled_docs(spark, data_dir))


def approx_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fixed-size sketch per class and look up incoming tokens using only the sketches."""
    docs = inputs.labelled_docs(spark, data_dir)
    count_sketches = save_count_sketches(docs, new_scratch_path(spark, "sketches"))
    tokens = tokenize_whitespace(read_text_table(spark, data_dir, "incoming_docs"))
    return sketches.estimate_counts(count_sketches, tokens.select("token").distinct())
