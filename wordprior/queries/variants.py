"""Queries that run alternative classifiers on labelled documents to compare with the baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordprior.operators import variants
from wordprior.operators.learners import predict_by_least_squares
from wordprior.operators.model import Settings, fit
from wordprior.operators.scoring import predict
from wordprior.queries import sql
from wordprior.queries.inputs import labelled_docs, docs_with_split
from wordprior.runtime import new_scratch_path
from wordprior.sources.models import save_model

_BAG_OF_WORDS_CTE = f"""
bags AS (
    SELECT doc_id, label, is_test, token, count(*) AS tf
    FROM (SELECT *, unnest({sql.WORDS}) AS token FROM docs) GROUP BY ALL)"""

_PREDICTIONS = (
    f"{sql.RANKED_PREDICTIONS} SELECT doc_id, label, predicted, score FROM predictions"
)


def _held_out_scores(base_score: str, term_score: str) -> str:
    """Build the ``scores`` CTE: ``base_score`` plus ``term_score`` for each in-vocabulary term."""
    return f"""{sql.HELD_OUT},
scores AS (
    SELECT doc_id, label AS candidate, any_value({base_score}) + coalesce(sum({term_score}), 0) AS score
    FROM (SELECT doc_id FROM tested) JOIN classes ON total_tokens > 0
    LEFT JOIN (SELECT * EXCLUDE (label) FROM bags JOIN vocabulary USING (token)) USING (doc_id)
    LEFT JOIN counts USING (label, token)
    GROUP BY ALL)"""


def complement_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the hold-out set with complement naive Bayes, which mitigates class imbalance."""
    return variants.predict_complement_nb(docs_with_split(spark, data_dir))


_COMPLEMENT_GAIN = (
    "-tf * ln((n_all - coalesce(n, 0) + 1) / (smoothed_total - total_tokens))"
)
COMPLEMENT_CLASSIFIER_SQL = f"""
WITH {sql.SAVED_SPLIT},{sql.model()},{_BAG_OF_WORDS_CTE},
vocabulary AS (
    SELECT token, sum(n) AS n_all, sum(sum(n) + 1) OVER () AS smoothed_total
    FROM counts GROUP BY token),
{_held_out_scores("0", _COMPLEMENT_GAIN)},{_PREDICTIONS}"""


def word_presence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the hold-out set with Bernoulli naive Bayes, which suits short texts."""
    return variants.predict_bernoulli_nb(docs_with_split(spark, data_dir))


WORD_PRESENCE_CLASSIFIER_SQL = f"""
WITH {sql.SAVED_SPLIT},{sql.model(f"list_distinct({sql.WORDS})")},{_BAG_OF_WORDS_CTE},{sql.HELD_OUT},
chances AS (
    SELECT label AS candidate, log_prior, token, (coalesce(n, 0) + 0.01) / (n_train + 0.02) AS p
    FROM (SELECT DISTINCT token FROM counts) JOIN classes ON total_tokens > 0
    LEFT JOIN counts USING (label, token)),
scores AS (
    SELECT doc_id, candidate, lacking_all + coalesce(held, 0) AS score
    FROM tested
    JOIN (
        SELECT candidate, any_value(log_prior) + sum(ln(1 - p)) AS lacking_all
        FROM chances GROUP BY candidate) ON true
    LEFT JOIN (
        SELECT doc_id, candidate, sum(ln(p) - ln(1 - p)) AS held
        FROM bags JOIN chances USING (token) WHERE is_test GROUP BY ALL) USING (doc_id, candidate)),
{_PREDICTIONS}"""


def tfidf_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the hold-out set using sublinear TF-IDF, which downweights common words."""
    return variants.predict_tfidf_nb(docs_with_split(spark, data_dir))


_TFIDF_GAIN = (
    "ln(1 + tf) * rarity * ln((coalesce(n, 0) + 1) / (total_tokens + vocab_size))"
)
TFIDF_CLASSIFIER_SQL = f"""
WITH {sql.SAVED_SPLIT},{_BAG_OF_WORDS_CTE},
vocabulary AS (
    SELECT token, ln((SELECT count(*) + 1 FROM docs WHERE NOT is_test) / count(*)) AS rarity
    FROM bags WHERE NOT is_test GROUP BY token),
counts AS (
    SELECT label, token, sum(ln(1 + tf) * rarity) AS n
    FROM bags JOIN vocabulary USING (token) WHERE NOT is_test GROUP BY ALL),
classes AS (
    SELECT label, ln((n_train + 1) / sum(n_train + 1) OVER ()) AS log_prior,
        total_tokens, vocab_size
    FROM (SELECT label, count(*) FILTER (NOT is_test) AS n_train FROM docs GROUP BY label)
    LEFT JOIN (
        SELECT label, sum(n) AS total_tokens, count(*) AS vocab_size FROM counts GROUP BY label)
        USING (label)),
{_held_out_scores("log_prior", _TFIDF_GAIN)},{_PREDICTIONS}"""


def word_pair_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the hold-out set using unigram and bigram features, to capture phrases."""
    docs = docs_with_split(spark, data_dir)
    model = fit(docs, Settings(features="pairs"))
    return predict(docs.where("is_test"), model, keep=["label"], few_docs=True)


_WORDS_WITH_BIGRAMS = f"""list_transform(
    [{sql.WORDS}],
    lambda words: words || list_transform(words[2:], lambda word, i: words[i] || ' ' || word))[1]"""
WORD_PAIR_CLASSIFIER_SQL = f"""
WITH {sql.SAVED_SPLIT},{sql.model(_WORDS_WITH_BIGRAMS)},{sql.HELD_OUT},{sql.scoring(_WORDS_WITH_BIGRAMS)}
SELECT doc_id, label, predicted, score FROM predictions"""


def hashed_word_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a feature-hashed model (65,536 buckets, no raw words) and classify the hold-out set."""
    docs = docs_with_split(spark, data_dir)
    model = save_model(
        fit(docs, Settings(features="hashed")), new_scratch_path(spark, "model")
    )
    return predict(docs.where("is_test"), model, keep=["label"]).drop("score")


def linear_rival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the hold-out set with a ridge classifier, as a benchmark for naive Bayes."""
    return predict_by_least_squares(docs_with_split(spark, data_dir))


def leave_one_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leave-one-out predictions for all labelled documents, fully covering rare classes."""
    return variants.predict_leave_one_out(labelled_docs(spark, data_dir))


LEAVE_ONE_OUT_PREDICTIONS_SQL = f"""
WITH {sql.TRAIN_ONLY_SPLIT},{sql.model()},{_BAG_OF_WORDS_CTE},
tested AS (SELECT doc_id, label FROM docs),
remaining AS (
    SELECT tested.doc_id, c.label AS candidate, (c.label = tested.label)::INT AS is_own, tf,
        n_train - is_own AS d, coalesce(n, 0) - is_own * tf AS n_left,
        total_tokens - is_own * coalesce(sum(tf) OVER own, 0) AS t,
        vocab_size - is_own * count(*) FILTER (n = tf) OVER own AS v
    FROM tested JOIN classes c ON true
    LEFT JOIN bags ON bags.doc_id = tested.doc_id
    LEFT JOIN counts ON counts.label = c.label AND counts.token = bags.token
    WINDOW own AS (PARTITION BY tested.doc_id, c.label)),
scores AS (
    SELECT doc_id, candidate, ln((d + 1) / (SELECT sum(n_train + 1) - 1 FROM classes))
        + coalesce(sum(tf * ln((n_left + 1) / (t + v))), 0) AS score
    FROM remaining WHERE t > 0 GROUP BY doc_id, candidate, d),{_PREDICTIONS}"""
