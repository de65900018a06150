"""Reports that classify incoming documents by line tokens, using the full-corpus model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wordprior.functions.text import has_words
from wordprior.operators import scoring
from wordprior.operators.calibration import margin_quantiles
from wordprior.operators.tokens import tokenize_lines
from wordprior.plans import tables
from wordprior.queries import sql
from wordprior.queries.inputs import incoming_docs, saved_serving_model, serving_model
from wordprior.runtime import new_scratch_path
from wordprior.sources.tables import read_table, read_text_table


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the model, then write the predicted class of each incoming document."""
    docs = read_text_table(spark, data_dir, "incoming_docs")
    model_dir = saved_serving_model(spark, data_dir)
    return tables.classify_documents(
        model_dir, docs, new_scratch_path(spark, "predictions")
    )


CLASSIFY_DOCUMENTS_SQL = f"""
WITH {sql.INCOMING_SCORED}
SELECT doc_id, predicted, score FROM predictions"""


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log score of each incoming document for every class."""
    return scoring.score_documents(
        incoming_docs(spark, data_dir), serving_model(spark, data_dir)
    )


SCORE_DOCUMENTS_SQL = f"WITH {sql.INCOMING_SCORED} SELECT * FROM scores"


def top_classes_with_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three classes and their probabilities for each incoming document."""
    return scoring.top_classes(
        incoming_docs(spark, data_dir), serving_model(spark, data_dir)
    )


TOP_CLASSES_WITH_PROBABILITIES_SQL = f"""
WITH {sql.INCOMING_SCORED},
weights AS (SELECT *, exp(score - max(score) OVER (PARTITION BY doc_id)) AS weight FROM ranked),
shares AS (SELECT *, weight / sum(weight) OVER (PARTITION BY doc_id) AS share FROM weights)
SELECT doc_id, rank::INT AS rank, candidate, if(share < 1e-12, 0, share) AS probability
FROM shares WHERE rank <= 3"""


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lines that contribute most to each prediction's margin over the runner-up."""
    docs = incoming_docs(spark, data_dir)
    return scoring.explain_predictions(docs, serving_model(spark, data_dir))


EXPLAIN_PREDICTIONS_SQL = f"""
WITH {sql.INCOMING_SCORED}
SELECT p.doc_id,
    row_number() OVER (
        PARTITION BY p.doc_id ORDER BY round(a.gain - b.gain, 6) DESC, a.token)::INT AS rank,
    predicted, runner_up, a.token, a.gain - b.gain AS contribution
FROM predictions p
JOIN gains a ON a.doc_id = p.doc_id AND a.candidate = predicted
JOIN gains b ON b.doc_id = p.doc_id AND b.candidate = runner_up AND b.token = a.token
QUALIFY rank <= 5"""


def uncertain_documents_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 20 unlabelled documents with the smallest margins per predicted class."""
    reviews = read_table(spark, data_dir, "doc_reviews")
    labelled = reviews.where("label IS NOT NULL").select("doc_id").distinct()
    docs = (
        incoming_docs(spark, data_dir)
        .where(has_words())
        .join(labelled, "doc_id", "left_anti")
    )
    return scoring.select_uncertain_documents(docs, serving_model(spark, data_dir))


UNCERTAIN_DOCUMENTS_FOR_REVIEW_SQL = f"""
WITH {sql.INCOMING_SCORED}
SELECT predicted,
    row_number() OVER (PARTITION BY predicted ORDER BY round(margin, 6), doc_id)::INT AS rank,
    doc_id, runner_up, margin
FROM predictions
WHERE runner_up IS NOT NULL AND len({sql.WORDS}) > 0
    AND doc_id NOT IN (SELECT doc_id FROM doc_reviews WHERE label IS NOT NULL)
QUALIFY rank <= 20"""


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate margin percentiles per predicted class, for setting review thresholds."""
    return margin_quantiles(
        incoming_docs(spark, data_dir), serving_model(spark, data_dir)
    )


def lookup_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the per-class training count of each distinct line in the incoming documents."""
    lines = tokenize_lines(incoming_docs(spark, data_dir))
    tokens = lines.groupBy("token").agg(count("*").alias("occurrences"))
    term_counts = scoring.lookup_term_counts(tokens, serving_model(spark, data_dir))
    return term_counts.select("token", "candidate", "occurrences", "n")


LOOKUP_TERM_COUNTS_SQL = f"""
WITH {sql.TRAIN_ONLY_SPLIT},{sql.model()},{sql.INCOMING}
SELECT token, label AS candidate, occurrences, coalesce(n, 0) AS n
FROM (
    SELECT token, count(*) AS occurrences
    FROM (SELECT unnest({sql.LINES}) AS token FROM tested) GROUP BY token)
JOIN classes ON true
LEFT JOIN counts USING (label, token)"""
