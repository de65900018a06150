"""Reports that fit a model on a training split and evaluate it on the holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordprior.operators import calibration, metrics
from wordprior.operators.model import fit
from wordprior.operators.scoring import predict
from wordprior.operators.split import split_train_test
from wordprior.plans.folders import FOLDER_SETTINGS
from wordprior.queries import inputs, sql
from wordprior.sources.tables import read_text_table


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class and true label of each test document in the saved split."""
    docs = inputs.docs_with_split(spark, data_dir)
    return predict(docs.where("is_test"), fit(docs), keep=["label"])


HOLDOUT_PREDICTIONS_SQL = f"""
WITH {sql.HELD_OUT_SCORED}
SELECT doc_id, label, predicted, score FROM predictions"""


def evaluate_without_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate on the saved split, excluding test documents from term counts to avoid leakage."""
    docs = inputs.docs_with_split(spark, data_dir)
    return metrics.evaluate_on(docs.where("is_test"), fit(docs))


EVALUATE_WITHOUT_LEAK_SQL = (
    f"WITH {sql.HELD_OUT_SCORED},{sql.QUALITY_REPORT} SELECT * FROM report"
)


def evaluate_with_folder_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate on a hash-based split of the corpus table, using the settings for folder corpora.

    Term counts include all documents, even the test set, and whole lines are scored as tokens.
    """
    docs = inputs.labelled_docs(spark, data_dir)
    return metrics.evaluate(docs, fit(docs, FOLDER_SETTINGS))


EVALUATE_WITH_FOLDER_SETTINGS_SQL = f"""
WITH {sql.HASH_SPLIT},{sql.model(counted="true")},{sql.HELD_OUT},{sql.scoring(sql.LINES)},
{sql.QUALITY_REPORT}
SELECT * FROM report"""


def evaluate_on_prose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a word-based language classifier on prose, with macro and micro F1."""
    prose = read_text_table(spark, data_dir, "documents").where("lang IS NOT NULL")
    docs = split_train_test(prose.selectExpr("doc_id", "lang AS label", "text"))
    return metrics.evaluate_on(docs.where("is_test"), fit(docs))


EVALUATE_ON_PROSE_SQL = f"""
WITH docs AS (
    SELECT doc_id, lang AS label, text, {sql.IS_TEST_BY_HASH} AS is_test
    FROM documents WHERE lang IS NOT NULL),
{sql.model()},{sql.HELD_OUT},{sql.scoring(sql.WORDS)},{sql.QUALITY_REPORT}
SELECT * FROM report"""


def language_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-language confusion counts, precision and recall from `evaluate_on_prose`."""
    return (
        evaluate_on_prose(spark, data_dir).where("scope = 'class'").drop("scope", "f1")
    )


LANGUAGE_PRECISION_RECALL_SQL = f"""
SELECT * EXCLUDE (scope, f1) FROM ({EVALUATE_ON_PROSE_SQL}) WHERE scope = 'class'"""


def one_vs_rest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC of each class on the holdout set."""
    docs = inputs.docs_with_split(spark, data_dir)
    return calibration.one_vs_rest_auc(docs.where("is_test"), fit(docs))


ONE_VS_REST_AUC_SQL = f"""
WITH {sql.HELD_OUT_SCORED},
leads AS (
    SELECT candidate, label = candidate AS is_positive,
        round(if(rank = 1, coalesce(margin, 0), ranked.score - predictions.score), 6) AS lead
    FROM ranked JOIN predictions USING (doc_id)),
places AS (
    SELECT *, rank() OVER (PARTITION BY candidate ORDER BY lead)
        + (count(*) OVER (PARTITION BY candidate, lead) - 1) / 2 AS place
    FROM leads)
SELECT label, count(*) FILTER (is_positive) AS n_positive,
    count(*) FILTER (NOT is_positive) AS n_negative,
    (coalesce(sum(place) FILTER (is_positive), 0) - n_positive * (n_positive + 1) / 2)
        / (n_positive * n_negative) AS auc
FROM classes LEFT JOIN places ON candidate = label
WHERE total_tokens > 0
GROUP BY label"""


def fit_score_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the temperature scaling factor that calibrates the model's overconfident scores."""
    docs = inputs.docs_with_split(spark, data_dir)
    return calibration.fit_temperature(docs.where("is_test"), fit(docs))
