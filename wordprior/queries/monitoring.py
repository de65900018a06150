"""Reports that monitor model performance using the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordprior.operators import metrics, monitoring
from wordprior.sources.tables import read_table

_BY_MODEL = ("model_name",)

_LABELLED_PREDICTIONS_CTE = """
judged AS (
    SELECT DISTINCT *, predicted = label AS is_right
    FROM prediction_log WHERE label IS NOT NULL AND predicted IS NOT NULL)"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest confusion counts, precision and recall per model and class."""
    return metrics.class_precision_recall(_confusion_counts_by_model(spark, data_dir))


CONFUSION_COUNTS_SQL = f"""
WITH {_LABELLED_PREDICTIONS_CTE}
SELECT c.model_name, c.label,
    count(*) FILTER (j.label = c.label AND predicted = c.label) AS tp,
    count(*) FILTER (j.label <> c.label AND predicted = c.label) AS fp,
    count(*) FILTER (j.label = c.label AND predicted <> c.label) AS fn,
    count(*) FILTER (j.label <> c.label AND predicted <> c.label) AS tn,
    tp / (tp + fp) AS precision, tp / (tp + fn) AS recall
FROM (SELECT DISTINCT * FROM model_classes) c LEFT JOIN judged j USING (model_name)
GROUP BY c.model_name, c.label"""


def macro_micro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled confusion counts and macro and micro precision, recall and F1 per model."""
    return metrics.summarize(_confusion_counts_by_model(spark, data_dir), _BY_MODEL)


MACRO_MICRO_METRICS_SQL = f"""
SELECT model_name, sum(COLUMNS('^(tp|fp|fn|tn)$'))::BIGINT,
    avg(precision) AS macro_precision, avg(recall) AS macro_recall,
    2 * macro_precision * macro_recall / (macro_precision + macro_recall) AS macro_f1,
    sum(tp) / sum(tp + fp) AS micro_precision, sum(tp) / sum(tp + fn) AS micro_recall,
    2 * micro_precision * micro_recall / (micro_precision + micro_recall) AS micro_f1
FROM ({CONFUSION_COUNTS_SQL})
GROUP BY model_name"""


def pooled_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each model's confusion counts across its classes."""
    return metrics.pooled_confusion(
        _confusion_counts_by_model(spark, data_dir), _BY_MODEL
    )


POOLED_CONFUSION_SQL = (
    f"SELECT model_name, tp, fp, fn, tn FROM ({MACRO_MICRO_METRICS_SQL})"
)


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro precision, recall and F1 per model, weighting classes equally."""
    return metrics.macro_metrics(_confusion_counts_by_model(spark, data_dir), _BY_MODEL)


MACRO_METRICS_SQL = f"""
SELECT model_name, macro_precision AS precision, macro_recall AS recall, macro_f1 AS f1
FROM ({MACRO_MICRO_METRICS_SQL})"""


def micro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute micro precision, recall and F1 per model, weighting documents equally."""
    return metrics.micro_metrics(_confusion_counts_by_model(spark, data_dir), _BY_MODEL)


MICRO_METRICS_SQL = f"""
SELECT model_name, micro_precision AS precision, micro_recall AS recall, micro_f1 AS f1
FROM ({MACRO_MICRO_METRICS_SQL})"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's confusion matrix, ranking misclassifications by frequency."""
    return monitoring.confusion_matrix(_read_labelled_predictions(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
WITH {_LABELLED_PREDICTIONS_CTE}
SELECT *, n_docs / sum(n_docs) OVER (PARTITION BY model_name, label) AS share_of_label,
    if(label = predicted, NULL, row_number() OVER (
        PARTITION BY model_name, label = predicted
        ORDER BY n_docs DESC, label, predicted))::INT AS error_rank
FROM (SELECT model_name, label, predicted, count(*) AS n_docs FROM judged GROUP BY ALL)"""


def compare_models_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models with McNemar's test on the documents that both classified."""
    return monitoring.compare_models(_read_labelled_predictions(spark, data_dir))


COMPARE_MODELS_PAIRED_SQL = f"""
WITH {_LABELLED_PREDICTIONS_CTE}
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a,
    count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
    count(*) FILTER (a.predicted = b.predicted) AS n_agree,
    (only_b - only_a) / n_shared AS accuracy_gain,
    pow(only_a - only_b, 2) / (only_a + only_b) AS chi_square
FROM judged a JOIN judged b ON a.doc_id = b.doc_id AND a.model_name < b.model_name
GROUP BY model_a, model_b"""


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy per confidence bin and its expected calibration error."""
    return monitoring.confidence_calibration(
        _read_labelled_predictions(spark, data_dir)
    )


CONFIDENCE_CALIBRATION_SQL = f"""
WITH {_LABELLED_PREDICTIONS_CTE}
SELECT *,
    sum(n_docs * abs(accuracy - mean_confidence)) OVER model / sum(n_docs) OVER model
        AS calibration_error
FROM (
    SELECT model_name, least(floor(10 * confidence), 9)::INT AS bin, count(*) AS n_docs,
        avg(confidence) AS mean_confidence, avg(is_right::INT) AS accuracy
    FROM judged WHERE confidence BETWEEN 0 AND 1 AND NOT isnan(confidence) GROUP BY ALL)
WINDOW model AS (PARTITION BY model_name)"""


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision-recall curves, for choosing auto-accept confidence thresholds."""
    return monitoring.precision_recall_curves(
        _read_labelled_predictions(spark, data_dir)
    )


PRECISION_RECALL_CURVES_SQL = f"""
WITH {_LABELLED_PREDICTIONS_CTE}
SELECT DISTINCT model_name, predicted, confidence AS threshold,
    count(*) OVER accepted AS n_accepted, count(*) FILTER (is_right) OVER accepted AS n_correct,
    n_correct / n_accepted AS precision, n_correct / coalesce(support, 0) AS recall
FROM judged
LEFT JOIN (SELECT model_name, label AS predicted, count(*) AS support FROM judged GROUP BY 1, 2)
    USING (model_name, predicted)
WHERE confidence BETWEEN 0 AND 1 AND NOT isnan(confidence)
WINDOW accepted AS (PARTITION BY model_name, predicted ORDER BY confidence DESC)"""


def rolling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily and rolling seven-day metrics, to show when to retrain it."""
    return monitoring.rolling_accuracy(_read_labelled_predictions(spark, data_dir))


ROLLING_ACCURACY_SQL = f"""
WITH {_LABELLED_PREDICTIONS_CTE},
dated AS (SELECT *, make_timestamp(epoch_us(predicted_at))::DATE AS day FROM judged),
days AS (
    SELECT model_name, day, count(*) AS n_docs, count(*) FILTER (is_right) AS n_correct
    FROM dated GROUP BY ALL),
windows AS (
    SELECT days.*, label, count(*) AS n, count(*) FILTER (is_right) AS n_right
    FROM days JOIN dated
        ON dated.model_name = days.model_name AND dated.day BETWEEN days.day - 6 AND days.day
    GROUP BY ALL)
SELECT model_name, day, n_docs, n_correct, sum(n)::BIGINT AS n_docs_7d,
    sum(n_right) / sum(n) AS accuracy_7d, avg(n_right / n) AS macro_recall_7d
FROM windows GROUP BY ALL"""


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's accuracy and macro recall."""
    return monitoring.bootstrap_intervals(_read_labelled_predictions(spark, data_dir))


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.get_labelled_predictions(
        read_table(spark, data_dir, "prediction_log")
    )


def _confusion_counts_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    classes = read_table(spark, data_dir, "model_classes")
    return metrics.confusion_counts(
        _read_labelled_predictions(spark, data_dir), classes, _BY_MODEL
    )
