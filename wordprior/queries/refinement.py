"""Reports that fit a line-scoring model on the saved split and tune it on the holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordprior.operators.model import Settings, fit
from wordprior.plans import refinement
from wordprior.queries import inputs, sql
from wordprior.runtime import new_scratch_path
from wordprior.sources.models import save_model
from wordprior.sources.tables import read_text_table

_LINE_SCORING_SETTINGS = Settings(score_tokens="line")


def merge_confused_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge frequently confused classes and return the mapping from label to merged class."""
    docs = inputs.docs_with_split(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    save_model(fit(docs, _LINE_SCORING_SETTINGS), model_dir)
    merged_dir = new_scratch_path(spark, "merged")
    return refinement.merge_confused_classes(
        model_dir, docs.where("is_test"), merged_dir
    )


MERGE_CONFUSED_CLASSES_SQL = f"""
WITH RECURSIVE {sql.SAVED_SPLIT},{sql.model()},{sql.HELD_OUT},{sql.scoring(sql.LINES)},
links AS (
    SELECT a.label AS one, b.label AS other
    FROM classes a JOIN classes b ON a.label <> b.label
    JOIN predictions p ON (p.label = a.label AND predicted = b.label)
        OR (p.label = b.label AND predicted = a.label)
    GROUP BY a.label, b.label, a.n_test, b.n_test
    HAVING 20 * count(*) >= a.n_test + b.n_test),
reached(label, other) AS (
    SELECT label, label FROM classes
    UNION
    SELECT label, links.other FROM reached JOIN links ON links.one = reached.other),
mapping AS (SELECT label, min(other) AS merged_label FROM reached GROUP BY label)
SELECT label, merged_label, n_train, total_tokens, coalesce(size, 0) AS vocab_size
FROM mapping
JOIN (
    SELECT merged_label, sum(n_train)::BIGINT AS n_train, sum(total_tokens)::BIGINT AS total_tokens
    FROM classes JOIN mapping USING (label) GROUP BY ALL) USING (merged_label)
LEFT JOIN (
    SELECT merged_label, count(DISTINCT token) AS size
    FROM counts JOIN mapping USING (label) GROUP BY ALL) USING (merged_label)"""


def triage_incoming_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming documents and flag those whose margin meets the 95% precision threshold."""
    docs = inputs.docs_with_split(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    refinement.save_with_thresholds(
        fit(docs, _LINE_SCORING_SETTINGS), docs.where("is_test"), model_dir
    )
    incoming = read_text_table(spark, data_dir, "incoming_docs")
    return refinement.triage_documents(
        model_dir, incoming, new_scratch_path(spark, "triage")
    )


TRIAGE_INCOMING_DOCUMENTS_SQL = f"""
WITH {sql.SAVED_SPLIT},{sql.model()},
held_out AS (
    WITH {sql.HELD_OUT},{sql.scoring(sql.LINES)}
    SELECT predicted, label = predicted AS is_right, coalesce(margin, 0) AS margin
    FROM predictions),
thresholds AS (
    SELECT predicted, min(margin) AS threshold
    FROM (
        SELECT * FROM held_out
        WINDOW reaching AS (PARTITION BY predicted ORDER BY round(margin, 6) DESC)
        QUALIFY 100 * sum(is_right::INT) OVER reaching >= 95 * count(*) OVER reaching)
    GROUP BY predicted),
incoming AS (
    WITH {sql.INCOMING},{sql.scoring(sql.LINES)}
    SELECT doc_id, predicted, coalesce(margin, 0) AS margin FROM predictions)
SELECT doc_id, predicted, margin, threshold,
    coalesce(round(margin, 6) >= round(threshold, 6), false) AS is_accepted
FROM incoming LEFT JOIN thresholds USING (predicted)"""
