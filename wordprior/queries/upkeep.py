"""Queries that apply corpus changes to the stored corpus and its model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordprior.operators.changes import apply_changes, label_from_reviews
from wordprior.plans import upkeep
from wordprior.queries import inputs, sql
from wordprior.runtime import new_scratch_path
from wordprior.sources.models import load_model
from wordprior.sources.tables import read_table


def apply_corpus_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus, merge the changes one period at a time, and return the updated corpus."""
    store_dir = new_scratch_path(spark, "corpus")
    upkeep.store_corpus(read_table(spark, data_dir, "labelled_docs"), store_dir)
    upkeep.merge_backlog(read_table(spark, data_dir, "corpus_changes"), store_dir)
    return upkeep.read_stored_corpus(spark, store_dir)


CHANGED_CORPUS_SQL = """
SELECT doc_id, label, text, NULL::BIGINT AS last_change_id
FROM labelled_docs ANTI JOIN corpus_changes USING (doc_id)
UNION ALL
SELECT doc_id, label, text, change_id FROM corpus_changes
QUALIFY NOT is_delete
    AND row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1"""

_CHANGED_TRAINING_DOCS_CTE = f"""
docs AS (SELECT *, false AS is_test FROM ({CHANGED_CORPUS_SQL}) WHERE label IS NOT NULL)"""


def update_model_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a saved model and return its term counts before and after."""
    model_dir = inputs.saved_serving_model(spark, data_dir)
    old_counts = load_model(spark, model_dir).term_counts.withColumnRenamed(
        "n", "n_before"
    )
    docs = read_table(spark, data_dir, "labelled_docs")
    updated = upkeep.update_model(
        model_dir, docs, read_table(spark, data_dir, "corpus_changes")
    )
    return updated.term_counts.join(old_counts, ["label", "token"], "left").fillna(
        {"n_before": 0}
    )


UPDATE_MODEL_FROM_CHANGES_SQL = f"""
SELECT label, token, changed.n, coalesce(original.n, 0) AS n_before
FROM (WITH {_CHANGED_TRAINING_DOCS_CTE},{sql.model()} SELECT * FROM counts) changed
LEFT JOIN (WITH {sql.TRAIN_ONLY_SPLIT},{sql.model()} SELECT * FROM counts) original
    USING (label, token)"""


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the updated corpus and promote only if accuracy on reviewed documents improves."""
    changes = read_table(spark, data_dir, "corpus_changes")
    reviews = read_table(spark, data_dir, "doc_reviews")
    return upkeep.retrain_and_promote(
        model_dir=inputs.saved_serving_model(spark, data_dir),
        candidate_dir=new_scratch_path(spark, "candidate"),
        docs=apply_changes(inputs.labelled_docs(spark, data_dir), changes),
        test_docs=label_from_reviews(inputs.incoming_docs(spark, data_dir), reviews),
    )


def _review_evaluation_sql(model_name: str, docs_cte: str) -> str:
    return f"""
WITH {docs_cte},{sql.model()},{sql.REVIEWED}, tested AS (FROM reviewed),{sql.scoring(sql.LINES)}
SELECT '{model_name}' AS model_name, count(*) AS n_test,
    count(*) FILTER (predicted = label) AS n_correct
FROM predictions"""


RETRAIN_AND_PROMOTE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY n_correct DESC, model_name) = 1 AS is_live
FROM (
    ({_review_evaluation_sql("current", sql.TRAIN_ONLY_SPLIT)})
    UNION ALL
    ({_review_evaluation_sql("updated", _CHANGED_TRAINING_DOCS_CTE)}))"""
