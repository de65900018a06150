"""Reports that create train/test splits or validate a saved split against the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordprior.operators import split
from wordprior.plans.tables import save_split
from wordprior.queries import sql
from wordprior.runtime import new_scratch_path
from wordprior.sources.tables import read_table


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 10% of the documents by hashing their IDs, and save the split."""
    return save_split(
        read_table(spark, data_dir, "labelled_docs"), new_scratch_path(spark, "split")
    )


SPLIT_TRAIN_TEST_SQL = f"""
SELECT doc_id, label, {sql.IS_TEST_BY_HASH} AS is_test FROM labelled_docs"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 10% of each class, so rare classes are represented in the test set."""
    return split.stratified_split(_read_labels(spark, data_dir))


def select_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved split's test documents, flagging missing ones that would fail evaluation."""
    docs = read_table(spark, data_dir, "labelled_docs")
    return split.select_holdout(docs, read_table(spark, data_dir, "saved_split"))


SELECT_HOLDOUT_SQL = """
SELECT s.doc_id, s.label, d.doc_id IS NOT NULL AS found,
    if(d.doc_id IS NULL, NULL, coalesce(d.text, '')) AS text
FROM saved_split s LEFT JOIN labelled_docs d ON d.doc_id = s.doc_id AND d.label = s.label
WHERE is_test"""


def split_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training documents, test documents and classes in the saved split."""
    return split.split_totals(read_table(spark, data_dir, "saved_split"))


SPLIT_TOTALS_SQL = """
SELECT count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
    count(DISTINCT label) AS n_classes
FROM saved_split"""


def reconcile_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class train/test counts and mismatches between the corpus and its saved split."""
    saved_split = read_table(spark, data_dir, "saved_split")
    return split.reconcile_split(_read_labels(spark, data_dir), saved_split)


RECONCILE_SPLIT_COUNTS_SQL = """
WITH classes AS (
    SELECT coalesce(d.label, s.label) AS label, count(d.doc_id) AS n_docs,
        count(d.doc_id) FILTER (is_test IS NOT TRUE) AS n_train,
        count(d.doc_id) FILTER (is_test) AS n_test,
        count(*) FILTER (s.doc_id IS NULL) AS n_unlisted,
        count(*) FILTER (d.doc_id IS NULL) AS n_missing,
        least(count(d.doc_id), 1) AS n_classes
    FROM (SELECT * FROM labelled_docs WHERE label IS NOT NULL) d
    FULL JOIN saved_split s ON d.doc_id = s.doc_id AND d.label = s.label
    GROUP BY 1)
SELECT 'class' AS scope, * FROM classes
UNION ALL
SELECT 'total', NULL, ifnull(sum(COLUMNS('^n_')), 0)::BIGINT FROM classes"""


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "labelled_docs")
    return docs.where("label IS NOT NULL").select("doc_id", "label")
