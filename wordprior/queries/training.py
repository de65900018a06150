"""Reports on each stage of the training pipeline, from labelled corpus to saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordprior.operators import counts, scoring
from wordprior.operators.model import fit
from wordprior.operators.tokens import tokenize_whitespace
from wordprior.plans import tables
from wordprior.queries import inputs, sql
from wordprior.runtime import new_scratch_path
from wordprior.sources.models import load_model, save_model
from wordprior.sources.tables import read_table


def class_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in each class."""
    return counts.class_doc_counts(inputs.labelled_docs(spark, data_dir))


CLASS_DOC_COUNTS_SQL = """
SELECT label, count(*) AS n_docs FROM labelled_docs WHERE label IS NOT NULL GROUP BY label"""


def train_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training documents in each class, using the saved split."""
    docs = inputs.docs_with_split(spark, data_dir)
    return counts.train_doc_counts(counts.class_doc_counts(docs), docs)


TRAIN_DOC_COUNTS_SQL = (
    f"WITH {sql.SAVED_SPLIT},{sql.model()} SELECT label, n_train FROM classes"
)


def log_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's add-one smoothed log prior, using the saved split."""
    doc_counts = counts.class_split_counts(inputs.docs_with_split(spark, data_dir))
    return counts.log_priors(doc_counts).select("label", "log_prior")


LOG_PRIORS_SQL = (
    f"WITH {sql.SAVED_SPLIT},{sql.model()} SELECT label, log_prior FROM classes"
)


def class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each class."""
    return counts.class_term_counts(
        tokenize_whitespace(inputs.labelled_docs(spark, data_dir))
    )


CLASS_TERM_COUNTS_SQL = (
    f"WITH {sql.TRAIN_ONLY_SPLIT},{sql.model()} SELECT * FROM counts"
)


def class_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's total token count and vocabulary size, which are used for smoothing."""
    return counts.class_token_stats(class_term_counts(spark, data_dir))


CLASS_TOKEN_STATS_SQL = f"""
WITH {sql.TRAIN_ONLY_SPLIT},{sql.model()}
SELECT label, total_tokens, vocab_size FROM classes WHERE total_tokens > 0"""


def log_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's smoothed log likelihoods for its terms and for an unseen term."""
    return scoring.log_likelihoods(inputs.serving_model(spark, data_dir))


LOG_LIKELIHOODS_SQL = f"""
WITH {sql.TRAIN_ONLY_SPLIT},{sql.model()}
SELECT label, token, n, ln((n + 1) / (total_tokens + vocab_size)) AS log_likelihood
FROM (SELECT * FROM counts UNION SELECT label, '', 0 FROM counts) JOIN classes USING (label)"""


def fitted_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes of a model fitted with default settings, which use a hash-based split."""
    return fit(inputs.labelled_docs(spark, data_dir)).classes


FITTED_CLASSES_SQL = f"WITH {sql.HASH_SPLIT},{sql.model()} SELECT * FROM classes"


def saved_model_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then return the train/test split stored with it."""
    model = fit(inputs.labelled_docs(spark, data_dir))
    return save_model(model, new_scratch_path(spark, "model")).split


SAVED_MODEL_SPLIT_SQL = f"WITH {sql.HASH_SPLIT} SELECT doc_id, label, is_test FROM docs"


def loaded_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a model's term counts after a save/load round trip; they equal `class_term_counts`."""
    return load_model(spark, inputs.saved_serving_model(spark, data_dir)).term_counts


def train_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model using the saved split, excluding test documents from training."""
    docs = inputs.labelled_docs(spark, data_dir)
    split = read_table(spark, data_dir, "saved_split")
    return tables.train_from_table(
        docs, new_scratch_path(spark, "model"), split=split
    ).classes


TRAIN_FROM_TABLE_SQL = f"WITH {sql.SAVED_SPLIT},{sql.model()} SELECT * FROM classes"
