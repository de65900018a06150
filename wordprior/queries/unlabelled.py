"""Reports that apply semi-supervised and unsupervised learning to unlabelled incoming documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordprior.operators import unlabelled
from wordprior.operators.learners import cluster_documents
from wordprior.queries.inputs import incoming_docs, serving_model


def semi_supervised_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming documents after five EM iterations of soft labelling and retraining."""
    model = serving_model(spark, data_dir)
    return unlabelled.expectation_maximization(model, incoming_docs(spark, data_dir))


def self_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively pseudo-label high-margin incoming documents and add them to the training set."""
    return unlabelled.self_train(
        serving_model(spark, data_dir), incoming_docs(spark, data_dir)
    )


def estimate_incoming_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incoming class distribution alongside the corpus's, to adjust the priors."""
    model = serving_model(spark, data_dir)
    return unlabelled.estimate_class_shares(model, incoming_docs(spark, data_dir))


def cluster_unlabelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incoming documents by their terms to suggest classes for unlabelled data."""
    return cluster_documents(incoming_docs(spark, data_dir))
