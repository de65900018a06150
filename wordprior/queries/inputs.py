"""Shared report inputs, built from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordprior.operators.id_sets import deduplicate_by_id
from wordprior.operators.model import SERVING_SETTINGS, Model, fit
from wordprior.operators.split import apply_split
from wordprior.runtime import new_scratch_path
from wordprior.sources.models import save_model
from wordprior.sources.tables import (
    read_table,
    read_text_table,
    repartition_if_small,
    table_path,
)


def labelled_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents that have a non-null label."""
    return read_text_table(spark, data_dir, "labelled_docs").where("label IS NOT NULL")


def docs_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled documents and add ``is_test`` from the saved split."""
    docs = (
        read_table(spark, data_dir, "labelled_docs")
        .where("label IS NOT NULL")
        .drop("added_at")
    )
    docs = apply_split(docs, read_table(spark, data_dir, "saved_split"))
    return repartition_if_small(docs, table_path(data_dir, "labelled_docs"))


def incoming_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents to classify, deduplicated by ID."""
    docs = deduplicate_by_id(read_table(spark, data_dir, "incoming_docs"))
    return repartition_if_small(docs, table_path(data_dir, "incoming_docs"))


def serving_model(spark: SparkSession, data_dir: str) -> Model:
    """Fit a line-scoring model on all labelled documents."""
    return fit(labelled_docs(spark, data_dir), SERVING_SETTINGS)


def saved_serving_model(spark: SparkSession, data_dir: str) -> str:
    """Save `serving_model` to a new scratch directory and return its path."""
    model_dir = new_scratch_path(spark, "model")
    save_model(serving_model(spark, data_dir), model_dir)
    return model_dir
