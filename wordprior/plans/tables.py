"""Jobs that process document tables. Each returns its persisted result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordprior.operators.id_sets import deduplicate_by_id
from wordprior.operators.model import Model, Settings, fit
from wordprior.operators.scoring import predict
from wordprior.operators.sketches import build_count_sketches
from wordprior.operators.split import (
    DEFAULT_SEED,
    DEFAULT_TEST_FRACTION,
    apply_split,
    split_train_test,
)
from wordprior.sources.models import load_model, save_model
from wordprior.sources.outputs import OutputFolder


def save_split(
    docs: DataFrame,
    output_dir: str,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a train/test split and publish it as the ``split`` table."""
    split = split_train_test(docs.select("doc_id", "label"), test_fraction, seed)
    with OutputFolder(docs.sparkSession, output_dir).publish(
        test_fraction=test_fraction, seed=seed
    ) as version:
        return version.write("split", split)


def train_from_table(
    table: DataFrame,
    model_dir: str,
    settings: Settings = Settings(),
    split: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
    label_column: str = "label",
    text_column: str = "text",
) -> Model:
    """Train on any table with ID, label and text columns, and publish the model.

    ``split`` contains ``(doc_id, is_test)``. If omitted, the table's ``is_test`` column is used,
    with nulls treated as training rows. If that column is also absent, a split is generated from
    ``settings``. Fails if no class has any training words.
    """
    use_table_split = split is None and "is_test" in table.columns
    docs = table.select(
        col(id_column).alias("doc_id"),
        col(label_column).cast("string").alias("label"),
        col(text_column).alias("text"),
        *(
            [col("is_test").eqNullSafe(True).alias("is_test")]
            if use_table_split
            else []
        ),
    )
    if split is not None:
        docs = apply_split(docs, split)
    return save_model(fit(docs, settings).require_words(), model_dir)


def classify_documents(model_dir: str, docs: DataFrame, output_dir: str) -> DataFrame:
    """Classify ``(doc_id, text)`` with a saved model and publish the ``predictions`` table.

    Documents are deduplicated by ID before scoring. Fails if the model is missing, is incomplete or
    has an empty vocabulary.
    """
    spark = docs.sparkSession
    model = load_model(spark, model_dir).require_words()
    with OutputFolder(spark, output_dir).publish() as version:
        unique_docs = deduplicate_by_id(docs.select("doc_id", "text"))
        return version.write("predictions", predict(unique_docs, model))


def save_count_sketches(docs: DataFrame, output_dir: str) -> DataFrame:
    """Publish a fixed-size sketch of each class's term counts as the ``sketches`` table."""
    with OutputFolder(docs.sparkSession, output_dir).publish() as version:
        return version.write("sketches", build_count_sketches(docs))
