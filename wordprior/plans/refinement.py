"""Jobs that use held-out results to merge confused classes and triage documents by threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordprior.operators import coarsening, triage
from wordprior.operators.id_sets import deduplicate_by_id
from wordprior.operators.model import Model
from wordprior.operators.scoring import predict
from wordprior.runtime import materialize
from wordprior.sources.locations import Location
from wordprior.sources.models import THRESHOLDS, load_model, read_model, write_model
from wordprior.sources.outputs import OutputFolder


def merge_confused_classes(
    model_dir: str,
    test_docs: DataFrame,
    merged_dir: str,
    percent: float = coarsening.DEFAULT_CONFUSION_PERCENT,
) -> DataFrame:
    """Publish a new model that merges the classes a saved model confuses on ``test_docs``.

    The ``merged_labels`` table is saved with it. Returns each original ``label`` with its
    ``merged_label`` and the merged class's ``n_train``, ``total_tokens`` and ``vocab_size``. The
    source model is not modified. Fails if its vocabulary is empty.
    """
    spark = test_docs.sparkSession
    output = OutputFolder(spark, merged_dir)
    if output.root.uri == Location(spark, model_dir).uri:
        raise ValueError("the merged model needs a folder of its own")
    model = load_model(spark, model_dir).require_words()
    predictions = predict(test_docs, model, keep=["label"])
    pairs = coarsening.find_confused_pairs(predictions, model.classes, percent)
    with output.publish(confusion_percent=percent) as version:
        mapping = version.write(
            "merged_labels", coarsening.merged_labels(model.classes, pairs)
        )
        merged = write_model(coarsening.merge_classes(model, mapping), version)
    class_stats = merged.classes.withColumnRenamed("label", "merged_label")
    return mapping.join(class_stats, "merged_label").select(
        "label", "merged_label", "n_train", "total_tokens", "vocab_size"
    )


def save_with_thresholds(
    model: Model,
    test_docs: DataFrame,
    model_dir: str,
    percent: float = triage.DEFAULT_PRECISION_PERCENT,
) -> DataFrame:
    """Publish a model with the margin thresholds that reach ``percent`` precision on ``test_docs``.

    Returns the ``thresholds`` table. Fails if the model's vocabulary is empty.
    """
    thresholds = triage.acceptance_thresholds(test_docs, model.require_words(), percent)
    output = OutputFolder(test_docs.sparkSession, model_dir)
    with output.publish(precision_percent=percent) as version:
        write_model(model, version)
        return version.write(THRESHOLDS, thresholds)


def triage_documents(model_dir: str, docs: DataFrame, output_dir: str) -> DataFrame:
    """Classify ``(doc_id, text)`` and publish the ``accepted`` and ``review_queue`` tables.

    Documents are deduplicated by ID, and each is written to exactly one table. Returns the union of
    both tables. Fails unless the model was published by `save_with_thresholds`.
    """
    spark = docs.sparkSession
    model_version = OutputFolder(spark, model_dir).current()
    model = read_model(model_version).require_words()
    thresholds = model_version.read(THRESHOLDS)
    unique_docs = deduplicate_by_id(docs.select("doc_id", "text"))
    decisions = materialize(triage.triage(unique_docs, model, thresholds))
    with OutputFolder(spark, output_dir).publish(model=model_version.path()) as version:
        accepted = version.write("accepted", decisions.where("is_accepted"))
        return accepted.union(
            version.write("review_queue", decisions.where("NOT is_accepted"))
        )
