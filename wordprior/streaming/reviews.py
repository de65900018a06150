"""Match a document stream with the labels that reviewers assign later.

A document's label comes from its latest review. Either side may arrive first, and a correction must
retract the earlier label's counts, which a stream-stream join cannot do. A stateful aggregation
therefore keeps each document's text and reviews, and emits the current label for each id in a
batch. The ``counted_labels`` output table records the label each id was previously counted under.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    first,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from wordprior.operators.counts import add_counts
from wordprior.operators.id_sets import IdSet
from wordprior.operators.tokens import tokenize_whitespace
from wordprior.runtime import materialize
from wordprior.sources.outputs import OutputFolder, Version
from wordprior.streaming.classify import load_serving_scorer
from wordprior.streaming.sink import AVAILABLE_NOW_TRIGGER, Trigger, publish_batches

REVIEW_WINDOW_HOURS = 168

_MICROS_PER_HOUR = 3_600_000_000
_COUNTED_LABELS_TABLE = "counted_labels"


def track_confusion(
    docs: DataFrame,
    reviews: DataFrame,
    model_dir: str,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Incrementally update the ``confusion`` table: ``(label, predicted, n_docs)``.

    Only reviews within `REVIEW_WINDOW_HOURS` of a document's ``received_at`` are counted. The
    confusion matrix is pinned to the model version it started with, even across restarts.
    """
    models = OutputFolder(docs.sparkSession, model_dir)
    latest_output = OutputFolder(docs.sparkSession, output_dir).latest()
    serving_version = (
        models.version(latest_output.notes["model_version"])
        if latest_output
        else models.current()
    )
    scorer = load_serving_scorer(serving_version)

    def apply_batch(
        labelled_docs: DataFrame, previous: Version | None, version: Version
    ) -> None:
        label_changes = _record_label_changes(labelled_docs, previous, version)
        predictions = scorer.predict(label_changes, keep=["label", "n"])
        deltas = predictions.select("label", "predicted", col("n").alias("n_docs"))
        version.notes["model_version"] = serving_version.number
        version.add_counts("confusion", deltas, ["label", "predicted"], previous)

    timestamped_streams = docs.where("received_at IS NOT NULL"), reviews.where(
        "reviewed_at IS NOT NULL"
    )
    received_micros = col("doc.received")
    window_micros = REVIEW_WINDOW_HOURS * _MICROS_PER_HOUR
    # Keep all reviews in state, because the review window is unknown until the document arrives.
    doc_state = _aggregate_docs_and_reviews(
        *timestamped_streams, collect_set("review"), received=unix_micros("received_at")
    )
    reviews_in_window = F.filter(
        "kept",
        lambda review: F.abs(review["moment"] - received_micros) <= window_micros,
    )
    labelled_docs = _select_labelled_docs(doc_state, array_max(reviews_in_window))
    return publish_batches(labelled_docs, output_dir, apply_batch, trigger, "update")


def train_from_reviews(
    docs: DataFrame,
    reviews: DataFrame,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain ``term_counts`` for reviewed documents; corrections move counts to the new label."""

    def apply_batch(
        labelled_docs: DataFrame, previous: Version | None, version: Version
    ) -> None:
        label_changes = _record_label_changes(labelled_docs, previous, version)
        deltas = tokenize_whitespace(label_changes.select("label", "text", "n"))
        version.add_counts("term_counts", deltas, ["label", "token"], previous)

    labelled_docs = _select_labelled_docs(
        _aggregate_docs_and_reviews(docs, reviews, F.max("review")), col("kept")
    )
    return publish_batches(labelled_docs, output_dir, apply_batch, trigger, "update")


def _aggregate_docs_and_reviews(
    docs: DataFrame, reviews: DataFrame, review_agg: Column, **doc_fields: Column
) -> DataFrame:
    """Return ``(doc_id, doc, kept)``: each id's text with ``doc_fields``, and its ``review_agg``.

    Spark's partial aggregation merges duplicates before the shuffle, so they do not cause skew.
    """
    text = coalesce("text", lit("")).alias("text")
    doc = struct(text, *(value.alias(name) for name, value in doc_fields.items()))
    review = struct(unix_micros("reviewed_at").alias("moment"), "review_id", "label")
    labelled_reviews = reviews.where("label IS NOT NULL").select(
        "doc_id", review.alias("review")
    )
    return (
        docs.select("doc_id", doc.alias("doc"))
        .unionByName(labelled_reviews, allowMissingColumns=True)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(first("doc", ignorenulls=True).alias("doc"), review_agg.alias("kept"))
    )


def _select_labelled_docs(doc_state: DataFrame, review: Column) -> DataFrame:
    """Return ``(doc_id, label, text)`` for received documents with a non-null ``review``."""
    return doc_state.select(
        "doc_id", review["label"].alias("label"), "doc.text"
    ).dropna()


def _record_label_changes(
    labelled_docs: DataFrame, previous: Version | None, version: Version
) -> DataFrame:
    """Record and return label changes as ``(doc_id, label, n, text)``: +1 if new, -1 if old."""
    label_changes = labelled_docs.selectExpr("doc_id", "label", "1L AS n")
    if previous and _COUNTED_LABELS_TABLE in previous.parts:
        previous_labels = IdSet(labelled_docs).select(
            previous.read(_COUNTED_LABELS_TABLE)
        )
        label_changes = materialize(
            add_counts(
                label_changes,
                previous_labels.withColumn("n", -col("n")),
                ["doc_id", "label"],
            )
        )
    version.append(_COUNTED_LABELS_TABLE, label_changes, previous)
    return label_changes.join(labelled_docs.drop("label"), "doc_id")
