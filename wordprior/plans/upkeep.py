"""Jobs that incrementally update a stored corpus and its model as documents change.

A stored corpus is a base table plus a log of applied changes, combined by merge-on-read.
Merging a batch only appends to the change log, so its cost is independent of the corpus size.
Deletes stay in the log as tombstones, so a late-arriving older update cannot restore a document.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit, unix_micros

from wordprior.operators.changes import apply_changes, filter_new_changes
from wordprior.operators.id_sets import IdSet
from wordprior.operators.metrics import is_correct
from wordprior.operators.model import Model, fit
from wordprior.operators.scoring import predict
from wordprior.runtime import materialize, materialize_with_metrics
from wordprior.sources.models import load_model, save_model, write_model_update
from wordprior.sources.outputs import OutputFolder


def store_corpus(docs: DataFrame, store_dir: str) -> None:
    """Create or overwrite a stored corpus from ``(doc_id, label, text)`` rows."""
    with OutputFolder(docs.sparkSession, store_dir).publish() as version:
        version.write("documents", docs.select("doc_id", "label", "text"))


def read_stored_corpus(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return ``(doc_id, label, text, last_change_id)`` as of the last completed merge."""
    current = OutputFolder(spark, store_dir).current()
    base = current.read("documents")
    if not current.has("changes"):
        return base.withColumn("last_change_id", lit(None).cast("long"))
    return apply_changes(base, current.read("changes"))


def merge_changes(changes: DataFrame, store_dir: str) -> None:
    """Merge a batch into a stored corpus idempotently. Batches may arrive out of order."""
    store = OutputFolder(changes.sparkSession, store_dir)
    current = store.current()
    applied = current.read("changes") if current.has("changes") else changes.limit(0)
    with store.publish() as version:
        version.keep("documents", current)
        version.append("changes", filter_new_changes(changes, applied), current)


def merge_backlog(changes: DataFrame, store_dir: str, n_batches: int = 3) -> None:
    """Merge a change backlog in chronological batches, so a failure loses at most one batch."""
    event_time = unix_micros("changed_at")
    fractions = [i / n_batches for i in range(1, n_batches)]
    bounds = changes.select(event_time.alias("moment")).approxQuantile(
        "moment", fractions, 0.01
    )
    for start, end in pairwise([-math.inf, *bounds, math.inf]):
        merge_changes(
            changes.where((event_time > start) & (event_time <= end)), store_dir
        )


def update_model(model_dir: str, docs: DataFrame, changes: DataFrame) -> Model:
    """Run `publish_changes` and return the updated model."""
    publish_changes(model_dir, docs, changes)
    return load_model(docs.sparkSession, model_dir)


def publish_changes(model_dir: str, docs: DataFrame, changes: DataFrame) -> None:
    """Incrementally update a saved model by recounting only the changed documents.

    ``docs`` is the snapshot the model was originally trained on, by a batch or streaming job.
    Applied changes are saved with the counts, so duplicate and stale changes are ignored.
    Fails without publishing anything if a count would become negative.
    """
    folder = OutputFolder(docs.sparkSession, model_dir)
    current = folder.current()
    applied = current.read("changes") if current.has("changes") else changes.limit(0)
    new_changes, metrics = materialize_with_metrics(
        filter_new_changes(changes, applied), n_docs=count("*")
    )
    if metrics["n_docs"] == 0:
        return

    changed_ids = IdSet(new_changes)
    stale_docs = apply_changes(changed_ids.select(docs), changed_ids.select(applied))
    with folder.publish() as version:
        write_model_update(
            current,
            version,
            added=new_changes.where("NOT is_delete"),
            removed=stale_docs,
        )
        version.append("changes", new_changes, current)


def retrain_and_promote(
    model_dir: str, candidate_dir: str, docs: DataFrame, test_docs: DataFrame
) -> DataFrame:
    """Train a candidate on ``docs`` and promote it if it beats the current model's test accuracy.

    The candidate is always saved to ``candidate_dir``. Returns ``(model_name, n_test,
    n_correct, is_live)`` for the ``current`` and the ``updated`` model.
    """
    spark = docs.sparkSession
    current = load_model(spark, model_dir)
    updated = save_model(fit(docs, current.settings), candidate_dir)
    test_docs = materialize(test_docs.select("doc_id", "label", "text"))

    def evaluate(model: Model) -> tuple[int, int]:
        predictions = predict(test_docs, model, keep=["label"])
        return predictions.agg(count("*"), count_if(is_correct())).first()

    (n_test, current_correct), (_, updated_correct) = evaluate(current), evaluate(
        updated
    )
    is_better = updated_correct > current_correct
    if is_better:
        save_model(updated, model_dir)
    return spark.createDataFrame(
        [
            ("current", n_test, current_correct, not is_better),
            ("updated", n_test, updated_correct, is_better),
        ],
        "model_name string, n_test long, n_correct long, is_live boolean",
    )
