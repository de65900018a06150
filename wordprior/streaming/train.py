"""Incrementally update saved models and term counts from document and change streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordprior.operators.model import SERVING_SETTINGS, Settings, fit
from wordprior.operators.tokens import tokenize_whitespace
from wordprior.plans.upkeep import publish_changes
from wordprior.runtime import materialize
from wordprior.sources.corpus import list_documents, read_texts
from wordprior.sources.models import write_model, write_model_update
from wordprior.sources.outputs import OutputFolder, Version
from wordprior.streaming.sink import (
    AVAILABLE_NOW_TRIGGER,
    TableVersionCleaner,
    Trigger,
    for_each_batch,
    publish_batches,
)


def train_stream(
    docs: DataFrame,
    model_dir: str,
    settings: Settings = SERVING_SETTINGS,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Merge each batch of ``(doc_id, label, text)`` into a model that is loadable at all times.

    If the folder already holds a model, training continues with that model's settings. Each batch
    writes only its own count deltas, regardless of model size.
    """
    if settings.test_fraction:
        raise ValueError("a stream trains on every document; set test_fraction to 0")

    def apply_batch(
        batch: DataFrame, previous: Version | None, version: Version
    ) -> None:
        if previous:
            write_model_update(previous, version, added=batch)
        else:
            write_model(fit(batch, settings), version)

    return publish_batches(
        docs.select("doc_id", "label", "text"), model_dir, apply_batch, trigger
    )


def train_from_change_stream(
    changes: DataFrame,
    docs: DataFrame,
    model_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Publish an updated model for each batch of changes to ``docs``, the model's initial corpus.

    Replayed batches are safe because `publish_changes` skips changes it has already processed.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        publish_changes(model_dir, docs, batch)

    return for_each_batch(
        changes, f"{model_dir}/_changes_progress", process_batch, trigger
    )


def stream_term_counts(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Incrementally update ``term_counts`` as files and class folders appear in a corpus folder.

    Spark's file source would track every file name on the driver, so a rate source triggers batches
    instead. Each batch lists the folder on executors and anti-joins against the ``files`` table.
    Both tables are published atomically, so no file is counted twice, regardless of its age.
    """
    output = OutputFolder(spark, output_dir)
    cleaner = TableVersionCleaner(spark)

    def process_new_files(_tick: DataFrame, _batch_id: int) -> None:
        previous = output.latest()
        files = list_documents(spark, corpus_dir).drop("name")
        if previous:
            files = files.join(previous.read("files"), "doc_id", "left_anti")
        files = materialize(files)
        if previous and files.isEmpty():
            return
        tokens = tokenize_whitespace(read_texts(files, corpus_dir))
        deltas = tokens.selectExpr("label", "token", "1L AS n")
        with output.publish() as version:
            version.append("files", files.select("doc_id"), previous)
            version.add_counts("term_counts", deltas, ["label", "token"], previous)
        cleaner.advance_to(version)

    rate_source = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return for_each_batch(
        rate_source.load(), str(output.root / "_progress"), process_new_files, trigger
    )
