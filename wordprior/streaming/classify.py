"""Streaming document classification.

The input has ``doc_id``, ``text`` and ``received_at``. Documents are deduplicated using Spark's
state store, which holds only their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from wordprior.functions.dates import hours_between, utc_date
from wordprior.operators.scoring import Scorer
from wordprior.sources.models import read_model
from wordprior.sources.outputs import OutputFolder, Version
from wordprior.streaming.sink import AVAILABLE_NOW_TRIGGER, Trigger, publish_batches

LATE_AFTER_HOURS = 48


def classify_stream(
    docs: DataFrame,
    model_dir: str,
    output_dir: str,
    follow_model: bool = False,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append ``(doc_id, received_at, predicted, score, model_version)`` to ``predictions``.

    By default, the model version is pinned at startup. With ``follow_model``, each batch uses the
    latest version, so newly published models are picked up without a restart.
    """
    models = OutputFolder(docs.sparkSession, model_dir)
    serving_version = models.current()
    scorer = load_serving_scorer(serving_version)

    def apply_batch(
        batch: DataFrame, previous: Version | None, version: Version
    ) -> None:
        nonlocal serving_version, scorer
        if (
            follow_model
            and (latest_version := models.current()).number != serving_version.number
        ):
            serving_version, scorer = latest_version, load_serving_scorer(
                latest_version
            )
        predictions = scorer.predict(batch, keep=["received_at"])
        versioned_predictions = predictions.withColumn(
            "model_version", lit(serving_version.number)
        )
        version.append("predictions", versioned_predictions, previous)

    deduplicated_docs = _deduplicate_stream(
        docs.select("doc_id", "text", "received_at")
    )
    return publish_batches(deduplicated_docs, output_dir, apply_batch, trigger)


def count_daily_volume(
    docs: DataFrame,
    model_dir: str,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Incrementally update the ``daily_volume`` table: ``(day, predicted, n_docs, n_late)``.

    The day is the UTC date of ``created_at``, falling back to ``received_at``. Documents that
    took over `LATE_AFTER_HOURS` to arrive are counted in ``n_late`` instead of ``n_docs``.
    """
    scorer = load_serving_scorer(OutputFolder(docs.sparkSession, model_dir).current())
    created_at = coalesce("created_at", "received_at")
    dated_docs = docs.select(
        "doc_id",
        "text",
        utc_date(created_at).alias("day"),
        (hours_between(created_at, "received_at") > LATE_AFTER_HOURS).alias("is_late"),
    )

    def apply_batch(
        batch: DataFrame, previous: Version | None, version: Version
    ) -> None:
        deltas = scorer.predict(batch, keep=["day", "is_late"]).selectExpr(
            "day",
            "predicted",
            "bigint(NOT is_late) AS n_docs",
            "bigint(is_late) AS n_late",
        )
        version.add_counts("daily_volume", deltas, ["day", "predicted"], previous)

    return publish_batches(
        _deduplicate_stream(dated_docs), output_dir, apply_batch, trigger
    )


def load_serving_scorer(version: Version) -> Scorer:
    """Load a saved model's scorer, materialized once for reuse across batches."""
    return Scorer.of(read_model(version).require_words()).stored()


def _deduplicate_stream(docs: DataFrame) -> DataFrame:
    """Deduplicate a document stream by ``doc_id``.

    Unlike the batch version, streaming ``dropDuplicates`` shuffles every row. Each Arrow batch is
    therefore deduplicated before the shuffle, so a heavily duplicated id does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["doc_id"].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return docs.mapInArrow(deduplicate_batches, docs.schema).dropDuplicates(["doc_id"])
