"""Confidence thresholds for accepting predictions or flagging them for manual review.

A prediction's margin is the difference between its top two class scores, or 0 with no runner-up.
Margins are compared at six decimal places, so floating-point summation order does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from wordprior.functions.numeric import to_millionths
from wordprior.operators.groups import running_totals
from wordprior.operators.metrics import is_correct
from wordprior.operators.model import Model
from wordprior.operators.scoring import Scorer
from wordprior.runtime import broadcast_if_small, materialize

DEFAULT_PRECISION_PERCENT = 95


def acceptance_thresholds(
    test_docs: DataFrame, model: Model, percent: float = DEFAULT_PRECISION_PERCENT
) -> DataFrame:
    """Return ``(predicted, threshold)``: the margin each class needs for ``percent`` precision.

    The threshold is the smallest margin such that the class's predictions at or above it meet the
    target precision on the labelled documents. Classes that never meet the target are omitted.
    """
    margin_counts = materialize(
        _compute_margins(test_docs.where("label IS NOT NULL"), model, keep=["label"])
        .groupBy("predicted", to_millionths(col("margin")).alias("step"))
        .agg(
            F.min("margin").alias("margin"),
            count("*").alias("n_docs"),
            count_if(is_correct()).alias("n_right"),
        )
    )
    return (
        running_totals(
            margin_counts,
            ["predicted"],
            desc("step"),
            reaching="n_docs",
            right="n_right",
        )
        .where(100 * col("right") >= percent * col("reaching"))
        .groupBy("predicted")
        .agg(F.min("margin").alias("threshold"))
    )


def triage(docs: DataFrame, model: Model, thresholds: DataFrame) -> DataFrame:
    """Return ``(doc_id, predicted, margin, threshold, is_accepted)`` for each document.

    Predictions for a class with no threshold are never accepted.
    """
    meets_threshold = to_millionths(col("margin")) >= to_millionths(col("threshold"))
    return (
        _compute_margins(docs, model)
        .join(broadcast_if_small(thresholds), "predicted", "left")
        .select("doc_id", "predicted", "margin", "threshold")
        .withColumn("is_accepted", meets_threshold.eqNullSafe(True))
    )


def _compute_margins(
    docs: DataFrame, model: Model, keep: Sequence[str] = ()
) -> DataFrame:
    return Scorer.of(model).compare_leaders(docs, keep).fillna({"margin": 0.0})
