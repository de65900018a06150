"""Confusion counts, precision, recall and F1.

Undefined ratios are NaN and propagate to any average that includes them, so a class that is never
predicted shows up in the macro precision instead of being skipped. ``by`` lists the grouping
columns that identify each model when a table holds several.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    raise_error,
)

from wordprior.errors import UnusableModelError
from wordprior.functions.numeric import f1_score, ratio
from wordprior.operators.groups import with_total
from wordprior.operators.model import Model
from wordprior.operators.scoring import predict
from wordprior.operators.split import select_holdout

CELLS = ("tp", "fp", "fn", "tn")


def is_correct() -> Column:
    """Return whether ``predicted`` equals ``label``; false for a labelled row with no prediction."""
    return col("predicted").eqNullSafe(col("label"))


def confusion_counts(
    predictions: DataFrame, classes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count one-vs-rest ``tp, fp, fn, tn`` from ``(label, predicted)`` for all of ``classes``."""
    pair_counts = predictions.groupBy(*by, "label", "predicted").agg(
        count_if(is_correct()).alias("n_right"),
        count_if(~is_correct()).alias("n_wrong"),
    )
    # Each pair contributes one row for the true class and one for the predicted class.
    contributions = pair_counts.selectExpr(
        *by,
        "stack(2, label, n_right, 0L, n_wrong, predicted, 0L, n_wrong, 0L) AS (label, tp, fp, fn)",
        "false AS is_class",
    ).union(classes.selectExpr(*by, "label", "0L", "0L", "0L", "true"))
    class_counts = contributions.groupBy(*by, "label").agg(
        *(F.sum(cell).alias(cell) for cell in ("tp", "fp", "fn")),
        bool_or("is_class").alias("is_class"),
    )
    return (
        with_total(class_counts, col("tp") + col("fn"), by)
        .where("is_class")
        .selectExpr(*by, "label", "tp", "fp", "fn", "total - tp - fp - fn AS tn")
    )


def class_precision_recall(confusion: DataFrame) -> DataFrame:
    """Add ``precision`` and ``recall`` to rows of confusion counts."""
    tp = col("tp")
    return confusion.withColumns(
        {"precision": ratio(tp, tp + col("fp")), "recall": ratio(tp, tp + col("fn"))}
    )


def summarize(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return pooled confusion counts with macro- and micro-averaged precision, recall and F1.

    Each F1 is computed from the averaged precision and recall, not as a mean of per-class scores.
    """
    tp, fp, fn = F.sum("tp"), F.sum("fp"), F.sum("fn")
    averages = {
        "macro": (
            ratio(F.sum("precision"), count("*")),
            ratio(F.sum("recall"), count("*")),
        ),
        "micro": (ratio(tp, tp + fp), ratio(tp, tp + fn)),
    }
    columns = [coalesce(F.sum(cell), lit(0)).alias(cell) for cell in CELLS]
    for average, (precision, recall) in averages.items():
        columns += [
            precision.alias(f"{average}_precision"),
            recall.alias(f"{average}_recall"),
            f1_score(precision, recall).alias(f"{average}_f1"),
        ]
    return class_precision_recall(confusion).groupBy(*by).agg(*columns)


def pooled_confusion(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``tp, fp, fn, tn`` across classes."""
    return summarize(confusion, by).select(*by, *CELLS)


def macro_metrics(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return macro-averaged ``(precision, recall, f1)``, weighting each class equally."""
    return summarize(confusion, by).select(*by, *_average_metric_columns("macro"))


def micro_metrics(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return micro-averaged ``(precision, recall, f1)``, weighting each document equally."""
    return summarize(confusion, by).select(*by, *_average_metric_columns("micro"))


def quality_report(predictions: DataFrame, classes: DataFrame) -> DataFrame:
    """Build a classification report of ``(scope, label, tp, fp, fn, tn, precision, recall, f1)``.

    The report has one row with scope ``class`` per label, plus one ``macro`` and one ``micro`` row.
    Fields that do not apply are null.
    """
    confusion = confusion_counts(predictions, classes)
    summary = summarize(confusion)
    macro = summary.select(
        lit("macro").alias("scope"), *_average_metric_columns("macro")
    )
    micro = summary.select(
        lit("micro").alias("scope"), *CELLS, *_average_metric_columns("micro")
    )
    return (
        class_precision_recall(confusion.select(lit("class").alias("scope"), "*"))
        .unionByName(macro, allowMissingColumns=True)
        .unionByName(micro, allowMissingColumns=True)
    )


def evaluate_on(test_docs: DataFrame, model: Model) -> DataFrame:
    """Classify labelled documents and return their `quality_report`."""
    return quality_report(predict(test_docs, model, keep=["label"]), model.classes)


def evaluate(docs: DataFrame, model: Model) -> DataFrame:
    """Return the model's holdout `quality_report`; fail if ``docs`` lacks a holdout document."""
    if model.split is None:
        raise UnusableModelError("the model was trained without a hold-out")
    message = concat(
        lit("listed test document is missing: "), col("doc_id").cast("string")
    )
    text = coalesce("text", raise_error(message))
    return evaluate_on(
        select_holdout(docs, model.split).withColumn("text", text), model
    )


def _average_metric_columns(average: str) -> list[Column]:
    return [
        col(f"{average}_{name}").alias(name) for name in ("precision", "recall", "f1")
    ]
