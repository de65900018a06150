"""Merge classes that a model often confuses. Counts are additive, so no text is reprocessed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from wordprior.operators.components import connected_components
from wordprior.operators.counts import add_counts, class_token_stats, log_priors
from wordprior.operators.model import CLASS_COLUMNS, Model
from wordprior.runtime import broadcast_if_small, materialize

DEFAULT_CONFUSION_PERCENT = 5


def find_confused_pairs(
    predictions: DataFrame,
    classes: DataFrame,
    percent: float = DEFAULT_CONFUSION_PERCENT,
) -> DataFrame:
    """Return the ``(low, high)`` pairs of ``classes`` confused in ``(label, predicted)`` rows.

    A pair qualifies if its misclassifications, summed over both directions, make up at least
    ``percent`` of the two classes' documents. Only pairs with a misclassification are evaluated.
    """
    confusion_matrix = materialize(
        predictions.groupBy("label", "predicted").agg(count("*").alias("n"))
    )
    class_sizes = (
        classes.select("label")
        .join(
            confusion_matrix.groupBy("label").agg(F.sum("n").alias("n_docs")),
            "label",
            "left",
        )
        .fillna(0)
    )
    pair_columns = ("label", "predicted")
    return (
        confusion_matrix.where("label != predicted")
        .groupBy(
            least(*pair_columns).alias("low"), greatest(*pair_columns).alias("high")
        )
        .agg(F.sum("n").alias("n_mistakes"))
        .join(class_sizes.toDF("low", "n_low"), "low")
        .join(class_sizes.toDF("high", "n_high"), "high")
        .where(100 * col("n_mistakes") >= percent * (col("n_low") + col("n_high")))
        .select("low", "high")
    )


def merged_labels(classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Map each ``label`` to ``merged_label``, the smallest in its connected component of ``pairs``."""
    components = connected_components(materialize(pairs)).selectExpr(
        "high AS label", "low"
    )
    return classes.join(components, "label", "left").select(
        "label", coalesce("low", "label").alias("merged_label")
    )


def merge_classes(model: Model, mapping: DataFrame) -> Model:
    """Return a model equivalent to retraining with each ``label`` replaced by its ``merged_label``.

    ``mapping`` must have one row for each class in the model.
    """
    mapping = broadcast_if_small(mapping.select("label", "merged_label"))

    def relabel(df: DataFrame) -> DataFrame:
        relabelled = df.join(mapping, "label").withColumn("label", col("merged_label"))
        return relabelled.select(df.columns)

    term_counts = materialize(
        add_counts(None, relabel(model.term_counts), ["label", "token"])
    )
    classes = (
        relabel(model.classes)
        .groupBy("label")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("n_train", "n_test", "total_tokens")
            )
        )
        .join(class_token_stats(term_counts).drop("total_tokens"), "label", "left")
        .fillna({"vocab_size": 0})
    )
    split = None if model.split is None else relabel(model.split)
    return Model(
        log_priors(classes).select(*CLASS_COLUMNS), term_counts, model.settings, split
    )
