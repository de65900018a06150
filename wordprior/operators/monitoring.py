"""Monitoring reports on logged predictions.

The log schema is ``(doc_id, model_name, label, predicted, confidence, predicted_at)``. Apply
`get_labelled_predictions` first; the reports expect one labelled prediction per document and model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wordprior.functions.arrays import let
from wordprior.functions.dates import utc_date
from wordprior.functions.numeric import ratio
from wordprior.operators.groups import running_totals
from wordprior.operators.metrics import is_correct
from wordprior.operators.split import DEFAULT_SEED
from wordprior.runtime import broadcast_if_small

_BOOTSTRAP_BATCH_SIZE = 500


def get_labelled_predictions(log: DataFrame) -> DataFrame:
    """Return deduplicated log entries that have both a true and a predicted label.

    Entries for the same document and model are duplicates, so confidence and timestamp are left
    out of the deduplication key and read only if needed.
    """
    labelled = log.dropna(subset=["label", "predicted"])
    return labelled.dropDuplicates(["doc_id", "model_name", "label", "predicted"])


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count each model's ``(label, predicted)`` pairs and rank its errors by frequency."""
    rank_window = Window.partitionBy("model_name", is_correct()).orderBy(
        desc("n_docs"), "label", "predicted"
    )
    pairs = predictions.groupBy("model_name", "label", "predicted").agg(
        count("*").alias("n_docs")
    )
    support = F.sum("n_docs").over(Window.partitionBy("model_name", "label"))
    return pairs.select(
        "*",
        (col("n_docs") / support).alias("share_of_label"),
        when(~is_correct(), row_number().over(rank_window)).alias("error_rank"),
    )


def compare_models(predictions: DataFrame) -> DataFrame:
    """Run McNemar's test for each pair of models on the documents both classified.

    Documents are first aggregated by outcome pattern: which models made a prediction, which were
    correct and which agreed. There are few patterns, so the cost of pairing models does not depend
    on the size of the log.
    """
    outcome = struct("model_name", "predicted", is_correct().alias("is_right"))

    def encode_pattern(outcomes: Column) -> Column:
        return transform(
            outcomes,
            lambda x: struct(
                x.model_name.alias("model"),
                x.is_right.alias("is_right"),
                array_position(outcomes.predicted, x.predicted).alias("choice"),
            ),
        )

    patterns = (
        predictions.groupBy("doc_id")
        .agg(sort_array(collect_list(outcome)).alias("answers"))
        .groupBy(let("answers", encode_pattern).alias("pattern"))
        .count()
    )
    remaining_models = F.slice("pattern", col("position") + 2, size("pattern"))
    pairs = patterns.select(
        "*", posexplode("pattern").alias("position", "a")
    ).withColumn("b", explode(remaining_models))
    conditions = {
        "n_shared": "true",
        "both_right": "a.is_right AND b.is_right",
        "only_a": "a.is_right AND NOT b.is_right",
        "only_b": "b.is_right AND NOT a.is_right",
        "both_wrong": "NOT (a.is_right OR b.is_right)",
        "n_agree": "a.choice = b.choice",
    }
    gain = (col("only_b") - col("only_a")).cast("double")
    return (
        pairs.groupBy(col("a.model").alias("model_a"), col("b.model").alias("model_b"))
        .agg(
            *(
                expr(f"sum(if({cond}, count, 0))").alias(name)
                for name, cond in conditions.items()
            )
        )
        .withColumn("accuracy_gain", gain / col("n_shared"))
        .withColumn("chi_square", ratio(gain * gain, col("only_a") + col("only_b")))
    )


def confidence_calibration(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare confidence with accuracy per model and bin, adding the expected calibration error."""
    bin_index = least(floor(n_bins * col("confidence")), lit(n_bins - 1)).cast("int")
    bins = (
        predictions.where(_has_valid_confidence())
        .groupBy("model_name", bin_index.alias("bin"))
        .agg(
            count("*").alias("n_docs"),
            avg("confidence").alias("mean_confidence"),
            (count_if(is_correct()) / count("*")).alias("accuracy"),
        )
    )
    gap = F.abs(col("accuracy") - col("mean_confidence"))
    model_window = Window.partitionBy("model_name")
    error = F.sum(col("n_docs") * gap).over(model_window) / F.sum("n_docs").over(
        model_window
    )
    return bins.withColumn("calibration_error", error)


def precision_recall_curves(predictions: DataFrame) -> DataFrame:
    """Compute precision and recall per model and class at each minimum confidence threshold."""
    keys = ["model_name", "predicted"]
    threshold_counts = (
        predictions.where(_has_valid_confidence())
        .groupBy(*keys, col("confidence").alias("threshold"))
        .agg(count("*").alias("n_docs"), count_if(is_correct()).alias("n_right"))
    )
    support = predictions.groupBy("model_name", col("label").alias("predicted")).count()
    return (
        running_totals(
            threshold_counts,
            keys,
            desc("threshold"),
            n_accepted="n_docs",
            n_correct="n_right",
        )
        .join(broadcast_if_small(support), keys, "left")
        .select(
            *keys,
            "threshold",
            "n_accepted",
            "n_correct",
            ratio("n_correct", "n_accepted").alias("precision"),
            ratio("n_correct", "count").alias("recall"),
        )
    )


def rolling_accuracy(predictions: DataFrame) -> DataFrame:
    """Return counts per model and UTC day, with seven-day rolling accuracy and macro recall."""
    daily = predictions.groupBy(
        "model_name", "label", utc_date("predicted_at").alias("own_day")
    ).agg(count("*").alias("n"), count_if(is_correct()).alias("n_right"))
    is_prediction_day = (col("day") == col("own_day")).cast("int")
    return (
        daily.withColumn("day", explode(sequence("own_day", date_add("own_day", 6))))
        .groupBy("model_name", "day", "label")
        .agg(
            F.sum(col("n") * is_prediction_day).alias("n_docs"),
            F.sum(col("n_right") * is_prediction_day).alias("n_correct"),
            F.sum("n").alias("n"),
            F.sum("n_right").alias("n_right"),
        )
        .groupBy("model_name", "day")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("n_correct").alias("n_correct"),
            F.sum("n").alias("n_docs_7d"),
            (F.sum("n_right") / F.sum("n")).alias("accuracy_7d"),
            avg(col("n_right") / col("n")).alias("macro_recall_7d"),
        )
        .where(col("n_docs") > 0)
    )


def bootstrap_intervals(
    predictions: DataFrame, n_resamples: int = 20_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute 95% bootstrap percentile intervals for each model's accuracy and macro recall.

    Both metrics depend only on the correct and incorrect counts per label. Sampling those counts
    from a multinomial is equivalent to resampling rows, and needs just one pass over the log.
    """

    def resample(label_counts: pd.DataFrame) -> pd.DataFrame:
        observed = (
            label_counts.sort_values("label")[["n_right", "n_wrong"]].to_numpy().ravel()
        )
        n_docs = observed.sum()
        rng = np.random.default_rng(seed)
        replicates = [
            _accuracy_and_recall(
                rng.multinomial(n_docs, observed / n_docs, _BOOTSTRAP_BATCH_SIZE)
            )
            for _ in range(0, n_resamples, _BOOTSTRAP_BATCH_SIZE)
        ]
        low, high = np.percentile(np.hstack(replicates), [2.5, 97.5], axis=1)
        return pd.DataFrame(
            {
                "model_name": label_counts["model_name"].iloc[0],
                "metric": ["accuracy", "macro_recall"],
                "n_docs": n_docs,
                "estimate": _accuracy_and_recall(observed),
                "low": low,
                "high": high,
            }
        )

    label_counts = predictions.groupBy("model_name", "label").agg(
        count_if(is_correct()).alias("n_right"),
        count_if(~is_correct()).alias("n_wrong"),
    )
    return label_counts.groupBy("model_name").applyInPandas(
        resample,
        "model_name string, metric string, n_docs long, estimate double, low double, high double",
    )


def _accuracy_and_recall(counts: np.ndarray) -> np.ndarray:
    """Compute accuracy and macro recall from per-label counts.

    The last axis alternates between each label's correct and incorrect counts.
    """
    correct = counts[..., 0::2]
    support = correct + counts[..., 1::2]
    macro_recall = (correct / np.maximum(support, 1)).sum(axis=-1) / (support > 0).sum(
        axis=-1
    )
    return np.stack([correct.sum(axis=-1) / support.sum(axis=-1), macro_recall])


def _has_valid_confidence() -> Column:
    """Check that confidence is in [0, 1]. This excludes NaN, which Spark orders above any number."""
    return col("confidence").between(0, 1)
