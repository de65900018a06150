"""Score evaluation and calibration: ROC AUC, prediction margins and temperature scaling."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    sort_array,
    when,
)

from wordprior.functions.arrays import (
    subtract_max,
    array_literal,
    label_at,
    label_index,
)
from wordprior.functions.numeric import to_millionths, ratio
from wordprior.operators.groups import running_totals
from wordprior.operators.model import Model
from wordprior.operators.scoring import Scorer
from wordprior.operators.vectors import as_matrix
from wordprior.runtime import collect_summary, materialize_with_metrics

_FACTORS_PER_PASS = 17
_LOSS_TOLERANCE = 1e-8


def one_vs_rest_auc(test_docs: DataFrame, model: Model) -> DataFrame:
    """Return ``(label, n_positive, n_negative, auc)``, ranking by margin over the best other class.

    AUC is computed from cumulative counts of negatives ordered by margin, not by comparing pairs.
    """
    scorer = Scorer.of(model)
    top_score = get("ranked", 0)
    second_score = get("ranked", 1)
    best_other_score = when(col("score") == top_score, second_score).otherwise(
        top_score
    )
    margin = to_millionths(coalesce(col("score") - best_other_score, lit(0.0)))
    is_positive = col("position") == col("own")
    margin_counts = (
        scorer.score(test_docs, keep=["label"])
        .withColumns(
            {"own": label_index(scorer.labels), "ranked": sort_array("scores", False)}
        )
        .select("own", "ranked", posexplode_outer("scores").alias("position", "score"))
        .groupBy("position", margin.alias("lead"))
        .agg(count_if(is_positive).alias("pos"), count_if(~is_positive).alias("neg"))
    )
    auc_stats = (
        running_totals(margin_counts, ["position"], asc("lead"), neg_so_far="neg")
        .groupBy("position")
        .agg(
            F.sum("pos").alias("n_positive"),
            F.sum("neg").alias("n_negative"),
            F.sum(col("pos") * (col("neg_so_far") - col("neg") / 2)).alias("won"),
        )
    )
    classes = test_docs.sparkSession.range(len(scorer.labels)).selectExpr(
        "int(id) AS position"
    )
    return (
        classes.join(auc_stats, "position", "left")
        .fillna(0)
        .select(
            label_at(scorer.labels, "position").alias("label"),
            "n_positive",
            "n_negative",
            ratio("won", col("n_positive").cast("double") * col("n_negative")).alias(
                "auc"
            ),
        )
    )


def margin_quantiles(
    docs: DataFrame, model: Model, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Return approximate margin percentiles per class as ``(predicted, pct, n_docs, margin)``."""
    margin = coalesce("margin", lit(0.0))
    quantiles = percentile_approx(
        margin, [percentile / 100 for percentile in percentiles]
    )
    return (
        Scorer.of(model)
        .compare_leaders(docs)
        .groupBy("predicted")
        .agg(count("predicted").alias("n_docs"), quantiles.alias("margins"))
        .where(col("n_docs") > 0)
        .select(
            "*", posexplode(array_literal(percentiles, "int")).alias("position", "pct")
        )
        .select(
            "predicted", "pct", "n_docs", get("margins", "position").alias("margin")
        )
    )


def fit_temperature(
    test_docs: DataFrame,
    model: Model,
    min_factor: float = 0.001,
    max_factor: float = 10.0,
) -> DataFrame:
    """Find the score scaling factor that minimizes log loss.

    The loss is convex in the factor. Each pass over the materialized scores evaluates a grid of
    factors and narrows the search to the interval where the gradient changes sign.

    Returns ``(n_docs, factor, loss_before, loss_after)``, with no rows if no document's label is
    among the scored classes.
    """
    scorer = Scorer.of(model)
    true_label_index = label_index(scorer.labels)
    scored = scorer.score(test_docs.where(true_label_index >= 0), keep=["label"])
    shifted_scores, metrics = materialize_with_metrics(
        scored.select(
            subtract_max("scores").alias("gaps"), true_label_index.alias("own")
        ),
        n_docs=count("*"),
    )
    rows = []
    if metrics["n_docs"]:
        factors = np.append(
            np.geomspace(min_factor, max_factor, _FACTORS_PER_PASS), 1.0
        )
        losses, gradients = _mean_losses(shifted_scores, len(scorer.labels), factors)
        loss_before = losses[-1]
        factors = factors[:-1]
        losses = losses[:-1]
        gradients = gradients[:-1]
        while gradients[0] < 0 < gradients[-1]:
            upper = int(np.argmax(gradients > 0))
            step = factors[upper] - factors[upper - 1]
            if min(-gradients[upper - 1], gradients[upper]) * step <= _LOSS_TOLERANCE:
                break
            factors = np.linspace(factors[upper - 1], factors[upper], _FACTORS_PER_PASS)
            losses, gradients = _mean_losses(
                shifted_scores, len(scorer.labels), factors
            )
        best_index = np.argmin(losses)
        rows = [
            (
                metrics["n_docs"],
                float(factors[best_index]),
                float(loss_before),
                float(losses[best_index]),
            )
        ]
    return test_docs.sparkSession.createDataFrame(
        rows, "n_docs long, factor double, loss_before double, loss_after double"
    )


def _mean_losses(
    shifted_scores: DataFrame, width: int, factors: np.ndarray
) -> np.ndarray:
    """Compute the mean log loss and its gradient at each factor."""

    def sum_batch_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = as_matrix(batch["gaps"], width)
            true_logit_sum = logits[
                np.arange(len(logits)), batch["own"].to_numpy()
            ].sum()
            partial_sums = []
            for factor_index, factor in enumerate(factors):
                weights = np.exp(factor * logits)
                normalizers = weights.sum(axis=1)
                loss = np.log(normalizers).sum() - factor * true_logit_sum
                gradient = (
                    (weights * logits).sum(axis=1) / normalizers
                ).sum() - true_logit_sum
                partial_sums.append(
                    {
                        "number": factor_index,
                        "n": len(logits),
                        "loss": loss,
                        "slope": gradient,
                    }
                )
            yield pa.RecordBatch.from_pylist(partial_sums)

    means = (
        shifted_scores.mapInArrow(
            sum_batch_losses, "number long, n long, loss double, slope double"
        )
        .groupBy("number")
        .agg(F.sum("loss") / F.sum("n"), F.sum("slope") / F.sum("n"))
    )
    return np.array(sorted(collect_summary(means)))[:, 1:].T
