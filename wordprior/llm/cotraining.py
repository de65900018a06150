"""A semi-supervised quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic regression uses document content and another uses page metadata. In each round, both
score all unlabelled documents, and each model's most confident predictions become pseudo-labels for
the other. Out-of-fold scores on the labelled documents are then used to calibrate and combine them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, struct, xxhash64

from wordprior.llm import batches
from wordprior.llm.columns import unique_column_name
from wordprior.llm.quality_views import VIEW_WIDTHS, extract_view_features
from wordprior.llm.steps import map_chunks
from wordprior.runtime import materialize

METADATA_COLUMNS = ("source", "lang")
MAX_LABELS = 10_000
ROUNDS = 3
PSEUDO_LABELS_PER_ROUND = 400
MIN_CONFIDENCE = 0.9
QUALITY_THRESHOLD = 0.5

_VIEWS = tuple(VIEW_WIDTHS)
_PSEUDO_LABEL_WEIGHT = 0.3
_CALIBRATION_FOLDS = 4
_REGULARIZATION = 0.05
_TOLERANCE = 1e-4
_N_BLOCKS = 8


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model; the last weight is the intercept."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, sample_weight=1.0, around=0.0
    ) -> LogisticModel:
        """Minimize log loss using damped Newton steps, with an L2 penalty centred on ``around``."""
        design = np.column_stack([features, np.ones(len(features))])

        def loss(weights: np.ndarray) -> float:
            logits = design @ weights
            losses = np.logaddexp(0, logits) - labels * logits
            return np.sum(sample_weight * losses) + _REGULARIZATION / 2 * np.sum(
                (weights - around) ** 2
            )

        weights = np.zeros(design.shape[1]) + around
        while True:
            probs = _sigmoid(design @ weights)
            gradient = design.T @ (
                sample_weight * (probs - labels)
            ) + _REGULARIZATION * (weights - around)
            row_scales = np.sqrt(sample_weight * probs * (1 - probs))[:, None]
            blocks = map(
                np.multiply,
                *(np.array_split(a, _N_BLOCKS) for a in (design, row_scales)),
            )
            hessian = sum(
                (block.T @ block for block in blocks),
                _REGULARIZATION * np.eye(len(weights)),
            )
            step = np.linalg.solve(hessian, gradient)
            if step @ gradient < _TOLERANCE:
                return cls(weights)
            while loss(weights - step) > loss(weights):
                step /= 2
            weights = weights - step

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights[:-1] + self.weights[-1]


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers and calibrators, plus the stacking model that combines them."""

    metadata: tuple[str, ...]
    views: Sequence[LogisticModel]
    calibrations: Sequence[LogisticModel]
    combination: LogisticModel
    n_pseudo_labels: int

    def probabilities(self, views: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the content, page and combined probabilities that a document is high quality."""
        logits = [
            calibration.log_odds(classifier.log_odds(view / 255)[:, None])
            for view, classifier, calibration in zip(
                views, self.views, self.calibrations
            )
        ]
        return [
            _sigmoid(z)
            for z in (*logits, self.combination.log_odds(np.column_stack(logits)))
        ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = METADATA_COLUMNS,
    max_labels: int = MAX_LABELS,
    rounds: int = ROUNDS,
    picks_per_round: int = PSEUDO_LABELS_PER_ROUND,
) -> QualityModel:
    """Co-train on ``docs``, some of which have a ``quality`` of 1 or 0 in ``labels``.

    ``metadata_cols`` lists the page metadata columns, such as source or host. Training uses at most
    ``max_labels`` labelled documents, sampled by a hash of the id. In each round, each view selects
    up to ``picks_per_round`` pseudo-labels from all remaining documents. Texts are read only once.

    Null labels and labels for unknown documents are ignored. Duplicate labels are resolved by
    majority vote, and ties are treated as unlabelled. Rows with a null id are excluded, and the
    rest are deduplicated by id. With no labels, every document scores 0.5.
    """

    def pack_features(texts: pa.Array, hashes: pa.Array) -> list[pa.Array]:
        return [
            pa.array(map(bytes, view), pa.binary())
            for view in extract_view_features(texts, hashes)
        ]

    valid_docs = _hash_metadata(docs, metadata_cols, "hashes").where(
        col("doc_id").isNotNull()
    )
    output_types = dict.fromkeys(_VIEWS, pa.binary())
    views = map_chunks(
        valid_docs.select("doc_id", "text", "hashes"),
        ["text", "hashes"],
        pack_features,
        output_types,
    )
    deduplicated = views.groupBy("doc_id").agg(F.min(struct(*_VIEWS)).alias("views"))
    views = materialize(deduplicated.select("doc_id", "views.*"))
    sample = _sample_labelled_docs(views, labels, max_labels)
    y_true = sample["label"].to_numpy()
    positive_rate = (y_true.sum() + 1) / (len(y_true) + 2)

    pseudo_labelled = [sample.slice(0, 0) for _ in _VIEWS]
    classifiers = [
        _fit_view(name, sample, pseudo) for name, pseudo in zip(_VIEWS, pseudo_labelled)
    ]
    for _ in range(rounds):
        used_ids = pa.concat_tables([sample, *pseudo_labelled]).select(["doc_id"])
        selected = _select_pseudo_labels(
            views, used_ids, classifiers, picks_per_round, positive_rate
        )
        if not any(map(len, selected)):
            break
        pseudo_labelled = [
            pa.concat_tables(pair) for pair in zip(pseudo_labelled, reversed(selected))
        ]
        classifiers = [
            _fit_view(name, sample, pseudo)
            for name, pseudo in zip(_VIEWS, pseudo_labelled)
        ]

    logits = [
        _out_of_fold_log_odds(name, sample, pseudo)
        for name, pseudo in zip(_VIEWS, pseudo_labelled)
    ]
    calibrations = [
        LogisticModel.fit(z, _platt_targets(y_true), around=np.array([1, 0]))
        for z in logits
    ]
    calibrated = np.column_stack(
        [model.log_odds(z) for model, z in zip(calibrations, logits)]
    )
    combination = LogisticModel.fit(
        calibrated, _platt_targets(y_true), around=np.array([0.5, 0.5, 0])
    )
    return QualityModel(
        tuple(metadata_cols),
        classifiers,
        calibrations,
        combination,
        sum(map(len, pseudo_labelled)),
    )


def score_quality(docs: DataFrame, model: QualityModel, prefix: str = "") -> DataFrame:
    """Add ``content_score``, ``page_score`` and the combined ``quality_score``, each in [0, 1].

    Null text is treated as empty, and null metadata as a regular value. Rows are scored
    independently on their full text. ``prefix`` is prepended to the three output column names.
    """

    def score(texts: pa.Array, hashes: pa.Array) -> list[pa.Array]:
        return list(
            map(pa.array, model.probabilities(extract_view_features(texts, hashes)))
        )

    hashes_col = unique_column_name(docs, "hashes")
    output_types = {
        f"{prefix}{name}_score": pa.float64() for name in (*_VIEWS, "quality")
    }
    hashed = _hash_metadata(docs, model.metadata, hashes_col)
    return map_chunks(hashed, ["text", hashes_col], score, output_types).drop(
        hashes_col
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return rows with a quality score of at least ``threshold``, with their columns unchanged."""
    prefix = "_" * max(map(len, docs.columns))
    scored = score_quality(docs, model, prefix)
    filtered = scored.where(col(f"{prefix}quality_score") >= threshold)
    return filtered.drop(*scored.columns[len(docs.columns) :])


def _hash_metadata(
    docs: DataFrame, metadata_cols: Sequence[str], name: str
) -> DataFrame:
    hashes = (xxhash64(lit(column), column) for column in metadata_cols)
    return docs.withColumn(name, array(*hashes).cast("array<long>"))


def _sample_labelled_docs(
    views: DataFrame, labels: DataFrame, max_labels: int
) -> pa.Table:
    votes = (
        labels.groupBy("doc_id").agg(avg("quality").alias("vote")).where("vote <> 0.5")
    )
    matched = materialize(votes.join(views, "doc_id", "left_semi"))
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    sampled = (
        matched.where(sample_key * matched.count() <= 2 * max_labels)
        .orderBy(sample_key)
        .limit(max_labels)
    )
    labelled = views.join(broadcast(sampled), "doc_id")
    return _collect_examples(
        labelled.withColumn("label", (col("vote") > 0.5).cast("long"))
    )


def _select_pseudo_labels(
    views: DataFrame,
    used_ids: pa.Table,
    classifiers: Sequence[LogisticModel],
    max_per_view: int,
    positive_rate: float,
) -> list[pa.Table]:
    """Select each view's highest-confidence unused documents, in proportion to the class priors."""

    def score(*columns: pa.Array) -> list[pa.Array]:
        matrices = map(_to_feature_matrix, columns, _VIEWS)
        return [
            pa.array(model.log_odds(features))
            for model, features in zip(classifiers, matrices)
        ]

    used_ids_df = broadcast(views.sparkSession.createDataFrame(used_ids))
    candidates = views.join(used_ids_df, "doc_id", "left_anti")
    output_types = {f"{name}_odds": pa.float64() for name in _VIEWS}
    scored = materialize(
        map_chunks(candidates, _VIEWS, score, output_types).drop(*_VIEWS)
    )

    def select_most_confident(teacher: int, label: int) -> DataFrame:
        # Round so that the ordering does not depend on how rows were batched.
        margin = F.round(f"{_VIEWS[teacher]}_odds", 6) * (1 if label else -1)
        confident = scored.where(
            margin >= math.log(MIN_CONFIDENCE / (1 - MIN_CONFIDENCE))
        )
        quota = int(max_per_view * (positive_rate if label else 1 - positive_rate))
        top_k = confident.orderBy(margin.desc(), "doc_id").limit(quota)
        return top_k.selectExpr("doc_id", f"{label}L AS label", f"{teacher} AS teacher")

    selected = reduce(
        DataFrame.union,
        starmap(select_most_confident, product(range(len(_VIEWS)), (0, 1))),
    )
    examples = _collect_examples(views.join(broadcast(selected), "doc_id"), "teacher")
    teachers = examples["teacher"].to_numpy()
    return [
        examples.filter(teachers == i).drop_columns("teacher")
        for i in range(len(_VIEWS))
    ]


def _collect_examples(examples: DataFrame, *extra_cols: str) -> pa.Table:
    table = (
        examples.select("doc_id", *_VIEWS, "label", *extra_cols)
        .toArrow()
        .sort_by("doc_id")
    )
    return pa.table(table.columns, table.column_names)


def _fit_view(
    name: str, labelled: pa.Table, pseudo_labelled: pa.Table
) -> LogisticModel:
    examples = pa.concat_tables([labelled, pseudo_labelled])
    sample_weight = np.repeat(
        [1, _PSEUDO_LABEL_WEIGHT], [len(labelled), len(pseudo_labelled)]
    )
    features = _to_feature_matrix(examples[name].combine_chunks(), name)
    return LogisticModel.fit(features, examples["label"].to_numpy(), sample_weight)


def _out_of_fold_log_odds(
    name: str, labelled: pa.Table, pseudo_labelled: pa.Table
) -> np.ndarray:
    """Return a view's log odds for each labelled document, from a model trained on other folds."""
    folds = np.arange(len(labelled)) % _CALIBRATION_FOLDS
    logits = np.zeros((len(labelled), 1))
    for fold in range(_CALIBRATION_FOLDS):
        classifier = _fit_view(name, labelled.filter(folds != fold), pseudo_labelled)
        features = _to_feature_matrix(
            labelled[name].filter(folds == fold).combine_chunks(), name
        )
        logits[folds == fold, 0] = classifier.log_odds(features)
    return logits


def _platt_targets(labels: np.ndarray) -> np.ndarray:
    """Smooth labels for Platt scaling to avoid overconfidence on small, separable samples."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    return np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )


def _to_feature_matrix(view: pa.Array, name: str) -> np.ndarray:
    return batches.flatten_bytes(view)[0].reshape(-1, VIEW_WIDTHS[name]) / np.float32(
        255
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
