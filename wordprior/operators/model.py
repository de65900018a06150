"""The multinomial naive Bayes model, with training and incremental updates."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count_if, lit, when

from wordprior.errors import UnusableModelError
from wordprior.functions import text
from wordprior.functions.text import (
    DOCUMENT_SENTINEL,
    HELD_OUT_SENTINEL,
    is_word,
    add_sentinel,
)
from wordprior.operators import counts
from wordprior.operators.split import (
    DEFAULT_SEED,
    DEFAULT_TEST_FRACTION,
    split_train_test,
)
from wordprior.operators.tokens import tokenize
from wordprior.runtime import (
    broadcast_if_small,
    collect_summary,
    materialize_with_metrics,
)

CLASS_COLUMNS = (
    "label",
    "n_train",
    "n_test",
    "log_prior",
    "total_tokens",
    "vocab_size",
)

_NEGATIVE_COUNT_ERROR = (
    "a count would be negative; was the model trained on the documents to remove?"
)
_TOKENIZERS = {"whitespace": text.words, "line": text.lines}
_FEATURES = {
    "words": lambda tokens: tokens,
    "distinct": array_distinct,
    "pairs": text.with_pairs,
    "hashed": text.hashed,
}


@dataclass(frozen=True)
class Settings:
    """Training and scoring settings, saved with the model.

    Attributes:
        count_scope: ``"train"`` counts words in training documents only. ``"all"`` also counts
            holdout documents, which uses more data but inflates evaluation metrics through leakage.
        vocabulary: Smooth over the per-``"class"`` vocabulary or the standard ``"global"``
            vocabulary. The former favours small classes for unseen words.
        score_tokens: Tokenize by ``"whitespace"`` or by ``"line"`` when scoring. Training always
            counts words; the two are equivalent for texts with one word per line.
        features: Count ``"words"``, each ``"distinct"`` word once per document, words and their
            ``"pairs"``, or ``"hashed"`` buckets of words.
        smoothing: The additive smoothing constant applied to every word count.
        test_fraction: The probability that `fit` assigns a document to the holdout set.
        seed: The seed for the train/test split.
    """

    count_scope: str = "train"
    vocabulary: str = "class"
    score_tokens: str = "whitespace"
    features: str = "words"
    smoothing: float = 1.0
    test_fraction: float = DEFAULT_TEST_FRACTION
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        choices = {
            "count_scope": ("train", "all"),
            "vocabulary": ("class", "global"),
            "score_tokens": tuple(_TOKENIZERS),
            "features": tuple(_FEATURES),
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}"
                )
        if not self.smoothing > 0:
            raise ValueError("smoothing must be positive")
        if not 0 <= self.test_fraction <= 1:
            raise ValueError("test_fraction must lie from 0 to 1")

    def training_tokens(self) -> Column:
        """Return the expression that extracts tokens from ``text`` for training."""
        return _FEATURES[self.features](text.words())

    def scoring_tokens(self) -> Column:
        """Return the expression that extracts tokens from ``text`` for scoring."""
        return _FEATURES[self.features](_TOKENIZERS[self.score_tokens]())


# For serving one-word-per-line documents: train on all labelled documents and score by line.
SERVING_SETTINGS = Settings(score_tokens="line", test_fraction=0)


@dataclass(frozen=True)
class Model:
    """A trained classifier, backed by DataFrames so its size is not limited by driver memory.

    Attributes:
        classes: One row of `CLASS_COLUMNS` per class.
        term_counts: ``(label, token, n)`` for each observed label and token pair.
        settings: The training and scoring settings.
        split: ``(doc_id, label, is_test)``, or None if trained without a holdout set.
    """

    classes: DataFrame
    term_counts: DataFrame
    settings: Settings
    split: DataFrame | None = None

    @cached_property
    def class_rows(self) -> list[Row]:
        """The rows of ``classes``, sorted by label."""
        return sorted(collect_summary(self.classes), key=lambda row: row.label)

    def candidates(self) -> list[Row]:
        """Return the `class_rows` eligible for prediction: those with tokens and a prior."""
        return [
            row
            for row in self.class_rows
            if row.total_tokens and row.log_prior is not None
        ]

    def require_words(self) -> Model:
        """Return this model, or raise `UnusableModelError` if it has no candidate classes."""
        if not self.candidates():
            raise UnusableModelError("no class of the model has a word")
        return self

    def count_vocabulary(self) -> int:
        """Count the distinct tokens across all classes."""
        return self.term_counts.select("token").distinct().count()


def fit(docs: DataFrame, settings: Settings = Settings()) -> Model:
    """Train on ``(doc_id, label, text)``, reading each text once and dropping null labels.

    Uses the ``is_test`` column as the split if present; otherwise splits according to ``settings``.
    """
    has_split = "is_test" in docs.columns or settings.test_fraction > 0
    docs = docs.where(col("label").isNotNull())
    if "is_test" not in docs.columns:
        docs = split_train_test(docs, settings.test_fraction, settings.seed)
    tokens = settings.training_tokens()
    if settings.count_scope == "train":
        tokens = when(col("is_test"), array()).otherwise(tokens)
    sentinel = when(col("is_test"), HELD_OUT_SENTINEL).otherwise(DOCUMENT_SENTINEL)
    return _assemble_model(
        counts.class_term_counts(tokenize(docs, add_sentinel(tokens, sentinel))),
        settings,
        docs.select("doc_id", "label", "is_test") if has_split else None,
    )


def from_counts(
    doc_counts: DataFrame, term_counts: DataFrame, settings: Settings = SERVING_SETTINGS
) -> Model:
    """Build a model from precomputed ``(label, n_docs)`` and ``(label, token, n)`` counts."""
    return _assemble_model(_union_counts(doc_counts, term_counts), settings)


def update_counts(
    model: Model, added: DataFrame, removed: DataFrame | None = None
) -> Model:
    """Update a model incrementally, counting only the added and removed documents.

    The result is equivalent to a full retrain. See `compute_count_deltas` for the arguments.
    """
    if model.split is not None:
        raise UnusableModelError(
            "only a model trained without a hold-out can be revised"
        )
    deltas = compute_count_deltas(model.settings, added, removed)
    current_counts = _union_counts(
        model.classes.withColumnRenamed("n_train", "n_docs"), model.term_counts
    )
    return _assemble_model(
        counts.add_counts(current_counts, deltas, ["label", "token"]), model.settings
    )


def compute_count_deltas(
    settings: Settings, added: DataFrame, removed: DataFrame | None
) -> DataFrame:
    """Return signed ``(label, token, n)`` deltas; `DOCUMENT_SENTINEL` rows count documents.

    Both inputs need ``label`` and ``text``. Documents in ``removed`` must match the versions the
    model was trained on.
    """
    docs = added.selectExpr("label", "text", "1 AS n")
    if removed is not None:
        docs = docs.union(removed.selectExpr("label", "text", "-1 AS n"))
    deltas = tokenize(
        docs.where("label IS NOT NULL"), add_sentinel(settings.training_tokens())
    )
    return counts.add_counts(None, deltas, ["label", "token"])


def validate_count_deltas(
    deltas: DataFrame, doc_counts: DataFrame, term_counts: DataFrame
) -> None:
    """Raise if the deltas from `compute_count_deltas` would make any count negative.

    Only counts with a negative delta are shuffled.
    """
    keys = ["label", "token"]
    decrements = deltas.where("n < 0")
    current_counts = _union_counts(doc_counts, term_counts).join(
        broadcast_if_small(decrements), keys, "left_semi"
    )
    if not counts.add_counts(current_counts, decrements, keys).where("n < 0").isEmpty():
        raise UnusableModelError(_NEGATIVE_COUNT_ERROR)


def _union_counts(doc_counts: DataFrame, term_counts: DataFrame) -> DataFrame:
    sentinel_counts = doc_counts.select("label", lit(DOCUMENT_SENTINEL), "n_docs")
    return term_counts.select("label", "token", "n").union(sentinel_counts)


def _assemble_model(
    token_counts: DataFrame, settings: Settings, split: DataFrame | None = None
) -> Model:
    """Build a model from ``(label, token, n)``, where sentinel rows hold the document counts."""
    token_counts, metrics = materialize_with_metrics(
        token_counts, n_negative=count_if(col("n") < 0)
    )
    if metrics["n_negative"]:
        raise UnusableModelError(_NEGATIVE_COUNT_ERROR)

    def sum_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    classes = token_counts.groupBy("label").agg(
        sum_if(col("token") == DOCUMENT_SENTINEL).alias("n_train"),
        sum_if(col("token") == HELD_OUT_SENTINEL).alias("n_test"),
        sum_if(is_word()).alias("total_tokens"),
        count_if(is_word()).alias("vocab_size"),
    )
    classes = counts.log_priors(classes).select(*CLASS_COLUMNS)
    return Model(classes, token_counts.where(is_word()), settings, split)
