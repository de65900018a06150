"""Tests for reports with no exact SQL equivalent, using brute-force references or error bounds."""

import math
import random
from collections import Counter, defaultdict
from copy import deepcopy

import numpy as np
import pytest

from tests import plain
from tests.compare import assert_rows_equal, collect_rows
from tests.plain import ReferenceDataset, ReferenceModel
from wordprior.operators import sketches
from wordprior.operators.counts import add_counts
from wordprior.operators.monitoring import bootstrap_intervals
from wordprior.queries import (
    classification,
    evaluation,
    inputs,
    monitoring,
    unlabelled,
    vocabulary,
)


def test_approx_vocabulary_sizes_are_within_tolerance(spark, data_dir):
    model = ReferenceModel(ReferenceDataset(data_dir).labelled)
    exact = {label: model.counts[label] for label in model.n_docs}
    exact[None] = sum(exact.values(), Counter())
    rows = vocabulary.approx_vocabulary_sizes(spark, data_dir).collect()
    assert Counter(row.label for row in rows) == Counter(exact.keys())
    for row in rows:
        counts = exact[row.label]
        assert row.scope == ("total" if row.label is None else "class")
        assert row.total_tokens == counts.total()
        assert row.vocab_estimate == pytest.approx(len(counts), rel=0.05)


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    counts = {"half": 100_000, "just in": 1000, "just out": 799}
    tokens = [word.replace(" ", "_") for word, n in counts.items() for _ in range(n)]
    tokens += map(str, range(200_000 - len(tokens)))
    random.Random(0).shuffle(tokens)
    rows = [("a", " ".join(tokens[i::100])) for i in range(100)] + [
        ("b", "x"),
        ("blank", None),
    ]
    result = sketches.frequent_words(
        spark.createDataFrame(rows, "label string, text string")
    )
    estimates = {
        (label, token, total): n for label, token, n, total in collect_rows(result)
    }
    exact = {
        ("a", "half", 200_000): 100_000,
        ("a", "just_in", 200_000): 1000,
        ("b", "x", 1): 1,
    }
    assert estimates == pytest.approx(exact, abs=200)


def test_approx_term_counts_never_underestimate_and_rarely_exceed_error_bound(
    spark, data_dir
):
    data = ReferenceDataset(data_dir)
    counts = ReferenceModel(data.labelled).counts
    totals = {label: counts[label].total() for label in counts}
    terms = {word for text in data.incoming.values() for word in plain.words(text)}
    rows = collect_rows(vocabulary.approx_term_counts(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (c, word) for c in counts for word in terms
    )
    assert all(counts[label][word] <= n <= totals[label] for label, word, n in rows)
    too_high = Counter(
        c for c, word, n in rows if n > counts[c][word] + math.ceil(totals[c] / 1e4)
    )
    assert max(too_high.values(), default=0) <= len(terms) / 100


def test_merged_partial_sketches_match_full_sketch(spark, odd_dir):
    docs = inputs.labelled_docs(spark, odd_dir)
    partials = (
        sketches.build_count_sketches(docs.where(f"doc_id {op} 40"))
        for op in ("<", ">=")
    )
    expected = collect_rows(sketches.build_count_sketches(docs))
    assert_rows_equal(add_counts(*partials, ["label", "cell"]), expected)


def test_approx_margin_quantiles_match_exact_percentiles(spark, odd_dir):
    data = ReferenceDataset(odd_dir)
    model = ReferenceModel(data.labelled)
    margins = defaultdict(list)
    for text in data.incoming.values():
        scores = model.scores(plain.split_lines(text))
        first, second, *_ = plain.rank_labels(scores)
        margins[first].append(scores[first] - scores[second])
    rows = collect_rows(classification.approx_margin_quantiles(spark, odd_dir))
    assert len(rows) == 5 * len(margins)
    for predicted, pct, n_docs, margin in rows:
        assert n_docs == len(margins[predicted])
        exact = np.percentile(margins[predicted], pct, method="inverted_cdf")
        assert margin == pytest.approx(exact)


def test_fitted_temperature_minimizes_log_loss(spark, data_dir):
    data = ReferenceDataset(data_dir)
    model = ReferenceModel(data.train)
    scored = [
        (c, model.scores(plain.words(text)))
        for c, text in data.test
        if c in model.counts
    ]
    logits = np.array([list(scores.values()) for _, scores in scored])
    target_logits = np.array([scores[label] for label, scores in scored])

    def loss(factor: float) -> float:
        return np.mean(
            np.logaddexp.reduce(factor * logits, axis=1) - factor * target_logits
        )

    (row,) = evaluation.fit_score_temperature(spark, data_dir).collect()
    assert row.n_docs == len(scored)
    assert (row.loss_before, row.loss_after) == pytest.approx(
        (loss(1), loss(row.factor))
    )
    assert row.loss_after <= min(map(loss, np.geomspace(0.001, 10, 20_000))) + 1e-7


def test_bootstrap_intervals_match_row_resampling(spark):
    rng = np.random.default_rng(3)
    labels = rng.choice(3, 300, p=[0.8, 0.19, 0.01])
    is_correct = rng.random(300) < 0.7
    rows = [
        ("m", str(c), str(c) if correct else "other")
        for c, correct in zip(labels, is_correct)
    ]
    rows.append(("perfect", "a", "a"))
    prediction_log = spark.createDataFrame(rows, ["model_name", "label", "predicted"])

    def compute_metrics(indices: np.ndarray) -> tuple[float, float]:
        recalls = [
            is_correct[indices][labels[indices] == c].mean()
            for c in set(labels[indices])
        ]
        return is_correct[indices].mean(), np.mean(recalls)

    replicates = [compute_metrics(rng.integers(300, size=300)) for _ in range(8000)]
    expected = zip(
        compute_metrics(np.arange(300)), *np.percentile(replicates, [2.5, 97.5], axis=0)
    )
    result = sorted(collect_rows(bootstrap_intervals(prediction_log)))
    for row, (estimate, low, high) in zip(result, expected):
        assert row[2:4] == pytest.approx((300, estimate))
        assert row[4:] == pytest.approx((low, high), abs=0.05 * (high - low))
    assert [row[3:] for row in result[2:]] == [(1, 1, 1)] * 2
    assert (
        sorted(collect_rows(bootstrap_intervals(prediction_log.repartition(3))))
        == result
    )


def test_bootstrap_intervals_contain_accuracy_of_each_logged_model(
    spark, odd_dir, odd_rows
):
    hits_by_model = defaultdict(list)
    for _, name, label, predicted in {row[:4] for row in odd_rows["prediction_log"]}:
        if label is not None and predicted is not None:
            hits_by_model[name].append(label == predicted)
    result = monitoring.bootstrap_metric_intervals(spark, odd_dir).where(
        "metric = 'accuracy' AND estimate BETWEEN low AND high"
    )
    expected = [
        (name, len(hits), sum(hits) / len(hits)) for name, hits in hits_by_model.items()
    ]
    assert_rows_equal(result.select("model_name", "n_docs", "estimate"), expected)


def test_semi_supervised_training_matches_reference(spark, odd_dir):
    data = ReferenceDataset(odd_dir)
    texts = [*data.incoming.values(), *(text for _, text in data.labelled)]
    vocab_size = len({word for text in texts for word in plain.words(text)})
    model = supervised_model = ReferenceModel(data.labelled)
    for _ in range(5):
        posteriors = {
            doc_id: plain.softmax(model.scores(plain.words(text), vocab_size))
            for doc_id, text in data.incoming.items()
        }
        model = deepcopy(supervised_model)
        for doc_id, class_probs in posteriors.items():
            for label, prob in class_probs.items():
                model.add(label, data.incoming[doc_id], prob)
    expected = [
        (i, plain.rank_labels(p)[0], max(p.values())) for i, p in posteriors.items()
    ]
    assert_rows_equal(unlabelled.semi_supervised_training(spark, odd_dir), expected)


def test_self_training_matches_reference(spark, data_dir):
    data = ReferenceDataset(data_dir)
    model = ReferenceModel(data.labelled)
    unlabelled_docs = dict(data.incoming)
    expected = {}
    for iteration in range(1, 6):
        scored = {
            i: model.scores(plain.words(text)) for i, text in unlabelled_docs.items()
        }
        for doc_id, scores in scored.items():
            first, second, *_ = plain.rank_labels(scores)
            is_confident = scores[first] - scores[second] >= 10
            expected[doc_id] = (doc_id, iteration if is_confident else None, first)
            if is_confident:
                model.add(first, unlabelled_docs.pop(doc_id))
    assert_rows_equal(unlabelled.self_training(spark, data_dir), expected.values())


def test_estimated_class_shares_match_reference(spark, odd_dir):
    data = ReferenceDataset(odd_dir)
    model = ReferenceModel(data.labelled)
    doc_probs = [
        plain.softmax(model.log_likelihoods(plain.split_lines(t)))
        for t in data.incoming.values()
    ]
    likelihoods = np.array([list(probs.values()) for probs in doc_probs])
    shares = np.ones(len(model.counts))
    for _ in range(2000):
        posteriors = likelihoods * shares / (likelihoods @ shares)[:, None]
        shares = (posteriors.sum(axis=0) + 1) / sum(posteriors.shape)
    n_train = sum(model.n_docs[label] for label in model.counts)
    expected = [
        (c, model.n_docs[c] / n_train, s) for c, s in zip(model.counts, shares.tolist())
    ]
    assert_rows_equal(
        unlabelled.estimate_incoming_class_shares(spark, odd_dir), expected, 1e-8
    )
