"""Tests for classifiers and clustering, evaluated against held-out or ground-truth labels."""

import math
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests import plain
from tests.compare import assert_rows_equal, collect_rows
from wordprior import Settings, fit
from wordprior.errors import NotConvergedError
from wordprior.functions.text import HASH_BUCKETS, words
from wordprior.operators import learners
from wordprior.operators.changes import label_from_reviews
from wordprior.operators.word_space import WordSpace
from wordprior.queries import unlabelled, variants
from wordprior.queries.inputs import incoming_docs
from wordprior.runtime import get_checkpoint_dir
from wordprior.sources.tables import read_table

SPLIT_SCHEMA = "doc_id long, label string, text string, is_test boolean"


@pytest.mark.parametrize(
    "report", [variants.hashed_word_classifier, variants.linear_rival_classifier]
)
def test_holdout_accuracy_is_comparable_to_baseline(spark, data_dir, report):
    data = plain.ReferenceDataset(data_dir)
    model = plain.ReferenceModel(data.train)
    baseline = sum(
        model.predict(plain.words(text)) == label for label, text in data.test
    )
    rows = collect_rows(report(spark, data_dir))
    assert len(rows) == len(data.test)
    assert {predicted for *_, predicted in rows} <= set(model.n_docs)
    n_correct = sum(label == predicted for _, label, predicted in rows)
    assert n_correct >= baseline - math.sqrt(len(rows))


def test_feature_hashing_bounds_vocabulary_and_stores_no_raw_tokens(spark):
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "'a' AS label", "'word' || id AS text"
    )
    model = fit(docs, Settings(features="hashed", test_fraction=0))
    assert model.class_rows[0].total_tokens == 200_000
    assert model.class_rows[0].vocab_size <= HASH_BUCKETS
    assert model.term_counts.where("token LIKE 'word%'").isEmpty()


@pytest.mark.parametrize(
    "train",
    [[("b", "x"), ("b", "y")], [("a", ""), ("b", None), ("b", " ")]],
    ids=["one", "blank"],
)
def test_least_squares_predicts_majority_class_on_degenerate_training_data(
    spark, train
):
    rows = [(i, *pair, False) for i, pair in enumerate(train)] + [(9, "new", "x", True)]
    docs = spark.createDataFrame(rows, SPLIT_SCHEMA)
    assert_rows_equal(learners.predict_by_least_squares(docs), [(9, "new", "b")])


def test_least_squares_separates_two_classes_after_naive_bayes_fit(spark):
    rows = [(i, "ab"[i % 2], "xy"[i % 2], i < 2) for i in range(8)]
    docs = spark.createDataFrame(rows, SPLIT_SCHEMA)
    fit(docs)
    assert_rows_equal(
        learners.predict_by_least_squares(docs), [(0, "a", "a"), (1, "b", "b")]
    )


def test_least_squares_predicts_minority_class_under_class_imbalance(spark):
    pairs = [
        (label, f"w{n}") for n in range(20) for label in [str(n)] * 3 + ["hot"] * 2
    ]
    rows = [(i, *pair, False) for i, pair in enumerate(pairs)] + [(-1, "7", "w7", True)]
    docs = spark.createDataFrame(rows, SPLIT_SCHEMA)
    assert_rows_equal(learners.predict_by_least_squares(docs), [(-1, "7", "7")])


def test_clustering_recovers_topics_and_preserves_all_documents(spark):
    rng = random.Random(0)
    topics = [[f"{topic}{i}" for i in range(12)] for topic in ("sea", "ore", "bee")]
    rows = [(i, " ".join(["the", *rng.sample(topics[i % 3], 7)])) for i in range(90)]
    rows += [(-1, None), (-2, "unique"), (-3, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    result = learners.cluster_documents(docs, n_clusters=3).collect()
    assert sorted(row.doc_id for row in result) == list(range(-3, 90))
    assert {row.doc_id for row in result if row.cluster == learners.UNCLUSTERED} == {
        -1,
        -3,
    }
    assert Counter(row.cluster for row in result if row.doc_id >= 0) == {
        0: 30,
        1: 30,
        2: 30,
    }
    sizes = Counter(row.cluster for row in result)
    for row in result:
        assert row.cluster_size == sizes[row.cluster]
        if row.doc_id >= 0:
            assert set(row.top_words.split()) <= set(topics[row.doc_id % 3])


def test_rare_words_are_retained_in_large_vocabulary(spark):
    common_text = " ".join(f"common{n}" for n in range(20_000))
    pairs = [(label, common_text) for label in "aabb"]
    pairs += [("ab"[n % 2], f"rare{n}") for n in range(100)] * 2
    rows = [(i, *pair, i >= len(pairs) - 100) for i, pair in enumerate(pairs)]
    docs = spark.createDataFrame(rows, SPLIT_SCHEMA)
    assert (
        learners.predict_by_least_squares(docs).where("label = predicted").count()
        == 100
    )
    clusters = dict(
        collect_rows(learners.cluster_documents(docs, 5).select("doc_id", "cluster"))
    )
    assert set(clusters.values()) == set(range(5))
    assert all(clusters[i] == clusters[i + 100] for i in range(4, 104))


def test_least_squares_raises_when_not_converged(spark):
    rows = [(i, "abc"[i % 3], f"x{i % 2} y{i % 5} z{i % 3}", False) for i in range(20)]
    with pytest.raises(NotConvergedError):
        learners.predict_by_least_squares(
            spark.createDataFrame(rows, SPLIT_SCHEMA), tolerance=1e-9, max_iterations=1
        )


def test_retained_checkpoints_do_not_grow_with_iterations(spark):
    rows = [(i, "abc"[i % 3], f"x{i % 2} y{i % 5} z{i % 7}", False) for i in range(40)]
    docs = spark.createDataFrame(rows, SPLIT_SCHEMA)
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)

    def count_retained_checkpoints(n_iterations):
        before = set(checkpoint_dir.iterdir())
        with pytest.raises(NotConvergedError):
            learners.predict_by_least_squares(
                docs, tolerance=0, max_iterations=n_iterations
            )
        return len(set(checkpoint_dir.iterdir()) - before)

    assert count_retained_checkpoints(4) <= count_retained_checkpoints(0) <= 4


def test_blockwise_ridge_weights_match_closed_form_solution(spark, monkeypatch):
    monkeypatch.setattr("wordprior.operators.word_blocks.BLOCK_BYTES", 700)
    has_term = np.random.default_rng(0).random((30, 6)) < [1, 0.7, 0.5, 0.3, 0.2, 0.1]
    rows = [
        (i, " ".join(map(str, np.flatnonzero(mask))), i % 3)
        for i, mask in enumerate(has_term)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    space = WordSpace.of(docs.withColumn("importance", lit(1.0)), words())
    result = (
        learners._solve_ridge(space, 3, 0.5, 1e-9, 10).rows.orderBy("token").collect()
    )

    idf = 1 + np.log(len(has_term) / has_term.sum(axis=0))
    vectors = has_term * idf / np.linalg.norm(has_term * idf, axis=1, keepdims=True)
    targets = np.eye(3)[np.arange(len(has_term)) % 3]
    exact = np.linalg.solve(vectors.T @ vectors + 0.5 * np.eye(6), vectors.T @ targets)
    np.testing.assert_allclose(
        [row.weights for row in result], exact * idf[:, None], atol=1e-8
    )


def test_clusters_match_review_labels_regardless_of_partitioning(spark, sample_dir):
    result = unlabelled.cluster_unlabelled_documents(spark, sample_dir)
    repartitioned = learners.cluster_documents(
        incoming_docs(spark, sample_dir).repartition(3)
    )
    assert_rows_equal(repartitioned, collect_rows(result))
    reviewed = label_from_reviews(result, read_table(spark, sample_dir, "doc_reviews"))
    contingency = Counter(collect_rows(reviewed.select("cluster", "label")))
    majority_counts = {
        cluster: n for (cluster, _), n in reversed(contingency.most_common())
    }
    assert sum(majority_counts.values()) >= 0.7 * contingency.total()
