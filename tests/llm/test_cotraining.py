import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    generate_text,
    table,
    with_conflicting_columns,
)
from wordprior.llm.cotraining import (
    LogisticModel,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)

DOCS_SCHEMA = "doc_id long, text string, source string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def document(number):
    """Build a synthetic row. Every third is spam from one source; only unlabelled spam is uppercase."""
    text = generate_text(number, 40 + number % 50)
    if number % 3:
        return number, text, "library", "en"
    is_uppercase = number % 2 and number >= 60
    return (
        number,
        text.upper() if is_uppercase else text.replace("x", "#"),
        "farm",
        "en",
    )


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, map(document, range(600)), DOCS_SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return table(spark, [(i, int(i % 3 > 0)) for i in range(60)], LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_quality_model(docs, labels, picks_per_round=150)


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(len(features)) < 1 / (1 + np.exp(-(features @ [2, -1] + 0.5)))
    np.testing.assert_allclose(
        LogisticModel.fit(features, labels).weights, [2, -1, 0.5], atol=0.08
    )


def test_classifies_unlabelled_documents_correctly(docs, model):
    assert_rows_equal(
        filter_by_quality(docs, model), [document(i) for i in range(600) if i % 3]
    )


def test_content_view_learns_spam_from_page_view_pseudo_labels(
    spark, docs, labels, model
):
    uppercase_docs = table(
        spark, [(1, generate_text(999, 60).upper(), "elsewhere", "en")], DOCS_SCHEMA
    )
    baseline_model = fit_quality_model(docs, labels, rounds=0)
    assert baseline_model.n_pseudo_labels == 0 < model.n_pseudo_labels
    baseline_score, cotrained_score = (
        score_quality(uppercase_docs, m).first().content_score
        for m in (baseline_model, model)
    )
    assert cotrained_score < 0.5 < baseline_score


def test_model_is_independent_of_partitioning_and_duplicates(docs, labels, model):
    refitted_model = fit_quality_model(
        docs.union(docs).repartition(5), labels.union(labels), picks_per_round=150
    )
    assert_rows_equal(
        score_quality(docs, refitted_model), collect_rows(score_quality(docs, model))
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 100_000)]
    rows = [(i % 3 or None, text, None, None) for i, text in enumerate(texts)]
    column_names = "hashes", "content", "quality_score", "label"
    edge_case_docs = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), *column_names
    )
    noisy_labels = table(
        spark, [(1, 1), (1, 0), (2, None), (2, 1), (None, 0), (77, 0)], LABELS_SCHEMA
    )
    for fitted_model in (model, fit_quality_model(edge_case_docs, noisy_labels)):
        scores = [
            row.quality_score
            for row in score_quality(edge_case_docs, fitted_model).collect()
        ]
        assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert (
        filter_by_quality(edge_case_docs, fitted_model).columns
        == edge_case_docs.columns
    )
    assert_columns_unchanged(
        filter_by_quality(edge_case_docs, fitted_model), *column_names
    )


def test_model_trained_without_labels_or_documents_rejects_nothing(spark, docs, labels):
    for model in (
        fit_quality_model(docs, table(spark, [], LABELS_SCHEMA)),
        fit_quality_model(docs.limit(0), labels),
    ):
        assert_rows_equal(
            score_quality(docs, model).select("quality_score").distinct(), [(0.5,)]
        )
    assert filter_by_quality(table(spark, [], DOCS_SCHEMA), model).count() == 0
