import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    table,
    with_conflicting_columns,
)
from wordprior.llm.chains import forward_backward
from wordprior.llm.language_id import fit_language_model, identify_languages

# Synthetic languages with one syllable in common.
SYLLABLES = {
    "aa": ["ka", "ki", "lo", "mu", "ta"],
    "bb": ["sch", "ür", "ei", "ng", "ta"],
    "cc": ["eau", "qué", "ou", "ré", "ta"],
}
LABELLED_SCHEMA = "text string, lang string"


def generate_language_text(lang, n_words, seed):
    rng = random.Random(seed)
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (generate_language_text(lang, 40, seed), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return table(
        spark,
        [*rows, *rows[:5], (None, "dd"), ("12", "dd"), ("kaki", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(corpus, sample_docs=60)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), lengths.cumsum()):
        paths = [
            np.array(path, int) for path in product(range(3), repeat=len(positions))
        ]
        weights = np.exp(
            [
                scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    for actual, expected in zip(
        forward_backward(scores, transitions, lengths), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (generate_language_text(lang, 6, seed).upper(), lang)
        for lang in SYLLABLES
        for seed in range(100, 200)
    ]
    predictions = identify_languages(
        table(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert model.languages == list(SYLLABLES)
    assert (
        sum(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions)
        >= 297
    )


def test_locates_language_switches_and_labels_ambiguous_words_from_context(
    spark, model
):
    first = "Schür eing ta ta üreisch ngür"
    second = "quéou réeau ta ouré eauqué réou ouqué"
    docs = table(spark, [(0, "éé"), (1, f"{first}. {second}!")])
    row = identify_languages(docs, model).where("doc_id = 1").first()
    assert [(row.text[s.start : s.end], s.lang) for s in row.segments] == [
        (first, "bb"),
        (second, "cc"),
    ]
    assert row.lang_pred == "cc" and row.score == pytest.approx(7 / 13, abs=0.05)


def test_scores_long_text_without_truncation(spark, model):
    docs = table(
        spark,
        [
            (
                1,
                f"{generate_language_text('aa', 30_000, 0)} {generate_language_text('bb', 50_000, 0)} {'z' * 10**6}",
            )
        ],
    )
    row = identify_languages(docs, model).first()
    assert row.lang_pred == "bb" and row.score == pytest.approx(5 / 8, abs=0.02)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, "12 €… \U0001f600"]]
    for row in identify_languages(table(spark, rows), model).collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES
        else:
            assert (row.lang_pred, row.score, row.segments) == ("und", 0.0, [])


def test_model_is_independent_of_partitioning(corpus, model):
    refitted_model = fit_language_model(
        with_conflicting_columns(corpus.repartition(5), "draw", "passage"),
        sample_docs=60,
    )
    np.testing.assert_array_equal(refitted_model.feature_weights, model.feature_weights)


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0.0)), ([("ka", "aa")], ("aa", 1.0))]
)
def test_handles_models_with_zero_or_one_language(spark, rows, answer):
    model = fit_language_model(table(spark, rows, LABELLED_SCHEMA))
    predictions = identify_languages(
        with_conflicting_columns(table(spark, [(1, "lo mu")]), "score", "other"), model
    )
    assert_rows_equal(predictions.select("lang_pred", "score"), [answer])
    assert_columns_unchanged(predictions, "other")
    assert identify_languages(table(spark, []), model).count() == 0
