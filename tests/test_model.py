import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import translate

from tests import plain
from tests.compare import assert_rows_equal, collect_rows
from wordprior import Settings, evaluate, fit, predict, score_documents
from wordprior.errors import UnusableModelError
from wordprior.operators import scoring
from wordprior.operators.model import update_counts
from wordprior.operators.validation import compare_counting_modes

NAN = float("nan")
WITHOUT_HOLDOUT = Settings(test_fraction=0)
CLASSES = ["fruit", "metal", "sky"]

CORPUS = [
    ("f1", "fruit", "apple apple pear", False),
    ("f2", "fruit", "apple plum fig", False),
    ("f3", "fruit", "pear red", False),
    ("m1", "metal", "iron tin iron", False),
    ("m2", "metal", "iron red", False),
    ("s1", "sky", "blue", False),
    ("f4", "fruit", "apple apple pear", True),
    ("f5", "fruit", "kiwi kiwi kiwi", True),
    ("m3", "metal", "iron iron iron", True),
    ("m4", "metal", "tin red", True),
    ("s2", "sky", "blue blue", True),
]

# Hand-computed exp(score) for each class, keyed by count scope and vocabulary.
LIKELIHOODS = {
    ("all", "class"): {
        "f4": (1 / 125, 1 / 6591, 1 / 288),
        "f5": (4 / 1125, 1 / 6591, 1 / 288),
        "m3": (1 / 18000, 343 / 6591, 1 / 288),
        "m4": (1 / 450, 3 / 169, 1 / 72),
        "s2": (1 / 900, 1 / 507, 2 / 9),
    },
    ("train", "class"): {
        "f4": (64 / 6591, 1 / 1536, 1 / 36),
        "f5": (4 / 19773, 1 / 1536, 1 / 36),
        "m3": (4 / 19773, 1 / 24, 1 / 36),
        "m4": (8 / 1521, 1 / 48, 1 / 18),
        "s2": (4 / 1521, 1 / 192, 2 / 9),
    },
    ("train", "global"): {
        "f4": (1 / 192, 1 / 6591, 2 / 6561),
        "f5": (1 / 9216, 1 / 6591, 2 / 6561),
        "m3": (1 / 9216, 64 / 6591, 2 / 6561),
        "m4": (1 / 288, 4 / 507, 2 / 729),
        "s2": (1 / 576, 1 / 507, 8 / 729),
    },
}


def create_split_docs(spark, rows=CORPUS):
    """Create a documents DataFrame with one word per line, so that both tokenizers agree."""
    docs = spark.createDataFrame(
        rows, "doc_id string, label string, text string, is_test boolean"
    )
    return docs.withColumn("text", translate("text", " ", "\n"))


def labelled(spark, *pairs):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "doc_id long, label string, text string")


@pytest.mark.parametrize(
    "settings",
    [
        Settings("all", "class", "line"),
        Settings("train", "class"),
        Settings("train", "global"),
    ],
    ids=lambda settings: f"{settings.count_scope}-{settings.vocabulary}",
)
def test_scores_match_hand_computed_values(spark, settings):
    docs = create_split_docs(spark)
    expected = [
        (doc_id, label, math.log(value))
        for doc_id, values in LIKELIHOODS[
            settings.count_scope, settings.vocabulary
        ].items()
        for label, value in zip(CLASSES, values)
    ]
    assert_rows_equal(
        score_documents(docs.where("is_test"), fit(docs, settings)), expected
    )


def test_evaluate_propagates_nan_when_class_is_never_predicted(spark):
    docs = create_split_docs(spark)
    assert_rows_equal(
        evaluate(docs, fit(docs)),
        [
            ("class", "fruit", 0, 0, 2, 3, NAN, 0.0, None),
            ("class", "metal", 1, 0, 1, 3, 1.0, 0.5, None),
            ("class", "sky", 1, 3, 0, 1, 0.25, 1.0, None),
            ("macro", None, None, None, None, None, NAN, 0.5, NAN),
            ("micro", None, 2, 3, 3, 7, 0.4, 0.4, 0.4),
        ],
    )


def test_evaluate_raises_on_missing_test_document(spark):
    docs = create_split_docs(spark)
    with pytest.raises(PySparkException, match="missing: f4"):
        evaluate(docs.where("doc_id != 'f4'"), fit(docs))


@pytest.mark.parametrize(
    ("vocabulary", "winner", "likelihood"),
    [("class", "other", 1 / 729), ("global", "china", 9 / 33614)],
)
def test_smoothing_vocabulary_can_change_prediction(
    spark, vocabulary, winner, likelihood
):
    china = ["Chinese Beijing Chinese", "Chinese Chinese Shanghai", "Chinese Macao"]
    docs = labelled(
        spark, *(("china", text) for text in china), ("other", "Tokyo Japan Chinese")
    )
    model = fit(docs, Settings(vocabulary=vocabulary, test_fraction=0))
    test_docs = labelled(spark, (None, "Chinese Chinese Chinese Tokyo Japan"))
    assert_rows_equal(predict(test_docs, model), [(0, winner, math.log(likelihood))])


def test_global_smoothing_matches_textbook_formula(spark):
    docs = create_split_docs(spark)
    train = [row[1:3] for row in CORPUS if not row[3]]
    model = plain.ReferenceModel(train)
    vocab_size = len({word for _, text in train for word in plain.words(text)})
    expected = [
        (doc_id, *pair)
        for doc_id, _, text, _ in CORPUS
        for pair in model.scores(plain.words(text), vocab_size).items()
    ]
    assert_rows_equal(
        score_documents(docs, fit(docs, Settings(vocabulary="global"))), expected
    )


def test_ties_resolve_to_smallest_label_despite_rounding_error(spark):
    # Each class gives "x y" the likelihood 18 / 22^2, but as a different product.
    docs = labelled(
        spark,
        ("b", "x " * 1 + "y " * 8 + "z " * 10),
        ("a", "x " * 17 + "z w"),
        ("c", "x " * 2 + "y " * 5 + "z " * 12),
    )
    test_docs = labelled(spark, *((None, "x y " * n) for n in range(40)))
    assert {
        r.predicted for r in predict(test_docs, fit(docs, WITHOUT_HOLDOUT)).collect()
    } == {"a"}


def test_class_without_tokens_has_prior_but_is_never_predicted(spark):
    docs = labelled(
        spark, ("a", "x"), ("blank", " \n"), ("blank", None), (None, "ignored")
    )
    model = fit(docs, WITHOUT_HOLDOUT)
    assert_rows_equal(
        model.classes,
        [("a", 1, 0, math.log(2 / 5), 1, 1), ("blank", 2, 0, math.log(3 / 5), 0, 0)],
    )
    assert_rows_equal(
        predict(labelled(spark, (None, None)), model), [(0, "a", math.log(2 / 5))]
    )


def test_single_class_model_has_no_runner_up(spark):
    docs = labelled(spark, ("a", "x"))
    model = fit(docs, WITHOUT_HOLDOUT)
    assert_rows_equal(scoring.top_classes(docs, model), [(0, 1, "a", 1.0)])
    assert scoring.explain_predictions(docs, model).isEmpty()
    assert scoring.select_uncertain_documents(docs, model).isEmpty()


def test_model_with_empty_vocabulary_predicts_null(spark):
    docs = labelled(spark, ("a", ""))
    model = fit(docs, WITHOUT_HOLDOUT)
    assert_rows_equal(predict(docs, model), [(0, None, None)])
    with pytest.raises(UnusableModelError):
        model.require_words()


def test_priors_exclude_holdout_documents(spark):
    rows = [("1", "a", "x", False), ("2", "a", "x", False), ("3", "b", "y", False)]
    rows += [(f"test {i}", "b", "", True) for i in range(3)]
    result = compare_counting_modes(create_split_docs(spark, rows)).collect()
    assert [row.n_correct for row in result] == [0] * 8


def test_incremental_update_matches_full_retrain(spark):
    retained = [("a", "x y"), ("b", "")]
    removed = [("a", "y z"), ("c", "w")]
    added = [("d", "x")]
    model = fit(labelled(spark, *retained, *removed), WITHOUT_HOLDOUT)
    updated = update_counts(
        model, added=labelled(spark, *added), removed=labelled(spark, *removed)
    )
    retrained = fit(labelled(spark, *retained, *added), WITHOUT_HOLDOUT)
    assert_rows_equal(updated.classes, collect_rows(retrained.classes))
    assert_rows_equal(updated.term_counts, collect_rows(retrained.term_counts))


def test_incremental_update_rejects_model_with_holdout(spark):
    docs = create_split_docs(spark)
    with pytest.raises(UnusableModelError):
        update_counts(fit(docs), added=docs)


@pytest.mark.parametrize(
    "wrong",
    [
        {"count_scope": "test"},
        {"features": "x"},
        {"smoothing": 0},
        {"test_fraction": 2},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
