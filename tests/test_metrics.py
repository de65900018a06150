from tests.compare import assert_rows_equal
from wordprior.operators import metrics

NAN = float("nan")
LABEL_PAIRS = ["aa", "aa", "aa", "ab", "bb", "bb", "ba", "cc", "ca", "cb"]


def build_confusion_counts(spark, classes, pairs=LABEL_PAIRS):
    predictions = spark.createDataFrame(
        map(tuple, pairs), "label string, predicted string"
    )
    known_classes = spark.createDataFrame(zip(classes), "label string")
    return metrics.confusion_counts(predictions, known_classes)


def test_per_class_confusion_counts_precision_and_recall(spark):
    assert_rows_equal(
        metrics.class_precision_recall(build_confusion_counts(spark, "abc")),
        [
            ("a", 3, 2, 1, 4, 3 / 5, 3 / 4),
            ("b", 2, 2, 1, 5, 1 / 2, 2 / 3),
            ("c", 1, 0, 2, 7, 1.0, 1 / 3),
        ],
    )


def test_f1_is_computed_from_averaged_precision_and_recall(spark):
    counts = build_confusion_counts(spark, "abc")
    assert_rows_equal(metrics.macro_metrics(counts), [(7 / 10, 7 / 12, 7 / 11)])
    assert_rows_equal(metrics.pooled_confusion(counts), [(6, 4, 4, 16)])
    assert_rows_equal(metrics.micro_metrics(counts), [(0.6, 0.6, 0.6)])


def test_empty_class_yields_nan_for_macro_metrics_only(spark):
    counts = build_confusion_counts(spark, "abcd")
    assert_rows_equal(counts.where("label = 'd'"), [("d", 0, 0, 0, 10)])
    assert_rows_equal(metrics.macro_metrics(counts), [(NAN, NAN, NAN)])
    assert_rows_equal(metrics.micro_metrics(counts), [(0.6, 0.6, 0.6)])


def test_confusion_counts_include_unknown_classes_and_null_predictions(spark):
    counts = build_confusion_counts(spark, "a", [("a", None), ("z", "a"), ("z", "z")])
    assert_rows_equal(counts, [("a", 0, 1, 1, 1)])
    assert_rows_equal(metrics.micro_metrics(counts), [(0.0, 0.0, NAN)])
