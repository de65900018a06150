import math

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from wordprior.cli import main
from wordprior.errors import MissingOutputError, UnusableModelError
from wordprior.operators import coarsening, triage
from wordprior.operators.model import SERVING_SETTINGS, fit
from wordprior.operators.scoring import predict
from wordprior.plans import refinement, tables
from wordprior.sources.models import load_model, save_model, write_model_update
from wordprior.sources.outputs import OutputFolder, read_output

LN_2 = math.log(2)


def documents(spark, rows):
    numbered = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        numbered, "doc_id long, label string, text string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where each line token in a class's vocabulary adds ln 2 to its margin."""
    return fit(documents(spark, [("a", "x"), ("b", "y"), ("c", "z")]), SERVING_SETTINGS)


def test_classes_merge_transitively_when_confusion_rate_meets_threshold(spark):
    confusion_matrix = {
        ("d", "d"): 9,
        ("d", "c"): 1,
        ("c", "c"): 9,
        ("c", "a"): 1,
        ("e", "e"): 10,
        ("e", "d"): 1,
        ("unknown", "b"): 5,
        (None, "b"): 5,
    }
    rows = [pair for pair, n in confusion_matrix.items() for _ in range(n)]
    classes = spark.createDataFrame(list(zip("abcde")), ["label"])
    pairs = coarsening.find_confused_pairs(
        spark.createDataFrame(rows, ["label", "predicted"]), classes
    )
    assert_rows_equal(coarsening.merged_labels(classes, pairs), zip("abcde", "abaae"))


def test_merged_model_matches_retraining_on_merged_labels(spark, tmp_path):
    rows = [
        ("a", "x w"),
        ("b", "y w w"),
        ("c", "z"),
        ("d", None),
        ("b", "x x"),
        ("c", "z"),
    ]
    docs = documents(spark, rows).withColumn("is_test", col("doc_id") >= 4)
    model_dir = tmp_path / "model"
    merged_dir = tmp_path / "merged"
    save_model(fit(docs), model_dir)
    assert_rows_equal(
        refinement.merge_confused_classes(model_dir, docs.where("is_test"), merged_dir),
        [
            ("a", "a", 2, 5, 3),
            ("b", "a", 2, 5, 3),
            ("c", "c", 1, 1, 1),
            ("d", "d", 1, 0, 0),
        ],
    )
    merged = load_model(spark, merged_dir)
    retrained = fit(docs.replace("b", "a", "label"))
    for table in ("classes", "term_counts", "split"):
        assert_rows_equal(getattr(merged, table), getattr(retrained, table).collect())
    assert_rows_equal(
        read_output(spark, merged_dir, "merged_labels"), zip("abcd", "aacd")
    )
    predictions = tables.classify_documents(merged_dir, docs, tmp_path / "out")
    assert_rows_equal(predictions, predict(docs, retrained).collect())

    with pytest.raises(ValueError, match="folder of its own"):
        refinement.merge_confused_classes(model_dir, docs, f"{model_dir}/")
    assert OutputFolder(spark, model_dir).current().number == 1


def test_threshold_is_lowest_margin_meeting_target_when_precision_is_non_monotonic(
    spark, model
):
    predicted_a = [
        ("b", "x\nx\nx"),
        *[("a", "x\nx")] * 19,
        ("a", "x"),
        ("b", "x"),
        (None, "x\nx"),
    ]
    test_docs = documents(spark, [*predicted_a, ("a", "y"), ("b", "y")])
    assert_rows_equal(triage.acceptance_thresholds(test_docs, model), [("a", 2 * LN_2)])


def test_triage_accepts_or_queues_documents_and_rerun_overwrites_outputs(
    spark, model, tmp_path
):
    model_dir = str(tmp_path / "model")
    out = str(tmp_path / "out")
    refinement.save_with_thresholds(
        model, documents(spark, [("a", "x\nx"), ("b", "x")]), model_dir
    )
    docs = documents(spark, [(None, text) for text in ("x\nx", "x", "y\ny\ny", None)])
    refinement.triage_documents(model_dir, docs.union(docs), out)
    assert_rows_equal(
        read_output(spark, out, "accepted"), [(0, "a", 2 * LN_2, 2 * LN_2, True)]
    )
    assert_rows_equal(
        read_output(spark, out, "review_queue").drop("is_accepted"),
        [(1, "a", LN_2, 2 * LN_2), (2, "b", 3 * LN_2, None), (3, "a", 0.0, 2 * LN_2)],
    )

    docs.limit(0).write.parquet(str(tmp_path / "none"))
    assert main(["triage", model_dir, str(tmp_path / "none"), out]) == 0
    assert all(
        read_output(spark, out, name).isEmpty() for name in ("accepted", "review_queue")
    )


def test_model_update_invalidates_thresholds(spark, model, tmp_path):
    docs = documents(spark, [("a", "x")])
    folder = OutputFolder(spark, tmp_path)
    refinement.save_with_thresholds(model, docs.limit(0), tmp_path)
    previous = folder.current()
    with folder.publish() as version:
        write_model_update(previous, version, docs)
    with pytest.raises(MissingOutputError, match="thresholds"):
        refinement.triage_documents(tmp_path, docs, tmp_path / "out")


def test_refinement_rejects_model_with_empty_vocabulary(spark, tmp_path):
    docs = documents(spark, [("a", " "), ("b", None)])
    empty_model = save_model(fit(docs, SERVING_SETTINGS), tmp_path / "model")
    with pytest.raises(UnusableModelError):
        refinement.merge_confused_classes(tmp_path / "model", docs, tmp_path / "out")
    with pytest.raises(UnusableModelError):
        refinement.save_with_thresholds(empty_model, docs, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_cli_refinement_commands_apply_percent_option(spark, model, tmp_path):
    model_dir, holdout_dir, out = (
        str(tmp_path / name) for name in ("model", "held_out", "out")
    )
    save_model(model, model_dir)
    documents(spark, [("a", "x"), ("b", "x")]).write.parquet(holdout_dir)
    assert (
        main(["learn-thresholds", model_dir, holdout_dir, out, "--percent", "50"]) == 0
    )
    assert_rows_equal(read_output(spark, out, "thresholds"), [("a", LN_2)])
    assert main(["merge-classes", model_dir, holdout_dir, out, "--percent", "51"]) == 0
    assert_rows_equal(read_output(spark, out, "merged_labels"), zip("abc", "abc"))
