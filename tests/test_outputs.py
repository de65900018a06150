from pathlib import Path

import pytest

from tests.compare import assert_rows_equal, collect_rows
from wordprior import (
    Settings,
    fit,
    load_model,
    read_output,
    save_model,
    score_documents,
)
from wordprior.errors import MissingOutputError, UnusableModelError
from wordprior.plans import tables
from wordprior.sources import outputs
from wordprior.sources.outputs import OutputFolder


@pytest.fixture
def docs(spark):
    rows = [(1, "01", "x y"), (2, "1", "y\nz z"), (3, "1", None)]
    return spark.createDataFrame(rows, "doc_id long, label string, text string")


def test_interrupted_run_preserves_previous_output_and_rerun_replaces_it(
    spark, tmp_path
):
    folder = OutputFolder(spark, tmp_path)
    with folder.publish() as version:
        version.write("numbers", spark.range(3))
        version.write("leftover", spark.range(1))
    with pytest.raises(InterruptedError), folder.publish() as version:
        version.write("numbers", spark.range(9))
        raise InterruptedError
    assert read_output(spark, tmp_path, "numbers").count() == 3

    with folder.publish() as version:
        version.write("numbers", spark.range(1))
    assert read_output(spark, tmp_path, "numbers").count() == 1
    assert not folder.current().has("leftover")


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with OutputFolder(spark, tmp_path).publish():
        pass
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    with pytest.raises(FileExistsError), folder.publish(by="slow"), folder.publish(
        by="quick"
    ):
        pass
    assert folder.current().notes == {"by": "quick"}


def test_append_compacts_table_to_stay_within_max_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_PARTS", 3)
    folder = OutputFolder(spark, tmp_path)
    for i in range(8):
        previous = folder.latest()
        with folder.publish() as version:
            version.append("log", spark.range(i, i + 1), previous)
        assert len(version.parts["log"]) <= 3
    assert_rows_equal(read_output(spark, tmp_path, "log"), zip(range(8)))


def test_count_deltas_are_summed_across_parts_and_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "MAX_PARTS", 2)
    folder = OutputFolder(spark, tmp_path)
    for key, n in [(1, 5), (2, 1), (1, -2), (2, -1), (3, 4)]:
        previous = folder.latest()
        deltas = spark.range(1).selectExpr(f"{key} AS k", f"{n} AS n")
        with folder.publish() as version:
            version.add_counts("counts", deltas, ["k"], previous)
    assert_rows_equal(read_output(spark, tmp_path, "counts"), [(1, 3), (3, 4)])


def test_model_save_load_round_trip(spark, docs, tmp_path):
    settings = Settings(
        "all", "global", "line", smoothing=0.5, test_fraction=0.5, seed=1
    )
    model = fit(docs, settings)
    save_model(model, tmp_path)
    loaded = load_model(spark, tmp_path)
    assert loaded.settings == settings
    assert_rows_equal(loaded.split, collect_rows(model.split))
    assert_rows_equal(
        score_documents(docs, loaded), collect_rows(score_documents(docs, model))
    )


def test_train_from_table_accepts_custom_column_names(spark, tmp_path):
    table = spark.createDataFrame(
        [("k", 7, "x"), ("l", 7, "y y")], ["key", "topic", "body"]
    )
    split = spark.createDataFrame([("l", True)], ["doc_id", "is_test"])
    model = tables.train_from_table(
        table,
        tmp_path,
        split=split,
        id_column="key",
        label_column="topic",
        text_column="body",
    )
    assert_rows_equal(model.classes, [("7", 1, 1, 0.0, 1, 1)])


def test_train_from_table_uses_existing_split_column(spark, tmp_path):
    rows = [(1, "a", "x", False), (2, "a", "secret", True), (3, "a", "y", None)]
    table = spark.createDataFrame(rows, ["doc_id", "label", "text", "is_test"])
    model = tables.train_from_table(table, tmp_path)
    assert_rows_equal(model.term_counts.select("token"), [("x",), ("y",)])
    assert_rows_equal(model.split.where("is_test").select("doc_id"), [(2,)])


def test_training_without_tokens_raises_and_publishes_nothing(spark, docs, tmp_path):
    with pytest.raises(UnusableModelError):
        tables.train_from_table(docs.where("text IS NULL"), tmp_path)
    assert OutputFolder(spark, tmp_path).latest() is None


def test_classify_documents_rejects_missing_empty_or_incomplete_model(docs, tmp_path):
    model_dir = tmp_path / "model"
    output_dir = tmp_path / "predictions"
    with pytest.raises(MissingOutputError):
        tables.classify_documents(model_dir, docs, output_dir)

    save_model(fit(docs.where("text IS NULL")), model_dir)
    with pytest.raises(UnusableModelError):
        tables.classify_documents(model_dir, docs, output_dir)

    save_model(fit(docs), model_dir)
    counts_dir = (
        OutputFolder(docs.sparkSession, model_dir).current().path("term_counts")
    )
    next(Path(counts_dir.removeprefix("file:")).glob("*.parquet")).unlink()
    with pytest.raises(MissingOutputError, match="incomplete"):
        tables.classify_documents(model_dir, docs, output_dir)
