"""Tests that streams fed incrementally, with restarts between inputs, match the batch result."""

import os
import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import plain
from tests.compare import assert_rows_equal
from tests.odd_tables import START_TIME, write_table
from wordprior import fit, load_model, read_output, save_model
from wordprior.cli import main
from wordprior.operators.model import SERVING_SETTINGS
from wordprior.plans.upkeep import update_model
from wordprior.queries.inputs import saved_serving_model
from wordprior.sources.outputs import OutputFolder
from wordprior.sources.tables import SCHEMAS, stream_table
from wordprior.streaming import classify, reviews, sink, train


class StreamInputFolder:
    """A streaming source folder that receives the rows of one table as Parquet files."""

    def __init__(self, spark, tmp_path, name):
        self.spark = spark
        self.name = name
        self.folder = tmp_path / name
        self.folder.mkdir()

    def land(self, rows):
        staging_path = self.folder / ".draft"
        write_table(staging_path, self.name, rows)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")
        return self.stream()

    def stream(self):
        return stream_table(self.spark, str(self.folder), self.name, files_per_batch=1)


def delete_last_commit(output_dir):
    """Simulate a crash after the output is published but before Spark commits the batch."""
    commits = output_dir / "_progress" / "commits"
    last_commit = max(commits.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits / f".{last_commit.name}.crc").unlink(missing_ok=True)


def get_latest_labels(review_rows, is_valid=lambda doc_id, reviewed_at: True):
    sorted_reviews = sorted(review_rows, key=lambda review: (review[3], review[0]))
    return {
        i: label
        for _, i, label, reviewed_at in sorted_reviews
        if label and is_valid(i, reviewed_at)
    }


@pytest.fixture(scope="module")
def model_dir(spark, odd_dir):
    return saved_serving_model(spark, odd_dir)


@pytest.fixture(scope="module")
def predicted(odd_rows):
    model = plain.ReferenceModel(row[1:3] for row in odd_rows["labelled_docs"])
    return {
        row[0]: model.predict(plain.split_lines(row[2]))
        for row in odd_rows["incoming_docs"]
    }


def test_each_document_is_classified_exactly_once(
    spark, odd_rows, model_dir, predicted, tmp_path
):
    rows = odd_rows["incoming_docs"]
    source = StreamInputFolder(spark, tmp_path, "incoming_docs")
    for batch in (rows[::2], rows[1::2]):
        classify.classify_stream(
            source.land(batch), model_dir, tmp_path / "out"
        ).awaitTermination()
        delete_last_commit(tmp_path / "out")
    actual = read_output(spark, tmp_path / "out", "predictions")
    expected = {(row[0], row[4], predicted[row[0]]) for row in rows}
    assert_rows_equal(actual.select("doc_id", "received_at", "predicted"), expected)


def test_daily_volume_counts_late_documents_separately(
    spark, odd_rows, model_dir, predicted, tmp_path
):
    rows = odd_rows["incoming_docs"]
    source = StreamInputFolder(spark, tmp_path, "incoming_docs")
    out = tmp_path / "out"
    for batch in (rows[::2], rows[1::2]):
        classify.count_daily_volume(
            source.land(batch), model_dir, out
        ).awaitTermination()
    on_time, late = Counter(), Counter()
    for doc_id, _, _, created_at, received_at in set(rows):
        created_at = created_at or received_at
        counter = late if received_at - created_at > timedelta(hours=48) else on_time
        counter[created_at.date(), predicted[doc_id]] += 1
    expected = [(*key, on_time[key], late[key]) for key in on_time + late]
    assert_rows_equal(read_output(spark, out, "daily_volume"), expected)


def test_running_classifier_reloads_model_after_corpus_changes(spark, tmp_path):
    corpus = spark.createDataFrame([(1, "old", "x")], ["doc_id", "label", "text"])
    live_dir = tmp_path / "model"
    out = tmp_path / "out"
    save_model(fit(corpus, SERVING_SETTINGS), live_dir)
    doc_source = StreamInputFolder(spark, tmp_path, "incoming_docs")
    change_source = StreamInputFolder(spark, tmp_path, "corpus_changes")
    query = classify.classify_stream(
        doc_source.land([(1, None, "x", None, START_TIME)]),
        live_dir,
        out,
        follow_model=True,
        trigger={"processingTime": "100 milliseconds"},
    )
    try:
        query.processAllAvailable()
        change_stream = change_source.land([(1, 1, False, "new", "x", START_TIME)])
        train.train_from_change_stream(
            change_stream, corpus, live_dir
        ).awaitTermination()
        doc_source.land(
            [(1, None, "x", None, START_TIME), (2, None, "x", None, START_TIME)]
        )
        # The first call may return after a trigger that listed the folder before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    actual = read_output(spark, out, "predictions").select(
        "doc_id", "predicted", "model_version"
    )
    assert_rows_equal(actual, [(1, "old", 1), (2, "new", 2)])


def test_train_stream_matches_reference_after_each_batch(spark, odd_rows, tmp_path):
    rows = odd_rows["labelled_docs"]
    source = StreamInputFolder(spark, tmp_path, "labelled_docs")
    for start, end in [(0, 2), (2, 60), (60, None)]:
        train.train_stream(
            source.land(rows[start:end]), tmp_path / "model"
        ).awaitTermination()
        delete_last_commit(tmp_path / "model")
        model = load_model(spark, tmp_path / "model")
        reference = plain.ReferenceModel(row[1:3] for row in rows[:end])
        assert_rows_equal(model.term_counts, reference.term_counts())
        assert_rows_equal(
            model.classes.select("label", "n_train", "vocab_size"),
            [
                (label, n, len(reference.counts[label]))
                for label, n in reference.n_docs.items()
            ],
        )


def test_batch_and_streaming_updates_can_interleave_on_same_model(spark, tmp_path):
    corpus = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "y")], ["doc_id", "label", "text"]
    )
    changes = spark.createDataFrame(
        [(1, 1, False, "b", "z", START_TIME)], SCHEMAS["corpus_changes"]
    )
    live_dir = tmp_path / "model"
    source = StreamInputFolder(spark, tmp_path, "labelled_docs")
    save_model(fit(corpus, SERVING_SETTINGS), live_dir)
    update_model(live_dir, corpus, changes)
    train.train_stream(
        source.land([(3, "c", "w", START_TIME)]), live_dir
    ).awaitTermination()
    delete_last_commit(live_dir)
    deletion = spark.createDataFrame(
        [(2, 2, True, None, None, START_TIME)], changes.schema
    )
    update_model(live_dir, corpus, changes.union(deletion))
    train.train_stream(source.stream(), live_dir).awaitTermination()
    model = load_model(spark, live_dir)
    assert_rows_equal(model.term_counts, [("b", "z", 1), ("c", "w", 1)])
    assert_rows_equal(model.classes.select("label", "n_train"), [("b", 1), ("c", 1)])


def test_small_batch_does_not_scan_or_rewrite_large_model(
    spark, tmp_path, stored_plans
):
    corpus = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a' AS label", "string(id) AS text"
    )
    live_dir = tmp_path / "model"
    source = StreamInputFolder(spark, tmp_path, "labelled_docs")
    save_model(fit(corpus, SERVING_SETTINGS), live_dir)
    stored_plans.clear()
    train.train_stream(
        source.land([(-1, "a", "7 new", START_TIME)]), live_dir
    ).awaitTermination()
    assert stored_plans and "token:string" not in "".join(stored_plans)
    assert (
        spark.read.parquet(
            OutputFolder(spark, live_dir).current().path("term_counts")
        ).count()
        == 2
    )
    classes = load_model(spark, live_dir).classes.select(
        "n_train", "total_tokens", "vocab_size"
    )
    assert_rows_equal(classes, [(20_001, 20_002, 20_001)])


def test_watch_counts_backdated_files_and_new_classes_exactly_once(spark, tmp_path):
    root = tmp_path / "my corpus+%"
    out = tmp_path / "out"
    plain.write_tree(
        root, {"01/a": "x x", "01/_b": "no", "01/sub/c": "no", "d": "no", "01/e": ""}
    )
    train.stream_term_counts(spark, root, out).awaitTermination()
    delete_last_commit(out)
    plain.write_tree(
        root, {"01/old": "\N{ZERO WIDTH NO-BREAK SPACE}x y", "b c+%20/1 +": "z"}
    )
    os.utime(root / "01/old", (0, 0))
    assert main(["watch", str(root), str(out)]) == 0
    expected = [("01", "x", 3), ("01", "y", 1), ("b c+%20", "z", 1)]
    assert_rows_equal(read_output(spark, out, "term_counts"), expected)


def run_two_stream_batches(spark, odd_rows, tmp_path, start_query):
    sources = [
        StreamInputFolder(spark, tmp_path, name)
        for name in ("incoming_docs", "doc_reviews")
    ]
    for batch_index in range(3):
        start_query(
            *(source.land(odd_rows[source.name][batch_index::3]) for source in sources)
        ).awaitTermination()
        delete_last_commit(tmp_path / "out")


def test_corrections_reassign_term_counts_to_latest_label(spark, odd_rows, tmp_path):
    out = tmp_path / "out"
    run_two_stream_batches(
        spark,
        odd_rows,
        tmp_path,
        lambda *streams: reviews.train_from_reviews(*streams, out),
    )
    labels = get_latest_labels(odd_rows["doc_reviews"])
    docs = [(labels.get(row[0]), row[2]) for row in set(odd_rows["incoming_docs"])]
    assert_rows_equal(
        read_output(spark, out, "term_counts"), plain.ReferenceModel(docs).term_counts()
    )


def test_late_review_updates_only_reviewed_document(spark, tmp_path):
    doc_source = StreamInputFolder(spark, tmp_path, "incoming_docs")
    review_source = StreamInputFolder(spark, tmp_path, "doc_reviews")
    doc_source.land([(i, None, f"w{i}", None, START_TIME) for i in range(100)])
    for batch in (
        [(i, i, "a", START_TIME) for i in range(100)],
        [(100, 0, "b", START_TIME)],
    ):
        query = reviews.train_from_reviews(
            doc_source.stream(), review_source.land(batch), tmp_path / "out"
        )
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1
    counts_path = OutputFolder(spark, tmp_path / "out").current().path("term_counts")
    assert_rows_equal(
        spark.read.parquet(counts_path), [("a", "w0", -1), ("b", "w0", 1)]
    )


def test_confusion_matrix_uses_latest_review_within_window(
    spark, odd_rows, model_dir, predicted, tmp_path
):
    out = tmp_path / "out"
    run_two_stream_batches(
        spark,
        odd_rows,
        tmp_path,
        lambda *streams: reviews.track_confusion(*streams, model_dir, out),
    )
    received_at = {row[0]: row[4] for row in odd_rows["incoming_docs"]}
    labels = get_latest_labels(
        odd_rows["doc_reviews"],
        lambda i, reviewed_at: i in received_at
        and abs(reviewed_at - received_at[i]) <= timedelta(hours=168),
    )
    cells = Counter((label, predicted[doc_id]) for doc_id, label in labels.items())
    assert_rows_equal(
        read_output(spark, out, "confusion"), [(*key, n) for key, n in cells.items()]
    )


def assert_no_python_udfs(query, capsys):
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and not re.search(
        "InPandas|InArrow|EvalPython", plan
    )


def test_confusion_matrix_applies_corrections_without_python_udfs(
    spark, model_dir, odd_rows, predicted, tmp_path, capsys
):
    doc_source = StreamInputFolder(spark, tmp_path, "incoming_docs")
    review_source = StreamInputFolder(spark, tmp_path, "doc_reviews")
    (doc_id, _, text, *_), out = odd_rows["incoming_docs"][0], tmp_path / "out"
    doc = (doc_id, None, text, None, START_TIME)
    cutoff = START_TIME + timedelta(hours=168)
    for doc_batch, review_batch, expected in [
        (
            [],
            [
                (1, doc_id, "a", START_TIME),
                (2, doc_id, "late", cutoff + timedelta(microseconds=1)),
            ],
            [],
        ),
        ([doc, doc], [], ["a"]),
        ([doc], [(3, doc_id, "b", cutoff), (1, doc_id, "a", START_TIME)], ["b"]),
    ]:
        query = reviews.track_confusion(
            doc_source.land(doc_batch), review_source.land(review_batch), model_dir, out
        )
        query.awaitTermination()
        assert_rows_equal(
            read_output(spark, out, "confusion"),
            [(label, predicted[doc_id], 1) for label in expected],
        )
    assert_no_python_udfs(query, capsys)


def test_repeated_relabelling_updates_term_counts_without_python_udfs(
    spark, tmp_path, capsys
):
    doc_source = StreamInputFolder(spark, tmp_path, "incoming_docs")
    review_source = StreamInputFolder(spark, tmp_path, "doc_reviews")
    doc = (1, None, "x x", None, START_TIME)
    out = tmp_path / "out"
    for review_id, label, expected in [
        (2, "a", "a"),
        (3, "b", "b"),
        (1, "c", "b"),
        (4, "a", "a"),
    ]:
        review = (review_id, 1, label, START_TIME)
        query = reviews.train_from_reviews(
            doc_source.land([doc]), review_source.land([review]), out
        )
        query.awaitTermination()
        assert_rows_equal(read_output(spark, out, "term_counts"), [(expected, "x", 2)])
    assert_no_python_udfs(query, capsys)


def test_retried_batch_is_applied_once_and_expired_counts_are_deleted(
    spark, tmp_path, setting
):
    source = StreamInputFolder(spark, tmp_path, "model_classes")
    out = tmp_path / "out"
    for _ in range(3):
        source.land([("m", "a")])

    def write_counts(batch_df, previous, version):
        version.append("log", batch_df, previous)
        version.write("counts", version.read("log").groupBy("label").count())

    def write_counts_and_fail(batch_df, previous, version):
        write_counts(batch_df, previous, version)
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        sink.publish_batches(
            source.stream(), out, write_counts_and_fail
        ).awaitTermination()
    with setting(sink.VERSION_RETENTION_SETTING, 1):
        sink.publish_batches(source.stream(), out, write_counts).awaitTermination()
    assert_rows_equal(read_output(spark, out, "counts"), [("a", 3)])
    assert read_output(spark, out, "log").count() == 3
    assert sorted(path.parent.name[:7] for path in out.glob("v*/counts")) == [
        "v000001",
        "v000003",
    ]
