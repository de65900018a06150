import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, lit, raise_error

from tests.compare import assert_rows_equal
from tests.plain import ReferenceModel
from wordprior import fit, load_model, save_model
from wordprior.cli import main
from wordprior.errors import UnusableModelError
from wordprior.operators.model import SERVING_SETTINGS, update_counts
from wordprior.plans import upkeep
from wordprior.sources.outputs import OutputFolder
from wordprior.sources.tables import SCHEMAS, read_table, table_path


@pytest.fixture
def batches(spark, odd_rows):
    """Return the out-of-order changes as two batches, followed by a replay of the first."""
    changes = odd_rows["corpus_changes"]
    row_batches = changes[::2], changes[1::2], changes[::2]
    return [
        spark.createDataFrame(rows, SCHEMAS["corpus_changes"]) for rows in row_batches
    ]


@pytest.fixture
def edited_corpus(odd_rows):
    docs = {row[0]: (*row[:3], None) for row in odd_rows["labelled_docs"]}
    sorted_changes = sorted(
        odd_rows["corpus_changes"], key=lambda change: (change[-1], change[0])
    )
    for change_id, doc_id, is_delete, label, text, _ in sorted_changes:
        docs[doc_id] = None if is_delete else (doc_id, label, text, change_id)
    return [row for row in docs.values() if row]


def test_merge_changes_tolerates_out_of_order_replayed_and_failed_batches(
    spark, odd_dir, batches, edited_corpus, tmp_path
):
    upkeep.store_corpus(read_table(spark, odd_dir, "labelled_docs"), tmp_path)
    for batch in batches:
        upkeep.merge_changes(batch, tmp_path)
    failing_batch = batches[0].withColumn("text", coalesce("text", raise_error("lost")))
    with pytest.raises(PySparkException):
        upkeep.merge_changes(failing_batch, tmp_path)
    assert_rows_equal(upkeep.read_stored_corpus(spark, tmp_path), edited_corpus)


def test_incremental_model_updates_match_full_retrain(
    spark, odd_dir, batches, edited_corpus, tmp_path
):
    docs = read_table(spark, odd_dir, "labelled_docs")
    save_model(fit(docs, SERVING_SETTINGS), tmp_path)
    for batch in batches:
        upkeep.update_model(tmp_path, docs, batch)
    model = load_model(spark, tmp_path)
    reference = ReferenceModel(row[1:3] for row in edited_corpus)
    assert_rows_equal(model.term_counts, reference.term_counts())
    assert_rows_equal(
        model.classes.select("label", "n_train"), reference.n_docs.items()
    )
    assert OutputFolder(spark, tmp_path).current().number == 3


def test_update_raises_when_counts_become_negative(spark, odd_dir, batches, tmp_path):
    docs = read_table(spark, odd_dir, "labelled_docs")
    model = save_model(
        fit(docs.withColumn("text", lit("other")), SERVING_SETTINGS), tmp_path
    )
    with pytest.raises(UnusableModelError, match="negative"):
        update_counts(model, added=docs.limit(0), removed=docs)
    with pytest.raises(UnusableModelError, match="negative"):
        upkeep.update_model(tmp_path, docs, batches[0])
    assert OutputFolder(spark, tmp_path).current().number == 1


def test_cli_trains_evaluates_and_updates_from_tables(
    spark, odd_dir, edited_corpus, tmp_path, capsys
):
    docs_path = table_path(odd_dir, "labelled_docs")
    changes_path = table_path(odd_dir, "corpus_changes")
    split_path = table_path(odd_dir, "saved_split")
    model_dir = str(tmp_path)
    assert main(["train-table", docs_path, model_dir, "--split", split_path]) == 0
    assert main(["evaluate-table", docs_path, model_dir]) == 0
    assert capsys.readouterr().out.splitlines()[-1].startswith("micro")
    assert main(["update-model", docs_path, changes_path, model_dir]) == 1

    assert main(["train-table", docs_path, model_dir, "--test-fraction", "0"]) == 0
    assert main(["update-model", docs_path, changes_path, model_dir]) == 0
    reference = ReferenceModel(row[1:3] for row in edited_corpus)
    assert_rows_equal(load_model(spark, model_dir).term_counts, reference.term_counts())


@pytest.mark.parametrize(
    ("new_text", "winner"), [("y", "updated"), ("z z z", "current")]
)
def test_candidate_model_is_promoted_only_if_better(spark, tmp_path, new_text, winner):
    def make_docs(*rows):
        return spark.createDataFrame(rows, "doc_id long, label string, text string")

    live_dir = tmp_path / "live"
    candidate_dir = tmp_path / "candidate"
    save_model(fit(make_docs((1, "a", "x")), SERVING_SETTINGS), live_dir)
    corpus = make_docs((1, "a", "x"), (2, "b", new_text))
    test_docs = make_docs((1, "a", "x"), (2, "b", "y"))
    result = upkeep.retrain_and_promote(live_dir, candidate_dir, corpus, test_docs)
    assert_rows_equal(result.where("is_live").select("model_name"), [(winner,)])
    assert load_model(spark, candidate_dir).classes.count() == 2
    assert load_model(spark, live_dir).classes.count() == (
        2 if winner == "updated" else 1
    )
