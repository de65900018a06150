import math
from hashlib import md5
from pathlib import Path

import pytest
from pyarrow import fs as arrow_fs
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests import plain
from tests.compare import assert_rows_equal
from wordprior import fit, load_model, read_output, save_model
from wordprior.cli import main
from wordprior.errors import MissingOutputError, UnusableModelError
from wordprior.plans import folders
from wordprior.sources import corpus, count_files
from wordprior.sources.outputs import OutputFolder

# Synthetic test data; "a/bad.txt" deliberately contains invalid UTF-8.
EDGE_CASE_FILES = {
    "a/1.txt": b"x\ny\n",
    "01/1.txt": b"z\n",
    "a/empty.txt": b"",
    "a/_h.txt": b"no",
    "a/.d.txt": b"no",
    "a/.trash/1.txt": b"no",
    "_tmp/9.txt": b"no",
    "stray.txt": b"no",
    "b c+%/2 +%20:[x]*.gz": b"x\r\ny",
    "a/bom.txt": b"\xef\xbb\xbfq\n",
    "a/bad.txt": b"a\xffb\n",
    "a/sub/3.txt": b"n\n",
}

TOPIC_FILES = {
    f"{label}/{doc_index}.txt": "".join(
        f"{words[(doc_index + i * i) % 3]}\n" for i in range(doc_index % 4)
    )
    for label, words in [("sea", "xyz"), ("ore", "yzw")]
    for doc_index in range(40)
}
HELD_OUT_PATHS = [
    path for path in TOPIC_FILES if md5(f"42:{path}".encode()).hexdigest() < "1999999a"
]


@pytest.fixture
def odd_root(tmp_path):
    return plain.write_tree(tmp_path / "my corpus+%", EDGE_CASE_FILES)


def get_published_path(spark, output_dir) -> Path:
    return Path(OutputFolder(spark, output_dir).current().path().removeprefix("file:"))


def test_ingests_only_visible_files_directly_under_class_directories(
    spark, odd_root, tmp_path
):
    assert_rows_equal(
        folders.ingest_corpus(spark, odd_root, tmp_path / "out").drop("doc_id"),
        [
            ("a", "1.txt", "x\ny\n"),
            ("01", "1.txt", "z\n"),
            ("a", "empty.txt", ""),
            ("b c+%", "2 +%20:[x]*.gz", "x\r\ny"),
            ("a", "bom.txt", "q\n"),
            ("a", "bad.txt", "a\N{REPLACEMENT CHARACTER}b\n"),
        ],
    )


def test_reads_same_files_from_unmounted_storage(spark, odd_root, monkeypatch):
    filesystem = arrow_fs.SubTreeFileSystem(
        str(Path(odd_root).parent), arrow_fs.LocalFileSystem()
    )
    monkeypatch.setattr(
        corpus, "open_folder", lambda *_: (filesystem, Path(odd_root).name)
    )
    assert_rows_equal(corpus.read_all_files(spark, odd_root), EDGE_CASE_FILES.items())


def test_listing_of_skewed_class_is_balanced_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus, "task_count", lambda _: 4)
    files = {f"hot/year/{n % 20}/{n}": "" for n in range(200)} | {"rare/1": ""}
    files_df = corpus.list_corpus_files(spark, plain.write_tree(tmp_path, files))
    assert_rows_equal(files_df.select("path"), zip(files))
    assert (
        files_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        == 50
    )


def test_manifest_replaces_directory_listing(spark, odd_root, monkeypatch):
    manifest_paths = ["a/1.txt", "a/1.txt", "a/_h.txt", "a/sub/3.txt", "stray.txt"]
    manifest_df = spark.createDataFrame(list(zip(manifest_paths)), ["path"])
    manifest_df.write.parquet(f"{odd_root}/{corpus.MANIFEST}")
    monkeypatch.delattr(corpus, "_open_folders")
    assert_rows_equal(
        corpus.read_corpus(spark, odd_root), [("a/1.txt", "a", "1.txt", "x\ny\n")]
    )


def test_audit_includes_all_files(spark, odd_root, tmp_path):
    files = {
        row.path: row
        for row in folders.audit_corpus(spark, odd_root, tmp_path).collect()
    }
    assert {path: row.n_bytes for path, row in files.items()} == {
        path: len(content) for path, content in EDGE_CASE_FILES.items()
    }
    assert (files["stray.txt"].parent, files["stray.txt"].status) == (
        "my corpus+%",
        "stray",
    )
    assert [path for path, row in files.items() if not row.is_utf8] == ["a/bad.txt"]


def test_small_batches_do_not_truncate_large_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus, "_CONTENT_BYTES_PER_BATCH", 3000)
    files = {f"a/{i}": str(i) * 1000 for i in range(60)}
    docs_df = corpus.read_corpus(spark, plain.write_tree(tmp_path, files))
    assert_rows_equal(docs_df.select("doc_id", "text"), files.items())


def test_reads_lines_recursively_for_selected_classes(spark, odd_root):
    assert_rows_equal(
        corpus.read_class_lines(
            spark, odd_root, ["a", "1", "absent", "stray.txt", "_tmp"]
        ),
        [
            ("a", "1.txt", "x"),
            ("a", "1.txt", "y"),
            ("a", "bom.txt", "q"),
            ("a", "bad.txt", "a\N{REPLACEMENT CHARACTER}b"),
            ("a", "3.txt", "n"),
        ],
    )


def test_file_counts_are_written_as_sorted_text_and_replaced_on_rerun(
    spark, odd_root, tmp_path
):
    output_dir = tmp_path / "out"
    folders.count_files_per_class(spark, odd_root, output_dir)
    content = (
        get_published_path(spark, output_dir) / "doc_counts/part-r-00000"
    ).read_text()
    assert content == "01\t1\na\t4\nb c+%\t1\nmy corpus+%\t1\nsub\t1\n"
    other_root = plain.write_tree(tmp_path / "other", {"z/1": ""})
    assert_rows_equal(
        folders.count_files_per_class(spark, other_root, output_dir), [("z", 1)]
    )


def test_train_then_evaluate(spark, tmp_path, capsys):
    root = plain.write_tree(tmp_path / "corpus", TOPIC_FILES)
    model_dir = tmp_path / "model"
    reference_model = plain.ReferenceModel(
        (path[:3], text) for path, text in TOPIC_FILES.items()
    )
    reference_model.n_docs.subtract(path[:3] for path in HELD_OUT_PATHS)
    with pytest.raises(MissingOutputError):
        folders.evaluate_saved_model(spark, root, model_dir)

    folders.train_from_folder(spark, root, model_dir)
    model = load_model(spark, model_dir)
    version_dir = get_published_path(spark, model_dir)
    assert_rows_equal(
        model.split.where("is_test").select("doc_id"), zip(HELD_OUT_PATHS)
    )
    assert_rows_equal(model.term_counts, reference_model.term_counts())
    assert_rows_equal(
        count_files.read_term_counts(spark, version_dir / "terms"),
        reference_model.term_counts(),
    )
    assert (version_dir / "doc_counts/part-r-00000").read_text() == "ore\t40\nsea\t40\n"
    assert math.fsum(
        math.exp(row.log_prior) for row in model.class_rows
    ) == pytest.approx(1)

    n_correct = sum(
        reference_model.predict(plain.split_lines(TOPIC_FILES[path])) == path[:3]
        for path in HELD_OUT_PATHS
    )
    micro_metrics = (
        folders.evaluate_saved_model(spark, root, model_dir)
        .where("scope = 'micro'")
        .first()
    )
    assert (micro_metrics.tp, micro_metrics.fn) == (
        n_correct,
        len(HELD_OUT_PATHS) - n_correct,
    )

    Path(root, HELD_OUT_PATHS[0]).unlink()
    assert main(["evaluate", root, str(model_dir)]) == 1
    assert (
        capsys.readouterr().err
        == f"wordprior: a listed document is missing: {HELD_OUT_PATHS[0]}\n"
    )


def test_existence_check_requires_file_at_exact_path(spark, odd_root, tmp_path, capsys):
    existing_paths = ["01/1.txt", "a/empty.txt", "b c+%/2 +%20:[x]*.gz"]
    missing_paths = ["1/1.txt", "a/3.txt", "a/sub", "stray.txt/1", "b c+%/2 + :[x]*.gz"]
    rows = [
        (path, path.split("/")[0], "x", True) for path in existing_paths + missing_paths
    ]
    rows.append(("a/gone.txt", "a", "x", False))
    model_dir = str(tmp_path / "model")
    output_dir = str(tmp_path / "out")
    save_model(
        fit(spark.createDataFrame(rows, ["doc_id", "label", "text", "is_test"])),
        model_dir,
    )

    assert main(["evaluate", odd_root, model_dir]) == 1
    message = "wordprior: a listed document is missing: 1/1.txt (and 4 more)\n"
    assert capsys.readouterr() == ("", message)
    assert main(["check-test-files", odd_root, model_dir, output_dir]) == 0
    assert_rows_equal(
        read_output(spark, output_dir, "test_files"),
        [
            (*path.split("/"), path in existing_paths)
            for path in existing_paths + missing_paths
        ],
    )


def test_training_fails_on_empty_vocabulary(spark, tmp_path):
    root = plain.write_tree(tmp_path / "corpus", {"a/1": "", "b/1": " \n"})
    with pytest.raises(UnusableModelError):
        folders.train_from_folder(spark, root, tmp_path / "model")


def test_cli_trains_evaluates_and_classifies(spark, tmp_path, capsys):
    root = plain.write_tree(tmp_path / "corpus", TOPIC_FILES)
    model_dir = str(tmp_path / "model")
    assert main(["train", root, model_dir, "--count-scope", "train"]) == 0
    assert load_model(spark, model_dir).settings.count_scope == "train"
    assert capsys.readouterr().out.startswith("published ")

    assert main(["evaluate", root, model_dir]) == 0
    scopes = [line.split("\t")[0] for line in capsys.readouterr().out.splitlines()]
    assert scopes == ["scope", "class", "class", "macro", "micro"]

    assert main(["classify", "--folder", model_dir, root, str(tmp_path / "out")]) == 0
    assert (
        OutputFolder(spark, tmp_path / "out").current().read("predictions").count()
        == 80
    )


def test_cli_reports_missing_corpus_directory(spark, tmp_path, capsys):
    assert main(["count-files", str(tmp_path / "absent"), str(tmp_path / "out")]) == 1
    assert "no corpus folder" in capsys.readouterr().err
