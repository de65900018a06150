import math

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_rows_equal, collect_rows
from tests.odd_tables import HIGH_CODE_POINT_CHARS
from tests.plain import write_tree
from wordprior import load_model, predict, read_output
from wordprior.cli import main
from wordprior.errors import CountFilesError, MissingOutputError
from wordprior.operators.model import from_counts
from wordprior.plans import count_runs, folders
from wordprior.sources import count_files

# Synthetic test data; runs "bad" and "short" are deliberately malformed.
RUN_FILES = {
    "07/doc_counts/part-r-00000": "a\t9\nwordless\t1\na\t3\n",
    "07/terms/a/part-r-00000": "x\t2\ny\t1\textra\n\norphan\t\n",
    "07/terms/a/part-r-00001": "x\t5\n",
    "07/terms/a/notes.txt": "x\tignored\n",
    "07/terms/a/deeper/part-r-00000": "x\tignored\n",
    "07/terms/_no docs/part-r-00000": "x\t100\n",
    "bad/terms/a/part-r-00000": "x\t1\ny\t2.5\n",
    "short/doc_counts/part-r-00000": "a\n",
    "short/terms/a/part-r-00000": "x\t3000000000\n",
}


def test_term_counts_skip_lines_without_a_count(spark, tmp_path):
    files = {
        "a/part-r-00000": "x\t2\n",
        "a/part-r-00001": '"q\t3000000000\norphan\norphan\t\n\n',
        "01/part-r-00000": "y\t1\n",
        "a/_SUCCESS": "",
        "part-r-stray": "z\t1\n",
    }
    assert_rows_equal(
        count_files.read_term_counts(spark, write_tree(tmp_path, files)),
        [("a", "x", 2), ("a", '"q', 3_000_000_000), ("01", "y", 1)],
    )


def test_builds_model_from_count_files_in_separate_directories(spark, tmp_path):
    doc_counts_dir = write_tree(
        tmp_path / "documents", {"part-r-00000": "a\t1\nb\t2\n"}
    )
    terms_dir = write_tree(
        tmp_path / "words", {"a/part-r-00000": "x\t3\n", "b/part-r-0": "y\t9\n"}
    )
    model = from_counts(
        count_files.read_doc_counts(spark, doc_counts_dir),
        count_files.read_term_counts(spark, terms_dir),
    )
    docs_df = spark.createDataFrame([(1, "x\n"), (2, "")], ["doc_id", "text"])
    assert_rows_equal(
        predict(docs_df, model), [(1, "a", math.log(2 / 5)), (2, "b", math.log(3 / 5))]
    )


def test_reads_doc_counts_from_all_part_files(spark, tmp_path):
    doc_counts_dir = write_tree(
        tmp_path, {"part-r-00000": "01\t1\n", "part-r-00001": "two words\t4\n"}
    )
    assert_rows_equal(
        count_files.read_doc_counts(spark, doc_counts_dir),
        [("01", 1), ("two words", 4)],
    )


@pytest.mark.parametrize(
    ("read", "files"),
    [
        (count_files.read_term_counts, {"a/part-r-00000": "x\tmany\n"}),
        (count_files.read_doc_counts, {"part-r-00000": "a\n"}),
    ],
)
def test_malformed_count_raises(spark, tmp_path, read, files):
    with pytest.raises(PySparkException, match="no valid count"):
        read(spark, write_tree(tmp_path, files)).collect()


def test_term_counts_round_trip_through_sorted_partitioned_files(
    spark, tmp_path, setting
):
    edge_case_words = ['"q', "\\", "x\vy", "\x85", *HIGH_CODE_POINT_CHARS]
    rows = [
        (label, word, 2**40)
        for label in ("01", "1", "b c+%20", "k=v:")
        for word in edge_case_words
    ]
    rows += [("hot", f"w{i}", i) for i in range(3000)]
    terms_dir = tmp_path / "a b+%" / "terms"
    counts_df = spark.createDataFrame(rows, "label string, token string, n long")
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        count_files.write_term_counts(counts_df, str(terms_dir))
    assert len(list(terms_dir.glob("hot/part-r-*"))) > 4
    for class_dir in terms_dir.glob("*/"):
        content = b"".join(
            file.read_bytes() for file in sorted(class_dir.glob("part-r-*"))
        )
        keys = [line.partition(b"\t")[0] for line in content.splitlines()]
        assert keys == sorted(keys)
    assert_rows_equal(count_files.read_term_counts(spark, terms_dir), rows)


@pytest.mark.parametrize("label", ["", "..", "a/b"])
def test_rejects_labels_that_are_invalid_directory_names(spark, tmp_path, label):
    counts_df = spark.createDataFrame([(label, "x", 1)], ["label", "token", "n"])
    with pytest.raises(PySparkException, match="cannot be a folder name"):
        count_files.write_term_counts(counts_df, str(tmp_path / "terms"))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, setting):
    lines = [f"word{i}\t1" for i in range(3000)]
    runs_dir = write_tree(tmp_path, {"7/terms/a b+%/part-r-00000": "\n".join(lines)})
    with setting("spark.sql.files.maxPartitionBytes", "4000"):
        lines_df = count_files.read_run_lines(spark, runs_dir)
    assert_rows_equal(
        lines_df,
        [("7", "terms/a b+%", "part-r-00000", *row) for row in enumerate(lines, 1)],
    )


def test_skipped_runs_are_not_opened(spark, tmp_path):
    # The synthetic .gz file is not valid gzip, so opening it would fail.
    files = {"1/terms/a/part-r-00000.gz": "x\t1\n", "2/terms/a/part-r-00000": "y\t1\n"}
    lines_df = count_files.read_run_lines(
        spark, write_tree(tmp_path, files), skip=["1"]
    )
    assert_rows_equal(lines_df.select("run_id", "line"), [("2", "y\t1")])


def test_import_keeps_last_count_and_reports_rejected_runs_and_invalid_lines(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    assert_rows_equal(
        count_runs.import_term_counts(
            spark, write_tree(tmp_path / "runs", RUN_FILES), output_dir
        ),
        [
            ("07", "a", "x", 5),
            ("07", "a", "y", 1),
            ("07", "_no docs", "x", 100),
            ("short", "a", "x", 3_000_000_000),
        ],
    )
    assert_rows_equal(read_output(spark, output_dir, "rejected_runs"), [("bad", 1)])
    assert_rows_equal(
        read_output(spark, output_dir, "invalid_lines").select(
            "run_id", "line_no", "problem"
        ),
        [("07", 3, "no_count"), ("07", 4, "no_count"), ("bad", 2, "bad_count")],
    )


def test_builds_loadable_model_for_each_accepted_run(spark, tmp_path):
    output_dir = tmp_path / "models"
    count_runs.build_models(spark, write_tree(tmp_path / "runs", RUN_FILES), output_dir)
    model = load_model(spark, output_dir, run_id="07")
    assert_rows_equal(
        model.classes.select("label", "log_prior", "total_tokens", "vocab_size"),
        [
            ("a", math.log(4 / 6), 8, 2),
            ("wordless", math.log(2 / 6), 0, 0),
            ("_no docs", None, 100, 1),
        ],
    )
    docs_df = spark.createDataFrame([(1, "x\n")], ["doc_id", "text"])
    assert_rows_equal(predict(docs_df, model), [(1, "a", math.log(4 / 6 * 6 / 10))])
    for rejected_run_id in ("bad", "short"):
        with pytest.raises(MissingOutputError):
            load_model(spark, output_dir, run_id=rejected_run_id)


def test_merge_is_idempotent_and_accepts_repaired_run(spark, tmp_path):
    runs_dir = write_tree(tmp_path / "runs", RUN_FILES)
    store_dir = tmp_path / "store"
    initial_rows = collect_rows(count_runs.merge_runs(spark, runs_dir, store_dir))
    assert_rows_equal(
        initial_rows,
        [("a", "x", 3_000_000_005, 2), ("a", "y", 1, 1), ("_no docs", "x", 100, 1)],
    )
    assert_rows_equal(count_runs.merge_runs(spark, runs_dir, store_dir), initial_rows)
    write_tree(tmp_path / "runs", {"bad/terms/a/part-r-00000": "y\t2\n"})
    assert_rows_equal(
        count_runs.merge_runs(spark, runs_dir, store_dir).where("token = 'y'"),
        [("a", "y", 3, 2)],
    )


@pytest.mark.parametrize(("block_bytes", "files_per_task"), [("7", 1), ("128m", 9)])
def test_preserves_byte_order_mark_in_first_key(
    spark, tmp_path, setting, monkeypatch, block_bytes, files_per_task
):
    monkeypatch.setattr(count_files, "_FILES_PER_TASK", files_per_task)
    bom_key = "\N{ZERO WIDTH NO-BREAK SPACE}w"
    content = f"{bom_key}\t3\nw\t5\n"
    runs_dir = tmp_path / "a b+%"
    write_tree(
        runs_dir, {"1/terms/a +%/part-r-0": content, "1/doc_counts/part-r-0": content}
    )
    expected = [(bom_key, 3), ("w", 5)]
    with setting("spark.sql.files.maxPartitionBytes", block_bytes):
        assert_rows_equal(
            count_files.read_doc_counts(spark, runs_dir / "1/doc_counts"), expected
        )
        assert_rows_equal(
            count_files.read_term_counts(spark, runs_dir / "1/terms").drop("label"),
            expected,
        )
        imported_df = count_runs.import_term_counts(spark, runs_dir, tmp_path / "out")
    assert_rows_equal(imported_df.select("token", "n"), expected)


def test_reads_counts_from_hadoop_only_filesystem(spark, tmp_path):
    bom_key = "\N{ZERO WIDTH NO-BREAK SPACE}w"
    write_tree(
        tmp_path, {"terms/a/part-r-0": f"{bom_key}\t3\n", "terms/b/part-r-0": "w\t5\n"}
    )
    mount_config_key = "fs.viewfs.mounttable.counts.link./run"
    spark._jsc.hadoopConfiguration().set(mount_config_key, tmp_path.as_uri())
    counts_df = count_files.read_term_counts(spark, "viewfs://counts/run/terms")
    assert_rows_equal(counts_df, [("a", bom_key, 3), ("b", "w", 5)])


def test_cli_import_counts_saves_model_and_rejects_invalid_input(
    spark, tmp_path, capsys
):
    files = {"a/part-r-00000": "x\t1\nx\t3\n", "b/part-r-00000": "y\t9\n", "notes": ""}
    terms_dir = write_tree(tmp_path / "words", files)
    output_dir = str(tmp_path / "model")
    doc_counts_dir = write_tree(tmp_path / "sizes", {"part-r-00000": "a\t1\nb\t2\n"})
    assert main(["import-counts", terms_dir, doc_counts_dir, output_dir]) == 0
    expected = [("a", 1, 4, 1), ("b", 2, 9, 1)]
    assert_rows_equal(
        load_model(spark, output_dir).classes.drop("n_test", "log_prior"), expected
    )

    assert main(["import-counts", doc_counts_dir, terms_dir, output_dir]) == 1
    write_tree(tmp_path / "words", {"b/part-r-00001": "z\tmany\n"})
    assert main(["import-counts", terms_dir, doc_counts_dir, output_dir]) == 1
    assert "some counts are broken" in capsys.readouterr().err


def test_rejects_runs_with_unknown_layout(spark, tmp_path):
    runs_dir = write_tree(tmp_path / "runs", {"1/a/part-r-00000": "x\t1\n"})
    with pytest.raises(CountFilesError, match="1/a/part-r-00000"):
        count_runs.build_models(spark, runs_dir, tmp_path / "out")


def test_superseded_exports_are_not_merged(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    store_dir = tmp_path / "store"

    def export_counts(text):
        folders.export_term_counts(
            spark, write_tree(tmp_path / "corpus", {"a/1": text}), exports_dir
        )

    export_counts("old")
    export_counts("new")
    assert_rows_equal(
        count_runs.merge_runs(spark, exports_dir, store_dir), [("a", "new", 1, 1)]
    )
    export_counts("newer")
    with pytest.raises(CountFilesError, match="replaces"):
        count_runs.merge_runs(spark, exports_dir, store_dir)
