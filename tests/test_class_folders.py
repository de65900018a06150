"""Tests for building a model from per-class term counts and a separate document count directory."""

from math import log

import pytest

from tests import plain
from tests.compare import assert_rows_equal
from wordprior.errors import CountFilesError
from wordprior.operators.scoring import word_parameters
from wordprior.plans.count_runs import build_model
from wordprior.sources.models import load_model
from wordprior.sources.outputs import OutputFolder


def test_accepts_arbitrary_input_directory_names_and_locations(spark, tmp_path):
    files = {
        "a/part-r-00000": "\ufeffw\t3\nw\t1\nskipped\n",
        "a/part-r-00001": "w\t5\tmore\n",
        "a/deeper/part-r-00000": "w\tbroken\n",
        "_b/part-r-00000": "w\t1\n",
        "part-r-00000": "stray\tfile\n",
        "sizes {1}/part-r-00000": "a\t2\nc\t0\n",
    }
    terms_dir = plain.write_tree(tmp_path / "_words [1]*", files)
    build_model(spark, terms_dir, f"{terms_dir}/sizes {{1}}", tmp_path / "model")
    assert_rows_equal(
        word_parameters(load_model(spark, tmp_path / "model")),
        [
            ("a", "\ufeffw", 3, log(4 / 11), log(3 / 4)),
            ("a", "w", 5, log(6 / 11), log(3 / 4)),
            ("_b", "w", 1, 0.0, None),
        ],
    )


@pytest.mark.parametrize(
    ("words", "sizes", "error"),
    [
        ("words/a/part-r-0", "elsewhere/part-r-0", FileNotFoundError),
        ("words/a/part-r-0", "sizes/a/part-r-0", CountFilesError),
        ("words/part-r-0", "sizes/part-r-0", CountFilesError),
        ("words/a/counts.txt", "sizes/part-r-0", CountFilesError),
    ],
)
def test_model_is_not_saved_if_input_has_no_part_files(
    spark, tmp_path, words, sizes, error
):
    plain.write_tree(tmp_path, {words: "w\t1\n", sizes: "a\t1\n"})
    with pytest.raises(error):
        build_model(spark, tmp_path / "words", tmp_path / "sizes", tmp_path / "model")
    assert not (tmp_path / "model").exists()


def test_error_reports_first_malformed_line(spark, tmp_path):
    # Synthetic test data with deliberately malformed counts.
    files = {"words/a/part-r-0": "v\t1\nw\t1.5\nx\t-1\n", "sizes/part-r-0": "a\t1\n"}
    plain.write_tree(tmp_path, files)
    with pytest.raises(CountFilesError, match=r"line 2 of .*/words/a/part-r-0 .*1\.5"):
        build_model(spark, tmp_path / "words", tmp_path / "sizes", tmp_path / "model")
    assert OutputFolder(spark, tmp_path / "model").latest() is None
