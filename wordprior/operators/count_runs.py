"""Parse the count files of earlier counting runs into counts and models.

The input has one row per line, ``(run_id, folder, file_name, line_no, line)``. A term line with no
count is skipped. Any other line without a valid count causes its whole run to be rejected. For
duplicate keys in a folder, the last line sets the count, but every line adds to the class total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from wordprior.functions import count_lines, paths
from wordprior.functions.count_lines import (
    DOC_COUNTS_FOLDER,
    RESULT_PREFIX,
    TERMS_FOLDER,
)
from wordprior.operators.counts import log_priors
from wordprior.operators.model import SERVING_SETTINGS, Model
from wordprior.runtime import broadcast_if_small, materialize

_LINE_COLUMNS = ("run_id", "folder", "file_name", "line_no", "line")


def parse_lines(lines: DataFrame, terms_only: bool = False) -> DataFrame:
    """Filter to lines from result files and add ``key`` and ``n`` (null without a valid count)."""
    is_term_line = (paths.top_folder("folder") == TERMS_FOLDER) & (
        paths.depth("folder") == 2
    )
    in_scope = is_term_line if terms_only else is_term_line | _is_doc_count_line()
    return lines.where(col("file_name").startswith(RESULT_PREFIX) & in_scope).select(
        *_LINE_COLUMNS,
        count_lines.extract_key().alias("key"),
        count_lines.count().alias("n"),
    )


def invalid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines without a valid count, with a ``problem`` code and an ``is_fatal`` flag."""
    return parsed_lines.where(col("n").isNull()).select(
        *_LINE_COLUMNS,
        when(count_lines.has_count(), "bad_count")
        .otherwise("no_count")
        .alias("problem"),
        (count_lines.has_count() | _is_doc_count_line()).alias("is_fatal"),
    )


def find_superseded_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return valid lines whose key recurs later in the folder, in the `invalid_lines` schema."""
    valid_lines = parsed_lines.where(col("n").isNotNull())
    keys = ["run_id", "folder", "key"]
    line_position = struct("file_name", "line_no")
    duplicate_keys = (
        valid_lines.groupBy(*keys)
        .agg(F.max(line_position).alias("last"), count("*").alias("n_lines"))
        .where(col("n_lines") > 1)
        .selectExpr(*keys, "last.file_name AS last_file", "last.line_no AS last_no")
    )
    return (
        valid_lines.join(broadcast_if_small(duplicate_keys), keys)
        .where("file_name != last_file OR line_no != last_no")
        .select(*_LINE_COLUMNS)
        .withColumns({"problem": lit("superseded"), "is_fatal": lit(False)})
    )


def rejected_runs(invalid_lines: DataFrame) -> DataFrame:
    """Return ``(run_id, n_fatal_lines)`` from the output of `invalid_lines`."""
    return (
        invalid_lines.where("is_fatal")
        .groupBy("run_id")
        .agg(count("*").alias("n_fatal_lines"))
    )


def get_accepted_counts(parsed_lines: DataFrame, rejected_runs: DataFrame) -> DataFrame:
    """Return ``(run_id, label, token, n, n_listed)`` for the runs that were not rejected.

    ``n`` is a key's last count and ``n_listed`` is the sum of all its counts. Rows with a null
    token hold document counts.
    """
    last_count = max_by("n", struct("file_name", "line_no"))
    return (
        parsed_lines.where(col("n").isNotNull())
        .join(broadcast_if_small(rejected_runs), "run_id", "left_anti")
        .groupBy("run_id", "folder", "key")
        .agg(last_count.alias("n"), F.sum("n").alias("n_listed"))
        .select(
            "run_id",
            when(_is_doc_count_line(), col("key"))
            .otherwise(paths.file_name("folder"))
            .alias("label"),
            when(~_is_doc_count_line(), col("key")).alias("token"),
            "n",
            "n_listed",
        )
    )


def build_models_per_run(accepted_counts: DataFrame) -> Model:
    """Build one model per run, identified by an extra ``run_id`` column in both model tables."""
    return _assemble_model(accepted_counts, by=["run_id"])


def build_pooled_model(accepted_counts: DataFrame) -> Model:
    """Build a single model from the counts summed across all runs."""
    sums = (F.sum(column).alias(column) for column in ("n", "n_listed"))
    return _assemble_model(accepted_counts.groupBy("label", "token").agg(*sums), by=[])


def _assemble_model(counts: DataFrame, by: Sequence[str]) -> Model:
    """Build a model. A class with no document count gets a null prior, so it is never predicted."""
    counts = materialize(counts)
    is_term = col("token").isNotNull()
    classes = counts.groupBy(*by, "label").agg(
        F.sum(when(~is_term, col("n"))).alias("n_train"),
        lit(0).cast("long").alias("n_test"),
        F.sum(when(is_term, col("n_listed")).otherwise(0)).alias("total_tokens"),
        count("token").alias("vocab_size"),
    )
    term_counts = counts.where(is_term).drop("n_listed")
    return Model(log_priors(classes, by), term_counts, SERVING_SETTINGS)


def _is_doc_count_line() -> Column:
    return col("folder") == DOC_COUNTS_FOLDER
