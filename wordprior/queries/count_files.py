"""Reports that write, read, validate and import counts stored as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordprior.functions import paths
from wordprior.operators import count_runs
from wordprior.operators.scoring import predict
from wordprior.queries import inputs, sql, training
from wordprior.runtime import new_scratch_path
from wordprior.sources import count_files
from wordprior.sources.tables import read_table


def doc_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-class document counts as text and return the raw output lines."""
    return count_files.read_result_lines(
        spark, _write_doc_counts(spark, data_dir)
    ).select("line")


DOC_COUNT_LINES_SQL = f"""
SELECT label || chr(9) || n_docs AS line FROM ({training.CLASS_DOC_COUNTS_SQL})"""


def reread_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class document counts after a text file round trip, which must be lossless."""
    return count_files.read_doc_counts(spark, _write_doc_counts(spark, data_dir))


def term_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-class term counts as text and return the raw lines of each class directory."""
    lines = count_files.read_result_lines(spark, _write_term_counts(spark, data_dir))
    return lines.select(paths.top_folder().alias("label"), "line")


TERM_COUNT_LINES_SQL = f"""
SELECT label, token || chr(9) || n AS line FROM ({training.CLASS_TERM_COUNTS_SQL})"""


def reread_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class term counts after a text file round trip, which must be lossless."""
    return count_files.read_term_counts(spark, _write_term_counts(spark, data_dir))


def validate_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lines from earlier count runs that the loader would skip, overwrite or fail on."""
    parsed = count_runs.parse_lines(read_table(spark, data_dir, "count_file_lines"))
    return count_runs.invalid_lines(parsed).unionByName(
        count_runs.find_superseded_lines(parsed)
    )


VALIDATE_COUNT_FILES_SQL = f"""
WITH {sql.COUNT_LINES}
SELECT run_id, folder, file_name, line_no, line,
    CASE WHEN field = '' THEN 'no_count' WHEN n IS NULL THEN 'bad_count' ELSE 'superseded' END
        AS problem,
    is_fatal
FROM parsed
QUALIFY n IS NULL OR 1 < row_number() OVER (
    PARTITION BY run_id, folder, key, n IS NULL ORDER BY file_name DESC, line_no DESC)"""


def classify_with_imported_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming documents using pooled counts from earlier runs, without their corpora."""
    parsed = count_runs.parse_lines(read_table(spark, data_dir, "count_file_lines"))
    rejected = count_runs.rejected_runs(count_runs.invalid_lines(parsed))
    model = count_runs.build_pooled_model(
        count_runs.get_accepted_counts(parsed, rejected)
    )
    return predict(inputs.incoming_docs(spark, data_dir), model).drop("score")


CLASSIFY_WITH_IMPORTED_COUNTS_SQL = f"""
WITH {sql.accepted_counts()},
counts AS (SELECT label, token, sum(n) AS n FROM accepted WHERE token IS NOT NULL GROUP BY ALL),
classes AS (
    SELECT label, ln(1 + sum(n) FILTER (token IS NULL)) AS log_prior,
        sum(n_listed) FILTER (token IS NOT NULL) AS total_tokens,
        count(DISTINCT token) AS vocab_size
    FROM accepted GROUP BY label HAVING log_prior IS NOT NULL),
{sql.INCOMING},{sql.scoring(sql.LINES)}
SELECT doc_id, predicted FROM predictions"""


def _write_doc_counts(spark: SparkSession, data_dir: str) -> str:
    output_dir = new_scratch_path(spark, "doc-counts")
    count_files.write_doc_counts(training.class_doc_counts(spark, data_dir), output_dir)
    return output_dir


def _write_term_counts(spark: SparkSession, data_dir: str) -> str:
    output_dir = new_scratch_path(spark, "term-counts")
    count_files.write_term_counts(
        training.class_term_counts(spark, data_dir), output_dir
    )
    return output_dir
