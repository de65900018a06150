"""Reports on corpus tokenization and training data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordprior.operators import tokens
from wordprior.queries import sql
from wordprior.sources.tables import read_table, read_text_table


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus into one row per word occurrence, as used for training."""
    return tokens.tokenize_whitespace(_read_all_docs(spark, data_dir))


TOKENIZE_WHITESPACE_SQL = (
    f"SELECT doc_id, label, unnest({sql.WORDS}) AS token FROM labelled_docs"
)


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus into one row per line, as used for line scoring."""
    return tokens.tokenize_lines(_read_all_docs(spark, data_dir))


TOKENIZE_LINES_SQL = (
    f"SELECT doc_id, label, unnest({sql.LINES}) AS token FROM labelled_docs"
)


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term frequencies (bag of words) of each document."""
    return tokens.word_counts(_read_all_docs(spark, data_dir)).select(
        "doc_id", "token", "label", "tf"
    )


DOCUMENT_WORD_COUNTS_SQL = f"""
SELECT doc_id, token, label, count(*) AS tf FROM ({TOKENIZE_WHITESPACE_SQL}) GROUP BY ALL"""


def line_word_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per-class violations of the one-word-per-line format that line scoring assumes."""
    return tokens.line_word_mismatch(_read_all_docs(spark, data_dir))


LINE_WORD_MISMATCH_SQL = rf"""
SELECT label, count(*) AS n_docs, sum(COLUMNS('^n_'))::BIGINT,
    count(*) FILTER (n_empty_lines + n_spaced_lines > 0) AS n_docs_affected
FROM (
    SELECT label, len({sql.WORDS}) AS n_words, len(lines) AS n_lines,
        len(list_filter(lines, lambda line: line = '')) AS n_empty_lines,
        len(list_filter(lines, lambda line: regexp_matches(line, '[ \t\f]'))) AS n_spaced_lines
    FROM (SELECT *, {sql.LINES} AS lines FROM labelled_docs))
GROUP BY label"""


def audit_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the folder corpus, flagging those that training would skip or misread."""
    return tokens.audit_files(
        read_table(spark, data_dir, "corpus_files"), root_name="corpus"
    )


AUDIT_CORPUS_FILES_SQL = """
SELECT path, coalesce(segments[-2], 'corpus') AS parent, segments[-1] AS name,
    CASE
        WHEN regexp_matches(path, '(^|/)[_.]') THEN 'hidden'
        WHEN len(segments) = 1 THEN 'stray'
        WHEN len(segments) > 2 THEN 'nested'
        ELSE 'document'
    END AS status,
    octet_length(content) AS n_bytes, starts_with(hex(content), 'EFBBBF') AS has_bom,
    try(decode(content)) IS NOT NULL AS is_utf8
FROM (SELECT *, string_split(path, '/') AS segments FROM corpus_files)"""


def _read_all_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "labelled_docs").select(
        "doc_id", "label", "text"
    )
