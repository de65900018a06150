"""Document tokenization and data quality checks for input texts and files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    inline_outer,
    is_valid_utf8,
    octet_length,
    size,
    when,
)

from wordprior.functions import paths
from wordprior.functions.text import term_frequencies, has_byte_order_mark, lines, words


def tokenize(docs: DataFrame, tokens: Column, keep_empty: bool = False) -> DataFrame:
    """Explode ``tokens`` into one row per element, replacing ``text`` with ``token``.

    With ``keep_empty``, a document without tokens produces one row with a null token.
    """
    explode = explode_outer if keep_empty else F.explode
    return docs.withColumn("token", explode(tokens)).drop("text")


def tokenize_whitespace(docs: DataFrame) -> DataFrame:
    """Return one row per word occurrence."""
    return tokenize(docs, words())


def tokenize_lines(docs: DataFrame) -> DataFrame:
    """Return one row per untrimmed line, including blank lines."""
    return tokenize(docs, lines())


def word_counts(docs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return a row per document and distinct word, replacing ``text`` with ``token`` and ``tf``."""
    inline = inline_outer if keep_empty else F.inline
    term_freqs = docs.select("*", inline(term_frequencies(words()))).drop("text")
    return term_freqs.withColumn("tf", col("tf").cast("long"))


def line_word_mismatch(docs: DataFrame) -> DataFrame:
    """Count the lines per label that are empty or contain whitespace.

    These lines can never match a word in the training vocabulary.
    """
    per_document = docs.select("label", "text", lines().alias("lines")).select(
        "label",
        size(words()).alias("n_words"),
        size("lines").alias("n_lines"),
        size(F.filter("lines", lambda line: line == "")).alias("n_empty_lines"),
        size(F.filter("lines", _contains_whitespace)).alias("n_spaced_lines"),
    )
    is_affected = col("n_empty_lines") + col("n_spaced_lines") > 0
    return per_document.groupBy("label").agg(
        count("*").alias("n_docs"),
        *(F.sum(c).alias(c) for c in per_document.columns[1:]),
        count_if(is_affected).alias("n_docs_affected"),
    )


def audit_files(files: DataFrame, root_name: str) -> DataFrame:
    """Report whether training would load each ``(path, content)`` file and decode it correctly."""
    status = (
        when(paths.is_hidden(), "hidden")
        .when(paths.depth() == 1, "stray")
        .when(paths.depth() > 2, "nested")
        .otherwise("document")
    )
    return files.select(
        "path",
        paths.parent_folder(root_name).alias("parent"),
        paths.file_name().alias("name"),
        status.alias("status"),
        octet_length("content").cast("long").alias("n_bytes"),
        has_byte_order_mark("content").alias("has_bom"),
        is_valid_utf8(col("content").cast("string")).alias("is_utf8"),
    )


def _contains_whitespace(line: Column) -> Column:
    return line.contains(" ") | line.contains("\t") | line.contains("\f")
