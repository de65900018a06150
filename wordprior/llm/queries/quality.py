"""Reports on document quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordprior.llm import cotraining, quality_rules
from wordprior.llm.queries.inputs import documents, read_quality_labels
from wordprior.runtime import materialize

RULE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT row_no, i,
           list(word) OVER (PARTITION BY row_no ORDER BY i ROWS 7 PRECEDING) AS passage
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS i FROM parts)
    QUALIFY i >= 7
), repeated AS (
    SELECT row_no, i FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest(range(i - 7, i + 1)) AS place FROM repeated) GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           len(list_filter(list_zip(words, words[2:]), lambda two: two[1] = two[2])) AS n_doubled,
           len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM parts LEFT JOIN covered USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 10 * n_symbols <= n_words AND 10 * n_doubled <= 3 * n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 2 * n_letters >= word_chars AND 2 * n_capitals <= n_letters AS kept
FROM measured
"""


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and results under the minimal and standard policies."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    metrics = materialize(quality_rules.compute_quality_metrics(docs))
    return quality_rules.apply_policy(metrics, quality_rules.STANDARD).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.MINIMAL.keeps()).alias("base_failed"),
        "kept",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's co-trained quality score, per-view scores and ``kept`` flag."""
    docs = documents(spark, data_dir)
    model = cotraining.fit_quality_model(docs, read_quality_labels(spark, data_dir))
    meets_threshold = (col("quality_score") >= cotraining.QUALITY_THRESHOLD).alias(
        "kept"
    )
    return cotraining.score_quality(docs, model).select(
        "doc_id", "quality_score", meets_threshold, "content_score", "page_score"
    )
