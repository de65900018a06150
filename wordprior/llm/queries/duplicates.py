"""Reports on duplicate documents and passages in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit, octet_length, sha2, size

from wordprior.llm.jaccard_join import JaccardJoin
from wordprior.llm.queries.inputs import documents
from wordprior.llm.suffix_dedup import deduplicate_substrings

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY i ROWS 4 PRECEDING) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS i FROM worded)
    QUALIFY i >= least(n - 1, 4)
), sets AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY 1
), held AS MATERIALIZED (
    FROM shingles JOIN sets USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.one
)
SELECT doc_id, n AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and connected component at Jaccard >= 0.8."""
    return JaccardJoin(documents(spark, data_dir)).components()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document 50-byte substring deduplication stats and a digest of the kept bytes."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduplicate_substrings(
        documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
