"""Report on credentials leaked in documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from wordprior.llm.queries.inputs import documents
from wordprior.llm.secret_scan import STRONG_PATTERNS, scan_secrets


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secrets found in each document.

    Returns counts and a digest of the strong findings, plus all findings as ``kind:start:end``.
    """
    strong_kinds = [pattern.name for pattern in STRONG_PATTERNS]
    return scan_secrets(documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(_filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(_format_spans(_filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )


def _filter_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))


def _format_spans(secrets: Column) -> Column:
    spans = transform(
        secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(spans, ",")
