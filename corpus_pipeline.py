"""From a raw corpus to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wordprior.llm.columns import unique_column_name
from wordprior.llm.cotraining import fit_quality_model, filter_by_quality
from wordprior.llm.jaccard_join import drop_near_duplicates
from wordprior.llm.mixing import resample_docs
from wordprior.llm.queries.inputs import documents, read_quality_labels
from wordprior.llm.queries.mixture import document_sizes, build_training_plan
from wordprior.llm.queries.tokens import round_trip_tokens
from wordprior.llm.secret_scan import redact_secrets
from wordprior.runtime import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter ``docs`` with a quality classifier co-trained on them. Without labels, keep all."""
    return filter_by_quality(
        docs, fit_quality_model(docs, read_quality_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate group. Texts with no words are not grouped."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. Rows without credentials are unchanged."""
    original_length_col = unique_column_name(docs, "length_before")
    redacted = redact_secrets(docs.withColumn(original_length_col, F.length("text")))
    length = when(
        F.length("text") != col(original_length_col), F.length("text")
    ).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", length).drop(original_length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to approximate its target size."""
    return resample_docs(docs, build_training_plan(document_sizes(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row (empty for null text), with digests of the ids and decoded text."""
    return round_trip_tokens(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet to shared scratch storage."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        output_path = new_scratch_path(spark, name)
        result.write.parquet(output_path)
        docs = spark.read.schema(result.schema).parquet(output_path)
    return docs
