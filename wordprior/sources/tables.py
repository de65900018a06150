"""Readers for the Parquet tables in a data folder, each stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from wordprior.sources.locations import Location

SCHEMAS = {
    "corpus_files": "path string, content binary, modified_at timestamp",
    "labelled_docs": "doc_id long, label string, text string, added_at timestamp",
    "saved_split": "doc_id long, label string, is_test boolean",
    "corpus_changes": (
        "change_id long, doc_id long, is_delete boolean, label string, text string, "
        "changed_at timestamp"
    ),
    "incoming_docs": (
        "doc_id long, feed string, text string, created_at timestamp, received_at timestamp"
    ),
    "doc_reviews": "review_id long, doc_id long, label string, reviewed_at timestamp",
    "count_file_lines": "run_id long, folder string, file_name string, line_no long, line string",
    "prediction_log": (
        "doc_id long, model_name string, label string, predicted string, confidence double, "
        "predicted_at timestamp"
    ),
    "model_classes": "model_name string, label string",
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
}

# By default a file stream ignores files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "3650000d"

_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a document table, repartitioning it if needed to parallelize tokenization."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def repartition_if_small(docs: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores if the Parquet data at ``path`` has too few non-empty splits.

    Tokenization costs far more than the shuffle. Large tables keep their existing partitioning.
    """
    spark = docs.sparkSession
    cores = spark.sparkContext.defaultParallelism
    n_bytes = Location(spark, path).total_bytes()
    if n_bytes >= cores * _ROW_GROUP_BYTES:
        return docs
    if n_bytes >= cores * _MIN_SPLIT_BYTES:
        non_empty_splits = (
            spark.read.parquet(path).select(spark_partition_id()).distinct()
        )
        if 2 * non_empty_splits.count() > cores:
            return docs
    return docs.repartition(cores, "doc_id")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(folder)
