"""Readers for the input tables of the corpus reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordprior.sources.tables import read_text_table, table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_text_table(spark, data_dir, "documents")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` labels (1 = good, 0 = bad), which cover a subset of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", "quality"
    )


def read_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``page_id`` and ``url`` of every crawled page."""
    return spark.read.schema("page_id long, url string").parquet(
        table_path(data_dir, "pages")
    )
