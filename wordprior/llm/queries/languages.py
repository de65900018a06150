"""Report on the predicted language of each document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from wordprior.llm.language_id import fit_language_model, identify_languages
from wordprior.llm.queries.inputs import documents


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents and predict languages for all, including the 20% holdout."""
    docs = documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_language_model(docs.where(~is_held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("segments").cast("long").alias("n_segments"),
    )
