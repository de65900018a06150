"""Report on a tokenizer encode/decode round trip over the corpus."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2, size

from wordprior.llm.piece_coding import encode_and_decode, load_piece_model
from wordprior.llm.queries.inputs import documents

MODEL_FILE = "piece_bpe_32k.model"


def round_trip_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``ids``, token count, and digests of the ids and decoded text.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    model = load_piece_model(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )
    return encode_and_decode(docs.select("doc_id", "text"), model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `round_trip_tokens` on every document and drop the token ids."""
    return round_trip_tokens(documents(spark, data_dir)).drop("ids")
