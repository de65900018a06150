"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  words\n",
    "no\xa0break or\x85split",
    "ÀB ß İ \U0001f600 é 中文 ﻿�",
    "nul\x00byte \x00",
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace up to ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark: SparkSession, rows, schema: str = SCHEMA) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def with_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns and ``odd.name``, each set to its own name, to test name conflicts."""
    return docs.withColumns({name: lit(name) for name in (*column_names, "odd.name")})


def assert_columns_unchanged(result: DataFrame, *column_names: str) -> None:
    """Assert each column added by `with_conflicting_columns` appears once and is unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    rows = result.collect()
    assert rows and all(
        row[name] == name for row in rows for name in (*column_names, "odd.name")
    )
