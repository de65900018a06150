"""Train/test splitting of documents. A split has the schema ``(doc_id, label, is_test)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from wordprior.functions.numeric import hash_to_uniform
from wordprior.operators.id_sets import IdSet
from wordprior.runtime import broadcast_if_small, materialize

DEFAULT_TEST_FRACTION = 0.1
DEFAULT_SEED = 42

_BUCKET_BITS = 11


def split_train_test(
    docs: DataFrame,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``is_test`` based on a seeded hash of ``doc_id``, without stratifying by class."""
    if test_fraction == 0:
        return docs.withColumn("is_test", lit(False))
    uniform_hash = hash_to_uniform(col("doc_id").cast("string"), seed)
    return docs.withColumn("is_test", uniform_hash <= test_fraction)


def stratified_split(
    docs: DataFrame, one_in: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set ``is_test`` for exactly ``ceil(m / one_in)`` of a label's m documents, none if m is 1.

    The documents with the lowest hashes are held out. A histogram of the hashes locates the bucket
    containing each label's cutoff, so only that bucket is sorted rather than the whole class.
    """
    doc_hash = xxhash64(lit(seed), "doc_id")
    sort_key = struct(doc_hash.alias("draw"), "doc_id")
    bucket = shiftright(doc_hash, 64 - _BUCKET_BITS).alias("bucket")

    label_window = Window.partitionBy("label")
    class_size = F.sum("count").over(label_window)
    test_size = when(class_size > 1, ceil(class_size / one_in))
    n_preceding = F.sum("count").over(label_window.orderBy("bucket")) - col("count")
    cutoff_buckets = (
        docs.groupBy("label", bucket)
        .count()
        .withColumn("still_open", test_size - n_preceding)
        .where(col("still_open").between(1, col("count")))
    )
    cutoff_keys = (
        docs.select("label", bucket, sort_key.alias("last_ticket"))
        .join(broadcast_if_small(cutoff_buckets), ["label", "bucket"])
        .withColumn("place", row_number().over(label_window.orderBy("last_ticket")))
        .where(col("place") == col("still_open"))
        .select("label", "last_ticket")
    )
    is_test = coalesce(sort_key <= col("last_ticket"), lit(False))
    docs_with_cutoff = docs.join(broadcast_if_small(cutoff_keys), "label", "left")
    return docs_with_cutoff.select(*docs.columns, is_test.alias("is_test"))


def apply_split(docs: DataFrame, split: DataFrame) -> DataFrame:
    """Add ``is_test`` from a saved split, matching on id. Unlisted documents go to training."""
    return IdSet(split.where("is_test")).flag(docs, "is_test")


def select_holdout(docs: DataFrame, split: DataFrame) -> DataFrame:
    """Return ``(doc_id, label, found, text)`` for every test entry of a split.

    ``found`` is false for documents removed or relabelled since the split was created. Only those
    rows have a null ``text``.
    """
    join_keys = ["doc_id", "label"]
    test_entries = split.where("is_test")
    texts = (
        IdSet(test_entries).select(docs.select(*join_keys, "text")).fillna({"text": ""})
    )
    found = col("text").isNotNull().alias("found")
    return test_entries.join(texts, join_keys, "left").select(*join_keys, found, "text")


def split_totals(split: DataFrame) -> DataFrame:
    """Summarize a split as a single row of ``(n_train, n_test, n_classes)``."""
    return split.agg(
        count_if(~col("is_test")).alias("n_train"),
        count_if("is_test").alias("n_test"),
        count_distinct("label").alias("n_classes"),
    )


def reconcile_split(docs: DataFrame, split: DataFrame) -> DataFrame:
    """Reconcile documents with a saved split on id and label, with per-class and total counts."""
    doc_keys = docs.select("doc_id", "label", lit(True).alias("is_present"))
    is_present = col("is_present").isNotNull()
    is_listed = col("is_test").isNotNull()
    n_docs = count_if(is_present)
    n_test = count_if(is_present & col("is_test"))
    per_class = materialize(
        doc_keys.join(split, ["doc_id", "label"], "full")
        .groupBy("label")
        .agg(
            n_docs.alias("n_docs"),
            (n_docs - n_test).alias("n_train"),
            n_test.alias("n_test"),
            count_if(~is_listed).alias("n_unlisted"),
            count_if(~is_present).alias("n_missing"),
            (n_docs > 0).cast("long").alias("n_classes"),
        )
    )
    total = per_class.agg(
        *(coalesce(F.sum(c), lit(0)).alias(c) for c in per_class.columns[1:])
    )
    return per_class.select(lit("class").alias("scope"), "*").unionByName(
        total.withColumn("scope", lit("total")), allowMissingColumns=True
    )
