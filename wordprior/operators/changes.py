"""Apply corpus changes and label reviews, using only the latest record for each document.

A change is ``(change_id, doc_id, is_delete, label, text, changed_at)`` and holds a document's full
new state. A review is ``(review_id, doc_id, label, reviewed_at)``. The latest record is selected by
aggregation, so frequently changed documents are reduced map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from wordprior.operators.id_sets import IdSet

CHANGE_ORDER = ("changed_at", "change_id")
REVIEW_ORDER = ("reviewed_at", "review_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each document, including deletes."""
    return _latest_per_document(changes, CHANGE_ORDER)


def filter_new_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each document's latest change if it is newer than all its changes in ``applied``."""
    is_outdated = (col("new.doc_id") == col("old.doc_id")) & (
        struct(*(f"new.{column}" for column in CHANGE_ORDER))
        <= struct(*(f"old.{column}" for column in CHANGE_ORDER))
    )
    return (
        get_latest_changes(changes)
        .alias("new")
        .join(applied.alias("old"), is_outdated, "left_anti")
    )


def apply_changes(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to ``docs``, returning ``(doc_id, label, text, last_change_id)``."""
    unchanged = IdSet(changes).exclude(docs.select("doc_id", "label", "text"))
    upserts = (
        get_latest_changes(changes)
        .where("NOT is_delete")
        .selectExpr("doc_id", "label", "text", "change_id AS last_change_id")
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def label_from_reviews(docs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the documents labelled by reviewers, each with its latest non-null ``label``."""
    latest_reviews = _latest_per_document(
        reviews.where(col("label").isNotNull()), REVIEW_ORDER
    )
    return docs.join(latest_reviews.select("doc_id", "label"), "doc_id")


def _latest_per_document(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    value_columns = [column for column in df.columns if column != "doc_id"]
    latest_values = (
        max_by(column, struct(*order_by)).alias(column) for column in value_columns
    )
    return df.groupBy("doc_id").agg(*latest_values).select(df.columns)
