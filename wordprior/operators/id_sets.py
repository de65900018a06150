"""Filter documents by a set of ids without shuffling the text of the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    floor,
    getbit,
    lit,
    pmod,
    substr,
    xxhash64,
)

from wordprior.runtime import (
    broadcast_budget,
    materialize,
    materialize_with_metrics,
    estimate_row_bytes,
)

# Size of a single Spark bitmap.
_BITMAP_BYTES = 4096
_BITMAP_BITS = 8 * _BITMAP_BYTES

# The bitmaps are smaller than the ids by at least this factor, which allows about 28 bits per id.
_SHRINKAGE = 16


class IdSet:
    """The distinct ``doc_id`` values of a table, prepared for membership tests against documents.

    The ids are broadcast if they fit the broadcast budget. Otherwise a bitmap of their hashes, sized
    to the budget, is broadcast instead. It rules out most non-matching documents map-side, and only
    the remaining candidates are shuffled for an exact check.
    """

    def __init__(self, rows: DataFrame):
        ids = rows.select("doc_id").distinct()
        self._ids, metrics = materialize_with_metrics(
            ids,
            n_bytes=F.sum(estimate_row_bytes(ids)),
            lowest=F.min("doc_id"),
            highest=F.max("doc_id"),
        )
        self._in_range = col("doc_id").between(
            lit(metrics["lowest"]), lit(metrics["highest"])
        )
        n_bytes = metrics["n_bytes"] or 0
        budget = broadcast_budget(rows.sparkSession)
        self._bitmaps = None
        if n_bytes > budget:
            n_bitmaps = max(min(budget, n_bytes // _SHRINKAGE) // _BITMAP_BYTES, 1)
            position = pmod(
                xxhash64(col("doc_id").cast("string")), n_bitmaps * _BITMAP_BITS
            )
            self._bitmap_no = floor(position / _BITMAP_BITS)
            self._bit = position % _BITMAP_BITS
            ids_by_bitmap = self._ids.groupBy(self._bitmap_no.alias("bitmap_no"))
            self._bitmaps = materialize(
                ids_by_bitmap.agg(bitmap_construct_agg(self._bit).alias("bitmap"))
            )

    def flag(self, docs: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` indicating whether each row's id is in the set."""
        member_ids = self._ids.withColumn(flag_column, lit(True))
        if self._bitmaps is None:
            flagged = docs.join(broadcast(member_ids), "doc_id", "left")
        else:
            bitmaps = broadcast(self._bitmaps)
            probed = docs.join(bitmaps, self._bitmap_no == col("bitmap_no"), "left")
            byte = substr("bitmap", floor(self._bit / 8).cast("int") + 1, lit(1))
            is_bit_set = getbit(
                conv(F.hex(byte), 16, 10).cast("int"), self._bit % 8
            ).eqNullSafe(1)
            checked = probed.where(is_bit_set).join(
                member_ids.hint("merge"), "doc_id", "left"
            )
            flagged = checked.unionByName(
                probed.where(~is_bit_set), allowMissingColumns=True
            )
        return flagged.select(
            *docs.columns, col(flag_column).isNotNull().alias(flag_column)
        )

    def select(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set.

        The id range filter is pushed down to the scan, skipping most files if ids increase over time.
        """
        flagged = self.flag(docs.where(self._in_range), "is_listed")
        return flagged.where("is_listed").drop("is_listed")

    def exclude(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the set."""
        return self.flag(docs, "is_listed").where("NOT is_listed").drop("is_listed")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``. Only rows with duplicate or null ids are shuffled."""
    flagged = IdSet(docs.groupBy("doc_id").count().where("count > 1")).flag(
        docs, "is_repeated"
    )
    may_be_duplicate = col("is_repeated") | col("doc_id").isNull()
    deduplicated = flagged.where(may_be_duplicate).dropDuplicates(["doc_id"])
    return flagged.where(~may_be_duplicate).union(deduplicated).drop("is_repeated")
