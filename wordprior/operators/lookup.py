"""Skew-aware left joins against a lookup table that may be too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    log2,
    when,
)

from wordprior.operators.vectors import sum_vectors
from wordprior.runtime import (
    broadcast_budget,
    collect_summary,
    materialize,
    materialize_with_size,
    estimate_row_bytes,
)


def count_key_frequencies(
    occurrences: DataFrame, keys: Sequence[str] = ("token",)
) -> DataFrame:
    """Return each distinct non-null join key with its frequency in ``uses``."""
    return (
        occurrences.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count("*").alias("uses"))
    )


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per key, such as a model's weights per token.

    Attributes:
        rows: The table data. An optional ``uses`` column holds each key's frequency, either in
            lookups or in the counted data.
        keys: The join key columns.
        n_bytes: The estimated broadcast size, available once the table is materialized.
    """

    rows: DataFrame
    keys: tuple[str, ...] = ("token",)
    n_bytes: int | None = None

    def stored(self) -> LookupTable:
        """Return the table materialized with a size estimate, unless it already has one."""
        if self.n_bytes is not None:
            return self
        df, n_bytes = materialize_with_size(self.rows)
        return replace(self, rows=df, n_bytes=n_bytes)

    def replacing(self, old_col: str, new_col: Column) -> LookupTable:
        """Replace a column with one of the same size, preserving the table's size estimate."""
        return replace(self, rows=self.rows.select("*", new_col).drop(old_col))

    def look_up(self, occurrences: DataFrame) -> DataFrame:
        """Left join ``occurrences`` to this table without shuffling rows with hot keys.

        The whole table is broadcast if it fits the broadcast budget. Otherwise, the most frequent
        keys that fit are broadcast and the rest use a shuffle join. That scans ``occurrences``
        more than once, so it should be materialized or cheap to recompute; `sum_weights` avoids
        the extra scans.
        """
        keys = list(self.keys)
        table = self.stored()
        if not table._fits() and "uses" not in table.rows.columns:
            # Include keys missing from the table, since they can be just as skewed.
            requested = count_key_frequencies(occurrences, keys).join(
                table.rows.hint("merge"), keys, "left"
            )
            table = LookupTable(requested, self.keys).stored()
        if table._fits():
            return occurrences.join(broadcast(table.rows.drop("uses")), keys, "left")

        joined, is_resolved, cold_rows = table._try_frequent(occurrences)
        shuffled = (
            joined.where(~is_resolved)
            .select(occurrences.columns)
            .join(cold_rows, keys, "left")
        )
        return joined.where(is_resolved).unionByName(shuffled).drop("uses")

    def sum_weights(
        self,
        occurrences: DataFrame,
        by: Sequence[str],
        width: int,
        amount: str = "1",
        counted: str = "token IS NOT NULL",
        reread: bool = False,
    ) -> DataFrame:
        """Sum token ``weights`` per group in one pass, returning ``(*by, scores, n_tokens)``.

        ``amount`` is a SQL expression for each row's multiplier, and ``counted`` is a SQL
        predicate for whether the row contributes to ``n_tokens``. The table must have a ``uses``
        column. If it is too large to broadcast, hot-key matches are pre-aggregated to one row per
        group and materialized with the amounts of the remaining tokens. Only those tokens use a
        shuffle join, where Spark splits partitions skewed by unknown tokens. With ``reread``, a
        second scan finds those tokens instead, so that they and the pre-aggregated matches are
        each shuffled once rather than twice.
        """

        def aggregate_scores(
            df: DataFrame, keys: Sequence[str], n: Column, **aggs: Column
        ) -> DataFrame:
            total = coalesce(F.sum(n), lit(0))
            element_sql = "get(weights, {i}) * amount"
            return sum_vectors(
                df, keys, width, element_sql, "scores", n_tokens=total, **aggs
            )

        table = self.stored()
        token_count = when(expr(counted), col("amount"))
        occurrences = occurrences.select(*by, "token", expr(amount).alias("amount"))
        if table._fits() or reread:
            return aggregate_scores(table.look_up(occurrences), by, token_count)

        joined, is_resolved, cold_rows = table._try_frequent(occurrences)
        tagged = joined.withColumn("missed", when(~is_resolved, col("token")))
        partial_sums = materialize(
            aggregate_scores(
                tagged, [*by, "missed"], token_count, amount=F.sum("amount")
            )
        )
        hits = partial_sums.where("missed IS NULL").selectExpr(
            *by, "scores AS weights", "1 AS amount", "n_tokens"
        )
        misses = (
            partial_sums.where("missed IS NOT NULL")
            .selectExpr(*by, "missed AS token", "amount")
            .join(cold_rows, list(self.keys), "left")
            .select(*by, "weights", "amount", token_count)
        )
        return aggregate_scores(hits.union(misses), by, col("n_tokens"))

    def _fits(self) -> bool:
        return self.n_bytes <= broadcast_budget(self.rows.sparkSession)

    def _try_frequent(
        self, occurrences: DataFrame
    ) -> tuple[DataFrame, Column, DataFrame]:
        """Broadcast join ``occurrences`` to the hot keys.

        Returns the joined rows, a predicate for those needing no further lookup (a matched or null
        key), and the lookup rows that were not broadcast.
        """
        budget = broadcast_budget(occurrences.sparkSession)
        is_hot = _frequency_bucket() >= _min_bucket_within_budget(self.rows, budget)
        joined = occurrences.join(
            broadcast(self.rows.where(is_hot)), list(self.keys), "left"
        )
        is_resolved = col("uses").isNotNull()
        for key in self.keys:
            is_resolved |= col(key).isNull()
        return joined, is_resolved, self.rows.where(~is_hot).hint("merge")


def _frequency_bucket() -> Column:
    """Return the log2 bucket of ``uses``. There are at most 64 buckets."""
    return floor(log2(greatest("uses", lit(1))))


def _min_bucket_within_budget(df: DataFrame, budget: int) -> int:
    """Return the lowest frequency bucket that fits the budget together with all higher buckets."""
    bucket_sizes = df.groupBy(_frequency_bucket()).agg(F.sum(estimate_row_bytes(df)))
    for bucket, n_bytes in sorted(collect_summary(bucket_sizes), reverse=True):
        budget -= n_bytes
        if budget < 0:
            return bucket + 1
    return 0
