"""Totals, rankings and running sums that stay distributed when group sizes are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from wordprior.runtime import materialize, materialize_with_metrics


def with_total(summary: DataFrame, value: Column, by: Sequence[str] = ()) -> DataFrame:
    """Add ``total`` to a per-class summary: a count summed per group, or globally without ``by``."""
    if by:
        return summary.withColumn("total", F.sum(value).over(Window.partitionBy(*by)))
    materialized, metrics = materialize_with_metrics(summary, total=F.sum(value))
    return materialized.withColumn("total", lit(metrics["total"]).cast("long"))


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, so no task receives a whole large group.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= limit)


def running_totals(
    df: DataFrame, by: Sequence[str], order_by: Column, **sums: str
) -> DataFrame:
    """Add running sums per group, as ``new_column="summed_column"``; ``order_by`` must have no ties.

    A plain window would sort each group in a single task. Instead, rows are split into similarly
    sized range partitions, and each partition's sums are offset by the totals of the preceding ones.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, order_by).withColumn(
            "range_no", spark_partition_id()
        )
    )
    keys = [*by, "range_no"]
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys)
        .agg(*(F.sum(column).alias(name) for name, column in sums.items()))
        .withColumns(
            {name: coalesce(F.sum(name).over(offset_window), lit(0)) for name in sums}
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: col(name) + F.sum(column).over(running_window)
        for name, column in sums.items()
    }
    return partitioned.join(offsets, keys).withColumns(totals).drop("range_no")
