"""Distributed connected components over an edge list, without collecting it on a single node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from wordprior.runtime import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges between ids ``low`` < ``high`` until each points to its component's minimum id.

    In each iteration, a vertex's parent is its smallest neighbour with a lower id. The edge to the
    parent is redirected to the grandparent, and any other edge to the parents of its endpoints. The
    edge count never grows, and path lengths halve. ``edges`` is read several times, so it should be
    materialized.
    """
    while True:
        parents = edges.groupBy(col("high").alias("child")).agg(
            F.min("low").alias("parent")
        )
        edges_with_parents = edges.join(
            parents.toDF("high", "above_high"), "high"
        ).join(parents.toDF("low", "above_low"), "low", "left")
        is_parent_edge = col("low") == col("above_high")
        new_src = coalesce("above_low", "low")
        new_dst = when(is_parent_edge, col("high")).otherwise(col("above_high"))
        updated_edges = (
            edges_with_parents.where(new_src != new_dst)
            .groupBy(
                least(new_src, new_dst).alias("low"),
                greatest(new_src, new_dst).alias("high"),
            )
            .agg(bool_or(~is_parent_edge | col("above_low").isNotNull()).alias("moved"))
        )
        materialized, metrics = materialize_with_metrics(
            updated_edges, n_moved=count_if("moved")
        )
        edges = materialized.drop("moved")
        if not metrics["n_moved"]:
            return edges
