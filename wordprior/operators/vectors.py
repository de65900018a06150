"""Build and aggregate tables with one array per token and one element per class.

Scoring joins each token occurrence to one such row and sums the arrays per document. Compared
with one row per token and class, that saves a join match and a hash lookup for every class.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
)

from wordprior.functions.arrays import array_literal, label_index

# Maximum number of sums per aggregation. Spark disables codegen for much wider aggregations.
MAX_SUM_COLUMNS = 64


def sum_vectors(
    rows: DataFrame,
    by: Sequence[str],
    width: int,
    element_sql: str,
    output_col: str,
    index_col: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Sum vectors of ``width`` elements per group into the array column ``output_col``.

    ``element_sql`` is the SQL template for element ``{i}`` of a row's vector; nulls count as 0.
    ``extra_aggs`` are additional aggregates. Long vectors are summed in slices to bound the query
    plan size. If each row has a single element, set ``index_col`` to the column containing its
    index to skip the other slices.
    """
    aliased_aggs = [agg.alias(alias) for alias, agg in extra_aggs.items()]

    def sum_elements(indices: Sequence) -> Column:
        sums_sql = ", ".join(
            f"coalesce(sum({element_sql.format(i=i)}), 0)" for i in indices
        )
        return (expr(f"array({sums_sql})") if sums_sql else array_literal([])).alias(
            output_col
        )

    if width <= MAX_SUM_COLUMNS:
        return rows.groupBy(*by).agg(sum_elements(range(width)), *aliased_aggs)
    starts = array_literal(range(0, width, MAX_SUM_COLUMNS), "int")
    index = coalesce(index_col, lit(0)) if index_col else None
    slices = (
        rows.withColumn(
            "start", index - index % MAX_SUM_COLUMNS if index_col else explode(starts)
        )
        .groupBy(*by, "start")
        .agg(
            sum_elements([f"(start + {i})" for i in range(MAX_SUM_COLUMNS)]),
            *aliased_aggs,
        )
        .groupBy(*by)
        .agg(
            map_from_entries(collect_list(struct("start", output_col))).alias(
                output_col
            ),
            *(F.max(alias).alias(alias) for alias in extra_aggs),
        )
    )
    zeros = array_repeat(lit(0), MAX_SUM_COLUMNS)
    ordered = transform(
        starts, lambda start: coalesce(try_element_at(output_col, start), zeros)
    )
    return slices.withColumn(output_col, F.slice(flatten(ordered), 1, width))


def vector_total(rows: DataFrame, width: int, element_sql: str) -> np.ndarray:
    """Return the element-wise sum of the vectors in all rows; see `sum_vectors`."""
    return np.array(
        sum_vectors(rows, [], width, element_sql, "total").first().total, dtype=float
    )


def class_vectors(
    entries: DataFrame,
    labels: Sequence[str],
    value: Column,
    output_col: str,
    keep: Sequence[str] = (),
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Pivot ``(label, token)`` rows into one array per token, filling missing classes with 0.

    ``keep`` lists additional grouping columns. Unless it is one of them, ``uses`` is the token's
    total ``n``. The shuffle runs on the narrow rows, before the wide arrays are built.

    ``wanted``, a table of ``(token, uses)``, restricts the result to its tokens and supplies their
    ``uses``. A token with no entries gets a zero vector if it occurs more than once, since it can
    still be a hot key.
    """
    keys = ["token", *keep]
    element_sql = "if(slot = {i}, value, NULL)"
    narrow = entries.select(
        *keys, "n", label_index(labels).alias("slot"), value.alias("value")
    )
    extra_aggs = {} if "uses" in keep else {"uses": F.sum("n")}
    if wanted is not None:
        narrow = wanted.join(narrow.hint("merge"), "token", "left")
        narrow = narrow.where("slot IS NOT NULL OR uses > 1")
        extra_aggs = {"uses": F.max("uses")}
    partitioned = narrow.repartition("token")
    return sum_vectors(
        partitioned, keys, len(labels), element_sql, output_col, "slot", **extra_aggs
    )


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix, for use inside a task."""
    return vectors.flatten().to_numpy().reshape(len(vectors), width)
