"""Helpers for mapping over bounded chunks of rows or groups and cleaning up shuffle files."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wordprior.llm.batches import CHUNK_BYTES, chunk_batches, find_run_bounds
from wordprior.runtime import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CHUNK_ELEMENTS = 1 << 18


def map_chunks(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence[pa.Array]],
    output_fields: dict[str, pa.DataType],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``output_fields`` without a shuffle, replacing any with the same name.

    ``func`` receives the ``input_cols`` of one chunk of rows at a time. Each chunk has about
    ``chunk_bytes`` bytes in the first input column.
    """
    col_names = [name.lower() for name in df.columns]
    input_indices = [col_names.index(name.lower()) for name in input_cols]
    passthrough_indices = [
        i
        for i, name in enumerate(col_names)
        if name not in map(str.lower, output_fields)
    ]
    output_schema = StructType(
        [
            *(df.schema[i] for i in passthrough_indices),
            *from_arrow_schema(pa.schema(output_fields)),
        ]
    )

    def append_columns(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(record_batches, chunk_bytes, input_indices[0]):
            new_columns = func(*chunk.select(input_indices).columns)
            yield pa.record_batch(
                [*chunk.select(passthrough_indices).columns, *new_columns],
                output_schema.names,
            )

    # Use positional names because mapInArrow parses a dot in a column name as nested field access.
    return df.toDF(*(f"c{i}" for i in range(len(col_names)))).mapInArrow(
        append_columns, output_schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    list_col: str,
    func: Callable[[pa.RecordBatch, list[int]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, amortizing call overhead for small groups.

    ``func`` receives the rows, sorted by ``order_col`` within each group, and the group boundary
    offsets. The ``keys`` columns must be numeric and non-null. Batches are sized by the number of
    list elements in ``list_col``.
    """

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in chunk_batches(record_batches, _CHUNK_ELEMENTS, list_col):
            buffered = pa.concat_batches([*pending, chunk])
            key_bounds = np.concatenate(
                [find_run_bounds(buffered[key].to_numpy()) for key in keys]
            )
            bounds = np.unique(key_bounds)[:-1].tolist()
            if bounds[-1]:
                yield func(buffered[: bounds[-1]], bounds)
            pending = [buffered[bounds[-1] :]]
        yield from (func(last_group, [0, len(last_group)]) for last_group in pending)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, order_col)
        .mapInArrow(process_partition, schema)
    )


def materialize_step(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame reads this config at creation time, so create a new one with select("*").
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
