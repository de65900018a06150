"""Spark runtime helpers: shared scratch space, checkpointing and size checks."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, coalesce, lit, octet_length
from pyspark.sql.types import ArrayType, StringType

from wordprior.errors import TooManyRowsError, WordpriorError

BROADCAST_SETTING = "spark.wordprior.broadcastBytes"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
MAX_SUMMARY_ROWS = 200_000

# Optional tuning for long-running batch and streaming jobs.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A few consecutive jobs generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
_ROW_OVERHEAD_BYTES = 48


def create_session(app_name: str = "wordprior") -> SparkSession:
    """Get or create a Spark session configured with `SESSION_SETTINGS`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not _is_local(spark):
                raise WordpriorError(
                    "set spark.checkpoint.dir to a folder on shared storage"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="wordprior-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def task_count(spark: SparkSession) -> int:
    """Return the partition count for work whose cost Spark cannot infer from the data size."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def preserve_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which checkpoints keep their partitioning and sort order."""
    # Disable AQE because checkpointing an adaptive plan loses its output partitioning.
    return changed_setting(spark, _ADAPTIVE_SETTING, "false")


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so that it survives executor loss."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def materialize_by(table: DataFrame, key: str) -> DataFrame:
    """Materialize a DataFrame partitioned and sorted by a join key, to avoid reshuffling it."""
    spark = table.sparkSession
    with preserve_partitioning(spark):
        return materialize(
            table.repartition(task_count(spark), key).sortWithinPartitions(key)
        )


def materialize_with_metrics(
    table: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return materialize(table.observe(observation, *metric_columns)), observation.get


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the broadcast size in bytes of a row of strings, numbers and numeric arrays."""
    size = lit(_ROW_OVERHEAD_BYTES + 8 * len(table.columns)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            size += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            size += coalesce(array_size(field.name), lit(0)) * 8
    return size


def materialize_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and estimate its broadcast size in bytes."""
    df, metrics = materialize_with_metrics(
        table, n_bytes=F.sum(estimate_row_bytes(table))
    )
    return df, metrics["n_bytes"] or 0


def broadcast_budget(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes.

    Unless configured, it is 1/32 of the smallest heap, capped at `MAX_DEFAULT_BROADCAST_BYTES`.
    """
    configured_bytes = spark.conf.get(BROADCAST_SETTING, None)
    if configured_bytes is not None:
        return int(configured_bytes)
    heap = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if not _is_local(spark):
        heap = min(
            heap, spark._jsc.getConf().getSizeAsMb("spark.executor.memory", "1g") << 20
        )
    return min(heap // 32, MAX_DEFAULT_BROADCAST_BYTES)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it is within the broadcast threshold."""
    df, n_bytes = materialize_with_size(table)
    return broadcast(df) if n_bytes <= broadcast_budget(table.sparkSession) else df


def collect_summary(table: DataFrame) -> list[Row]:
    """Collect a DataFrame whose size scales with the number of classes, not the corpus size."""
    rows = table.limit(MAX_SUMMARY_ROWS + 1).collect()
    if len(rows) > MAX_SUMMARY_ROWS:
        raise TooManyRowsError(
            f"a per-class summary has over {MAX_SUMMARY_ROWS} rows; is the label column an id?"
        )
    return rows


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
