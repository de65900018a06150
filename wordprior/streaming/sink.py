"""An exactly-once sink that publishes one output version per micro-batch."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordprior.errors import WordpriorError
from wordprior.runtime import new_scratch_path
from wordprior.sources.locations import Location
from wordprior.sources.outputs import OutputFolder, Version

Trigger = Mapping[str, Any]
ApplyBatch = Callable[[DataFrame, Version | None, Version], None]

# Process all available data, then stop. Pass ``{"processingTime": "1 minute"}`` to keep running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# If set to N, a running stream deletes tables it wrote that none of its last N versions references.
# Readers must then finish with a version before it leaves the retention window.
VERSION_RETENTION_SETTING = "spark.wordprior.keptVersions"


def publish_batches(
    stream: DataFrame,
    output_dir: str,
    apply_batch: ApplyBatch,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``apply_batch(batch, previous, version)`` to write each new version.

    Each version records its batch id, so a batch that Spark replays after a restart is applied only
    if its version was not published. The checkpoint is also stored in the output folder.
    With ``output_mode="update"``, an aggregation emits only the rows updated by each batch.
    """
    spark = stream.sparkSession
    output = OutputFolder(spark, output_dir)
    cleaner = TableVersionCleaner(spark)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous = output.latest()
        last_batch_id = previous.notes.get("batch_id", -1) if previous else -1
        if batch_id < last_batch_id:
            raise WordpriorError(
                f"the stream's progress in {output.root} is older than its output"
            )
        if batch_id > last_batch_id:
            with output.publish(batch_id=batch_id) as version:
                apply_batch(batch, previous, version)
            cleaner.advance_to(version)

    return for_each_batch(
        stream, str(output.root / "_progress"), process_batch, trigger, output_mode
    )


def for_each_batch(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that stages each micro-batch as Parquet and passes it to ``process_batch``.

    Staging runs the streaming plan exactly once however often the batch is reused, and gives
    adaptive query execution accurate sizes for downstream work.
    """
    spark = stream.sparkSession

    def stage_and_process(batch: DataFrame, batch_id: int) -> None:
        staging_path = new_scratch_path(spark, "batch")
        batch.write.parquet(staging_path)
        process_batch(spark.read.schema(batch.schema).parquet(staging_path), batch_id)
        Location(spark, staging_path).remove()

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(stage_and_process)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


class TableVersionCleaner:
    """Deletes expired tables written by the current stream run, per `VERSION_RETENTION_SETTING`."""

    def __init__(self, spark: SparkSession):
        n_retained_versions = int(spark.conf.get(VERSION_RETENTION_SETTING, "0"))
        self._written: set[str] = set()
        self._needed: deque[set[str]] = deque(maxlen=n_retained_versions)

    def advance_to(self, version: Version) -> None:
        if not self._needed.maxlen:
            return
        parts = {part for table_parts in version.parts.values() for part in table_parts}
        self._needed.append(parts)
        self._written |= {part for part in parts if part.startswith(f"{version.name}/")}
        for part in self._written.difference(*self._needed):
            (version.root / part).remove()
            self._written.remove(part)
