"""Temporary checkpoints whose disk space is released as soon as a job no longer needs them."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame

from wordprior.runtime import (
    SHUFFLE_CLEANUP_SETTING,
    changed_setting,
    materialize,
    materialize_with_metrics,
)
from wordprior.sources.locations import Location


class ScratchTable:
    """Holds one checkpointed DataFrame at a time in the checkpoint directory.

    Spark cleans up checkpoint and shuffle files only on garbage collection, if at all, so an
    iterative job would accumulate them at every step. Each instance deletes only its own files.
    """

    def __init__(self):
        self._files: Location | None = None

    def store(
        self, table: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint a DataFrame and compute its metrics, like `materialize_with_metrics`.

        Its shuffle files and the previous checkpoint are then deleted.
        """
        spark = table.sparkSession
        with changed_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
            # Create a new DataFrame, because the setting is read at creation time.
            df = table.select("*")
            result, metric_values = (
                materialize_with_metrics(df, **metrics)
                if metrics
                else (materialize(df), {})
            )
        self.clear()
        self._files = Location(
            spark, result._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        return result, metric_values

    def clear(self) -> None:
        """Delete the current checkpoint. Its DataFrame must not be read afterwards."""
        if self._files is not None:
            self._files.remove()
        self._files = None
