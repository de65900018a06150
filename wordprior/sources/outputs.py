"""Versioned output folders with atomic publishing.

A job writes to a new version folder, then publishes it by creating a small commit marker::

    output/
        v000001-6f1c2a9e/      an earlier run
        v000002-b07d41c3/      the current output
        v000003-19aa05d2/      an incomplete run with no commit marker
        _published/000001.json
        _published/000002.json

Readers use the highest-numbered marker, so they see a consistent snapshot of the latest complete
run, even while a job is writing. Each folder supports one writer at a time.

This module never deletes data from earlier runs. A version may reference tables of earlier ones,
and its marker lists every path it depends on; unreferenced earlier versions are safe to clean up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wordprior.errors import MissingOutputError
from wordprior.operators.counts import add_counts
from wordprior.sources.locations import Location

# Appending to a table with this many parts triggers compaction of its newest parts.
MAX_PARTS = 32

_SAVED_FIELDS = ("name", "notes", "schemas", "parts", "count_keys")


@dataclass
class Version:
    """A complete output snapshot: tables, files and their metadata.

    Attributes:
        root: The output folder.
        number: The sequential version number, starting at 1.
        name: The subfolder of ``root`` that this version writes to.
        notes: Arbitrary job metadata; must be JSON-serializable.
        schemas: The schema of each table, as JSON.
        parts: Each table's data paths, relative to ``root``, with their sizes in bytes.
        count_keys: The grouping keys used to sum the parts of each count table.
    """

    root: Location
    number: int
    name: str
    notes: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    parts: dict[str, dict[str, int]] = field(default_factory=dict)
    count_keys: dict[str, list[str]] = field(default_factory=dict)

    def path(self, name: str = "") -> str:
        """Return the path of this version, or of one of its tables or subfolders."""
        return f"{self.root}/{self.name}/{name}".rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether this version contains the named table."""
        return name in self.parts

    def read(self, name: str) -> DataFrame:
        """Read a table; fails if it is missing or a part no longer has its recorded size."""
        if not self.has(name):
            raise MissingOutputError(f"{self.path()} has no table {name!r}")
        for part, n_bytes in self.parts[name].items():
            location = self.root / part
            if not location.exists() or location.total_bytes() != n_bytes:
                raise MissingOutputError(f"{location} is missing or incomplete")
        rows = self._scan(name, self.parts[name])
        return self._merged(name, rows) if len(self.parts[name]) > 1 else rows

    def write(
        self, name: str, table: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table as Parquet and return the stored copy."""
        if partition_by:
            table = table.hint("rebalance", partition_by)
        table.write.parquet(self.path(name), partitionBy=partition_by)
        part = f"{self.name}/{name}"
        self.schemas[name] = table.schema.jsonValue()
        self.parts[name] = {part: (self.root / part).total_bytes()}
        return self._scan(name, [part])

    def keep(self, name: str, previous: Version) -> None:
        """Carry a table over from the previous version without copying it."""
        self.schemas[name], self.parts[name] = (
            previous.schemas[name],
            previous.parts[name],
        )
        if name in previous.count_keys:
            self.count_keys[name] = previous.count_keys[name]

    def append(self, name: str, rows: DataFrame, previous: Version | None) -> None:
        """Append rows to a table, referencing the previous version's parts without copying them.

        The newest parts are compacted periodically to avoid accumulating small files.
        An old part is only rewritten together with at least as much newer data.
        """
        retained_parts = dict(previous.parts.get(name, {})) if previous else {}
        if len(retained_parts) >= MAX_PARTS:
            parts_to_compact = dict(
                [retained_parts.popitem(), retained_parts.popitem()]
            )
            while retained_parts and next(reversed(retained_parts.values())) <= sum(
                parts_to_compact.values()
            ):
                parts_to_compact.update([retained_parts.popitem()])
            rows = self._merged(
                name, rows.unionByName(previous._scan(name, parts_to_compact))
            )
            rows = rows.hint("rebalance")
        self.write(name, rows)
        self.parts[name] = retained_parts | self.parts[name]

    def add_counts(
        self,
        name: str,
        deltas: DataFrame,
        keys: Sequence[str],
        previous: Version | None,
    ) -> None:
        """Apply deltas, which may be negative, to the previous version's count table.

        Only the deltas are written. They are summed on read or during compaction.
        """
        self.count_keys[name] = list(keys)
        self.append(name, self._merged(name, deltas), previous)

    def _merged(self, name: str, rows: DataFrame) -> DataFrame:
        return (
            add_counts(None, rows, self.count_keys[name])
            if name in self.count_keys
            else rows
        )

    def _scan(self, name: str, parts: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self.schemas[name])
        paths = (f"{self.root}/{part}" for part in parts)
        return self.root.spark.read.schema(schema).parquet(*paths).select(schema.names)


class OutputFolder:
    """Reads and publishes the versions stored under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)
        self._markers = self.root / "_published"
        self._highest_seen = 0

    def latest(self) -> Version | None:
        """Return the current version, or None if nothing has been published."""
        if not self._highest_seen:
            names = (
                name for name in self._markers.children() if name.endswith(".json")
            )
            self._highest_seen = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        # Streams call this on every batch, so subsequent calls only check for newer markers.
        while self._marker(self._highest_seen + 1).exists():
            self._highest_seen += 1
        return self.version(self._highest_seen) if self._highest_seen else None

    def current(self) -> Version:
        """Return the current version; fails if nothing has been published."""
        version = self.latest()
        if version is None:
            raise MissingOutputError(f"nothing has been published in {self.root}")
        return version

    def version(self, number: int) -> Version:
        """Return a published version by its 1-based number."""
        marker = self._marker(number)
        if not marker.exists():
            raise MissingOutputError(f"{self.root} has no version {number}")
        return Version(self.root, number, **json.loads(marker.read_text()))

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[Version]:
        """Yield a new, empty version and commit it as the current one if the block succeeds."""
        previous = self.latest()
        number = previous.number + 1 if previous else 1
        version = Version(
            self.root, number, f"v{number:06d}-{uuid.uuid4().hex[:8]}", notes
        )
        yield version
        manifest = {key: getattr(version, key) for key in _SAVED_FIELDS}
        temp_marker = self._markers / f"{version.name}.draft"
        temp_marker.write_text(json.dumps(manifest))
        temp_marker.rename(self._marker(number))

    def _marker(self, number: int) -> Location:
        return self._markers / f"{number:06d}.json"


def read_output(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table from the current version of an output folder."""
    return OutputFolder(spark, path).current().read(table)
