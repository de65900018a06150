"""Column expressions for slash-separated paths relative to a corpus root."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    size,
    split,
    substring_index,
    try_element_at,
)

HIDDEN_PREFIXES = ("_", ".")


def depth(path: str = "path") -> Column:
    """Return the number of path segments."""
    return size(split(path, "/"))


def top_folder(path: str = "path") -> Column:
    """Return the first path segment."""
    return substring_index(path, "/", 1)


def file_name(path: str = "path") -> Column:
    """Return the last path segment."""
    return substring_index(path, "/", -1)


def parent_folder(root_name: str, path: str = "path") -> Column:
    """Return the parent folder name, or ``root_name`` for a top-level file."""
    return coalesce(try_element_at(split(path, "/"), lit(-2)), lit(root_name))


def is_hidden(path: str = "path") -> Column:
    """Check whether any path segment starts with an underscore or a dot."""
    return col(path).rlike(f"(^|/)[{''.join(HIDDEN_PREFIXES)}]")


def is_document(path: str = "path") -> Column:
    """Check whether the path has the form ``label/name`` and is not hidden."""
    return (depth(path) == 2) & ~is_hidden(path)
