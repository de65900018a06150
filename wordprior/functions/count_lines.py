"""Parse ``key TAB count`` lines. Whitespace is not trimmed, and extra fields are ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, split_part, substring_index, when

# Directory layout of a count run: its two folders and the filename prefix of its result files.
DOC_COUNTS_FOLDER = "doc_counts"
TERMS_FOLDER = "terms"
RESULT_PREFIX = "part-r"

_VALID_COUNT_PATTERN = r"\A[0-9]{1,15}\z"


def extract_key(line_col: str = "line") -> Column:
    """Extract the key field: the term or label being counted."""
    return substring_index(line_col, "\t", 1)


def has_count(line_col: str = "line") -> Column:
    """Return whether the count field is present and non-empty, without validating it."""
    return _extract_count_field(line_col) != ""


def count(line_col: str = "line") -> Column:
    """Parse the count field as a long, or return null if it is not 1 to 15 ASCII digits."""
    field = _extract_count_field(line_col)
    return when(field.rlike(_VALID_COUNT_PATTERN), field.cast("long"))


def _extract_count_field(line_col: str) -> Column:
    return split_part(line_col, lit("\t"), lit(2))
