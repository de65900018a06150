"""Column helpers for arrays of spans with a zero-based ``start`` and an exclusive ``end``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    get,
    ifnull,
    length,
    lit,
    sort_array,
    struct,
    substring,
    zip_with,
)

from wordprior.llm.columns import let


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and ends are sorted independently. A merged span closes wherever an end is less than the
    next start.
    """

    def merge(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (get(ends, i - 1) < start)
        )
        merged_ends = F.filter(
            ends, lambda end, i: ifnull(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    def sort_endpoints(bound_spans: Column) -> Column:
        return struct(
            *(
                sort_array(bound_spans[field]).alias(f"{field}s")
                for field in ("start", "end")
            )
        )

    return let(let(spans, sort_endpoints), merge)


def slice_outside_spans(text_bytes: Column, spans: Column) -> Column:
    """Return the unmodified bytes before, between and after sorted, disjoint spans, as strings."""

    def slice_gaps(args: Column) -> Column:
        starts = array_prepend(args["runs"]["end"].cast("array<int>"), 0)
        ends = array_append(
            args["runs"]["start"].cast("array<int>"), length(args["raw"])
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(args["raw"], start + 1, end - start).cast(
                "string"
            ),
        )

    return let(struct(text_bytes.alias("raw"), spans.alias("runs")), slice_gaps)
