"""Array expressions, mainly for arrays that hold one value per class in label order."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    array_position,
    col,
    exp,
    from_json,
    get,
    lit,
    transform,
    when,
)

# Relative tolerance for ties: scores this close differ only by floating-point summation order.
TIE_TOLERANCE = 1e-12


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it in ``body``.

    Without this, an expression used inside an array lambda is evaluated again for every element.
    """
    return transform(array(value), body)[0]


def array_literal(values: Iterable, element_type: str = "double") -> Column:
    """Build an array literal that is a single plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def label_index(labels: Sequence[str], label_col: str = "label") -> Column:
    """Return the zero-based index of a row's label in ``labels``, or -1 if it is not found."""
    return (array_position(array_literal(labels, "string"), col(label_col)) - 1).cast(
        "int"
    )


def label_at(labels: Sequence[str], index: Column | str) -> Column:
    """Return the label at ``index``, or null if the index is null or out of range."""
    return get(array_literal(labels, "string"), index)


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def argmax(scores: Column | str) -> Column:
    """Return the index of the highest non-null score (first on ties), or -1 if there is none."""

    def find_max_position(values: Column) -> Column:
        max_score = array_max(values)
        return let(
            max_score - TIE_TOLERANCE * (F.abs(max_score) + 1),
            lambda threshold: array_position(
                transform(values, lambda x: x >= threshold), True
            ),
        )

    return (let(scores, find_max_position) - 1).cast("int")


def top_k_indices(scores: str, k: int) -> Column:
    """Return the indices of the top ``k`` scores, highest first, padded with -1 to length ``k``."""

    def append_next_index(indices: Column, _: Column) -> Column:
        remaining = transform(
            scores, lambda score, i: when(~array_contains(indices, i), score)
        )
        return array_append(indices, argmax(remaining))

    return aggregate(
        array_literal(range(k), "int"), array_literal([], "int"), append_next_index
    )


def subtract_max(scores: str) -> Column:
    """Subtract the maximum from each score so exponentials neither overflow nor all underflow."""
    return let(
        array_max(scores), lambda max_score: transform(scores, lambda x: x - max_score)
    )


def softmax(scores: str) -> Column:
    """Convert log scores to probabilities that sum to 1."""

    def normalize(weights: Column) -> Column:
        return let(
            array_sum(weights), lambda total: transform(weights, lambda w: w / total)
        )

    return let(transform(subtract_max(scores), exp), normalize)
