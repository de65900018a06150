"""Ratios, fixed-precision comparisons and deterministic pseudo-random values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    floor,
    lit,
    log10,
    md5,
    rint,
    substring,
    try_divide,
)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning NaN for 0/0. Unlike null, NaN propagates through averages."""
    return coalesce(try_divide(numerator, denominator), lit(float("nan")))


def f1_score(precision: Column, recall: Column) -> Column:
    """Return the harmonic mean of precision and recall."""
    return ratio(2 * precision * recall, precision + recall)


def to_millionths(value: Column) -> Column:
    """Return a sort key that compares values at six decimal places."""
    return rint(value * 1e6)


def round_to_significant_digits(value: Column, digits: int) -> Column:
    """Round a positive value to the given number of significant digits."""
    scale = F.pow(10.0, digits - 1 - floor(log10(value)))
    return rint(value * scale) / scale


def hash_to_uniform(key: Column | str, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1), independent of partitioning."""
    digest = md5(concat(lit(f"{seed}:"), key))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)
