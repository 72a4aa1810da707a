"""Column expression helpers for per-row array operations, using only built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exp,
    length,
    lit,
    sequence,
    size,
    transform,
    try_divide,
    when,
)

from shoplake.functions.values import let


def positions(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` isn't positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of `values` with `combine`, in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        def combine_at_offset(offset: Column) -> Column:
            return transform(
                acc,
                lambda x, i: when(i < offset, x).otherwise(combine(acc[i - offset], x)),
            )

        return let(F.pow(2, level).cast("int"), combine_at_offset)

    def scan(array: Column) -> Column:
        levels = positions(length(F.bin(size(array))))
        return aggregate(levels, array, scan_step)

    return let(values, scan)


def share(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` / `denominator`, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
