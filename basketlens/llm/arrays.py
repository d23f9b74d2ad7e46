"""Helpers for array expressions that scale near-linearly to very large arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; in a lambda, Spark would recompute it on every use."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(start: Column, stop: Column) -> Column:
    """Return the integers in ``[start, stop)``, or an empty array if ``stop <= start``."""
    return F.when(stop > start, F.sequence(start, stop - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with an associative ``combine`` function.

    Each pass doubles the stride, for O(n log n) total work. Appending to an array in
    ``aggregate`` would instead copy it n times.
    """

    def scan_pass(acc: Column, pass_index: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), pass_index)
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan(initial: Column) -> Column:
        num_passes = F.ceil(F.log2(F.size(initial) + 1)).cast("int")
        return F.aggregate(index_range(F.lit(0), num_passes), initial, scan_pass)

    return let(values, scan)
