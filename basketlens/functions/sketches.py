"""Mergeable, bounded-size sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^13 registers give a standard error of about 1% in at most 8 KiB. Small sets take far less.
_LOG_REGISTERS = 13


def distinct_sketch(column: str) -> Column:
    """Aggregate a non-null column into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.xxhash64(column), _LOG_REGISTERS)
