"""Memory management for the executors' Python workers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Each batch is held off-heap, with two copies in the JVM and one in the Python worker.
BATCH_BYTES = 8 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNITS = ("", "k", "m", "g")


def limit_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, plus at most one row, for the rest of the session."""
    number, unit = re.match(
        r"\s*(\d+)([kmg]?)", spark.conf.get(_BATCH_SETTING).lower()
    ).groups()
    if int(number) * 1024 ** _UNITS.index(unit) > BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def slice_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Split a batch into slices of whole items, each exceeding ``limit`` by at most one item."""
    lengths = sizes.to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // limit
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return starmap(slice, pairwise([0, *boundaries.tolist(), len(lengths)]))


def release_memory() -> None:
    """Return freed memory to the OS; workers are reused across tasks and would retain it."""
    # PyArrow releases the current pool, whichever pool the method is called on. Releasing the
    # system pool trims the C heap used by NumPy and the tokenizer. The default pool goes last so
    # that it remains the current one.
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        pa.set_memory_pool(pool)
        pool.release_unused()
