"""Joining the items of arrays to a broadcast table and chaining what they find, unshuffled.

Exploding and a broadcast join leave an array's items next to each other in their task. Grouping
them with an aggregate would sort and shuffle them all, so they are gathered as they stream by.
A row costs far more than a probe of the table, so each row carries a run of several items, with
one join for each place in the run. The joins share one broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from basketlens.llm.workers import release_memory

RUN_LENGTH = 16
# Runs that a task gathers at once, unless a single array has more.
RUNS_AT_ONCE = 20_000


def lookup_array_items(
    rows: DataFrame,
    items: Column,
    table: DataFrame,
    carried: Sequence[Column],
    finish: Callable[[bytes], object],
    result: StructField,
    unmatched: bytes = b"",
) -> DataFrame:
    """Join each row's ``items`` to a bounded table of unique keys and binary values.

    Returns the ``carried`` columns, and as ``result`` what ``finish`` makes of the values, chained
    by position. An item that the table lacks gives ``unmatched``, and a null one nothing.
    """
    # The carried columns go only with a row's first run, which is there even for an empty array.
    # Generated code reads each run's items from the array in place, without copying it.
    whole = rows.select(F.struct(*carried).alias("header"), items.alias("items"))
    starts = f"sequence(0, greatest(size(items) - 1, 0), {RUN_LENGTH})"
    runs = whole.selectExpr(
        "*", f"posexplode({starts}) AS (position, start)"
    ).selectExpr(
        "position",
        "IF(position = 0, header, NULL) AS header",
        *(
            f"get(items, start + {place}) AS item_{place}"
            for place in range(RUN_LENGTH)
        ),
    )
    values = []
    for place in range(RUN_LENGTH):
        item = F.col(f"item_{place}")
        key = f"key_{place}"
        value = f"value_{place}"
        runs = runs.join(
            F.broadcast(table.toDF(key, value)), item == F.col(key), "left"
        )
        values.append(
            F.coalesce(value, F.when(item.isNull(), b"").otherwise(unmatched))
        )

    schema = StructType([*rows.select(*carried).schema, result]).toNullable()
    names = schema.names
    result_type = to_arrow_type(result.dataType)

    def chain_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_arrays(batches):
            positions = batch["position"].to_numpy()
            starts = np.flatnonzero(positions == 0)
            if (
                positions[0]
                or np.count_nonzero(np.diff(positions) != 1) != len(starts) - 1
            ):
                raise RuntimeError("the runs of an array were parted on their way")
            bounds = np.append(starts, len(positions)).astype(np.int32)
            chained = pc.binary_join(
                pa.ListArray.from_arrays(bounds, batch["values"]), b""
            )
            finished = pa.array(
                (finish(chain.as_py()) for chain in chained), result_type
            )
            yield pa.record_batch(
                [*batch["header"].take(starts).flatten(), finished], names
            )
        release_memory()

    joined = runs.select("position", "header", F.concat(*values).alias("values"))
    return joined.mapInArrow(chain_runs, schema)


def _align_batches_to_arrays(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end where an array ends."""
    pending: list[pa.RecordBatch] = []
    waiting = 0
    for batch in batches:
        if waiting >= RUNS_AT_ONCE and (cut := batch["position"].index(0).as_py()) >= 0:
            yield pa.concat_batches([*pending, batch.slice(0, cut)])
            pending, waiting, batch = [], 0, batch.slice(cut)
        pending.append(batch)
        waiting += batch.num_rows
    if waiting:
        yield pa.concat_batches(pending)
