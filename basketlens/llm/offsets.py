"""Distributed prefix sums over a table or groups of any size, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basketlens.sources.scratch import materialize


def sum_before(column: str, window: WindowSpec) -> Column:
    """Return the exclusive prefix sum of ``column`` over the window (0 for the first row)."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(cumulative_window) - F.col(column)


def with_offsets(
    df: DataFrame, weight_col: str, order_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``offset`` (exclusive prefix sum), zero-based ``rank`` and ``total`` weight per group.

    Rows are range-partitioned, which also splits large groups and long runs of ties. Only the
    per-partition totals go to a single task; each partition then computes its own prefix sums.
    Partitions are materialized first because Spark resamples range boundaries in every job.
    """
    range_partitioned = df.withColumn(
        "part", F.spark_partition_id()
    ).repartitionByRange(*by, *order_cols, "part")
    partition_key = F.struct(*by, F.spark_partition_id().alias("number"))
    partitioned = materialize(range_partitioned.withColumn("part", partition_key))

    partition_totals = partitioned.groupBy("part").agg(
        F.sum(weight_col).alias("weight"), F.count("*").alias("rows")
    )
    group_window = Window.partitionBy(*(f"part.{key}" for key in by))
    partition_offsets = partition_totals.select(
        "part",
        sum_before("weight", group_window.orderBy("part.number")).alias("part_offset"),
        sum_before("rows", group_window.orderBy("part.number")).alias("part_rank"),
        F.sum("weight").over(group_window).alias("total"),
    )

    partition_window = Window.partitionBy("part").orderBy(*order_cols)
    return partitioned.join(partition_offsets, "part").select(
        *df.columns,
        (F.col("part_offset") + sum_before(weight_col, partition_window)).alias(
            "offset"
        ),
        (F.col("part_rank") + F.row_number().over(partition_window) - 1).alias("rank"),
        "total",
    )
