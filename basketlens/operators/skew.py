"""Skew-resistant joins and shuffles for data dominated by a single card, item or city."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with fewer rows are never treated as hot, regardless of their share of the data.
MIN_HOT_ROWS = 10_000
# Smaller partitions are coalesced up to this size, as long as every core still gets one.
ROWS_PER_TASK = 250_000
# Larger partitions are split regardless of session config, as a task may hold several sort buffers.
MAX_ROWS_PER_TASK = 300_000
# Keys are counted in this many hash buckets to limit the memory used by hot key detection.
_KEY_BUCKETS = 2**16


@dataclass(frozen=True)
class PartitionPlan:
    """A column's hot keys (``hot``) and the regular and hot partition counts (``partitions``)."""

    hot: list
    partitions: tuple[int, int]


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a lookup table of any size that has few rows per join key.

    Spark broadcasts the table if it is small enough. Otherwise, adaptive query execution (AQE)
    splits the skewed partitions of ``rows``, but only if both sides come directly from a shuffle
    and nothing relies on the join's output partitioning. An aggregation on the join key, before or
    after the join, would silently prevent that. Also joining on the key's hash preserves both
    conditions.
    """
    # Equal keys only produce the same hash if they have the same data type.
    dtypes = dict(rows.dtypes)
    cast_keys = ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in on)
    key_hash = f"xxhash64({cast_keys}) AS key_hash"
    joined = rows.selectExpr("*", key_hash).join(
        table.selectExpr("*", key_hash), ["key_hash", *on], how
    )
    return joined.drop("key_hash")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count needed to bound rows per task, assuming an even distribution."""
    row_count = rows.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / MAX_ROWS_PER_TASK),
        min(num_cores, row_count // MIN_HOT_ROWS),
        1,
    )


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by keys that have few rows each, bounding rows per task at any input size.

    Input that fits in one task is returned unchanged: forcing it into a single partition would make
    a downstream join use sort-merge where it could have used a hash join.
    """
    num_partitions = estimate_task_count(rows)
    return rows.repartition(num_partitions, *keys) if num_partitions > 1 else rows


def plan_partitions(
    rows: DataFrame, column: str, weight: Column | int = 1
) -> PartitionPlan:
    """Plan a shuffle on a non-null column that bounds rows per task at any input size.

    AQE sizes partitions by compressed bytes, a small and variable fraction of the memory a sort
    needs, and never exceeds the session's partition count. This plan uses row counts instead.

    A key is hot if it has more than half the target rows per task, so there are fewer than twice as
    many hot keys as tasks. The plan only affects data distribution, never results. For
    pre-aggregated input, ``weight`` is the number of source rows that each row represents.
    """
    shuffle_partitions = get_shuffle_partitions(rows)
    key_counts = rows.groupBy(column).agg(F.sum(F.lit(weight)).alias("rows"))
    # The rollup adds a grand total row with a null key.
    rollup_counts = key_counts.rollup(column).agg(F.sum("rows").alias("rows"))
    candidates = rollup_counts.filter(F.col("rows") >= MIN_HOT_ROWS).orderBy(
        F.desc("rows")
    )
    top_counts = dict(candidates.take(2 * shuffle_partitions + 1))
    total_rows = top_counts.pop(None, 0)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    uncapped_size = max(
        total_rows / shuffle_partitions,
        min(total_rows / num_cores, ROWS_PER_TASK),
        MIN_HOT_ROWS,
    )
    target_size = min(uncapped_size, MAX_ROWS_PER_TASK)
    hot_counts = {
        key: count for key, count in top_counts.items() if count > target_size / 2
    }
    if len(hot_counts) == 2 * shuffle_partitions:
        # There are more tasks than shuffle partitions, so take() may have truncated the hot keys.
        hot_counts = dict(key_counts.filter(F.col("rows") > target_size / 2).collect())
    hot_rows = sum(hot_counts.values())
    partition_counts = (
        max(math.ceil(count / target_size), 1)
        for count in (total_rows - hot_rows, hot_rows)
    )
    return PartitionPlan(list(hot_counts), tuple(partition_counts))


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by high-cardinality keys, bounding the number of groups per task.

    Map-side aggregation saves little on such keys and holds most of a file split in memory.
    Rows are therefore repartitioned first, and only hot keys are pre-aggregated before the shuffle.
    """
    bucket = F.pmod(F.xxhash64(*keys), _KEY_BUCKETS)
    plan = plan_partitions(rows.select(bucket.alias("bucket")), "bucket")
    is_hot = bucket.isin(*plan.hot)
    partitioned = rows.filter(~is_hot).repartition(plan.partitions[0], *keys)
    regular_df = partitioned.groupBy(*keys).agg(*aggregates)
    if not plan.hot:
        return regular_df
    return regular_df.unionByName(rows.filter(is_hot).groupBy(*keys).agg(*aggregates))


def find_hot_keys(rows: DataFrame, column: str, weight: Column | int = 1) -> list:
    """Return the keys that would skew a shuffle on ``column``; see :func:`plan_partitions`."""
    return plan_partitions(rows, column, weight).hot
