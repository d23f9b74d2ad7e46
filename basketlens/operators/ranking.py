"""Exact ranks and quantiles for groups that are too large to sort in one task.

Each group is split into range buckets (the ``slice`` column). A cumulative sum of bucket sizes
gives each bucket's offset, so rows only need to be sorted within a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.numbers import integer_divide
from basketlens.operators.skew import lookup_join
from basketlens.sources.scratch import materialize

# Buckets are log-scaled: 1/1024 wide near zero and wider as magnitude grows. Shopper values have
# nine decimal places, so a bucket holds at most a few million distinct values.
_SLICES_PER_UNIT = 1024


def with_position(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``position``, the cumulative weight of the preceding rows in the same group.

    Keys must not be null, and ``order_cols`` must uniquely identify each row within a group.
    """
    partitioned = df.repartitionByRange(*keys, *order_cols)
    bucketed = materialize(partitioned.withColumn("slice", F.spark_partition_id()))
    offsets = _compute_slice_offsets(bucketed, keys, weight_col).drop("slice_size")
    return _compute_positions(bucketed, offsets, keys, order_cols, weight_col).select(
        *df.columns, "position"
    )


def rank_correlation(
    df: DataFrame, keys: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Compute Spearman's correlation per group over the ``n`` rows with both values non-null."""
    ranked = non_null_df = df.dropna(subset=[x_col, y_col])
    for value_col in (x_col, y_col):
        value_counts = non_null_df.groupBy(*keys, value_col).agg(
            F.count("*").alias("copies")
        )
        average_ranks = with_position(
            value_counts, keys, [value_col], "copies"
        ).selectExpr(
            *keys, value_col, f"position + (copies + 1) / 2 AS {value_col}_rank"
        )
        ranked = lookup_join(ranked, average_ranks, [*keys, value_col])
    x, y = f"{x_col}_rank", f"{y_col}_rank"
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return ranked.groupBy(*keys).agg(
        F.count("*").alias("n"), correlation.alias("rank_correlation")
    )


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    steps: Iterable[int],
    rank_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Select values by zero-based rank among each group's non-null values.

    ``rank_fn(n, k)`` returns the target rank for step ``k`` in a group of ``n`` values. Rows with
    a null key are dropped. Duplicate values are counted before the shuffle, and only buckets that
    contain a target rank are sorted.

    Returns:
        The keys, ``k``, ``n``, the value at the target rank as ``lower``, and the value at the next
        rank as ``upper``. At the last rank of a group, ``upper`` equals ``lower``.
    """
    signed_log = f"sign({value_col}) * log1p(abs({value_col}))"
    value_counts = (
        df.filter(
            " AND ".join(f"{column} IS NOT NULL" for column in (*keys, value_col))
        )
        .groupBy(*keys, value_col)
        .agg(F.expr("count(*) AS copies"))
        .selectExpr("*", f"nvl(floor({signed_log} * {_SLICES_PER_UNIT}), 0) AS slice")
    )
    target_steps = F.lit(sorted(set(steps)))

    def filter_steps_in_range(start_col: str, size_col: str) -> Column:
        """Return the steps whose target rank, or the next rank, falls in the given rank range."""
        min_rank = F.expr(f"{start_col} - 1")
        max_rank = F.expr(f"{start_col} + {size_col} - 1")
        return F.filter(
            target_steps, lambda k: rank_fn(F.col("n"), k).between(min_rank, max_rank)
        )

    offsets = (
        _compute_slice_offsets(value_counts, keys, "copies")
        .withColumn("n", F.sum("slice_size").over(Window.partitionBy(*keys)))
        .filter(F.size(filter_steps_in_range("slice_start", "slice_size")) > 0)
    )
    return (
        _compute_positions(value_counts, offsets, keys, [value_col], "copies")
        .withColumn("k", F.explode(filter_steps_in_range("position", "copies")))
        .groupBy(*keys, "k", "n")
        .agg(F.min(value_col).alias("lower"), F.max(value_col).alias("upper"))
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    parts: int,
    steps: Iterable[int] | None = None,
) -> DataFrame:
    """Compute each group's ``k / parts`` quantiles for ``k`` in ``steps`` (default 0 to ``parts``).

    Returns the columns of :func:`compute_order_statistics` plus the linearly interpolated
    ``quantile``.
    """
    order_stats = compute_order_statistics(
        df,
        keys,
        value_col,
        range(parts + 1) if steps is None else steps,
        lambda n, k: integer_divide((n - 1) * k, parts),
    )
    return order_stats.withColumn(
        "quantile",
        F.expr(f"lower + (upper - lower) * ((n - 1) * k % {parts} / {parts})"),
    )


def _preceding_weight(
    weight_col: str, keys: Sequence[str], order_cols: Sequence[str]
) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight_col).over(running_window) - F.col(weight_col)


def _compute_slice_offsets(
    bucketed: DataFrame, keys: Sequence[str], weight_col: str
) -> DataFrame:
    bucket_sizes = bucketed.groupBy(*keys, "slice").agg(
        F.sum(weight_col).alias("slice_size")
    )
    return bucket_sizes.withColumn(
        "slice_start", _preceding_weight("slice_size", keys, ["slice"])
    )


def _compute_positions(
    bucketed: DataFrame,
    offsets: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    weight_col: str,
) -> DataFrame:
    local_position = _preceding_weight(weight_col, [*keys, "slice"], order_cols)
    return bucketed.join(offsets, [*keys, "slice"]).withColumn(
        "position", F.col("slice_start") + local_position
    )
