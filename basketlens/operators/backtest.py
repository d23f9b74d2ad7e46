"""Backtest how well labels predict shoppers' later purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.keys import SHOPPER_KEY
from basketlens.operators.ranking import with_position
from basketlens.sources.scratch import materialize


def backtest(shoppers: DataFrame, later_values: DataFrame) -> DataFrame:
    """Compare the later values of each label's shoppers with all other shoppers, per measure.

    ``separation`` is the AUC: the probability that a shopper with the label has a higher value than
    one without, with ties counting half. It is computed from rank sums (Mann-Whitney U) to avoid
    a pairwise join.
    """
    distinct_values = later_values.select(
        *SHOPPER_KEY, "value_d", "value_f", "value_p"
    ).distinct()
    measures = shoppers.join(distinct_values, list(SHOPPER_KEY), "left").selectExpr(
        "label",
        "stack(3, 'd', value_d, 'f', value_f, 'p', value_p) AS (measure, value)",
    )
    counts = materialize(measures.groupBy("label", "measure", "value").count())
    non_null_counts = counts.filter("value IS NOT NULL")
    tie_counts = non_null_counts.groupBy("measure", "value").agg(
        F.sum("count").alias("tied")
    )
    ranks = with_position(tie_counts, ["measure"], ["value"], "tied")
    ranked = non_null_counts.join(ranks, ["measure", "value"])
    null_counts = counts.filter("value IS NULL")
    label_stats = (
        ranked.unionByName(null_counts, allowMissingColumns=True)
        .groupBy("label", "measure")
        .agg(
            F.expr("sum(count) AS shoppers"),
            F.expr("sum(IF(value IS NULL, 0, count)) AS measured"),
            F.expr("nvl(sum(count * value), 0) AS total"),
            F.expr("sum(count * (position + tied / 2)) AS wins"),
        )
    )

    def sum_other_labels(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("measure")) - F.col(column)

    # Subtract within-label comparisons, which add n * n / 2 to the rank sum of n shoppers.
    sample_size = F.col("measured").cast("double")
    u_statistic = F.col("wins") - sample_size * sample_size / 2
    return label_stats.select(
        "label",
        "measure",
        "shoppers",
        "measured",
        F.try_divide("total", sample_size).alias("mean_value"),
        F.try_divide(sum_other_labels("total"), sum_other_labels("measured")).alias(
            "rest_mean"
        ),
        F.try_divide(u_statistic, sample_size * sum_other_labels("measured")).alias(
            "separation"
        ),
    )
