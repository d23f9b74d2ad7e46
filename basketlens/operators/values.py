"""Compute the three shopper value metrics: discount, finest and pleasure.

Each metric is a weighted mean of a score over the shopper's purchases. One-to-many relationships
(brand families per item, scores per family, cities per item) are pre-aggregated to avoid join
fan-out, so the row count never exceeds the number of sales lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.concurrency import run_concurrently
from basketlens.keys import CITY_SHOPPER_KEY, SHOPPER_KEY
from basketlens.operators.purchases import purchases
from basketlens.operators.skew import PartitionPlan, lookup_join, plan_partitions
from basketlens.operators.yardsticks import (
    compute_brand_family_weights,
    filter_non_null_city,
)
from basketlens.session import prefer_hash_joins
from basketlens.sources.scratch import materialize

# Round values so that floating-point summation order cannot break ties between shoppers.
VALUE_DECIMALS = 9

_TICKET_COUNT_EXPR = "int(count(DISTINCT ticket_id)) AS ticket_num"


@dataclass(frozen=True)
class _WeightedMean:
    """SQL expressions for a weighted mean over purchases. A null score adds only its weight."""

    name: str
    counted: str
    score: str
    weight: str

    def total_weight(self) -> Column:
        return F.expr(f"sum({self.weight}) FILTER (WHERE {self.counted})")

    def total(self) -> Column:
        return F.expr(
            f"sum(({self.score}) * ({self.weight})) FILTER (WHERE {self.counted})"
        )

    def terms(self) -> dict[str, Column]:
        """Return the per-row weighted score and weight, both null unless ``counted`` is true."""
        exprs = {"total": f"({self.score}) * ({self.weight})", "weight": self.weight}
        return {
            f"{self.name}_{suffix}": F.expr(f"IF({self.counted}, {expr}, NULL)")
            for suffix, expr in exprs.items()
        }

    def mean(self) -> Column:
        return self.ratio(self.total(), self.total_weight())

    def ratio(self, total: Column, weight: Column) -> Column:
        return F.round(F.try_divide(total, weight), VALUE_DECIMALS).alias(self.name)


_DISCOUNT_MEAN = _WeightedMean(
    "value_d",
    counted="once_for_discount",
    score="1 - try_divide(price, max_price)",
    weight="disc_weight * pow(quantity / unit_quantity, 2)",
)


def _finest_mean(model: int) -> _WeightedMean:
    return _WeightedMean(
        f"value_f_{model}",
        counted="once_for_finest",
        score=f"item_amplitude_{model}",
        weight=f"item_weight_{model}",
    )


def _pleasure_mean(model: int) -> _WeightedMean:
    return _WeightedMean(
        f"value_p_{model}",
        counted="once_for_pleasure",
        score=f"family_score_{model}",
        weight=f"family_scores_{model} * quantity * portions_per_unit",
    )


def compute_discount_values(sales: DataFrame) -> DataFrame:
    """Compute each shopper's weighted mean discount relative to the item's maximum city price.

    Unusually large quantities and widely bought items get the highest weights.
    """
    return _aggregate_by_shopper(
        _prepare_purchases(sales, plan_partitions(sales, "item_id")), _DISCOUNT_MEAN
    )


def find_top_discount_items(sales: DataFrame) -> DataFrame:
    """Return the item contributing most to each shopper's discount value; ties go to the lowest ID.

    ``contribution`` is the item's share of the total weight multiplied by its discount.
    """
    item_discounts = (
        _prepare_purchases(sales, plan_partitions(sales, "item_id"))
        .groupBy(*SHOPPER_KEY, "item_id")
        .agg(
            F.zeroifnull(_DISCOUNT_MEAN.total()).alias("total"),
            _DISCOUNT_MEAN.total_weight().alias("weight"),
            _DISCOUNT_MEAN.mean(),
        )
    )
    sort_keys = (-F.round("total", VALUE_DECIMALS), "item_id")
    ranking_struct = F.struct(*sort_keys, "total", "weight", "value_d")
    top_items = item_discounts.groupBy(*SHOPPER_KEY).agg(
        F.min(ranking_struct).alias("main"), F.sum("weight").alias("all_weight")
    )
    return top_items.selectExpr(
        *SHOPPER_KEY,
        "main.item_id",
        "main.weight / all_weight AS weight_share",
        "main.value_d AS item_discount",
        "main.total / all_weight AS contribution",
    )


def compute_finest_values(
    sales: DataFrame, item_brands: DataFrame, amplitudes: DataFrame
) -> DataFrame:
    """Compute each shopper's mean brand amplitude, weighted by brand rarity, ignoring quantity."""
    partition_plan = plan_partitions(sales, "item_id")
    item_amplitudes = _compute_item_amplitudes(
        sales, partition_plan, item_brands, amplitudes
    )
    purchases_df = _prepare_purchases(
        sales, partition_plan, item_columns=item_amplitudes
    )
    return _aggregate_by_shopper(purchases_df, replace(_finest_mean(0), name="value_f"))


def compute_pleasure_values(
    sales: DataFrame, family_scores: DataFrame, own_city: bool = False
) -> DataFrame:
    """Compute each shopper's mean pleasure (treat) score, weighted by normalized quantity."""
    partition_plan, family_stats = run_concurrently(
        sales.sparkSession,
        partial(plan_partitions, sales, "item_id"),
        partial(_aggregate_family_scores, family_scores),
    )
    purchases_df = lookup_join(
        _prepare_purchases(sales, partition_plan, own_city),
        family_stats,
        ["family_code"],
        "left",
    )
    return _aggregate_by_shopper(
        purchases_df, replace(_pleasure_mean(0), name="value_p")
    )


def compute_customer_values(
    sales: DataFrame,
    item_brands: DataFrame,
    amplitudes: DataFrame,
    family_scores: DataFrame,
    own_city: bool = False,
    item_line_counts: DataFrame | None = None,
) -> DataFrame:
    """Return ticket counts per card, city and store, with the three values per card and store.

    ``item_line_counts`` holds the sales ``count`` by ``item_id`` or a finer grain; it saves a scan.
    """
    models = [(amplitudes, family_scores)]
    return compute_customer_values_per_model(
        sales, item_brands, models, own_city, item_line_counts
    )[0]


def compute_customer_values_per_model(
    sales: DataFrame,
    item_brands: DataFrame,
    models: Sequence[tuple[DataFrame, DataFrame]],
    own_city: bool = False,
    item_line_counts: DataFrame | None = None,
) -> list[DataFrame]:
    """Return a :func:`compute_customer_values` result for each (amplitudes, family scores) pair.

    Deduplication, item statistics and brand weights do not depend on the scores, so the sales are
    shuffled and sorted once regardless of the number of models.
    """
    amplitudes, family_scores = zip(*models)
    count_source, line_count = (
        (sales, 1) if item_line_counts is None else (item_line_counts, F.col("count"))
    )
    partition_plan = plan_partitions(count_source, "item_id", line_count)
    item_amplitudes, family_stats = run_concurrently(
        sales.sparkSession,
        partial(
            _compute_item_amplitudes, sales, partition_plan, item_brands, *amplitudes
        ),
        partial(_aggregate_family_scores, *family_scores),
    )
    purchases_df = _prepare_purchases(sales, partition_plan, own_city, item_amplitudes)
    scored_purchases = lookup_join(purchases_df, family_stats, ["family_code"], "left")
    model_metrics = [
        (_finest_mean(model), _pleasure_mean(model)) for model in range(len(models))
    ]
    metrics = (_DISCOUNT_MEAN, *(metric for pair in model_metrics for metric in pair))
    city_totals = _sum_by_city(
        scored_purchases, metrics, sum(partition_plan.partitions)
    )

    def mean_across_cities(metric: _WeightedMean) -> Column:
        shopper_window = Window.partitionBy(*SHOPPER_KEY)
        sums = (
            F.sum(f"{metric.name}_{suffix}").over(shopper_window)
            for suffix in ("total", "weight")
        )
        return metric.ratio(*sums)

    shopper_values = city_totals.select(
        *CITY_SHOPPER_KEY, *map(mean_across_cities, metrics), "ticket_num"
    )
    if len(models) > 1:
        shopper_values = materialize(shopper_values)
    return [
        shopper_values.selectExpr(
            *CITY_SHOPPER_KEY,
            f"{finest.name} AS value_f",
            "value_d",
            f"{pleasure.name} AS value_p",
            "ticket_num",
        )
        for finest, pleasure in model_metrics
    ]


def member_tickets(sales: DataFrame) -> DataFrame:
    """Count distinct tickets per card, city and store."""
    return (
        filter_non_null_city(sales)
        .groupBy(*CITY_SHOPPER_KEY)
        .agg(F.expr(_TICKET_COUNT_EXPR))
    )


def _prepare_purchases(
    sales: DataFrame,
    partition_plan: PartitionPlan,
    own_city: bool = False,
    item_columns: DataFrame | None = None,
) -> DataFrame:
    return purchases(
        sales, partition_plan.hot, own_city, item_columns, partition_plan.partitions
    )


def _aggregate_by_shopper(purchases_df: DataFrame, *values: _WeightedMean) -> DataFrame:
    return purchases_df.groupBy(*SHOPPER_KEY).agg(*(metric.mean() for metric in values))


def _sum_by_city(
    purchases_df: DataFrame, values: Sequence[_WeightedMean], num_partitions: int
) -> DataFrame:
    """Count tickets and sum each metric's weighted scores and weights per card, city and store.

    The input is partitioned by item, so a ticket's rows are rarely co-located. Repartition first,
    as partial aggregation would hold nearly all rows in memory on top of each task's sort buffers.
    """
    terms = {name: term for metric in values for name, term in metric.terms().items()}
    ticket_key = (*CITY_SHOPPER_KEY, "ticket_id")
    repartitioned = (
        purchases_df.withColumns(terms)
        .select(*ticket_key, *terms)
        .repartition(num_partitions, *ticket_key)
    )
    sums = (F.sum(name).alias(name) for name in terms)
    return repartitioned.groupBy(*CITY_SHOPPER_KEY).agg(
        F.expr(_TICKET_COUNT_EXPR), *sums
    )


def _compute_item_amplitudes(
    sales: DataFrame,
    partition_plan: PartitionPlan,
    item_brands: DataFrame,
    *models: DataFrame,
) -> DataFrame:
    """Compute the total weight and weighted mean amplitude of each item's brand families.

    Missing amplitudes default to 0. An item's brand families are deduplicated by weight and
    amplitude. Each model produces a pair of columns suffixed with its index.
    """
    amplitude_dfs = [
        amplitudes.selectExpr("brand_family", "amplitude") for amplitudes in models
    ]
    scored_brand_dfs = [
        materialize(lookup_join(item_brands, df, ["brand_family"], "left"))
        for df in amplitude_dfs
    ]
    with prefer_hash_joins(sales.sparkSession):
        weights = materialize(
            compute_brand_family_weights(
                sales, scored_brand_dfs[0], sum(partition_plan.partitions)
            )
        )
    item_amplitude_dfs = (
        lookup_join(brands, weights, ["brand_family"])
        .selectExpr("item_id", "weight", "nvl(amplitude, 0) AS amplitude")
        .repartition("item_id")
        .distinct()
        .groupBy("item_id")
        .agg(
            F.expr(f"sum(weight) AS item_weight_{model}"),
            F.expr(f"sum(weight * amplitude) / sum(weight) AS item_amplitude_{model}"),
        )
        for model, brands in enumerate(scored_brand_dfs)
    )
    return reduce(lambda left, right: left.join(right, "item_id"), item_amplitude_dfs)


def _aggregate_family_scores(*models: DataFrame) -> DataFrame:
    """Compute the count and mean of distinct name scores per family code for each model."""
    family_stats_dfs = (
        family_scores.groupBy("family_code").agg(
            F.expr(f"count(DISTINCT n_score) AS family_scores_{model}"),
            F.expr(f"avg(DISTINCT n_score) AS family_score_{model}"),
        )
        for model, family_scores in enumerate(models)
    )
    joined = reduce(
        lambda left, right: left.join(right, "family_code", "full"), family_stats_dfs
    )
    return materialize(joined)
