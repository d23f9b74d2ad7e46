"""Evaluate alternative bargain and finest cutoffs without rerunning the labelling.

Scores do not depend on these two cutoffs, so one row per shopper, holding the maximum eligible
value for each of the two labels, determines the label under any cutoffs.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numbers import count_below, share_of_group, integer_divide
from basketlens.keys import SHOPPER_KEY
from basketlens.operators.ranking import compute_order_statistics
from basketlens.operators.segments import (
    LABELS,
    OTHERS_LABEL,
    qualifies_for_label,
    meets_score_condition,
)
from basketlens.operators.skew import repartition_by_keys
from basketlens.operators.values import VALUE_DECIMALS
from basketlens.sources.scratch import materialize

SWEPT_CUTOFFS = tuple(map(Decimal, ("0.15", "0.30", "0.45", "0.60", "0.75")))

# The labels that have a cutoff on a raw value, in order of precedence.
_CUTOFF_COLUMNS = {"finest": "value_f", "bargain": "value_d"}


def sweep_cutoffs(
    flagged: DataFrame, cutoffs: Sequence[Decimal] = SWEPT_CUTOFFS
) -> DataFrame:
    """Count shoppers per label for every combination of bargain and finest cutoffs.

    Shoppers are pre-aggregated by how many cutoffs their values exceed, so only those few
    counts are replicated for each combination.
    """
    scale = max(-cutoff.as_tuple().exponent for cutoff in cutoffs)
    grid = F.lit(sorted(cutoffs)).cast(f"array<decimal({scale + 1},{scale})>")
    exceeded_counts = (
        count_below(grid.cast("array<double>"), F.col(label)).alias(label)
        for label in _CUTOFF_COLUMNS
    )
    buckets = (
        _build_label_candidates(flagged)
        .groupBy("smart", *exceeded_counts, "quick", "pleasure")
        .count()
    )
    for label in _CUTOFF_COLUMNS:
        buckets = buckets.select(
            "*", F.posexplode(grid).alias(f"{label}_place", f"{label}_cutoff")
        )
    cutoff_key = ("bargain_cutoff", "finest_cutoff")
    label = _label_for_cutoffs(
        {label: F.col(f"{label}_place") for label in _CUTOFF_COLUMNS}
    )
    return (
        buckets.groupBy(*cutoff_key, label.alias("label"))
        .agg(F.sum("count").alias("shoppers"))
        .withColumn("share", share_of_group("shoppers", *cutoff_key))
    )


def calibrate_cutoffs(
    flagged: DataFrame,
    max_share: Fraction = Fraction(1, 10),
    steps_per_unit: int = 1000,
) -> DataFrame:
    """Find the minimum cutoffs (finest, then bargain) that keep each label within ``max_share``.

    Cutoffs are non-negative multiples of ``1 / steps_per_unit``.
    """
    step_cols = {
        label: _min_cutoff_steps(label, steps_per_unit) for label in _CUTOFF_COLUMNS
    }
    shoppers = materialize(
        _build_label_candidates(flagged).drop(*SHOPPER_KEY).withColumns(step_cols)
    )
    cutoffs = dict.fromkeys(_CUTOFF_COLUMNS, 0.0)
    for label in _CUTOFF_COLUMNS:
        cutoffs[label] = _find_min_cutoffs(shoppers, cutoffs, max_share).get(label, 0.0)
    outcomes = (
        F.struct(
            F.lit(label).alias("label"),
            F.lit(steps / steps_per_unit).alias("cutoff"),
            F.count_if(_label_for_cutoffs(cutoffs) == label).alias("shoppers"),
            F.count("*").alias("total"),
        )
        for label, steps in cutoffs.items()
    )
    return shoppers.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def _min_cutoff_steps(value: str, steps_per_unit: int) -> Column:
    """Return the minimum cutoff, in steps, that the value does not exceed, or 0 if it is null."""
    decimal_value = F.col(value).cast(f"decimal(28,{VALUE_DECIMALS})")
    return F.greatest(F.ceil(decimal_value * steps_per_unit), F.lit(0)).cast("double")


def _find_min_cutoffs(
    shoppers: DataFrame, cutoffs: dict[str, float], max_share: Fraction
) -> dict[str, float]:
    """Find each label's minimum cutoff that assigns it to at most ``max_share`` of all shoppers.

    If the share allows ``m`` shoppers, this is the ``m + 1``-th highest value within the label.
    """

    def first_excluded_rank(n: Column, numerator: Column) -> Column:
        return n - 1 - integer_divide(n * numerator, max_share.denominator)

    label_values = (
        F.when(_label_for_cutoffs(cutoffs) == label, F.col(label))
        .otherwise(0.0)
        .alias(label)
        for label in _CUTOFF_COLUMNS
    )
    steps = shoppers.select(*label_values).unpivot([], None, "label", "steps")
    min_cutoffs = compute_order_statistics(
        steps, ["label"], "steps", [max_share.numerator], first_excluded_rank
    )
    return dict(min_cutoffs.select("label", "lower").collect())


def _build_label_candidates(flagged: DataFrame) -> DataFrame:
    """Return each shopper's max eligible value per cutoff label, and flags for the other labels."""
    label_aggs = (
        (
            F.max(
                F.when(meets_score_condition(label), F.col(_CUTOFF_COLUMNS[label]))
            ).alias(label)
            if label in _CUTOFF_COLUMNS
            else F.bool_or(qualifies_for_label(label)).alias(label)
        )
        for label in LABELS
    )
    return (
        repartition_by_keys(flagged, SHOPPER_KEY).groupBy(*SHOPPER_KEY).agg(*label_aggs)
    )


def _label_for_cutoffs(cutoffs: dict[str, Column | float]) -> Column:
    """Return the label for a candidate row. Cutoffs must use the same unit as its two values."""
    label_cases = (
        F.when(
            F.col(label) > cutoffs[label] if label in cutoffs else F.col(label), label
        )
        for label in LABELS
    )
    return F.coalesce(*label_cases, F.lit(OTHERS_LABEL))
