"""Grade each shopper's values by quantile among the shoppers of the same city."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.config import SegmentRules
from basketlens.functions.numbers import count_below, share_of_group
from basketlens.functions.text import ends_in_digit
from basketlens.operators.ranking import compute_exact_quantiles
from basketlens.operators.skew import lookup_join
from basketlens.operators.values import VALUE_DECIMALS
from basketlens.sources.scratch import materialize

# Discount, finest and pleasure.
MEASURES = ("d", "f", "p")

_CITY_MEASURE_KEY = ("city_code", "measure")


def filter_graded_population(values: DataFrame, rules: SegmentRules) -> DataFrame:
    """Keep the rows eligible for grading: regular cards in regular stores with a known city."""
    store = F.col("store_code")
    is_eligible = (
        F.isnotnull("city_code")
        & store.isNotNull()
        & ~store.isin(*rules.excluded_stores)
    )
    for prefix in rules.excluded_store_prefixes:
        is_eligible &= ~store.startswith(prefix)
    if rules.digit_cards_only:
        is_eligible &= ends_in_digit("member_card")
    return values.filter(is_eligible)


def unpivot_measures(
    values: DataFrame, measures: Collection[str] = MEASURES
) -> DataFrame:
    """Unpivot to one (``city_code``, ``measure``, ``value``) row per non-null value."""
    stack_args = ", ".join(f"'{measure}', value_{measure}" for measure in measures)
    stacked = values.selectExpr(
        "city_code", f"stack({len(measures)}, {stack_args}) AS (measure, value)"
    )
    return stacked.filter("value IS NOT NULL")


def with_scores(values: DataFrame, num_grades: int = 10) -> DataFrame:
    """Add ``d_score``, ``f_score`` and ``p_score``: the first city quantile at or above the value.

    Null values and the city's minimum get a null score. Values are compared with the observed
    value at or below each quantile, which gives the same result without interpolation.
    """
    quantiles = compute_exact_quantiles(
        unpivot_measures(values), _CITY_MEASURE_KEY, "value", num_grades
    )
    edges = quantiles.groupBy("city_code").agg(
        *(
            F.expr(f"collect_list(IF(measure = '{m}', lower, NULL)) AS {m}_edges")
            for m in MEASURES
        )
    )
    scores = (
        (
            F.nullifzero(count_below(f"{m}_edges", F.col(f"value_{m}"))) / num_grades
        ).alias(f"{m}_score")
        for m in MEASURES
    )
    return lookup_join(values, materialize(edges), ["city_code"], "left").select(
        *values.columns, *scores
    )


def compute_city_edges(values: DataFrame, num_grades: int = 10) -> DataFrame:
    """Compute the exact, interpolated bin ``edge`` of each grade ``k``, per city and measure."""
    quantiles = compute_exact_quantiles(
        unpivot_measures(values), _CITY_MEASURE_KEY, "value", num_grades
    )
    edge = F.round("quantile", VALUE_DECIMALS + 1)
    return quantiles.select(*_CITY_MEASURE_KEY, "k", "n", edge.alias("edge"))


def estimate_city_edges(
    values: DataFrame, num_grades: int = 10, relative_error: float = 1e-4
) -> DataFrame:
    """Approximate the edges in one aggregation, with inner edge ranks within ``relative_error``."""
    probabilities = [k / num_grades for k in range(1, num_grades)]
    inner_edges = F.percentile_approx(
        "value", probabilities, accuracy=round(1 / relative_error)
    )
    edges = F.concat(F.array(F.min("value")), inner_edges, F.array(F.max("value")))
    return (
        unpivot_measures(values)
        .groupBy(*_CITY_MEASURE_KEY)
        .agg(F.count("*").alias("n"), edges.alias("edges"))
        .select(*_CITY_MEASURE_KEY, "n", F.posexplode("edges").alias("k", "edge"))
        .select(*_CITY_MEASURE_KEY, "k", "n", "edge")
    )


def compute_drift(current_values: DataFrame, baseline_edges: DataFrame) -> DataFrame:
    """Compute the distribution of current values over baseline bins; it is even without drift."""
    edges = baseline_edges.groupBy(*_CITY_MEASURE_KEY).agg(
        F.collect_list("edge").alias("edges")
    )
    return (
        lookup_join(
            unpivot_measures(current_values), materialize(edges), _CITY_MEASURE_KEY
        )
        .groupBy(*_CITY_MEASURE_KEY, count_below("edges", F.col("value")).alias("band"))
        .agg(F.count("*").alias("member_rows"))
        .withColumn("share", share_of_group("member_rows", *_CITY_MEASURE_KEY))
    )
