"""Assign five overlapping segments from graded values and resolve them to one label per shopper."""

from __future__ import annotations

import math
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.config import Ellipse, SegmentRules
from basketlens.functions.numbers import uniform_noise
from basketlens.keys import CITY_SHOPPER_KEY, SHOPPER_KEY
from basketlens.operators import grades
from basketlens.operators.ranking import compute_exact_quantiles
from basketlens.operators.skew import repartition_by_keys, lookup_join

# Maps each label to its segment flag column, in order of precedence.
SEGMENT_FLAGS = {
    "smart": "smart_shopper",
    "finest": "finest",
    "bargain": "bargain",
    "quick": "quick",
    "pleasure": "pleasure",
}
LABELS = tuple(SEGMENT_FLAGS)
# Fallback label used in reports for unlabelled shoppers.
OTHERS_LABEL = "others"

FLAGS = ("smart_shopper", "bargain", "finest", "pleasure", "quick")
SCORES = ("d_score", "f_score", "p_score", "s_score", "q_score")
SEGMENT_COLUMNS = (*CITY_SHOPPER_KEY, "ticket_num", *SCORES, *FLAGS)

# A label applies only if its score outranks these competing scores. Null competitors are ignored.
_SCORE_CONDITIONS = {
    "smart": "s_score > coalesce(p_score, -1) AND s_score >= q_score",
    "finest": "f_score > greatest(q_score, p_score, d_score)",
    "bargain": "d_score = greatest(d_score, p_score, f_score)",
    "quick": "q_score = greatest(q_score, p_score)",
    "pleasure": "true",
}


def assign_segments(values: DataFrame, rules: SegmentRules) -> DataFrame:
    """Filter the value table to the graded population and add scores and segment flags."""
    population = grades.filter_graded_population(values, rules)
    if rules.quantile_cutoffs:
        rules = _cutoffs_from_quantiles(population, rules)
    return with_flags(grades.with_scores(population, rules.grades), rules)


def with_flags(scored: DataFrame, rules: SegmentRules) -> DataFrame:
    """Add the five segment flags and the membership scores for the smart and quick segments.

    Smart shoppers fall inside an ellipse over the finest and discount scores. Quick shoppers fall
    on or below a linear boundary, with low discount and pleasure scores.
    """
    discount = F.col("d_score")
    pleasure = F.col("p_score")
    distance = _squared_distance(F.col("f_score"), discount, rules.ellipse)
    boundary = pleasure * rules.line.slope + rules.line.intercept
    flags = {
        "smart_shopper": distance <= 1,
        "bargain": F.col("value_d") > rules.bargain_cutoff,
        "finest": F.col("value_f") > rules.finest_cutoff,
        "pleasure": pleasure >= rules.pleasure_cutoff,
        "quick": discount <= boundary,
    }
    jitter = rules.jitter
    return scored.withColumns(
        {
            "s_score": _segment_depth(distance, jitter.smart, f"smart {jitter.seed}"),
            "q_score": _segment_depth(
                F.try_divide(discount, boundary), jitter.quick, f"quick {jitter.seed}"
            ),
            **{name: flag.eqNullSafe(True) for name, flag in flags.items()},
        }
    )


def meets_score_condition(label: str) -> Column:
    """Return whether the row meets the label's score condition, ignoring segment membership."""
    return F.expr(_SCORE_CONDITIONS[label])


def qualifies_for_label(label: str) -> Column:
    """Return whether the row is in the label's segment and meets its score condition."""
    return F.expr(f"({SEGMENT_FLAGS[label]} AND {_SCORE_CONDITIONS[label]}) IS TRUE")


def with_label(flagged: DataFrame) -> DataFrame:
    """Add the highest-precedence ``label`` that any of a shopper's per-city rows qualifies for."""
    precedence = F.coalesce(
        *(
            F.when(qualifies_for_label(label), index)
            for index, label in enumerate(LABELS)
        )
    )
    label_index = F.min(precedence).over(Window.partitionBy(*SHOPPER_KEY))
    return flagged.withColumn("label", F.get(F.lit(list(LABELS)), label_index))


def build_label_table(flagged: DataFrame) -> DataFrame:
    """Build the label table by labelling the flagged rows and dropping the raw value columns."""
    return with_label(repartition_by_keys(flagged, SHOPPER_KEY)).selectExpr(
        *SEGMENT_COLUMNS, "label"
    )


def label_or_others() -> Column:
    """Return the ``label`` column with nulls replaced by ``others`` for reporting."""
    return F.coalesce("label", F.lit(OTHERS_LABEL)).alias("label")


def get_shopper_labels(labels: DataFrame) -> DataFrame:
    """Return one row per shopper with their reporting label and row count (``label_rows``)."""
    partitioned = repartition_by_keys(labels, SHOPPER_KEY)
    return partitioned.groupBy(*SHOPPER_KEY, label_or_others()).agg(
        F.count("*").alias("label_rows")
    )


def with_shopper_label(df: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Left join the output of :func:`get_shopper_labels` on the shopper key.

    Unmatched shoppers default to the label ``others`` with ``label_rows`` set to 1.
    """
    return lookup_join(df, shoppers, SHOPPER_KEY, "left").fillna(
        {"label": OTHERS_LABEL, "label_rows": 1}
    )


def _squared_distance(x: Column, y: Column, ellipse: Ellipse) -> Column:
    """Return the normalized squared distance: 0 at the ellipse's centre and 1 on its boundary."""
    dx = x - ellipse.centre[0]
    dy = y - ellipse.centre[1]
    x_norm, y_norm = (
        dx * (math.cos(angle) / radius) + dy * (math.sin(angle) / radius)
        for angle, radius in zip(
            (ellipse.angle, ellipse.angle + math.pi / 2), ellipse.radii
        )
    )
    return x_norm * x_norm + y_norm * y_norm


def _segment_depth(
    normalized_distance: Column, noise_scale: float, noise_seed: str
) -> Column:
    """Return a membership score from 1 at the segment's centre to 0 at its boundary.

    Scores that are null or outside [0, 1] after optional jitter are set to 0.
    """
    score = 1 - normalized_distance
    if noise_scale:
        score += uniform_noise(noise_scale, F.lit(noise_seed), *CITY_SHOPPER_KEY)
    return F.when(score.between(0, 1), score).otherwise(0.0)


def _cutoffs_from_quantiles(population: DataFrame, rules: SegmentRules) -> SegmentRules:
    """Return rules with the chain-wide quantile cutoffs resolved to equivalent fixed cutoffs.

    An observed value exceeds an interpolated quantile if and only if it exceeds the lower order
    statistic, so that statistic is used as the cutoff.
    """
    probabilities = {
        "d": Fraction(str(rules.bargain_cutoff)),
        "f": Fraction(str(rules.finest_cutoff)),
    }
    denominator = math.lcm(*(prob.denominator for prob in probabilities.values()))
    steps = {
        measure: int(prob * denominator) for measure, prob in probabilities.items()
    }
    quantiles = compute_exact_quantiles(
        grades.unpivot_measures(population, steps),
        ["measure"],
        "value",
        denominator,
        steps.values(),
    )
    cutoffs = {
        row.measure: row.lower
        for row in quantiles.collect()
        if row.k == steps[row.measure]
    }
    return replace(
        rules,
        quantile_cutoffs=False,
        bargain_cutoff=cutoffs.get("d", math.inf),
        finest_cutoff=cutoffs.get("f", math.inf),
    )
