"""Taste axes: directions in word embedding space, defined by (low, high) anchor pairs.

The functions take unit vectors in a ``unit`` column, identified by a ``key_col`` column.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions import vectors
from basketlens.sources.small_tables import create_literal_df, collect_small_table

log = logging.getLogger(__name__)

AnchorPairs = Sequence[tuple[Any, Any]]


class MissingAnchorsError(ValueError):
    """Raised when the vocabulary lacks the anchors needed to build an axis."""


def distinct_anchors(pairs: AnchorPairs) -> list:
    """Return the distinct anchors in sorted order."""
    return sorted({anchor for pair in pairs for anchor in pair})


def validate_anchor_pairs(
    df: DataFrame, key_col: str, pairs: AnchorPairs, skip_missing: bool = False
) -> AnchorPairs:
    """Return the pairs whose anchors are both present in ``df``.

    Raises:
        MissingAnchorsError: if an anchor is missing and ``skip_missing`` is false, or if no
            valid pair remains.
    """
    anchors = distinct_anchors(pairs)
    anchor_rows = collect_small_table(
        df.select(key_col).filter(F.col(key_col).isin(*anchors)), "anchors"
    )
    missing = sorted(set(anchors) - {row[key_col] for row in anchor_rows})
    valid_pairs = [pair for pair in pairs if not set(pair) & set(missing)]
    if missing:
        message = f"anchors outside the vocabulary: {', '.join(map(str, missing))}"
        if not (skip_missing and valid_pairs):
            raise MissingAnchorsError(message)
        log.warning("leaving out the pairs with %s", message)
    if not valid_pairs:
        raise MissingAnchorsError("the axis has no anchor pairs")
    return valid_pairs


def normalize_vectors(
    df: DataFrame, key_col: str, vector_col: str, dimensions: int
) -> DataFrame:
    """Return the ``norm`` and ``unit`` vector of each row that has a complete, finite vector."""
    vector = F.col(vector_col).cast("array<double>")
    return df.filter(vectors.is_valid(vector_col, dimensions)).select(
        key_col,
        vectors.norm(vector).alias("norm"),
        vectors.normalize(vector).alias("unit"),
    )


def compute_directions(
    unit_vectors: DataFrame, key_col: str, pairs: AnchorPairs
) -> DataFrame:
    """Compute each pair's unit ``direction`` vector from its ``low`` to its ``high`` anchor."""
    key_type = unit_vectors.schema[key_col].dataType.simpleString()
    pairs_df = create_literal_df(
        unit_vectors.sparkSession, pairs, f"low {key_type}, high {key_type}"
    )
    anchors = unit_vectors.filter(F.col(key_col).isin(*distinct_anchors(pairs)))
    for side in ("low", "high"):
        pairs_df = pairs_df.join(
            anchors.selectExpr(f"{key_col} AS {side}", f"unit AS {side}_unit"), side
        )
    direction = vectors.normalize(vectors.subtract("high_unit", "low_unit"))
    return pairs_df.select("low", "high", direction.alias("direction"))


def axis(unit_vectors: DataFrame, key_col: str, pairs: AnchorPairs) -> DataFrame:
    """Return the mean of the pair directions as one ``component`` per ``dimension``.

    The mean is not renormalized, so pairs that disagree give a shorter axis and smaller scores.
    """
    components = compute_directions(unit_vectors, key_col, pairs).select(
        F.posexplode("direction").alias("dimension", "component")
    )
    return components.groupBy("dimension").agg(F.avg("component").alias("component"))


def with_score(unit_vectors: DataFrame, key_col: str, pairs: AnchorPairs) -> DataFrame:
    """Add ``score``, the projection onto the axis. Return no rows if the axis is empty."""
    axis_rows = sorted(
        collect_small_table(axis(unit_vectors, key_col, pairs), "dimensions")
    )
    components = [row.component for row in axis_rows]
    scored = unit_vectors.withColumn(
        "score", vectors.dot("unit", vectors.constant(components))
    )
    return scored.filter(F.lit(bool(components)))


def with_scaled_score(scored: DataFrame) -> DataFrame:
    """Add ``n_score``: ``score`` min-max scaled to [0, 1], or 0 if all scores are equal."""
    bounds = scored.select(
        F.expr("struct(min(score) AS least, max(score) AS greatest)")
    ).scalar()
    scaled = F.expr("try_divide(score - bounds.least, bounds.greatest - bounds.least)")
    return (
        scored.withColumn("bounds", bounds)
        .withColumn("n_score", F.coalesce(scaled, F.lit(0.0)))
        .drop("bounds")
    )


def family_scores(families: DataFrame, name_scores: DataFrame) -> DataFrame:
    """Add ``score`` and ``n_score`` to every family by local name, defaulting to 0."""
    scaled = with_scaled_score(name_scores)
    added_cols = [column for column in scaled.columns if column not in families.columns]
    scored = families.join(scaled, "family_chn_name", "left").select(
        *families.columns, *added_cols
    )
    return scored.fillna(0.0, ["score", "n_score"])


def select_extremes(scored: DataFrame, key_col: str, top_n: int = 20) -> DataFrame:
    """Select the ``top_n`` highest- and lowest-scoring rows, ranked most extreme first per side."""
    rounded = scored.select(key_col, F.round("score", 9).alias("score"))
    sort_keys = (F.expr("IF(side = 'high', -score, score)"), key_col)
    high, low = (
        rounded.withColumn("side", F.lit(side)).orderBy(*sort_keys).limit(top_n)
        for side in ("high", "low")
    )
    position = F.row_number().over(Window.partitionBy("side").orderBy(*sort_keys))
    return high.unionByName(low).select(
        "side", position.alias("position"), key_col, "score"
    )


def compute_anchor_sensitivity(
    unit_vectors: DataFrame, key_col: str, pairs: AnchorPairs
) -> DataFrame:
    """Compute each pair's cosine similarity to the others' mean and leave-one-out score shift."""
    pair_rows = collect_small_table(
        compute_directions(unit_vectors, key_col, pairs), "anchor pairs"
    )
    all_directions = np.array([pair.direction for pair in pair_rows])
    trials = []
    for index, pair in enumerate(pair_rows if len(pair_rows) > 1 else []):
        axis_without_pair = np.delete(all_directions, index, axis=0).mean(axis=0)
        norm_product = np.linalg.norm(pair.direction) * np.linalg.norm(
            axis_without_pair
        )
        similarity = (
            float(axis_without_pair @ pair.direction / norm_product)
            if norm_product
            else None
        )
        axis_delta = vectors.constant(all_directions.mean(axis=0) - axis_without_pair)
        trials.append(
            F.struct(F.lit(pair.low), F.lit(pair.high), F.lit(similarity), axis_delta)
        )
    key_type = unit_vectors.schema[key_col].dataType.simpleString()
    trial_schema = (
        f"low_id {key_type}, high_id {key_type}, agreement double, change array<double>"
    )
    return (
        unit_vectors.select(
            "unit", F.inline(F.array(*trials).cast(f"array<struct<{trial_schema}>>"))
        )
        .withColumn("shift", F.abs(vectors.dot("unit", "change")))
        .groupBy("low_id", "high_id", "agreement")
        .agg(F.avg("shift").alias("mean_shift"), F.max("shift").alias("max_shift"))
    )
