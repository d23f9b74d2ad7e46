"""Preference axes over the precomputed vectors in the ``embeddings`` input.

If no anchor ``pairs`` are given, the smallest IDs are paired consecutively as (low, high).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import axes
from basketlens.operators.axes import AnchorPairs
from basketlens.queries.defaults import create_run

DIMENSIONS = 64
DEFAULT_PAIRS = 8


def unit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the input vectors to unit length, dropping invalid ones."""
    embeddings = create_run(spark, data_dir).inputs["embeddings"]
    return axes.normalize_vectors(embeddings, "vec_id", "embedding", DIMENSIONS)


def axis_vector(
    spark: SparkSession, data_dir: str, pairs: AnchorPairs = ()
) -> DataFrame:
    """Return the axis vector defined by the anchor pairs, with one row per dimension."""
    vectors = unit_vectors(spark, data_dir)
    return axes.axis(vectors, "vec_id", pairs or _get_default_anchor_pairs(vectors))


def axis_projection(
    spark: SparkSession, data_dir: str, pairs: AnchorPairs = ()
) -> DataFrame:
    """Return each vector's projection onto the axis, both raw and scaled to [0, 1]."""
    return axes.with_scaled_score(_compute_axis_scores(spark, data_dir, pairs))


def axis_extremes(
    spark: SparkSession, data_dir: str, pairs: AnchorPairs = ()
) -> DataFrame:
    """Return the 20 vectors at each end of the axis for expert review."""
    return axes.select_extremes(_compute_axis_scores(spark, data_dir, pairs), "vec_id")


def anchor_sensitivity(
    spark: SparkSession, data_dir: str, pairs: AnchorPairs = ()
) -> DataFrame:
    """Run a leave-one-out analysis to find inconsistent or highly influential anchor pairs."""
    vectors = unit_vectors(spark, data_dir)
    return axes.compute_anchor_sensitivity(
        vectors, "vec_id", pairs or _get_default_anchor_pairs(vectors)
    )


def _compute_axis_scores(
    spark: SparkSession, data_dir: str, pairs: AnchorPairs
) -> DataFrame:
    vectors = unit_vectors(spark, data_dir)
    return axes.with_score(
        vectors, "vec_id", pairs or _get_default_anchor_pairs(vectors)
    ).select("vec_id", "score")


def _get_default_anchor_pairs(vectors: DataFrame) -> AnchorPairs:
    ids = [
        row.vec_id
        for row in vectors.select("vec_id").orderBy("vec_id").take(2 * DEFAULT_PAIRS)
    ]
    return list(zip(ids[0::2], ids[1::2]))
