from __future__ import annotations

from math import inf, nan, sqrt

import pytest

from basketlens.operators import axes
from tests.rows import collect_dict, table, collect_tuples

SQRT_HALF = sqrt(0.5)


@pytest.fixture(scope="module")
def units(spark):
    valid = {
        "east": [3.0, 0.0],
        "also east": [9.0, 0.0],
        "north": [0.0, 2.0],
        "zero": [0.0, 0.0],
    }
    invalid = [None, [1.0], [1.0, None], [1.0, nan], [1.0, -inf]]
    rows = [*valid.items(), *((str(vector), vector) for vector in invalid)]
    return axes.normalize_vectors(
        table(spark, "word string, v array<float>", rows), "word", "v", 2
    )


def test_normalizes_only_complete_finite_vectors(units):
    assert collect_tuples(units) == [
        ("also east", 9, [1, 0]),
        ("east", 3, [1, 0]),
        ("north", 2, [0, 1]),
        ("zero", 0, [0, 0]),
    ]


def test_pair_with_zero_difference_reduces_axis_norm(units):
    axis = axes.axis(units, "word", [("east", "north"), ("east", "also east")])
    assert collect_dict(axis, "dimension", "component") == pytest.approx(
        {0: -SQRT_HALF / 2, 1: SQRT_HALF / 2}
    )


def test_scores_increase_from_low_to_high_anchor(units):
    scored = axes.with_scaled_score(axes.with_score(units, "word", [("east", "north")]))
    expected = {"east": 0, "also east": 0, "zero": 0.5, "north": 1}
    assert collect_dict(scored, "word", "n_score") == pytest.approx(expected)


def test_equal_scores_scale_to_zero(units):
    scored = axes.with_scaled_score(
        axes.with_score(units, "word", [("east", "also east")])
    )
    assert set(collect_tuples(scored, "score", "n_score")) == {(0, 0)}


def test_too_few_pairs_return_no_rows(units):
    assert axes.axis(units, "word", []).isEmpty()
    assert axes.with_score(units, "word", []).isEmpty()
    assert axes.compute_anchor_sensitivity(units, "word", [("east", "north")]).isEmpty()


def test_reversed_pair_has_negative_agreement(units):
    pairs = [("east", "north"), ("also east", "north"), ("north", "east")]
    sensitivity = axes.compute_anchor_sensitivity(units, "word", pairs)
    expected = {"east": None, "also east": None, "north": pytest.approx(-1)}
    assert collect_dict(sensitivity, "low_id", "agreement") == expected


def test_missing_anchors_are_reported_or_skipped(units):
    pairs = [("east", "north"), ("east", "west")]
    with pytest.raises(axes.MissingAnchorsError, match="west"):
        axes.validate_anchor_pairs(units, "word", pairs)
    assert (
        axes.validate_anchor_pairs(units, "word", pairs, skip_missing=True) == pairs[:1]
    )
    with pytest.raises(axes.MissingAnchorsError, match="west"):
        axes.validate_anchor_pairs(units, "word", pairs[1:], skip_missing=True)
