from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest

from basketlens.config import Jitter, SegmentRules
from basketlens.operators import clusters, cutoffs, grades, label_reports, segments
from tests.rows import collect_dict, table, collect_tuples

RULES = SegmentRules()
VALUES_SCHEMA = """
    member_card string, city_code string, store_code string, value_d double, value_f double,
    value_p double, ticket_num int
"""
SCORED_SCHEMA = f"{VALUES_SCHEMA}, d_score double, f_score double, p_score double"


@pytest.fixture(scope="module")
def every_grade(spark):
    """Return shoppers covering every score combination, with values on either side of the cutoffs."""
    scores = [None, *(k / 10 for k in range(1, 11))]
    cases = product([0.75, 0.8], [None, 0.8], scores, scores, scores)
    rows = [
        (str(n), "C", "1", *case[:2], None, 1, *case[2:])
        for n, case in enumerate(cases)
    ]
    return table(spark, SCORED_SCHEMA, rows)


def expected_label(row) -> str | None:
    d, f, p = (
        -1 if score is None else score
        for score in (row.d_score, row.f_score, row.p_score)
    )
    conditions = {
        "smart": row.smart_shopper and row.s_score > p and row.s_score >= row.q_score,
        "finest": row.finest and f > max(row.q_score, p, d),
        "bargain": row.bargain and d >= max(p, f, 0),
        "quick": row.quick and row.q_score >= p,
        "pleasure": row.pleasure,
    }
    return next((label for label, is_met in conditions.items() if is_met), None)


def test_graded_population_filters_non_numeric_cards_and_excluded_stores(spark):
    shoppers = [
        ("1", "101"),
        ("1", "190"),
        ("1", "901"),
        ("1", "353"),
        ("1\n", "101"),
        ("", "101"),
    ]
    values_df = table(
        spark, VALUES_SCHEMA, [(card, "C", store) for card, store in shoppers]
    )
    assert (
        collect_tuples(
            grades.filter_graded_population(values_df, RULES),
            "member_card",
            "store_code",
        )
        == shoppers[:2]
    )
    permissive_rules = SegmentRules(
        excluded_stores=(), excluded_store_prefixes=(), digit_cards_only=False
    )
    assert grades.filter_graded_population(values_df, permissive_rules).count() == len(
        shoppers
    )


def test_scores_are_based_on_rank_within_city(spark):
    values_by_city = {
        "ties": [1, 1, 2, 2, 2, 3, None],
        "constant": [5, 5],
        "alone": [4],
        "none": [None],
    }
    rows = [
        ("1", city, "1", value)
        for city, values in values_by_city.items()
        for value in values
    ]
    scored_df = grades.with_scores(table(spark, VALUES_SCHEMA, rows))
    assert scored_df.count() == len(rows)
    graded_df = scored_df.filter("d_score IS NOT NULL")
    assert collect_tuples(graded_df, "value_d", "d_score") == [(2, 0.4)] * 3 + [(3, 1)]


def test_flags_and_labels_for_every_score_combination(every_grade):
    rows = segments.with_label(segments.with_flags(every_grade, RULES)).collect()
    for row in rows:
        d, f, p = (
            np.nan if s is None else s for s in (row.d_score, row.f_score, row.p_score)
        )
        distance = (f + d - 1.05) ** 2 / 0.125 + (f - d - 0.95) ** 2 / 0.72
        quick_threshold = 0.75 - 1.7 * p
        assert (row.smart_shopper, row.quick, row.pleasure) == (
            distance <= 1,
            d <= quick_threshold,
            p > 0.7,
        )
        assert (row.bargain, row.finest) == (row.value_d == 0.8, row.value_f == 0.8)
        assert row.s_score == pytest.approx(1 - distance if row.smart_shopper else 0)
        assert row.q_score == pytest.approx(1 - d / quick_threshold if row.quick else 0)
        assert row.label == expected_label(row)
    assert {row.label for row in rows} == {*segments.LABELS, None}


def test_highest_priority_label_applies_across_cities_but_not_stores(spark):
    pleasure = (0.1, 0.1, 0.9, 1, 0.5, 0.5, 1.0)
    bargain = (0.9, 0.1, 0.9, 1, 1.0, 0.5, 0.5)
    rows = [
        ("1", "A", "1", *pleasure),
        ("1", "B", "1", *bargain),
        ("1", "A", "2", *pleasure),
    ]
    labelled_df = segments.with_label(
        segments.with_flags(table(spark, SCORED_SCHEMA, rows), RULES)
    )
    assert collect_tuples(labelled_df, "store_code", "label") == [
        ("1", "bargain"),
        ("1", "bargain"),
        ("2", "pleasure"),
    ]


class TestJitter:
    @staticmethod
    def label(scored_df, seed):
        rules = replace(RULES, jitter=Jitter(smart=0.01, quick=0.1, seed=seed))
        return segments.build_label_table(segments.with_flags(scored_df, rules))

    def test_noise_is_uniform_bounded_and_independent(self, spark):
        rows = [
            (str(n), "C", "1", 0.0, 0.0, 0.0, 1, 0.2, 0.9, 0.1) for n in range(4000)
        ]
        scored_df = table(spark, SCORED_SCHEMA, rows)
        baseline = (
            segments.with_flags(scored_df, RULES).select("s_score", "q_score").first()
        )
        jittered = np.array(
            self.label(scored_df, seed=1).select("s_score", "q_score").collect()
        )
        noise = (jittered - baseline) / (0.01, 0.1)
        assert np.abs(noise).max() <= 1
        assert (
            np.abs(np.sort(noise, axis=0).T - np.linspace(-1, 1, len(rows))).max()
            < 0.07
        )
        assert abs(np.corrcoef(noise.T)[0, 1]) < 0.05

    def test_noise_depends_on_seed_not_partitioning(self, every_grade):
        baseline = collect_tuples(self.label(every_grade, seed=1))
        assert baseline == collect_tuples(
            self.label(every_grade.repartition(5), seed=1)
        )
        assert baseline != collect_tuples(self.label(every_grade, seed=2))

    def test_labels_are_derived_from_jittered_scores(self, every_grade):
        for row in self.label(every_grade, seed=1).collect():
            assert 0 <= row.s_score <= 1 and 0 <= row.q_score <= 1
            assert row.label == expected_label(row)


def test_calibration_finds_lowest_cutoffs_that_cap_labels_at_ten_percent(spark):
    rng = Random(4)
    rows = [
        (
            str(n % 400),
            str(n // 400),
            "1",
            *(rng.randrange(900) / 1000 for _ in range(3)),
            1,
        )
        + tuple(rng.randint(1, 10) / 10 for _ in range(3))
        for n in range(450)
    ]
    scored_df = table(spark, SCORED_SCHEMA, rows)
    result_df = cutoffs.calibrate_cutoffs(segments.with_flags(scored_df, RULES))
    finest_cutoff, bargain_cutoff = map(
        collect_dict(result_df, "label", "cutoff").get, ("finest", "bargain")
    )

    def count_labels(finest_cutoff, bargain_cutoff):
        rules = replace(
            RULES,
            finest_cutoff=round(finest_cutoff, 3),
            bargain_cutoff=round(bargain_cutoff, 3),
        )
        shoppers_df = segments.get_shopper_labels(
            segments.with_label(segments.with_flags(scored_df, rules))
        )
        return Counter(shopper.label for shopper in shoppers_df.collect())

    calibrated_counts = count_labels(finest_cutoff, bargain_cutoff)
    for row in result_df.collect():
        assert row.shoppers == calibrated_counts[row.label] <= row.total / 10 == 40
    assert count_labels(finest_cutoff - 0.001, bargain_cutoff)["finest"] > 40
    assert count_labels(finest_cutoff, bargain_cutoff - 0.001)["bargain"] > 40


def test_calibration_without_shoppers_returns_zeros(spark):
    result_df = cutoffs.calibrate_cutoffs(
        segments.with_flags(table(spark, SCORED_SCHEMA, []), RULES)
    )
    assert collect_tuples(result_df) == [("bargain", 0, 0, 0), ("finest", 0, 0, 0)]


def test_agreement_counts_most_frequent_label(spark):
    labels_by_card = {"steady": ["quick"] * 3, "mostly": ["others", "smart", "others"]}
    labels_by_card["torn"] = ["others", "pleasure", "finest"]
    rows = [
        (card, "1", label)
        for card, labels in labels_by_card.items()
        for label in labels
    ]
    result_df = label_reports.compute_label_agreement(
        table(spark, "member_card string, store_code string, label string", rows)
    )
    assert collect_tuples(result_df.drop("store_code")) == [
        ("mostly", "others", 3, 2, 2, 2 / 3),
        ("steady", "quick", 3, 3, 1, 1),
        ("torn", "finest", 3, 1, 3, 1 / 3),
    ]


class TestClusters:
    def test_recovers_synthetic_clusters_regardless_of_feature_scale(self, spark):
        rng = Random(5)
        centres = [(0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 1)]
        rows = [
            (str(n), str(group), "1")
            + tuple(
                rng.gauss(x, 0.05) * scale for x, scale in zip(centre, (100, 1, 0.01))
            )
            for group, centre in enumerate(centres)
            for n in range(60)
        ]
        clustered_df = clusters.with_cluster(
            table(spark, VALUES_SCHEMA, [*rows, ("no values", "0", "1")])
        )
        pair_counts = Counter(collect_tuples(clustered_df, "city_code", "cluster_id"))
        assert list(pair_counts.values()) == [60] * 5
        assert {cluster for _, cluster in pair_counts} == set(range(5))

    @pytest.mark.parametrize("points", [0, 1, 3, 5])
    def test_cluster_count_is_reduced_only_for_too_few_distinct_points(
        self, spark, points
    ):
        rows = [
            ("1", "C", "1", 10.0**n, 0.1, 0.1)
            for n in range(points)
            for _ in range(1 + 9 * n)
        ]
        clustered_df = clusters.with_cluster(table(spark, VALUES_SCHEMA, rows))
        assignments = set(collect_tuples(clustered_df, "cluster_id", "value_d"))
        assert sorted(cluster for cluster, _ in assignments) == list(range(points))
