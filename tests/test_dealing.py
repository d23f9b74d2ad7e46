"""High-cardinality data is repartitioned by row count before any task aggregates it.

All cards, tickets and amounts here are synthetic.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from basketlens.config import SegmentRules
from basketlens.operators import (
    cutoffs,
    label_reports,
    purchases,
    segments,
    skew,
    values,
)
from basketlens.sources.scratch import materialize
from tests.rows import line, sales, table, collect_tuples

MAX_ROWS_PER_TASK = 500
NUM_ROWS = 4_000


@pytest.fixture(autouse=True)
def small_tasks(settings, monkeypatch):
    """Configure too few shuffle partitions for the data and disable automatic broadcast joins."""
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(skew, "MAX_ROWS_PER_TASK", MAX_ROWS_PER_TASK)


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_plan


def assert_repartitioned(plan: str, key: str) -> None:
    """Assert that each shuffle on the key has enough partitions and no map-side aggregation."""
    shuffles = re.findall(
        rf"hashpartitioning\([^)]*\b{key}#[^)]* (\d+)\).*\n(?=(.*))", plan
    )
    assert shuffles
    for num_partitions, child_node in shuffles:
        assert NUM_ROWS / int(num_partitions) <= MAX_ROWS_PER_TASK
        assert "Aggregate" not in child_node


def make_sales_lines(spark, *key_exprs: str):
    keys_df = spark.range(NUM_ROWS).selectExpr(*key_exprs)
    return materialize(
        keys_df.crossJoin(F.broadcast(sales(spark, [line()]).drop(*keys_df.columns)))
    )


def test_hot_item_lines_are_repartitioned_before_aggregation(
    spark, monkeypatch, plan_of
):
    plans = []

    def materialize_spy(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(purchases, "materialize", materialize_spy)
    # Every line appears twice, and the tickets are distributed across 999 cards.
    lines_df = make_sales_lines(
        spark, "id DIV 2 AS ticket_id", "string(id DIV 2 % 999) AS member_card"
    )
    purchases_df = materialize_spy(
        purchases.purchases(
            lines_df, [1], partitions=(NUM_ROWS // MAX_ROWS_PER_TASK,) * 2
        )
    )
    stats_df = purchases_df.groupBy("max_price", "unit_quantity", "disc_weight").count()
    assert collect_tuples(stats_df) == [(10, 2, 3, NUM_ROWS // 2)]
    assert_repartitioned("".join(plans), "ticket_id")
    assert_repartitioned("".join(plans), "member_card")


def test_purchases_are_repartitioned_before_counting_tickets(spark, plan_of):
    result_df = values.compute_customer_values(
        make_sales_lines(spark, "id DIV 2 AS ticket_id", "id AS item_id"),
        table(spark, "item_id long, brand_family string", [(1, "tea")]),
        table(spark, "brand_family string, amplitude double", [("tea", 0.5)]),
        table(spark, "family_code string, n_score double", [("1001", 0.25)]),
    )
    assert_repartitioned(plan_of(result_df), "ticket_id")
    assert collect_tuples(result_df) == [
        ("01", "C1", "101", 0.5, 0, 0.25, NUM_ROWS // 2)
    ]


@pytest.fixture
def flagged(spark):
    """Return one row per shopper. Every fourth is in the pleasure segment, the rest in none."""
    return spark.range(NUM_ROWS).selectExpr(
        "string(id) AS member_card",
        "'C1' AS city_code",
        "'101' AS store_code",
        "1 AS ticket_num",
        f"id / {NUM_ROWS} AS value_d",
        "0D AS value_f",
        *(f"0.5D AS {score}" for score in segments.SCORES),
        *(f"{flag == 'pleasure'} AND id % 4 = 0 AS {flag}" for flag in segments.FLAGS),
    )


def test_cutoff_calibration_repartitions_by_shopper(flagged, monkeypatch, plan_of):
    plans = []

    def materialize_spy(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(cutoffs, "materialize", materialize_spy)
    result_df = cutoffs.calibrate_cutoffs(materialize(flagged))
    assert collect_tuples(result_df) == [
        ("bargain", 0.9, 399, NUM_ROWS),
        ("finest", 0, 0, NUM_ROWS),
    ]
    assert_repartitioned("".join(plans), "member_card")


def test_cutoff_sweep_repartitions_by_shopper(flagged, plan_of):
    result_df = cutoffs.sweep_cutoffs(materialize(flagged))
    assert_repartitioned(plan_of(result_df), "member_card")
    strictest_df = result_df.filter("bargain_cutoff = 0.75 AND finest_cutoff = 0.75")
    expected = [("bargain", 999), ("others", 2250), ("pleasure", 751)]
    assert collect_tuples(strictest_df, "label", "shoppers") == expected


def test_label_table_repartitions_by_shopper(flagged, plan_of):
    labels_df = segments.build_label_table(materialize(flagged))
    assert_repartitioned(plan_of(labels_df), "member_card")
    assert collect_tuples(labels_df.groupBy("label").count()) == [
        (None, 3000),
        ("pleasure", 1000),
    ]


def test_stored_labels_are_repartitioned_before_aggregating_per_shopper(
    flagged, plan_of
):
    shoppers_df = segments.get_shopper_labels(
        materialize(segments.build_label_table(flagged))
    )
    assert_repartitioned(plan_of(shoppers_df), "member_card")
    counts_df = shoppers_df.groupBy("label", "label_rows").count()
    assert collect_tuples(counts_df) == [("others", 1, 3000), ("pleasure", 1, 1000)]


def test_unlabelled_shopper_report_repartitions_sales_and_labels(
    spark, flagged, plan_of
):
    result_df = label_reports.find_unlabelled_shoppers(
        make_sales_lines(spark, "string(id) AS member_card"),
        materialize(segments.build_label_table(flagged)),
        SegmentRules(),
    )
    assert_repartitioned(plan_of(result_df), "member_card")
    reasons_df = result_df.groupBy("reason", "tickets", "sales_amt").count()
    assert collect_tuples(reasons_df) == [("no_flag", 1, 10, 3000)]
