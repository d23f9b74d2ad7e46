"""Test the query plan properties that determine scalability on a cluster."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from basketlens.operators import propagation, skew, values
from basketlens.operators.purchases import purchases
from basketlens.operators.skew import lookup_join
from basketlens.queries.defaults import create_run
from basketlens.queries.values import item_city_stats
from basketlens.sources.scratch import materialize
from tests.rows import line, sales, collect_tuples

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_chain, plan_of):
    plan = plan_of(item_city_stats(spark, tiny_chain))
    assert "GreaterThanOrEqual(trxn_date,2018-01-01)" in plan
    assert "Not(EqualTo(dept_code,22))" in plan
    assert "promo_disc" not in plan and "trxn_time" not in plan


def test_item_stats_are_added_to_lines_in_one_shuffle(spark, tiny_chain, plan_of):
    plan = plan_of(purchases(create_run(spark, tiny_chain).sales, hot_items=[]))
    assert plan.count("Exchange") == 1
    assert plan.count(" Sort ") == 3


def test_hot_item_is_distributed_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines_df = sales(
        spark, [line(ticket_id=n) for n in range(800)] + [line(ticket_id=0)] * 800
    )
    partition_sizes = (
        purchases(lines_df, hot_items=[1])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 200


@pytest.mark.parametrize("size", [4_000, 16_000])
def test_rows_sorted_per_task_stay_bounded_as_input_grows(
    spark, settings, monkeypatch, size
):
    settings({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(skew, "MAX_ROWS_PER_TASK", 500, raising=False)
    rows_per_task = []

    def purchases_spy(*args, **kwargs):
        purchases_df = purchases(*args, **kwargs)
        rows_per_task.extend(
            n for _, n in purchases_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return purchases_df

    monkeypatch.setattr(values, "purchases", purchases_spy)
    # Every second ticket is for the same hot item.
    keys_df = spark.range(size).selectExpr(
        "id AS ticket_id", "id * (id % 2) AS item_id"
    )
    lines_df = keys_df.crossJoin(sales(spark, [line()]).drop(*keys_df.columns))
    assert collect_tuples(values.compute_discount_values(lines_df)) == [
        ("01", "101", 0)
    ]
    assert sum(rows_per_task) == size and max(rows_per_task) < 600


def test_all_hot_keys_are_detected_with_few_shuffle_partitions(
    spark, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(skew, "MAX_ROWS_PER_TASK", 100)
    df = spark.range(1000).selectExpr("IF(id < 700, id % 7, id) AS item_id")
    partition_plan = skew.plan_partitions(df, "item_id")
    assert (sorted(partition_plan.hot), partition_plan.partitions) == (
        list(range(7)),
        (3, 7),
    )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, settings, plan_of):
    settings(SKEW_JOIN_SETTINGS)
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 9 = 0, id, 0) AS key", "id"
    )
    totals_df = df.groupBy("key").agg(F.sum("id").alias("total"))

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.max(F.col("total") - F.col("id")))

    assert "skew=true" not in plan_of(aggregate_by_key(df.join(totals_df, "key")))
    assert "skew=true" in plan_of(aggregate_by_key(lookup_join(df, totals_df, ["key"])))


def test_propagation_uses_skew_join_for_hot_card_in_each_iteration(
    spark, settings, plan_of, monkeypatch
):
    settings(
        SKEW_JOIN_SETTINGS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    plans = []

    def materialize_spy(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(propagation, "materialize", materialize_spy)
    card_expr = "IF(id < 20000, 'house', string(id)) AS member_card"
    lines_df = spark.range(20_100).selectExpr(
        card_expr, "'1' AS store_code", "id % 20000 AS item_id"
    )
    brands_df = spark.range(20_000).selectExpr(
        "id AS item_id", "string(id) AS brand_family"
    )
    ratings_df = brands_df.filter("item_id < 10000").selectExpr(
        "brand_family", "1 AS amplitude"
    )
    propagated_df = propagation.propagate_ratings(
        lines_df, brands_df, ratings_df, iterations=2
    )
    assert collect_tuples(propagated_df.select("rated", "amplitude").distinct()) == [
        (False, 0.75),
        (True, 1),
    ]
    assert not any("Window" in plan for plan in plans)
    assert all(
        re.search(r"skew=true\) \[key_hash#\w+, member_card", plan)
        for plan in plans[-2:]
    )


def test_lookup_join_matches_keys_of_different_numeric_types(spark):
    df = spark.range(3)
    lookup_df = spark.range(2).selectExpr("int(id) AS id", "string(id) AS name")
    assert collect_tuples(lookup_join(df, lookup_df, ["id"], "left")) == [
        (0, "0"),
        (1, "1"),
        (2, None),
    ]
