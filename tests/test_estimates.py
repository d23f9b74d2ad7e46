"""Approximate aggregates stay within their error bounds on groups large enough to need them."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from basketlens.operators import grades, yardsticks
from basketlens.queries.dashboard import dashboard_reach_approx
from basketlens.queries.labels import (
    city_deciles_approx,
    labels_jittered,
    shopper_clusters,
)
from basketlens.queries.sql import definition
from basketlens.queries.values import item_city_stats_approx
from tests.rows import collect_tuples


def test_approx_ticket_and_card_counts_are_within_tolerance(spark):
    sales_df = spark.range(300_000).selectExpr(
        "'C1' AS city_code",
        "id % 3 AS item_id",
        "id DIV 6 AS ticket_id",
        "string(id DIV 30) AS member_card",
        "double(id) AS price",
        "1 AS sales_qty",
    )
    stats_df = yardsticks.compute_item_city_stats_approx(sales_df)
    expected = (
        pytest.approx(50_000, rel=0.04),
        pytest.approx(10_000, rel=0.04),
        100_000,
    )
    assert (
        collect_tuples(stats_df, "tickets_num", "member_card_num", "total_num")
        == [expected] * 3
    )


def test_approx_decile_edges_are_within_rank_error_bound(spark):
    num_rows = 150_001
    values_df = spark.range(num_rows).selectExpr(
        "'C1' AS city_code",
        f"double(id * 7919 % {num_rows}) AS value_d",
        "double(NULL) AS value_f",
        "double(NULL) AS value_p",
    )
    actual = collect_tuples(grades.estimate_city_edges(values_df), "k", "n", "edge")
    assert [(k, n) for k, n, _ in actual] == [(k, num_rows) for k in range(11)]
    edges = [edge for _, _, edge in actual]
    assert edges == pytest.approx(np.linspace(0, num_rows - 1, 11), abs=num_rows / 1000)
    assert (edges[0], edges[-1]) == (0, num_rows - 1)
