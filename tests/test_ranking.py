from __future__ import annotations

from fractions import Fraction
from itertools import accumulate
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketlens.functions.numbers import fraction_sort_key
from basketlens.operators.ranking import (
    compute_exact_quantiles,
    rank_correlation,
    with_position,
)
from tests.rows import table, collect_tuples


def test_exact_quantiles_match_full_sort(spark):
    rng = Random(1)
    groups = {
        "single": [0.5],
        "constant": [0.0] * 40,
        "pair": [-1.0, 3.0],
        "one slice": [rng.uniform(0, 1e-6) for _ in range(300)],
        "hot value": [0.25] * 400 + [rng.uniform(-1, 1) for _ in range(777)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 12) for _ in range(501)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    rows += [("only nulls", None), (None, 1.0)]
    result_df = compute_exact_quantiles(
        table(spark, "name string, x double", rows), ["name"], "x", 10
    )
    assert collect_tuples(result_df, "name", "k", "n", "lower", "quantile") == [
        (
            name,
            k,
            len(values),
            sorted(values)[(len(values) - 1) * k // 10],
            pytest.approx(np.quantile(values, k / 10), rel=1e-9, abs=1e-18),
        )
        for name, values in sorted(groups.items())
        for k in range(11)
    ]


def test_positions_accumulate_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(2)
    weights = {
        "hot": [rng.randint(1, 9) for _ in range(900)],
        "rare": [4, 2],
        "single": [7],
    }
    rows = [
        (name, n, weight) for name in weights for n, weight in enumerate(weights[name])
    ]
    rng.shuffle(rows)
    result_df = with_position(
        table(spark, "name string, n int, w int", rows), ["name"], ["n"], "w"
    )
    assert collect_tuples(result_df, "name", "n", "position") == [
        (name, n, prefix_sum)
        for name in weights
        for n, prefix_sum in enumerate(accumulate(weights[name][:-1], initial=0))
    ]


def test_rank_correlation_uses_average_rank_for_ties(spark):
    rng = Random(3)
    pairs = [
        (float(x), float(x + rng.randrange(9))) for x in rng.choices(range(9), k=200)
    ]
    rows = [("related", *pair) for pair in [*pairs, (1.0, None)]]
    rows += [("constant", 1.0, 1.0), ("constant", 1.0, 2.0)]
    result_df = rank_correlation(
        table(spark, "name string, x double, y double", rows), ["name"], *"xy"
    )
    expected = pd.DataFrame(pairs).corr("spearman").iloc[0, 1]
    assert collect_tuples(result_df) == [
        ("constant", 2, None),
        ("related", 200, pytest.approx(expected)),
    ]


def test_fractions_sort_exactly(spark):
    max_decimal = 10**22 - 1
    fractions = [
        (max_decimal - 1, max_decimal),
        (max_decimal - 2, max_decimal - 1),
        (1, 3),
        (2, 6),
        (0, 5),
        (-1, 3),
        (-1, max_decimal),
    ]
    fractions += [
        (-max_decimal + 1, max_decimal),
        (-max_decimal + 2, max_decimal - 1),
        (7, 2),
        (-7, 2),
    ]
    df = table(spark, "a decimal(22,0), b decimal(22,0)", fractions)
    sorted_rows = df.orderBy(
        fraction_sort_key(F.col("a"), F.col("b")), F.desc("a")
    ).collect()
    assert list(map(tuple, sorted_rows)) == sorted(
        fractions, key=lambda f: (Fraction(*f), -f[0])
    )
