"""Per-task memory must not grow with sales volume, even with Spark's default configuration."""

from __future__ import annotations

import re
from contextlib import ExitStack
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from basketlens import Config, Run
from basketlens.config import TrainingRules
from basketlens.operators import baskets, segments, skew, values
from basketlens.plans import jobs, labelling, sales_loads, training
from basketlens.queries import dashboard
from basketlens.queries.defaults import create_run
from basketlens.session import HASH_JOIN_THRESHOLD_KEY, prefer_hash_joins
from basketlens.sources.scratch import materialize
from basketlens.sources.tables import Table
from tests.rows import make_input_df, line, sales, table, collect_tuples, write_inputs

ITEM_DETAIL_SCHEMA = "item_id long, brand_family string, family_chn_name string"
LABELS_SCHEMA = "member_card string, store_code string, label string"


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def plain_session(spark, settings):
    """Return the session with the hash join threshold unset and automatic broadcasts disabled."""
    settings(
        {HASH_JOIN_THRESHOLD_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    spark.conf.unset(HASH_JOIN_THRESHOLD_KEY)
    return spark


@pytest.fixture
def run(plain_session, tmp_path):
    """Create a run in ``plain_session`` over a dataset with a single sale."""
    sale_date = date(2018, 3, 5)
    input_root = write_inputs(
        tmp_path,
        till_lines=[line()],
        item_master=[{"itmitmid": 1, "itmlbrand": "Leaf", "itmldesc": "Leaf tea"}],
        dashboard_fact=[("01", "Leaf", "101", "North", "Tea", sale_date, sale_date)],
        store_master=[("101", "hyper")],
        report_periods=[("March", date(2018, 3, 1), date(2018, 4, 1))],
    )
    return create_run(plain_session, input_root)


@pytest.fixture
def joins_used(monkeypatch, final_plan):
    """Record the join strategies used when writing tables."""
    join_strategies = set()
    original_add_version = Table._add_version

    def add_version_spy(self, df, *args, **kwargs):
        join_strategies.update(re.findall(r"\w+Join", final_plan(df)))
        return original_add_version(self, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_add_version", add_version_spy)
    return join_strategies


def test_hash_join_threshold_stays_set_until_last_overlapping_job_ends(plain_session):
    with ExitStack() as longer_job:
        with prefer_hash_joins(plain_session):
            longer_job.enter_context(prefer_hash_joins(plain_session))
        assert plain_session.conf.get(HASH_JOIN_THRESHOLD_KEY, None) is not None
    assert plain_session.conf.get(HASH_JOIN_THRESHOLD_KEY, None) is None


def test_preserves_existing_hash_join_threshold(spark, settings):
    settings({HASH_JOIN_THRESHOLD_KEY: "0"})
    with prefer_hash_joins(spark):
        assert spark.conf.get(HASH_JOIN_THRESHOLD_KEY) == "0"
    assert spark.conf.get(HASH_JOIN_THRESHOLD_KEY, None) == "0"


def test_training_on_all_stores_uses_hash_join(plain_session, monkeypatch, final_plan):
    join_strategies = []

    def materialize_spy(df):
        join_strategies.extend(re.findall(r"\w+Join", final_plan(df)))
        return materialize(df)

    monkeypatch.setattr(training, "materialize", materialize_spy)
    rules = TrainingRules(all_stores=True)
    item_detail_df = table(plain_session, ITEM_DETAIL_SCHEMA, [(1, "Leaf_tea", "tea")])
    extract_df = baskets.training_extract(
        sales(plain_session, [line()]), item_detail_df, rules
    )
    training.EmbeddingTrainer(Run(plain_session, Config()), extract_df, rules.finest)
    assert join_strategies == ["ShuffledHashJoin"]


def test_clean_sales_uses_hash_join(run, joins_used):
    assert collect_tuples(jobs.clean_sales(run), "item_id", "itmldesc") == [
        (1, "Leaf tea")
    ]
    assert joins_used == {"ShuffledHashJoin"}


def test_dashboard_mix_uses_hash_join(run, joins_used):
    run.table("customer_labels").write(
        table(run.spark, LABELS_SCHEMA, [("01", "101", "quick")])
    )
    assert collect_tuples(jobs.dashboard_mix(run), "label", "number") == [("quick", 1)]
    assert joins_used == {"ShuffledHashJoin"}


def test_initial_and_incremental_loads_use_hash_join(run, joins_used):
    new_line = line(ticket_id=2, load_time=datetime(2018, 3, 6))
    for lines in ([line()], [line(), new_line]):
        sales_loads.load_new_lines(run, make_input_df(run.spark, "till_lines", lines))
    clean_sales_df = run.table("clean_sales").read()
    assert collect_tuples(clean_sales_df, "load", "itmldesc") == [
        (0, "Leaf tea"),
        (1, "Leaf tea"),
    ]
    assert joins_used == {"ShuffledHashJoin"}


def test_training_extract_uses_hash_join(run, joins_used):
    run.table("item_detail").write(
        table(run.spark, ITEM_DETAIL_SCHEMA, [(1, "Leaf_tea", "tea")])
    )
    jobs.clean_sales(run)
    joins_used.clear()
    assert collect_tuples(jobs.training_extract(run), "brand_family") == [("Leaf_tea",)]
    assert joins_used == {"ShuffledHashJoin"}


@pytest.mark.parametrize("size", [2_000, 8_000])
def test_brand_weighting_bounds_tickets_per_task(
    plain_session, settings, monkeypatch, final_plan, size
):
    settings({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(skew, "MAX_ROWS_PER_TASK", 500)
    plans_and_counts = []

    def materialize_spy(df):
        if "ticket_num" in df.columns:
            plans_and_counts.append(
                (final_plan(df), collect_tuples(df, "brand_family", "ticket_num"))
            )
        return materialize(df)

    monkeypatch.setattr(values, "materialize", materialize_spy)
    # Each ticket has two items, and all items share one brand family.
    keys_df = plain_session.range(size).selectExpr(
        "id DIV 2 AS ticket_id", "id AS item_id"
    )
    lines_df = keys_df.crossJoin(
        F.broadcast(sales(plain_session, [line()]).drop(*keys_df.columns))
    )
    brands_df = materialize(keys_df.selectExpr("item_id", "'tea' AS brand_family"))
    amplitudes_df = table(
        plain_session, "brand_family string, amplitude double", [("tea", 0.5)]
    )
    assert collect_tuples(
        values.compute_finest_values(lines_df, brands_df, amplitudes_df)
    ) == [("01", "101", 0.5)]
    ((plan, ticket_counts),) = plans_and_counts
    assert ticket_counts == [("tea", size // 2)]
    num_partitions, child_operator = re.search(
        r"partitioning\(\S+, ticket_id\S+, (\d+)\).*\n(.*)", plan
    ).groups()
    assert size / int(num_partitions) <= 500
    assert "Aggregate" not in child_operator and "SortMergeJoin" not in plan


def test_dashboard_as_of_uses_hash_join(run, joins_used, monkeypatch):
    run.table("customer_labels").write(
        table(run.spark, LABELS_SCHEMA, [("01", "101", "quick")])
    )
    monkeypatch.setattr(
        dashboard,
        "run_with_labels",
        lambda *_, **overrides: run.with_settings(**overrides),
    )
    dashboard_df = dashboard.dashboard_as_of(
        run.spark, run.config.input_root, date(2018, 3, 20)
    )
    assert collect_tuples(
        dashboard_df.filter("period_type = 'MTD'"), "label", "number"
    ) == [("quick", 1)]
    assert joins_used == {"ShuffledHashJoin"}


def test_refresh_dashboard_uses_hash_join(run, joins_used):
    run.table("customer_labels").write(
        table(run.spark, LABELS_SCHEMA, [("01", "101", "quick")])
    )
    refreshed_df = labelling.refresh_dashboard(run, run.periods)
    assert collect_tuples(refreshed_df, "label", "number") == [("quick", 1)]
    assert joins_used == {"ShuffledHashJoin"}


def test_dashboard_rollup_uses_hash_join(run, monkeypatch, final_plan):
    shoppers_df = segments.get_shopper_labels(
        table(run.spark, LABELS_SCHEMA, [("01", "101", "quick")])
    )
    monkeypatch.setattr(
        dashboard, "derive", lambda *_: SimpleNamespace(run=run, shoppers=shoppers_df)
    )
    plans = []

    def materialize_spy(df):
        plans.append(final_plan(df))
        return materialize(df)

    monkeypatch.setattr(dashboard, "materialize", materialize_spy, raising=False)
    subtotals_df = dashboard.dashboard_rollup(run.spark, run.config.input_root)
    plans.append(final_plan(subtotals_df))
    assert collect_tuples(subtotals_df, "label", "shoppers") == [("quick", 1)] * 3
    assert re.findall(r"\w+Join", "".join(plans)) == ["ShuffledHashJoin"]
