"""Queries that build the dashboard tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import dashboard
from basketlens.periods import Period, get_standard_periods
from basketlens.plans import jobs
from basketlens.queries.defaults import derive, create_run, run_with_labels
from basketlens.session import prefer_hash_joins
from basketlens.sources.scratch import materialize

LAST_QUARTER = Period.through("L3M", date(2018, 10, 1), date(2018, 12, 31))


def dashboard_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label counts and shares by period, brand, territory, category and store format."""
    return jobs.dashboard_mix(run_with_labels(spark, data_dir))


def dashboard_quarter(
    spark: SparkSession, data_dir: str, period: Period = LAST_QUARTER
) -> DataFrame:
    """Build the dashboard for a single custom period, including its last day."""
    return jobs.dashboard_mix(run_with_labels(spark, data_dir, periods=(period,)))


def dashboard_as_of(
    spark: SparkSession, data_dir: str, as_of: date = date(2019, 3, 26)
) -> DataFrame:
    """Build the dashboard for the nine standard periods as of a date, with their date bounds."""
    run = run_with_labels(spark, data_dir, periods=get_standard_periods(as_of))
    rows = dashboard.with_bounds(jobs.build_dashboard(run), run.periods)
    return jobs.write_dashboard(run, rows)


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subtotals of distinct shoppers, without double counting across categories."""
    derived = derive(spark, data_dir)
    run = derived.run
    subtotals = dashboard.rollup(
        run.inputs["dashboard_fact"], derived.shoppers, run.periods
    )
    with prefer_hash_joins(spark):
        return materialize(subtotals)


def dashboard_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct card count per brand and period from persisted daily sketches."""
    run = create_run(spark, data_dir)
    daily_sketches = run.table("daily_reach").write(
        dashboard.daily_reach(run.inputs["dashboard_fact"])
    )
    return dashboard.period_reach(daily_sketches, run.periods)
