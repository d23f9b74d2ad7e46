"""Helpers that create the default run context for queries."""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from basketlens.concurrency import run_concurrently
from basketlens.config import Config, ValueRules
from basketlens.periods import DateRange
from basketlens.plans import jobs
from basketlens.plans.derived import DerivedTables
from basketlens.plans.run import Run

# The quarter after the default sales window, for queries that compare two windows.
NEXT_QUARTER = DateRange(date(2019, 1, 1), date(2019, 4, 1))


def create_run(spark: SparkSession, data_dir: str, **settings: Any) -> Run:
    """Create a run on ``data_dir`` with :class:`Config` settings, defaulting to manual scores."""
    settings.setdefault("values", ValueRules(hand_set_scores=True))
    return Run(spark, Config(input_root=str(data_dir), **settings))


def derive(spark: SparkSession, data_dir: str, **settings: Any) -> DerivedTables:
    """Create a run and return the derived tables of its labelling pipeline."""
    return DerivedTables(create_run(spark, data_dir, **settings))


def create_run_with_clean_sales(spark: SparkSession, data_dir: str) -> Run:
    """Create a run and write its clean sales and family master tables."""
    run = create_run(spark, data_dir)
    run_concurrently(
        spark, partial(jobs.clean_sales, run), partial(jobs.family_master, run)
    )
    return run


def run_with_labels(spark: SparkSession, data_dir: str, **settings: Any) -> Run:
    """Create a run and write its customer label table."""
    run = create_run(spark, data_dir, **settings)
    run.table("customer_labels").write(DerivedTables(run).labels)
    return run
