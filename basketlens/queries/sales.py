"""Queries for the master data and the clean sales fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from basketlens.config import SalesRules
from basketlens.operators import sales
from basketlens.periods import DateRange
from basketlens.plans import jobs, sales_loads
from basketlens.queries.defaults import create_run


def dept_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each department code from the monthly snapshots."""
    return jobs.dept_snapshot(create_run(spark, data_dir))


def family_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product families, each with a single code, Latin name and local name."""
    return jobs.family_master(create_run(spark, data_dir))


def family_master_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product families, excluding headings and sub-families."""
    return jobs.family_master(create_run(spark, data_dir, strict_families=True))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member purchases in the sales window, with item text columns and paid unit price."""
    return jobs.clean_sales(create_run(spark, data_dir))


def clean_sales_by_year(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Return one year's purchases by till timestamp, with family codes from the item master."""
    rules = SalesRules(year=year, listed_families=True)
    return jobs.clean_sales(
        create_run(spark, data_dir, window=DateRange(), sales=rules)
    )


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine dropped lines for review, and return raw line totals per store and outcome."""
    return sales_loads.quarantine_dropped_lines(create_run(spark, data_dir))


def clean_sales_reload(
    spark: SparkSession,
    data_dir: str,
    initial_load_cutoff: datetime = datetime(2018, 10, 1),
) -> DataFrame:
    """Run an initial load up to a cutoff, then an incremental load, and report growth per day."""
    run = create_run(spark, data_dir)
    initial_lines = run.inputs["till_lines"].filter(
        f"load_time < TIMESTAMP_NTZ '{initial_load_cutoff}'"
    )
    initial_load_id = sales_loads.load_new_lines(run, initial_lines)
    sales_loads.load_new_lines(run)
    return sales_loads.compute_growth_since_load(run, initial_load_id)


def store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate member sales by territory and store, for ranking and selecting training stores."""
    return sales.aggregate_totals(
        create_run(spark, data_dir).sales, "territory_code", "store_code"
    )
