"""Segment reports for marketing and store management."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketlens.concurrency import run_concurrently
from basketlens.operators import label_reports
from basketlens.operators.backtest import backtest
from basketlens.periods import DateRange
from basketlens.queries.defaults import NEXT_QUARTER, derive


def unlabelled_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members with purchases but no label in a store, along with the reason."""
    derived = derive(spark, data_dir)
    return label_reports.find_unlabelled_shoppers(
        derived.run.sales, derived.labels, derived.config.segments
    )


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each segment's size, visits, spend and discount usage."""
    derived = derive(spark, data_dir)
    return label_reports.profile_labels(derived.run.sales, derived.shoppers)


def store_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's label distribution with the chain-wide distribution."""
    derived = derive(spark, data_dir)
    return label_reports.compute_store_mix(derived.shoppers, derived.run.store_formats)


def flag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overlaps among the five segments and show which label takes precedence in each."""
    return label_reports.count_flag_overlap(derive(spark, data_dir).labels)


def label_migration(
    spark: SparkSession, data_dir: str, split_date: date = date(2018, 7, 1)
) -> DataFrame:
    """Count label transitions between separately labelled windows either side of ``split_date``."""
    derived = derive(spark, data_dir)
    earlier = derived.for_window(DateRange(derived.config.window.start, split_date))
    later = derived.for_window(DateRange(split_date, derived.config.window.end))
    return label_reports.count_label_transitions(
        *run_concurrently(spark, lambda: earlier.shoppers, lambda: later.shoppers)
    )


def label_backtest(
    spark: SparkSession, data_dir: str, window: DateRange = NEXT_QUARTER
) -> DataFrame:
    """Backtest how well the labels predict shopper values in a later window."""
    baseline = derive(spark, data_dir)
    holdout = baseline.for_window(window)
    return backtest(
        *run_concurrently(spark, lambda: baseline.shoppers, lambda: holdout.values)
    )


def member_main_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's primary label across all stores, for campaign targeting."""
    return label_reports.get_primary_labels(derive(spark, data_dir).labels)


def label_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 brand families by lift for each segment."""
    derived = derive(spark, data_dir)
    return label_reports.find_top_brands_by_lift(
        derived.run.sales, derived.item_brands, derived.shoppers
    )


def label_shopping_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each segment's shopping activity by day of week and hour."""
    derived = derive(spark, data_dir)
    return label_reports.summarize_shopping_hours(derived.run.sales, derived.shoppers)
