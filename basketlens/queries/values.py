"""Queries for shoppers' discount, finest and pleasure values and their baseline statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.text import ends_in_digit
from basketlens.operators import brands, values, yardsticks
from basketlens.plans import jobs, value_batches
from basketlens.queries.defaults import derive, create_run, create_run_with_clean_sales
from basketlens.sources import schemas
from basketlens.sources.csv_files import read_csv, write_csv


def item_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum price, reach and typical quantity per item and city."""
    return yardsticks.item_city_stats(create_run(spark, data_dir).sales)


def item_city_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item-city stats with ticket and card counts approximated (~1%) to reduce shuffle."""
    return yardsticks.compute_item_city_stats_approx(create_run(spark, data_dir).sales)


def brand_family_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each brand family by rarity, since rarer ones are more informative about a shopper."""
    derived = derive(spark, data_dir)
    return yardsticks.compute_brand_family_weights(
        derived.run.sales, derived.item_brands
    )


def family_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return families with the buyers' ratings, raw and scaled to [0, 1], using 0 if unrated."""
    return derive(spark, data_dir).family_scores


def member_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per card, city and store, giving the sample size for each card's values."""
    return values.member_tickets(create_run(spark, data_dir).sales)


def discount_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shopper's discount relative to the city's maximum prices."""
    return values.compute_discount_values(create_run(spark, data_dir).sales)


def discount_main_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top contributing item per discount value to detect labels driven by one purchase."""
    return values.find_top_discount_items(create_run(spark, data_dir).sales)


def finest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each shopper's preference for premium brands."""
    derived = derive(spark, data_dir)
    item_brands_df = brands.get_item_brand_families(derived.item_detail)
    return values.compute_finest_values(
        derived.run.sales, item_brands_df, derived.run.rated_amplitudes
    )


def pleasure_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each shopper's share of indulgence purchases using all cities' typical quantities."""
    derived = derive(spark, data_dir)
    return values.compute_pleasure_values(derived.run.sales, derived.family_scores)


def pleasure_value_own_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pleasure values against each shopper's own city, independent of sales elsewhere."""
    derived = derive(spark, data_dir)
    return values.compute_pleasure_values(
        derived.run.sales, derived.family_scores, own_city=True
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the value table with all three values and the ticket count per card, city and store."""
    run = create_run_with_clean_sales(spark, data_dir)
    jobs.item_detail(run)
    return jobs.customer_value(run)


def customer_value_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the value table in independent batches of ten cities."""
    run = create_run_with_clean_sales(spark, data_dir)
    jobs.item_detail(run)
    return value_batches.write_values_in_batches(run)


def customer_value_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export regular cards' values to CSV and read them back, preserving codes as strings."""
    derived = derive(spark, data_dir)
    folder = (derived.run.output / "exports" / "customer_value").uri
    write_csv(derived.values.filter(ends_in_digit("member_card")), folder)
    return read_csv(spark, folder, schemas.CUSTOMER_VALUE)
