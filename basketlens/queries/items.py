"""Queries for items, brands and product family names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import brands, copurchase, family_names
from basketlens.plans import jobs
from basketlens.queries.defaults import derive, create_run, create_run_with_clean_sales
from basketlens.sources import schemas
from basketlens.sources.csv_files import read_csv, write_csv


def item_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold items with their brand family, inferring missing brands from descriptions."""
    return jobs.item_detail(create_run_with_clean_sales(spark, data_dir))


def item_detail_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold items, using the merged names for imported and meat families."""
    run = create_run_with_clean_sales(spark, data_dir)
    jobs.dept_snapshot(run)
    jobs.item_detail(run)
    return jobs.item_detail_named(run)


def item_detail_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the item detail to CSV, then load the files into a table."""
    derived = derive(spark, data_dir)
    export_path = (derived.run.output / "exports" / "item_detail").uri
    write_csv(derived.item_detail, export_path)
    return derived.run.table("item_detail").write(
        read_csv(spark, export_path, schemas.ITEM_DETAIL)
    )


def family_name_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged name, original name and department name of each sold family."""
    run = create_run(spark, data_dir)
    return family_names.merge_family_names(
        run.sales, run.families, run.departments, run.config.names
    )


def catalogue_item_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive brand families from the item master, so new items are covered before they sell."""
    run = create_run(spark, data_dir)
    return brands.item_detail(
        brands.filter_described_items(run.items), run.families
    ).select(
        "item_id", "family_code", "family_chn_name", "induced_brand", "brand_family"
    )


def brand_induction_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer brands as the longest common prefix of similar descriptions, up to 11 characters."""
    return brands.find_longest_brand_prefixes(derive(spark, data_dir).sold_items)


def brand_induction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of inferred brands against the item master, per family."""
    return brands.compute_induction_accuracy(derive(spark, data_dir).item_detail)


def brand_copurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brand family pairs that co-occur on at least five tickets, with their lift."""
    derived = derive(spark, data_dir)
    return copurchase.compute_brand_copurchase(derived.run.sales, derived.item_brands)
