"""Data quality checks to run on the inputs before relying on the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import audits
from basketlens.queries.defaults import derive, create_run


def master_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find till line codes that are missing from the master data or would cause join fan-out."""
    run = create_run(spark, data_dir)
    return audits.find_master_data_gaps(
        run.inputs["till_lines"],
        run.items,
        run.families,
        run.departments,
        run.store_formats,
    )


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's share of sales with brand and family scores, not the default 0."""
    derived = derive(spark, data_dir)
    run = derived.run
    return audits.compute_score_coverage(
        run.sales,
        derived.item_brands,
        run.families,
        run.rated_amplitudes,
        run.rated_names,
    )


def price_ceiling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose maximum price is so high that regular-price purchases score as bargains."""
    run = create_run(spark, data_dir)
    return audits.find_max_price_outliers(run.sales, run.config.segments.bargain_cutoff)


def dashboard_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile visits between the till feed and the reporting feed, by store and month."""
    inputs = create_run(spark, data_dir).inputs
    return audits.reconcile_visits(inputs["till_lines"], inputs["dashboard_fact"])


def resent_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much resent tickets inflate each store's clean sales."""
    run = create_run(spark, data_dir)
    return audits.summarize_resent_tickets(run.inputs["till_lines"], run.sales)


def shared_card_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with too much activity for one household, as they distort baskets and labels."""
    return audits.find_shared_cards(create_run(spark, data_dir).sales)
