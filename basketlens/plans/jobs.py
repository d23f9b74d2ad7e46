"""Jobs that make up a labelling run.

Each job reads inputs and upstream tables, overwrites the output table of the same name, and
returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketlens.operators import (
    axes,
    baskets,
    brands,
    dashboard,
    family_names,
    sales,
    segments,
    values,
)
from basketlens.plans import sales_loads
from basketlens.plans.run import Run
from basketlens.plans.training import (
    EmbeddingTrainer,
    compute_brand_amplitudes,
    compute_family_pleasure_scores,
)
from basketlens.session import prefer_hash_joins
from basketlens.sources import schemas


def dept_snapshot(run: Run) -> DataFrame:
    """Write a snapshot of the current departments."""
    return run.table("dept_snapshot").write(run.departments)


def family_master(run: Run) -> DataFrame:
    """Write the product family master table."""
    return run.table("family_master").write(run.families)


def clean_sales(run: Run) -> DataFrame:
    """Write the cleaned cardholder sales for downstream jobs."""
    if run.config.incremental_sales:
        sales_loads.load_new_lines(run)
        return read_clean_sales(run)
    with prefer_hash_joins(run.spark):
        return run.table("clean_sales").write(
            run.clean_sales_among(run.inputs["till_lines"])
        )


def item_detail(run: Run) -> DataFrame:
    """Write the sold items with their brand families."""
    sold_items = brands.sold_items(read_clean_sales(run), run.items)
    item_detail_df = brands.item_detail(sold_items, run.table("family_master").read())
    return run.table("item_detail").write(item_detail_df)


def item_detail_named(run: Run) -> DataFrame:
    """Write the sold items with their merged family names."""
    merged_names = family_names.merge_family_names(
        read_clean_sales(run),
        run.table("family_master").read(),
        run.table("dept_snapshot").read(),
        run.config.names,
    )
    named_items = family_names.with_merged_names(
        run.table("item_detail").read(), merged_names
    )
    return run.table("item_detail_named").write(named_items)


def training_extract(run: Run) -> DataFrame:
    """Write the training stores' purchases, the input to both embedding models."""
    item_detail_df = run.table("item_detail").read()
    extract = baskets.training_extract(
        read_clean_sales(run), item_detail_df, run.config.training
    )
    with prefer_hash_joins(run.spark):
        return run.table("training_extract").write(extract)


def finest_amplitude(run: Run) -> DataFrame:
    """Train the brand model on the training extract, save it and write the brand amplitudes."""
    trainer = EmbeddingTrainer(
        run, run.table("training_extract").read(), run.config.training.finest
    )
    anchor_pairs = trainer.anchor_pairs()
    return run.table("finest_amplitude").write(
        compute_brand_amplitudes(trainer.save_model(), anchor_pairs)
    )


def pleasure_score(run: Run) -> DataFrame:
    """Train the family model on the training extract, save it and write the family scores."""
    trainer = EmbeddingTrainer(
        run, run.table("training_extract").read(), run.config.training.pleasure
    )
    anchor_pairs = trainer.anchor_pairs()
    scores = compute_family_pleasure_scores(
        trainer.save_model(), anchor_pairs, run.table("family_master").read()
    )
    return run.table("pleasure_score").write(scores)


def customer_value(run: Run) -> DataFrame:
    """Write each shopper's discount, finest and pleasure values."""
    return run.table("customer_value").write(values_of(run, read_clean_sales(run)))


def customer_labels(run: Run) -> DataFrame:
    """Write each graded shopper's scores, flags and label."""
    segment_flags = segments.assign_segments(
        run.table("customer_value").read(), run.config.segments
    )
    return run.table("customer_labels").write(segments.build_label_table(segment_flags))


def dashboard_mix(run: Run) -> DataFrame:
    """Write the dashboard for all of the run's periods, partitioned by period."""
    return write_dashboard(run, build_dashboard(run))


def write_dashboard(run: Run, dashboard_df: DataFrame) -> DataFrame:
    """Overwrite the dashboard table, preferring hash joins to label buyers without a sort."""
    with prefer_hash_joins(run.spark):
        return run.table("dashboard_mix").write(
            dashboard_df, partition_by="period_type"
        )


def read_clean_sales(run: Run) -> DataFrame:
    """Read the clean sales, whether written by a full load or by incremental loads."""
    return run.table("clean_sales").read().selectExpr(*sales.CLEAN_COLUMNS)


def read_labels(run: Run) -> DataFrame:
    """Read the current label table."""
    return run.table("customer_labels").read()


def read_shopper_labels(run: Run) -> DataFrame:
    """Read the current labels with one row per shopper."""
    return segments.get_shopper_labels(read_labels(run))


def values_of(run: Run, sales_df: DataFrame) -> DataFrame:
    """Compute customer values from clean sales using stored item detail and the run's scores."""
    if run.config.values.hand_set_scores:
        amplitudes = run.rated_amplitudes
        family_scores = axes.family_scores(
            run.table("family_master").read(), run.rated_names
        )
    else:
        amplitudes = run.table("finest_amplitude").read()
        family_scores = run.table("pleasure_score").read()
    item_brands = brands.get_item_brand_families(run.table("item_detail").read())
    values_df = values.compute_customer_values(
        sales_df,
        item_brands,
        amplitudes,
        family_scores,
        run.config.values.pleasure_in_own_city,
    )
    return schemas.enforce_schema(values_df, schemas.CUSTOMER_VALUE, "customer_value")


def build_dashboard(run: Run) -> DataFrame:
    """Build the dashboard for the run's periods using the currently stored labels."""
    counts = dashboard.label_counts(
        run.inputs["dashboard_fact"],
        read_shopper_labels(run),
        run.store_formats,
        run.periods,
    )
    return dashboard.with_share(counts, run.config.unnamed_group_shares)
