"""Reports built from a completed run's stored tables and configuration."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from basketlens.operators import brands, cutoffs, grades, label_reports, segments
from basketlens.plans.jobs import read_labels, read_clean_sales, read_shopper_labels
from basketlens.plans.run import Run


def _read_item_brands(run: Run) -> DataFrame:
    return brands.get_item_brand_families(run.table("item_detail").read())


def _read_scoring_population(run: Run) -> DataFrame:
    return grades.filter_graded_population(
        run.table("customer_value").read(), run.config.segments
    )


def _compute_segment_flags(run: Run) -> DataFrame:
    return segments.assign_segments(_read_scoring_population(run), run.config.segments)


REPORTS: Mapping[str, Callable[[Run], DataFrame]] = {
    "city_deciles": lambda run: grades.compute_city_edges(
        _read_scoring_population(run), run.config.segments.grades
    ),
    "cutoff_calibration": lambda run: cutoffs.calibrate_cutoffs(
        _compute_segment_flags(run)
    ),
    "cutoff_sweep": lambda run: cutoffs.sweep_cutoffs(_compute_segment_flags(run)),
    "flag_overlap": lambda run: label_reports.count_flag_overlap(read_labels(run)),
    "label_profile": lambda run: label_reports.profile_labels(
        read_clean_sales(run), read_shopper_labels(run)
    ),
    "label_shopping_hours": lambda run: label_reports.summarize_shopping_hours(
        read_clean_sales(run), read_shopper_labels(run)
    ),
    "label_top_brands": lambda run: label_reports.find_top_brands_by_lift(
        read_clean_sales(run), _read_item_brands(run), read_shopper_labels(run)
    ),
    "member_main_label": lambda run: label_reports.get_primary_labels(read_labels(run)),
    "store_label_mix": lambda run: label_reports.compute_store_mix(
        read_shopper_labels(run), run.store_formats
    ),
    "unlabelled_members": lambda run: label_reports.find_unlabelled_shoppers(
        read_clean_sales(run), read_labels(run), run.config.segments
    ),
}


def write_report(run: Run, name: str) -> DataFrame:
    """Write the named report to a table of the same name. See the matching query for details."""
    return run.table(name).write(REPORTS[name](run))
