"""Queries for decile scores, segments and labels, including what-if analyses of the rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.concurrency import run_concurrently
from basketlens.config import Jitter, SegmentRules, TrainingRules, ValueRules
from basketlens.keys import CITY_SHOPPER_KEY
from basketlens.operators import clusters, cutoffs, grades, segments
from basketlens.periods import DateRange
from basketlens.plans import jobs, label_history, labelling, stability
from basketlens.queries.defaults import NEXT_QUARTER, derive, create_run

DEFAULT_JITTER = Jitter(smart=0.01, quick=0.1)


def segmentation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, training both models, and return labels with their values."""
    run = create_run(spark, data_dir, values=ValueRules(hand_set_scores=False))
    labelling.label(run)
    return labelling.read_labels_with_values(run)


def decile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each shopper's three values from 0.1 to 1 by decile within their city."""
    return grades.with_scores(derive(spark, data_dir).graded_values)


def city_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact decile edges of the three values per city."""
    return grades.compute_city_edges(derive(spark, data_dir).graded_values)


def city_deciles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate decile edges per city in one aggregation, with a rank error of at most 0.01%."""
    derived = derive(spark, data_dir)
    return grades.estimate_city_edges(
        grades.filter_graded_population(derived.values, derived.config.segments)
    )


def decile_drift(
    spark: SparkSession, data_dir: str, window: DateRange = NEXT_QUARTER
) -> DataFrame:
    """Compare a newer window's values with the baseline deciles to detect drift."""
    baseline = derive(spark, data_dir)
    current = baseline.for_window(window)
    baseline_values, current_values = run_concurrently(
        spark, lambda: baseline.graded_values, lambda: current.graded_values
    )
    return grades.compute_drift(
        current_values, grades.compute_city_edges(baseline_values)
    )


def segment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's membership flags for the five overlapping segments."""
    return derive(spark, data_dir).flagged.select(*segments.SEGMENT_COLUMNS)


def customer_labels(
    spark: SparkSession, data_dir: str, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Build the label table, with at most one of the five labels per card and store."""
    derived = derive(spark, data_dir, segments=rules)
    derived.run.table("customer_value").write(derived.values)
    return jobs.customer_labels(derived.run)


def labels_jittered(
    spark: SparkSession, data_dir: str, jitter: Jitter = DEFAULT_JITTER
) -> DataFrame:
    """Assign labels with seeded jitter on the ``smart`` and ``quick`` scores to break ties."""
    return derive(spark, data_dir, segments=SegmentRules(jitter=jitter)).labels


def labels_quantile_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labels with ``bargain`` and ``finest`` cutoffs at the chain-wide upper quartile."""
    return derive(spark, data_dir, segments=SegmentRules(quantile_cutoffs=True)).labels


def labels_upsert(
    spark: SparkSession, data_dir: str, window: DateRange = NEXT_QUARTER
) -> DataFrame:
    """Upsert a newer window's labels and return the result with each shopper's change status."""
    baseline = derive(spark, data_dir)
    current = baseline.for_window(window)
    baseline_labels, current_labels = run_concurrently(
        spark, lambda: baseline.labels, lambda: current.labels
    )
    label_history.merge_labels(baseline.run, baseline_labels, baseline.config.window)
    return label_history.merge_labels(baseline.run, current_labels, window)


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment sizes for every combination of ``bargain`` and ``finest`` cutoffs."""
    return cutoffs.sweep_cutoffs(derive(spark, data_dir).flagged)


def cutoff_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest cutoffs that limit ``finest`` and ``bargain`` to 10% of shoppers each."""
    return cutoffs.calibrate_cutoffs(derive(spark, data_dir).flagged)


def shopper_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's k-means cluster (k=5) on the three values, and rule-based label."""
    labelled = segments.with_label(derive(spark, data_dir).flagged)
    return clusters.with_cluster(labelled).select(
        *CITY_SHOPPER_KEY, segments.label_or_others(), "cluster_id"
    )


def label_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each shopper gets the same label across training and jitter seeds.

    Anchor pairs with an out-of-vocabulary word are skipped and counted in ``pairs_missing``.
    """
    segment_rules = SegmentRules(jitter=DEFAULT_JITTER)
    training_rules = TrainingRules(skip_missing_anchors=True)
    return stability.compute_label_stability(
        create_run(spark, data_dir, segments=segment_rules, training=training_rules)
    )
