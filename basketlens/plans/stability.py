"""Measure label stability by repeating training and labelling with several random seeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from basketlens.concurrency import run_concurrently
from basketlens.config import Embedding
from basketlens.operators import label_reports, segments, values
from basketlens.operators.axes import AnchorPairs
from basketlens.plans.derived import DerivedTables
from basketlens.plans.run import Run
from basketlens.plans.training import (
    EmbeddingTrainer,
    compute_brand_amplitudes,
    compute_family_pleasure_scores,
    build_pair_count_columns,
)
from basketlens.sources.scratch import materialize


def compute_label_stability(run: Run, seeds: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Return each shopper's most frequent label across seeds, and its frequency.

    Each seed controls the training of both models and the configured jitter. Baskets are read and
    co-occurrences counted only once, and a single pass over the sales computes the customer values
    for all seeds. See ``label_reports.compute_label_agreement``.
    """
    spark = run.spark
    config = run.config
    derived = DerivedTables(run)
    extract = materialize(derived.training_extract)

    def train_models(embedding: Embedding) -> tuple[list[DataFrame], AnchorPairs]:
        trainer = EmbeddingTrainer(run, extract, embedding)
        pairs = trainer.anchor_pairs()
        return trainer.vectors_per_seed(seeds), pairs

    (brand_models, brand_pairs), (family_models, family_pairs), item_brands = (
        run_concurrently(
            spark,
            partial(train_models, config.training.finest),
            partial(train_models, config.training.pleasure),
            lambda: derived.item_brands,
        )
    )

    def compute_scores(
        brand_model: DataFrame, family_model: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        amplitudes = compute_brand_amplitudes(brand_model, brand_pairs)
        return amplitudes, compute_family_pleasure_scores(
            family_model, family_pairs, run.families
        )

    def assign_labels(seed: int, shopper_values: DataFrame) -> DataFrame:
        rules = replace(
            config.segments, jitter=replace(config.segments.jitter, seed=seed)
        )
        flagged = segments.assign_segments(shopper_values, rules)
        return segments.get_shopper_labels(segments.build_label_table(flagged))

    scoring_tasks = (
        partial(compute_scores, *models) for models in zip(brand_models, family_models)
    )
    value_tables = values.compute_customer_values_per_model(
        run.sales,
        item_brands,
        run_concurrently(spark, *scoring_tasks),
        config.values.pleasure_in_own_city,
        derived.item_lines,
    )
    label_tasks = (partial(assign_labels, *args) for args in zip(seeds, value_tables))
    report = label_reports.compute_label_agreement(
        reduce(DataFrame.unionByName, run_concurrently(spark, *label_tasks))
    )
    used_pairs_by_axis = {
        config.training.finest.axis: brand_pairs,
        config.training.pleasure.axis: family_pairs,
    }
    return report.withColumns(build_pair_count_columns(run, used_pairs_by_axis))
