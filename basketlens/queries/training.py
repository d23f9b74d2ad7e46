"""Queries for baskets and the word embeddings and preference scores trained on them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.concurrency import run_concurrently
from basketlens.config import Embedding, TrainingRules
from basketlens.operators import (
    anchors,
    axes,
    baskets,
    propagation,
    ranking,
    rating_regression,
)
from basketlens.operators.word_maps import with_pca_coordinates
from basketlens.plans import jobs
from basketlens.plans.derived import DerivedTables
from basketlens.plans.run import Run
from basketlens.plans.training import (
    EmbeddingTrainer,
    build_pair_count_columns,
    score_words,
)
from basketlens.queries.defaults import derive, create_run
from basketlens.sources.corpus_files import write_corpus
from basketlens.sources.scratch import materialize

_RULES = TrainingRules()
_RATING_TABLES = {"finest": "brand_ratings", "pleasure": "family_ratings"}


def training_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores selected for embedding training and the reason each was selected."""
    return baskets.select_training_stores(create_run(spark, data_dir).sales, _RULES)


def training_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training stores' purchases with brand family and family name."""
    derived = derive(spark, data_dir)
    return derived.run.table("training_extract").write(derived.training_extract)


def brand_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training shopper's brand families in purchase order and write a text corpus."""
    return _materialize_baskets(derive(spark, data_dir), _RULES.finest)


def family_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training shopper's family names in purchase order and write a text corpus."""
    return _materialize_baskets(derive(spark, data_dir), _RULES.pleasure)


def basket_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vocabulary before training, including whether it covers all anchor words."""
    derived = derive(spark, data_dir)
    finest_df, pleasure_df = (
        baskets.build_vocabulary_report(
            derived.basket_words(embedding),
            embedding,
            axes.distinct_anchors(derived.run.anchor_pairs(embedding.axis)),
        )
        for embedding in (_RULES.finest, _RULES.pleasure)
    )
    return finest_df.unionByName(pleasure_df)


def finest_amplitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each brand family's basket embedding along the basic-to-premium anchor axis."""
    derived = derive(spark, data_dir)
    derived.run.table("training_extract").write(derived.training_extract)
    return jobs.finest_amplitude(derived.run)


def pleasure_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each family's basket embedding along the necessity-to-indulgence anchor axis."""
    derived = derive(spark, data_dir)
    jobs.family_master(derived.run)
    derived.run.table("training_extract").write(derived.training_extract)
    return jobs.pleasure_score(derived.run)


def brand_vectors_all_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train brand family vectors on all stores to cover brands missing from the training stores."""
    return _train_all_store_vectors(spark, data_dir, _RULES.finest)


def family_vectors_all_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train family vectors on baskets from all stores."""
    return _train_all_store_vectors(spark, data_dir, _RULES.pleasure)


def anchor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest basic-to-premium anchors: each family's lowest- and highest-priced common brand."""
    derived = derive(spark, data_dir)
    return anchors.find_price_extremes(
        derived.run.sales, derived.item_detail, _RULES.finest.min_count
    )


def rating_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amplitudes for unrated brand families from rated ones the same shoppers buy."""
    derived = derive(spark, data_dir)
    run = derived.run
    return propagation.propagate_ratings(
        run.sales, derived.item_brands, run.rated_amplitudes
    )


def rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each word's rating from its vector for both axes, with a 20% holdout set."""

    def predict(run: Run, trainer: EmbeddingTrainer) -> DataFrame:
        return rating_regression.predict_ratings(
            trainer.vectors(), _read_ratings(run, trainer)
        )

    return _union_over_axes(derive(spark, data_dir), predict)


def axis_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each learned axis by the rank correlation of its scores with the buyers' ratings.

    Anchor pairs with an out-of-vocabulary word are skipped and counted in ``pairs_missing``.
    A labelling run rejects an axis with missing pairs.
    """

    def compute_correlation(run: Run, trainer: EmbeddingTrainer) -> DataFrame:
        pairs = trainer.anchor_pairs()
        scored_df = score_words(trainer.vectors(), pairs).join(
            _read_ratings(run, trainer), "word"
        )
        count_columns = build_pair_count_columns(run, {trainer.embedding.axis: pairs})
        return ranking.rank_correlation(
            scored_df.withColumns(count_columns), list(count_columns), "score", "rating"
        )

    lenient_rules = TrainingRules(skip_missing_anchors=True)
    return _union_over_axes(
        derive(spark, data_dir, training=lenient_rules), compute_correlation
    )


def word_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project both saved models to 2D with PCA for inspection, flagging the anchor words."""

    def project_vectors(run: Run, trainer: EmbeddingTrainer) -> DataFrame:
        is_anchor = F.col("word").isin(
            axes.distinct_anchors(run.anchor_pairs(trainer.embedding.axis))
        )
        words_df = trainer.save_model().withColumn("is_anchor", is_anchor)
        return with_pca_coordinates(
            words_df.select("word", "occurrences", "is_anchor", "vector")
        )

    return _union_over_axes(derive(spark, data_dir), project_vectors)


def _union_over_axes(
    derived: DerivedTables, axis_fn: Callable[[Run, EmbeddingTrainer], DataFrame]
) -> DataFrame:
    """Call ``axis_fn`` with each axis's trainer and union the results, tagged by ``axis``."""
    run = derived.run
    extract_df = derived.training_extract

    def run_axis(embedding: Embedding) -> DataFrame:
        result_df = axis_fn(run, EmbeddingTrainer(run, extract_df, embedding))
        return result_df.select(F.lit(embedding.axis).alias("axis"), "*")

    finest_df, pleasure_df = run_concurrently(
        run.spark, partial(run_axis, _RULES.finest), partial(run_axis, _RULES.pleasure)
    )
    return finest_df.unionByName(pleasure_df)


def _read_ratings(run: Run, trainer: EmbeddingTrainer) -> DataFrame:
    ratings_df = run.inputs[_RATING_TABLES[trainer.embedding.axis]]
    return ratings_df.withColumnRenamed(trainer.embedding.word_column, "word")


def _materialize_baskets(derived: DerivedTables, embedding: Embedding) -> DataFrame:
    chunks_df = baskets.build_baskets(
        materialize(derived.basket_words(embedding)), _RULES.piece_words
    )
    stored_df = derived.run.table(f"{embedding.axis}_baskets").write(chunks_df)
    write_corpus(stored_df, (derived.run.output / "corpus" / embedding.axis).uri)
    return stored_df


def _train_all_store_vectors(
    spark: SparkSession, data_dir: str, embedding: Embedding
) -> DataFrame:
    derived = derive(spark, data_dir, training=TrainingRules(all_stores=True))
    return EmbeddingTrainer(
        derived.run, derived.training_extract, embedding
    ).save_model()
