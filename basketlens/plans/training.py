"""Train, save and load the two word embedding models, and score their vocabularies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.concurrency import run_concurrently
from basketlens.config import Embedding
from basketlens.operators import axes, baskets, word_vectors
from basketlens.operators.skew import lookup_join
from basketlens.plans.run import Run
from basketlens.session import prefer_hash_joins
from basketlens.sources.scratch import materialize
from basketlens.sources.tables import Table


class EmbeddingTrainer:
    """Trains models for one embedding from a shared vocabulary and co-occurrence counts."""

    def __init__(self, run: Run, extract: DataFrame, embedding: Embedding):
        self._run = run
        self._rules = run.config.training
        self.embedding = embedding
        with prefer_hash_joins(run.spark):
            self._words = materialize(baskets.basket_words(extract, embedding))
        self.model = Table(run.output / "models" / embedding.axis)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return materialize(
            word_vectors.vocabulary(self._words, self.embedding.min_count)
        )

    @cached_property
    def attractions(self) -> DataFrame:
        """Word pair association scores, computed from co-occurrence counts.

        Rare words are filtered out first, so the vocabulary size bounds the number of pairs.
        """
        frequent_words = lookup_join(
            self._words, self.vocabulary, ["word"], "left_semi"
        )
        basket_chunks = baskets.build_baskets(frequent_words, self._rules.piece_words)
        window = self.embedding.window
        cooccurrences = word_vectors.count_cooccurrences(basket_chunks, window)
        return materialize(
            word_vectors.attractions(self.vocabulary, cooccurrences, window)
        )

    def anchor_pairs(self) -> axes.AnchorPairs:
        """Return the axis's anchor pairs, validated against the vocabulary.

        Call this before training to fail fast: an out-of-vocabulary anchor is an error unless
        ``skip_missing_anchors`` is set.
        """
        pairs = self._run.anchor_pairs(self.embedding.axis)
        return axes.validate_anchor_pairs(
            self.vocabulary, "word", pairs, self._rules.skip_missing_anchors
        )

    def vectors(self) -> DataFrame:
        """Train a model and return ``word``, ``occurrences`` and ``vector`` without saving it."""
        return self.vectors_per_seed([self._rules.seed])[0]

    def vectors_per_seed(self, seeds: Sequence[int]) -> list[DataFrame]:
        """Train one model per seed concurrently."""
        train = partial(
            word_vectors.train, self.vocabulary, self.attractions, self.embedding
        )
        return run_concurrently(
            self._run.spark, *(partial(train, seed) for seed in seeds)
        )

    def save_model(self) -> DataFrame:
        """Train a model, overwrite any saved one and return the vectors read back from storage."""
        hyperparameters = {**asdict(self.embedding), "seed": self._rules.seed}
        return self.model.write(self.vectors(), notes=hyperparameters)


def build_pair_count_columns(
    run: Run, used_pairs: Mapping[str, axes.AnchorPairs]
) -> dict[str, Column]:
    """Build literal columns counting the used and missing anchor pairs across the given axes."""
    total_count = sum(len(run.anchor_pairs(axis)) for axis in used_pairs)
    used_count = sum(map(len, used_pairs.values()))
    return {
        "pairs_used": F.lit(used_count),
        "pairs_missing": F.lit(total_count - used_count),
    }


def score_words(vectors: DataFrame, pairs: axes.AnchorPairs) -> DataFrame:
    """Add each word's ``score`` along the axis defined by the anchor pairs."""
    unit_vectors = vectors.withColumnRenamed("vector", "unit")
    return axes.with_score(unit_vectors, "word", pairs).withColumnRenamed(
        "unit", "vector"
    )


def compute_brand_amplitudes(vectors: DataFrame, pairs: axes.AnchorPairs) -> DataFrame:
    """Compute an ``amplitude`` for each brand family in the ``finest`` model."""
    column_mapping = {"word": "brand_family", "score": "amplitude"}
    return score_words(vectors, pairs).withColumnsRenamed(column_mapping)


def compute_family_pleasure_scores(
    vectors: DataFrame, pairs: axes.AnchorPairs, families: DataFrame
) -> DataFrame:
    """Return all families, enriched with vectors and scores from the ``pleasure`` model."""
    name_scores = score_words(vectors, pairs).withColumnRenamed(
        "word", "family_chn_name"
    )
    return axes.family_scores(families, name_scores).selectExpr(
        *families.columns,
        "vector IS NOT NULL AS in_vocabulary",
        "vector",
        "score",
        "n_score",
    )
