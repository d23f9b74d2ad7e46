"""Trained models have no fixed expected output, so they are evaluated against held-out data."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest

from basketlens import Config, Run
from basketlens.config import TrainingRules
from basketlens.operators import axes, rating_regression, word_vectors
from basketlens.operators.word_maps import with_pca_coordinates
from basketlens.plans.training import EmbeddingTrainer
from basketlens.queries import training
from basketlens.queries.sql import definition
from basketlens.sources.scratch import materialize
from tests.compare import assert_same_rows, run_sql
from tests.rows import line, collect_dict, sales, table, collect_tuples, write_inputs

SMALL_EMBEDDING = replace(TrainingRules().pleasure, passes=15)
WORD_VECTORS_SCHEMA = "word string, vector array<double>"
RATINGS_SCHEMA = "word string, rating decimal(3,2)"


@pytest.fixture(scope="module")
def two_tastes(spark):
    """Build training data from baskets that each use one of two word groups, plus two isolated words."""
    rng = Random(1)
    rows = [
        ([f"{group}{rng.randrange(12)}" for _ in range(9)],) for group in "ab" * 100
    ]
    baskets_df = table(
        spark, "words array<string>", rows + [(["lonely"],)] * 5 + [(["rare"],)]
    )
    vocab_df = word_vectors.vocabulary(
        baskets_df.selectExpr("explode(words) AS word"), SMALL_EMBEDDING.min_count
    )
    counts_df = word_vectors.count_cooccurrences(baskets_df, SMALL_EMBEDDING.window)
    return vocab_df, materialize(
        word_vectors.attractions(vocab_df, counts_df, SMALL_EMBEDDING.window)
    )


@pytest.fixture(scope="module")
def stray_anchor_chain(tiny_chain, tmp_path_factory):
    """Return the tiny chain dataset with an extra out-of-vocabulary anchor pair."""
    input_dir = tmp_path_factory.mktemp("stray_anchor_chain")
    for file in Path(tiny_chain).iterdir():
        if file.stem != "anchor_pairs":
            (input_dir / file.name).symlink_to(file.absolute())
    pairs = pd.read_parquet(f"{tiny_chain}/anchor_pairs.parquet").to_dict("records")
    return write_inputs(
        input_dir, anchor_pairs=[*pairs, ("finest", "unsold", "unheard of")]
    )


@pytest.fixture
def blocks_used(monkeypatch):
    """Record the ALS block count of each trained model, with the target block size set to one pair."""
    block_counts = []
    set_num_blocks = word_vectors.ALS.setNumBlocks

    def set_num_blocks_spy(als, num_blocks):
        block_counts.append(num_blocks)
        return set_num_blocks(als, num_blocks)

    monkeypatch.setattr(word_vectors, "_PAIRS_PER_BLOCK", 1)
    monkeypatch.setattr(word_vectors.ALS, "setNumBlocks", set_num_blocks_spy)
    return block_counts


def rank_correlation(scores: pd.DataFrame, column: str, ratings_file: str) -> float:
    rated = scores.merge(pd.read_parquet(ratings_file).dropna())
    return rated[column].rank().corr(rated.rating.astype(float).rank())


def test_cooccurrence_counts_match_brute_force(spark):
    rng = Random(2)
    baskets = [rng.choices("abcde", k=size) for size in (1, 2, 6, 30)]
    baskets_df = table(spark, "words array<string>", zip(baskets))
    counts_df = word_vectors.count_cooccurrences(baskets_df, window=3)
    word_keys_df = table(spark, "word string", zip("abcde")).selectExpr(
        "word", "xxhash64(word) AS key"
    )
    word_by_key = collect_dict(word_keys_df, "key", "word")
    actual, expected = Counter(), Counter()
    for row in counts_df.collect():
        actual[word_by_key[row.word_key], word_by_key[row.context_key]] = row.weight
    for basket in baskets:
        for word_pos, word in enumerate(basket):
            for context_pos, context in enumerate(basket):
                if 0 < abs(word_pos - context_pos) <= 3:
                    expected[word, context] += (4 - abs(word_pos - context_pos)) / 3
    assert actual == pytest.approx(expected)


def test_within_group_similarity_exceeds_cross_group_similarity(two_tastes):
    vectors = collect_dict(
        word_vectors.train(*two_tastes, SMALL_EMBEDDING, seed=1), "word", "vector"
    )
    assert len(vectors) == 25 and "lonely" in vectors
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1)
    a, b = (np.array([vectors[f"{group}{n}"] for n in range(12)]) for group in "ab")
    assert min((a @ a.T).mean(), (b @ b.T).mean()) > (a @ b.T).max() + 0.2


def test_training_is_deterministic_per_seed(two_tastes):
    fast_config = replace(SMALL_EMBEDDING, passes=3)
    baseline, same_seed, other_seed = (
        collect_tuples(word_vectors.train(*two_tastes, fast_config, seed))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed


def test_multi_block_model_matches_single_block_model(two_tastes, monkeypatch):
    def compute_cosine_similarities():
        vectors = np.array(
            [
                row[2]
                for row in collect_tuples(
                    word_vectors.train(*two_tastes, SMALL_EMBEDDING, 1)
                )
            ]
        )
        return vectors @ vectors.T

    single_block_similarities = compute_cosine_similarities()
    monkeypatch.setattr(word_vectors, "_PAIRS_PER_BLOCK", 100)
    assert compute_cosine_similarities() == pytest.approx(
        single_block_similarities, abs=0.05
    )


def test_block_count_depends_on_cores_not_shuffle_partitions(
    spark, two_tastes, settings, blocks_used
):
    cores = spark.sparkContext.defaultParallelism
    settings({"spark.sql.shuffle.partitions": str(4 * cores)})
    word_vectors.train(*two_tastes, replace(SMALL_EMBEDDING, passes=1), seed=1)
    assert blocks_used == [cores]


@pytest.mark.parametrize(
    ("pairs", "blocks"),
    [(1, 1), (40_000, 3), (15_000_000, 12), (90_000_000, 24), (10**10, 2004)],
)
def test_block_count_exceeds_cores_only_to_limit_task_size(pairs, blocks):
    assert word_vectors._choose_num_blocks(pairs, cores=12) == blocks


def test_empty_vocabulary_returns_empty_model(two_tastes):
    vocab_df, pairs_df = (df.where("false") for df in two_tastes)
    assert word_vectors.train(vocab_df, pairs_df, SMALL_EMBEDDING, seed=1).isEmpty()


def test_rare_words_are_filtered_before_pairing(spark):
    words = ["tea"] * 5 + [f"rare{n}" for n in range(9)] + ["cake"] * 5
    lines_df = sales(
        spark, [line(ticket_id=n, sub_id=word) for n, word in enumerate(words)]
    )
    extract_df = lines_df.withColumnRenamed("sub_id", SMALL_EMBEDDING.word_column)
    trainer = EmbeddingTrainer(Run(spark, Config()), extract_df, SMALL_EMBEDDING)
    ids = sorted(
        collect_dict(trainer.vocabulary, "word", "id")[word] for word in ("tea", "cake")
    )
    pairs = collect_tuples(trainer.attractions.where("context >= 0"), "word", "context")
    assert pairs == [(word, context) for word in ids for context in ids]


def test_amplitudes_are_anchor_axis_projections_and_correlate_with_held_out_ratings(
    spark, small_chain
):
    amplitudes = training.finest_amplitude(spark, small_chain).toArrow().to_pandas()
    vocab = run_sql(definition("basket_vocabulary"), small_chain).to_pandas()
    finest_vocab = vocab[vocab.kept & (vocab.axis == "finest")]
    assert dict(zip(amplitudes.brand_family, amplitudes.occurrences)) == dict(
        zip(finest_vocab.word, finest_vocab.occurrences)
    )
    vectors = dict(zip(amplitudes.brand_family, amplitudes.vector))
    pairs = pd.read_parquet(f"{small_chain}/anchor_pairs.parquet").query(
        "axis == 'finest'"
    )
    anchor_diffs = np.stack(pairs.high_word.map(vectors) - pairs.low_word.map(vectors))
    axis = (anchor_diffs / np.linalg.norm(anchor_diffs, axis=1, keepdims=True)).mean(
        axis=0
    )
    assert amplitudes.amplitude.to_numpy() == pytest.approx(
        np.stack(amplitudes.vector) @ axis
    )
    assert (
        rank_correlation(
            amplitudes, "amplitude", f"{small_chain}/brand_ratings.parquet"
        )
        > 0.8
    )


def test_pleasure_scores_cover_all_families_and_correlate_with_held_out_ratings(
    spark, small_chain
):
    scores = training.pleasure_score(spark, small_chain).toArrow().to_pandas()
    assert len(scores) == len(pd.read_parquet(f"{small_chain}/family_source.parquet"))
    in_vocab = scores[scores.in_vocabulary]
    out_of_vocab = scores[~scores.in_vocabulary]
    assert out_of_vocab.vector.isna().all() and not out_of_vocab[
        ["score", "n_score"]
    ].any(axis=None)
    assert in_vocab.n_score.between(0, 1).all()
    assert (
        rank_correlation(in_vocab, "score", f"{small_chain}/family_ratings.parquet")
        > 0.8
    )


def test_out_of_vocabulary_anchor_raises_before_training(spark, odd_chain, monkeypatch):
    monkeypatch.delattr(word_vectors, "train")
    with pytest.raises(axes.MissingAnchorsError, match="none"):
        training.finest_amplitude(spark, odd_chain)


@pytest.mark.parametrize(
    ("query", "axis", "dimensions"),
    [
        (training.brand_vectors_all_stores, "finest", 32),
        (training.family_vectors_all_stores, "pleasure", 8),
    ],
)
def test_all_store_vectors_extend_vocabulary_and_adjacent_words_are_similar(
    spark, tiny_chain, query, axis, dimensions
):
    vectors = collect_dict(query(spark, tiny_chain), "word", "vector")
    vocab = run_sql(definition("basket_vocabulary"), tiny_chain).to_pandas()
    assert set(vocab[vocab.kept & (vocab.axis == axis)].word) < vectors.keys()
    matrix = np.stack(list(vectors.values()))
    assert matrix.shape[1] == dimensions
    basket_words = (
        run_sql(definition("basket_words"), tiny_chain)
        .to_pandas()
        .query("axis == @axis")
    )
    neighbours = basket_words.merge(
        basket_words.assign(place=basket_words.place + 1),
        on=["store_code", "member_card", "place"],
    )
    neighbour_similarities = [
        np.dot(vectors[a], vectors[b])
        for a, b in zip(neighbours.word_x, neighbours.word_y)
        if a != b and a in vectors and b in vectors
    ]
    assert (
        np.mean(neighbour_similarities)
        > (matrix @ matrix.T)[~np.eye(len(matrix), dtype=bool)].mean() + 0.2
    )


def test_rating_model_beats_mean_baseline_on_held_out_words(spark, small_chain):
    predictions = training.rating_model(spark, small_chain).toArrow().to_pandas()
    assert predictions.predicted.between(-1, 1).all()
    assert set(predictions.axis) == {"finest", "pleasure"}
    for _, axis_predictions in predictions.astype({"rating": float}).groupby("axis"):
        rated = axis_predictions.dropna().sort_values("word")
        held_out = axis_predictions[axis_predictions.held_out]
        assert sorted(held_out.word) == list(rated.word[4::5])
        mse = (held_out.predicted - held_out.rating).pow(2).mean()
        assert (
            mse
            < 0.4
            * (rated[~rated.held_out].rating.mean() - held_out.rating).pow(2).mean()
        )


def test_agreement_report_shows_both_axes_correlate_with_ratings(
    spark, stray_anchor_chain
):
    report = training.axis_rating_agreement(spark, stray_anchor_chain).collect()
    assert sorted(row.axis for row in report) == ["finest", "pleasure"]
    assert all(row.n > 20 and 0.6 < row.rank_correlation < 1 for row in report)
    pair_counts = {row.axis: (row.pairs_used, row.pairs_missing) for row in report}
    assert pair_counts == {"finest": (2, 1), "pleasure": (8, 0)}


def test_word_map_matches_pca_and_tolerates_missing_anchors(spark, stray_anchor_chain):
    actual = training.word_map(spark, stray_anchor_chain).toArrow()
    vocab = run_sql(definition("basket_vocabulary"), stray_anchor_chain)
    columns = ["axis", "word", "occurrences", "is_anchor"]
    assert_same_rows(
        actual.select(columns), vocab.filter(vocab["kept"]).select(columns)
    )
    for _, axis_words in actual.to_pandas().groupby("axis"):
        centred = np.stack(axis_words.vector) - np.stack(axis_words.vector).mean(axis=0)
        components = np.linalg.svd(centred).Vh[:2]
        assert axis_words[["x", "y"]].abs().to_numpy() == pytest.approx(
            abs(centred @ components.T), abs=1e-6
        )


def test_pca_projects_single_word_to_origin(spark):
    vectors_df = table(spark, WORD_VECTORS_SCHEMA, [("a", [0.6, 0.8])])
    assert collect_tuples(with_pca_coordinates(vectors_df), "x", "y") == [(0, 0)]
    assert with_pca_coordinates(vectors_df.limit(0)).isEmpty()


def test_held_out_ratings_do_not_affect_predictions(spark):
    vectors_df = table(
        spark, WORD_VECTORS_SCHEMA, [(f"w{n}", [n / 10, 1 - n / 10]) for n in range(10)]
    )

    def predict(held_out_rating):
        ratings = [(f"w{n}", held_out_rating if n == 4 else n / 10) for n in range(9)]
        predictions_df = rating_regression.predict_ratings(
            vectors_df, table(spark, RATINGS_SCHEMA, ratings)
        )
        return collect_dict(predictions_df, "word", "predicted")

    assert predict(held_out_rating=-1) == pytest.approx(predict(held_out_rating=1))


def test_predictions_default_to_zero_without_ratings(spark):
    vectors_df = table(spark, WORD_VECTORS_SCHEMA, [("a", [1.0])])
    ratings_df = table(spark, RATINGS_SCHEMA, [("a", None)])
    predictions_df = rating_regression.predict_ratings(vectors_df, ratings_df)
    assert collect_tuples(predictions_df) == [("a", None, False, 0)]
