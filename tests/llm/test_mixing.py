from __future__ import annotations

import math
from collections import Counter

import pytest

from basketlens.llm import mixing, queries
from basketlens.llm.mixing import MixSettings
from tests.llm.corpora import make_documents, collect_sorted, make_edge_case_rows

SOURCES = ["web"] * 1500 + ["books"] * 300 + [None] * 150 + ["code"] * 50
ROWS = [(n, "word " * (1 + n % 19), None, source) for n, source in enumerate(SOURCES)]
TOKENS_BY_SOURCE = Counter(source for _, text, _, source in ROWS for _ in text.split())


def entropy(weights):
    return -sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights)


def sample_documents(docs_df, **options):
    sampled_df = mixing.mix_sources(docs_df, MixSettings(block_tokens=200, **options))
    return sampled_df.select("doc_id", "source", "draw.*").collect()


@pytest.fixture(scope="module")
def draws(spark):
    return sample_documents(
        make_documents(spark, ROWS), target_entropy=0.6, max_epochs=10
    )


def test_weights_are_temperature_scaled_to_target_entropy(draws):
    weights = {row.source: row.weight for row in draws}
    scaled_counts = {
        source: tokens ** draws[0].exponent
        for source, tokens in TOKENS_BY_SOURCE.items()
    }
    assert weights == pytest.approx(
        {s: scaled_counts[s] / sum(scaled_counts.values()) for s in scaled_counts}
    )
    expected_entropy = 0.4 * entropy(TOKENS_BY_SOURCE.values()) + 0.6 * math.log(4)
    assert entropy(weights.values()) == pytest.approx(expected_entropy, abs=1e-5)


def test_each_source_fills_token_budget_with_epochs_of_shuffled_blocks(draws):
    for source in TOKENS_BY_SOURCE:
        samples = sorted(
            (row for row in draws if row.source == source), key=lambda row: row.offset
        )
        end_offsets = [row.offset + row.tokens for row in samples]
        assert [row.offset for row in samples] == [0, *end_offsets[:-1]]
        assert (
            abs(end_offsets[-1] - samples[0].weight * sum(TOKENS_BY_SOURCE.values()))
            <= 10
        )
        assert [row.progress for row in samples] == sorted(
            row.progress for row in samples
        )
        assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)
        epoch_counts = Counter(row.epoch for row in samples)
        assert all(
            epoch_counts[epoch] == SOURCES.count(source)
            for epoch in range(max(epoch_counts))
        )
    code_samples = sorted(
        (row for row in draws if row.source == "code"), key=lambda row: row.offset
    )
    assert (
        len(
            {
                tuple(row.block for row in code_samples if row.epoch == epoch)
                for epoch in range(3)
            }
        )
        > 1
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    samples = sample_documents(
        make_documents(spark, ROWS), target_entropy=1, max_epochs=2, budget=0.5
    )
    counts_by_doc = Counter(row.doc_id for row in samples if row.source == "code")
    assert len(counts_by_doc) == 50 and set(counts_by_doc.values()) == {2}
    assert sum(row.tokens for row in samples) == pytest.approx(
        sum(TOKENS_BY_SOURCE.values()) / 2, abs=40
    )


def test_sampling_is_independent_of_partitioning(spark, settings, draws):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    actual = sample_documents(
        make_documents(spark, ROWS[::-1]).repartition(3),
        target_entropy=0.6,
        max_epochs=10,
    )
    assert collect_sorted(row[:7] for row in actual) == collect_sorted(
        row[:7] for row in draws
    )


def test_resample_preserves_edge_case_rows_and_drops_blank_texts(
    spark, odd_docs, odd_corpus
):
    resampled_df = mixing.resample(odd_docs, MixSettings(target_entropy=0, budget=2))
    assert resampled_df.columns == odd_docs.columns
    non_blank_rows = [row for row in make_edge_case_rows() if (row[1] or "").strip()]
    assert collect_sorted(row[:4] for row in resampled_df.collect()) == collect_sorted(
        non_blank_rows * 2
    )
    assert {row.source for row in queries.source_mix(spark, odd_corpus).collect()} >= {
        None,
        "s1",
    }


def test_empty_input_returns_no_rows(no_docs):
    assert mixing.mix_sources(no_docs).collect() == []


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixSettings(budget=5, max_epochs=4)
