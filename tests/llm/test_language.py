from __future__ import annotations

import math
from collections import Counter
from zlib import crc32

import pytest
import regex

from basketlens.llm import language, queries
from tests.llm.corpora import (
    SYLLABLES,
    make_documents,
    collect_sorted,
    make_edge_case_rows,
    generate_text,
)

LABELLED_ROWS = [
    (n, generate_text(1000 + n, 60, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 5)
]


def extract_words(text):
    return regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())


def features(word, length):
    padded = f" {word} " if length > 1 else word
    return (
        [padded[i : i + length] for i in range(len(padded) - length + 1)]
        if length
        else [word]
    )


def reference_prediction(text, counts):
    log_scores = dict.fromkeys(sorted(SYLLABLES), 0.0)
    num_known = 0
    for word, frequency in Counter(extract_words(text)).items():
        for length in (0, 5, 4, 3, 2, 1):
            counters = [counts[lang, length] for lang in log_scores]
            if known_features := [
                f
                for f in features(word, length)
                if any(f in counter for counter in counters)
            ]:
                for lang in log_scores:
                    lang_counts = counts[lang, length]
                    log_probs = [
                        math.log(max(lang_counts[f] / lang_counts.total(), 1e-8))
                        for f in known_features
                    ]
                    log_scores[lang] += frequency * sum(log_probs) / len(log_probs)
                num_known += frequency
                break
    if not (num_words := len(extract_words(text))):
        return "und", 0
    best_lang = max(log_scores, key=log_scores.get)
    return best_lang, num_known / num_words / sum(
        math.exp((score - log_scores[best_lang]) / num_words**0.5)
        for score in log_scores.values()
    )


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        LABELLED_ROWS[0],
        (50, None, "xx"),
        (51, "123", "xx"),
        (52, "unlabelled", None),
    ]
    return language.train(make_documents(spark, LABELLED_ROWS + ignored_rows))


def test_scores_match_reference_backoff_model(spark, model, monkeypatch):
    monkeypatch.setattr(language, "_CELLS_AT_ONCE", 300)
    # Force n-gram blocks to end mid-word, with the longest word spanning many blocks.
    monkeypatch.setattr(language, "_GRAMS_AT_ONCE", 97)
    counts = {(lang, length): Counter() for lang in SYLLABLES for length in range(6)}
    for _, text, lang in LABELLED_ROWS:
        for length in range(6):
            counts[lang, length].update(
                f for word in extract_words(text) for f in features(word, length)
            )
    texts = [row[1] for row in make_edge_case_rows()] + [
        "en",
        "er os",
        "qx",
        "schkeitung中 文",
    ]
    actual = sorted(
        language.identify_language(
            make_documents(spark, enumerate(texts)), model
        ).collect()
    )
    for row, text in zip(actual, texts, strict=True):
        lang, score = reference_prediction(text, counts)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, abs=1e-4))


def test_accuracy_on_held_out_sample_documents(spark, small_chain):
    labels_df = spark.read.parquet(f"{small_chain}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        queries.predicted_languages(spark, small_chain)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(correct) / len(correct) >= 0.98 and all(
        0 <= row.score <= 1 for row in rows
    )


def test_sampling_limits_model_size_and_keeps_all_languages(spark, model):
    small_model = language.train(make_documents(spark, LABELLED_ROWS), sample_bytes=1)
    assert small_model.languages == model.languages == ("de", "en", "es")
    assert small_model.features["length"].to_pylist().count(0) <= 3 * 60


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, model, odd_docs):
    docs_df = make_documents(
        spark, enumerate([generate_text(1, lang="es"), "только кириллица", "42", None])
    )
    assert [
        row.doc_id
        for row in language.filter_by_language_score(docs_df, model).collect()
    ] == [0]
    filtered_df = language.filter_by_language_score(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    labelled_rows = [row[:4] for row in filtered_df.collect() if row.lang]
    assert collect_sorted(labelled_rows) == collect_sorted(
        row for row in make_edge_case_rows() if row[2]
    )


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark, no_docs):
    model = language.train(no_docs)
    docs_df = make_documents(spark, [(1, "some words"), (2, "")])
    assert collect_sorted(language.identify_language(docs_df, model).collect()) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert language.filter_by_language_score(docs_df, model).count() == 1
    assert language.identify_language(no_docs, model).collect() == []
