from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.llm import quality, queries
from tests.llm.corpora import (
    make_documents,
    collect_sorted,
    make_edge_case_rows,
    generate_text,
)

CLEAN_TEXT = generate_text(1, 120)
LOW_QUALITY_TEXTS = {
    "short": generate_text(2, 49),
    "repetitive": " ".join([generate_text(3, 11)] * 8),
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "duplicate_lines": CLEAN_TEXT + "\nmenu" * 8,
    "word_length": generate_text(4, 1200).replace(" ", ""),
    "capitals": CLEAN_TEXT.upper(),
}


def reference_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_edge_case_counts_match_reference(spark, odd_corpus):
    rows = queries.quality_verdicts(spark, odd_corpus).collect()
    expected = (
        (doc_id, *reference_counts(text or ""))
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert collect_sorted(row[:7] for row in rows) == collect_sorted(expected)
    assert all(row.kept is not row.base_failed for row in rows)


def test_each_rule_flags_only_its_target_text(spark):
    texts = [CLEAN_TEXT, *LOW_QUALITY_TEXTS.values(), "a a a a b", "a b c d a b c"]
    rows = sorted(
        quality.assess_quality(
            make_documents(spark, enumerate(texts)), F.col("source")
        ).collect()
    )
    assert [row.failed_rules for row in rows[:7]] == [
        [],
        *([name] for name in LOW_QUALITY_TEXTS),
    ]
    assert [row.n_repeat_words for row in rows] == [
        reference_counts(text)[4] for text in texts
    ]


def test_allows_one_duplicate_line_in_three_line_text(spark):
    text = "\n".join(["Read on.", CLEAN_TEXT.replace("\n", " "), "Read on."])
    assert (
        quality.assess_quality(make_documents(spark, [(1, text)]), F.col("source"))
        .first()
        .kept
    )


def test_drops_clean_pages_of_low_quality_host_unless_host_is_small(spark):
    sites = {f"https://good{n}.example/": (18 - n % 4, 2 + n % 4) for n in range(30)}
    sites |= {"http://WWW.Farm.example/a": (1, 30), "http://farm.example:80": (2, 30)}
    sites |= {"http://small.example": (1, 2), "no url": (1, 60)}
    pages = [
        (text, url)
        for url, (n_clean, n_failing) in sites.items()
        for text in [CLEAN_TEXT] * n_clean + ["x"] * n_failing
    ]
    docs = make_documents(
        spark, [(n, text, None, url) for n, (text, url) in enumerate(pages)]
    )
    rows = quality.assess_quality(docs, quality.extract_host(F.col("source"))).collect()
    assert [r.host for r in rows if not r.failed_rules and not r.kept] == [
        "farm.example"
    ] * 3
    failure_rates = {row.host: row.host_rate for row in rows}
    assert (
        failure_rates["good0.example"]
        < failure_rates["small.example"]
        < 2 / 3
        < failure_rates["farm.example"]
    )
    assert failure_rates[None] is None


def test_fit_beta_prior_recovers_known_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 3000)
    counts = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(4, 16, 3000)).tolist())
    hosts = spark.createDataFrame(list(counts), "documents long, failures long")
    assert quality.fit_beta_prior(hosts) == pytest.approx((0.2, 20), rel=0.1)


def test_empty_input_returns_no_rows(no_docs):
    assert quality.assess_quality(no_docs, F.col("source")).collect() == []
