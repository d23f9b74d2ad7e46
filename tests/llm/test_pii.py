"""Tests for PII detection and redaction. All personal data here is synthetic."""

from __future__ import annotations

import random
import re

import pytest

from basketlens.llm import pii
from basketlens.llm.pii import Detector
from tests.llm.corpora import (
    make_documents,
    collect_sorted,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<start: int, end: int, kind: string>>"
)
FRAGMENTS = [
    *"@ @ . . . - + ( ) a b.c _ 1 0 25 256 0255 é 😀 ٣ 4111 1111 1111".split(),
    " ",
    " ",
]
FRAGMENTS += ["1.2.3.4", "4111111111111111", "+1 555 0100"]
# Each entry is (PII kind, context prefix, value format).
PII_TEMPLATES = [
    ("phone", "call ", "##########"),
    (None, "order ", "##########"),
    ("phone", "", "(###) ###-####"),
    ("card", "", "#### #### #### ####"),
    ("birth_date", "born ", "19##-0#-1#"),
    (None, "", "19##-0#-1#"),
    (None, "x", "#########"),
]


def passes_luhn(digits):
    return (
        sum(sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(digits[::-1])) % 10
        == 0
    )


def reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, d: 16 <= len(d) <= 19 and passes_luhn(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def make_annotated_text(seed):
    rng = random.Random(seed)
    kind, context, value_format = rng.choice(PII_TEMPLATES)
    prefix = f"{generate_text(seed, 6)} {context}"
    value = re.sub("#", lambda _: rng.choice("0123456789"), value_format)
    spans = [(len(prefix), len(prefix) + len(value), kind)] if kind else []
    return f"{prefix}{value} {generate_text(-seed, 4)}", spans


@pytest.fixture(scope="module")
def detector(spark):
    rows = [*map(make_annotated_text, range(700)), (None, None), make_annotated_text(0)]
    return pii.train(
        spark.createDataFrame(rows, ANNOTATED_SCHEMA), pii.TrainingSettings(trees=5)
    )


def test_validated_spans_match_reference_scan_and_are_never_dropped(spark, detector):
    rng = random.Random(1)
    rows = [(1000 + n, "".join(rng.choices(FRAGMENTS, k=50))) for n in range(600)]
    rows += [
        (2000, "é a@b.example " * 5000),
        (2001, "1 " * 20_000),
        (2002, "a@b.c_d@e.f"),
    ]
    rows += make_edge_case_rows()
    actual = pii.detect_pii(
        with_clashing_columns(make_documents(spark, rows)), detector
    ).collect()
    validated_spans = (
        (row.doc_id, [s[:3] for s in row.spans if s.certain]) for row in actual
    )
    assert collect_sorted(validated_spans) == collect_sorted(
        (row[0], reference_spans(row[1])) for row in rows
    )


def test_context_distinguishes_pii_from_similar_numbers_in_held_out_texts(
    spark, detector
):
    spans_by_text = dict(map(make_annotated_text, range(1000, 1300)))
    actual = pii.detect_pii(
        make_documents(spark, enumerate(spans_by_text)), detector
    ).collect()
    correct = [
        [span[:3] for span in row.spans] == spans_by_text[row.text] for row in actual
    ]
    assert sum(correct) / len(correct) >= 0.98


def test_redacts_pii_and_leaves_clean_text_unchanged(spark, detector):
    expected_by_text = {
        "😀 call 5550100123 or write to a@b.example.": "😀 call [PHONE] or write to [EMAIL].",
        "your order 5550100123 is late": "your order 5550100123 is late",
        generate_text(1): generate_text(1),
        "": "",
        None: None,
    }
    redacted_df = pii.redact(
        make_documents(spark, enumerate(expected_by_text)), detector
    )
    assert [row.text for row in sorted(redacted_df.collect())] == list(
        expected_by_text.values()
    )


def test_recall_weight_controls_threshold_precision_recall_tradeoff(spark):
    rows = [
        ("card", True, 0.9),
        ("card", False, 0.7),
        ("card", False, 0.6),
        ("card", True, 0.5),
    ]
    rows += [("card", False, 0.1), ("phone", False, 0.8)]
    scored_df = spark.createDataFrame(
        rows, "kind string, label boolean, probability double"
    )
    assert pii.calibrate_thresholds(scored_df, recall_weight=2) == {
        "card": pytest.approx(0.3)
    }
    assert pii.calibrate_thresholds(scored_df, recall_weight=0.5) == {
        "card": pytest.approx(0.8)
    }


def test_untrained_detector_finds_only_validated_formats(spark, no_docs):
    assert pii.train(spark.createDataFrame([], ANNOTATED_SCHEMA)) == Detector()
    docs_df = make_documents(spark, [(1, "call 5550100123 or a@b.example")])
    assert [
        span.kind for span in pii.detect_pii(docs_df, Detector()).first().spans
    ] == ["email"]
    assert pii.detect_pii(no_docs, Detector()).collect() == []
