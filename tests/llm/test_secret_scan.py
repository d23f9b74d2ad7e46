"""Tests for secret scanning and redaction. All credentials are fake."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from basketlens.llm import queries
from basketlens.llm.secret_scan import BASE_RULES, ScanLedger, Rule
from basketlens.sources.files import Location
from tests.llm.corpora import (
    make_documents,
    collect_sorted,
    make_edge_case_rows,
    with_clashing_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FRAGMENTS = (
    """token PassWord api_key secret = : " ' AKIA AKIA TESTTEST 😀 é xyz""".split()
)
FRAGMENTS += [" ", "\n", *["0123456789abcdef"] * 3]


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "ledger"))


def reference_report(doc_id, text):
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(entry for *_, entry in findings)
    counts = (serialized.count(kind) for kind, *_ in REFERENCE_RULES)
    return doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized


def test_findings_match_reference_scan(spark, tmp_path):
    rng = random.Random(1)
    rows = [(1000 + n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(500)]
    rows += [
        (2000, "é token=made-up-value " * 20_000),
        (2001, "f" * 10**6),
        *make_edge_case_rows(),
    ]
    with_clashing_columns(make_documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.secret_findings(spark, str(tmp_path)).collect()
    assert collect_sorted(actual) == collect_sorted(
        reference_report(*row[:2]) for row in rows
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, folder):
    def scan(rules, *versions):
        df = spark.createDataFrame(versions, "path string, commit int, text string")
        findings = (
            ScanLedger(folder, rules)
            .scan(df)
            .selectExpr("path", "commit", "spans.kind")
        )
        entries = ScanLedger(folder, rules).entries().collect()
        return collect_sorted(findings.collect()), sorted(
            len(entry.rule_versions) for entry in entries
        )

    first_batch = [
        ("a", 1, "token=made-up-one pin 1234"),
        ("b", 1, "token=made-up-one pin 1234"),
    ]
    assert scan(BASE_RULES, *first_batch) == (
        [("a", 1, ["assign"]), ("b", 1, ["assign"])],
        [3],
    )
    second_batch = [first_batch[0], ("a", 2, "clean")]
    assert scan(BASE_RULES, *second_batch) == (
        [("a", 1, ["assign"]), ("a", 2, [])],
        [3, 3],
    )
    stricter_rule = Rule("assign", BASE_RULES[0].pattern, confirm=".{40}")
    updated_rules = (stricter_rule, *BASE_RULES[1:], Rule("pin", r"pin \d+"))
    assert scan(updated_rules, *second_batch) == (
        [("a", 1, ["pin"]), ("a", 2, [])],
        [2, 2, 3, 3],
    )


def test_redaction_masks_overlapping_secrets_and_preserves_other_data(spark, folder):
    expected_by_text = {
        f'😀 token = "{"ab" * 20}" é': '😀 [ASSIGN]" é',
        f"AKIA{'X' * 16} and {'0' * 32}": "[ACCESS] and [HEX]",
        "db://user:made-up@host": "db://[URL_LOGIN]@host",
        f"ghp_{'x' * 36} xoxb-{'x' * 12}": "[GITHUB_TOKEN] [SLACK_TOKEN]",
        f"eyJ{'x' * 9}.eyJ{'x' * 9}.{'x' * 9}, Bearer {'x' * 20}": "[JWT], [BEARER]",
        "-----BEGIN PRIVATE KEY-----\nmadeup\n-----END PRIVATE KEY-----.": "[PRIVATE_KEY].",
        "token=short": "token=short",
        "": "",
        None: None,
    }
    docs = with_clashing_columns(make_documents(spark, enumerate(expected_by_text)))
    redacted = ScanLedger(folder).redact(docs)
    rows = sorted(redacted.collect())
    assert [row.text for row in rows] == list(expected_by_text.values())
    assert redacted.columns == docs.columns and {row.spans for row in rows} == {
        "my spans"
    }


def test_empty_input_returns_no_rows(no_docs, folder):
    assert ScanLedger(folder).scan(no_docs.select("text")).collect() == []
