from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from basketlens.llm import fingerprints
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

LONG_TEXT = generate_text(1, 36_000)
VERSION_PAIRS = [
    *((old, new) for old in EDGE_CASE_TEXTS[:4] for new in EDGE_CASE_TEXTS),
    ("a\nb\nc", "c\n  a \n\nb\nb"),
    (LONG_TEXT, LONG_TEXT.replace(LONG_TEXT.split("\n")[700], "one line changed")),
    (LONG_TEXT, generate_text(2, 24_000)),
    *(
        (
            generate_text(3, 12 * n),
            generate_text(3, 4 * n) + "\n" + generate_text(4, 6 * n),
        )
        for n in range(1, 60)
    ),
    ("same", "row"),
    ("same", "row"),
]


def hash_lines(text):
    lines = {line.strip(" \t\r\x0b\x0c") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxh64_digest(line.encode(), 42), signed=True) for line in lines
    }


@pytest.fixture(scope="module")
def compared(spark):
    versions_df = spark.createDataFrame(
        VERSION_PAIRS, "old_text string, new_text string"
    )
    return fingerprints.compare_versions(with_clashing_columns(versions_df)).collect()


def test_peeling_recovers_exact_paragraph_diff(compared):
    assert len(compared) == len(VERSION_PAIRS)
    for row in compared:
        old = hash_lines(row.old_text)
        new = hash_lines(row.new_text)
        assert (row.change.removed, row.change.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.change.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)
        assert row.key == "my key"


def test_width_scales_with_diff_size_not_text_length(compared):
    small_change, large_change = (
        row.change for row in compared if row.old_text == LONG_TEXT
    )
    assert small_change.width == fingerprints.DEFAULT_WIDTH
    assert 1024 < large_change.width <= 16_384
    assert max(len(row.old_fingerprint) for row in compared) < 2100


def test_compares_fingerprints_without_source_text(spark):
    def make_fingerprint(text, width=fingerprints.DEFAULT_WIDTH):
        return fingerprints.fingerprint(F.lit(text), width)

    new_fingerprints = F.array(
        make_fingerprint("a\nc"),
        make_fingerprint(LONG_TEXT),
        make_fingerprint("a\nb", 8),
        F.lit(None),
    )
    pairs_df = spark.range(1).select(
        make_fingerprint("a\nb").alias("old"), F.explode(new_fingerprints).alias("new")
    )
    change = fingerprints.compare_fingerprints(F.col("old"), F.col("new"))
    assert pairs_df.select(change["likeness"]).collect() == [
        (1 / 3,),
        (None,),
        (None,),
        (None,),
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert fingerprints.compare_versions(no_docs, "text", "source").collect() == []
