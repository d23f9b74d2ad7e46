from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from basketlens.llm.queries import load_default_vocabulary
from basketlens.sources.scratch import materialize
from tests.llm.corpora import (
    make_documents,
    collect_sorted,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def test_every_stage_transforms_edge_case_documents(spark):
    # The credential is fake.
    secret_row = (400, f"{generate_text(400)} token=made-up-value", "en", "rare")
    web_rows = [(500 + n, generate_text(500 + n, 1000), "en", "web") for n in range(60)]
    rows = [
        *make_edge_case_rows(),
        secret_row,
        (401, "только кириллица", None, "web"),
        *web_rows,
    ]
    docs = with_clashing_columns(
        make_documents(spark, rows).selectExpr("*", "0L AS n_chars")
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
    identified, deduplicated, redacted, mixed, encoded = results

    def get_ids(stage_rows):
        return [row.doc_id for row in stage_rows]

    assert not {100, 101, 102, 105, 401} & set(get_ids(identified))
    assert {row[0] for row in rows if row[2]} <= set(get_ids(identified))
    assert (
        set(get_ids(identified)) - set(get_ids(deduplicated)) == {300}
        and get_ids(deduplicated).count(0) == 1
    )
    changed_texts = {row.text for row in redacted} - {row.text for row in deduplicated}
    # The edge-case text consisting of a long run of "a" matches the hex rule.
    assert changed_texts == {f"{generate_text(400)} [ASSIGN]", "[HEX]"}
    assert len(redacted) == len(deduplicated) and all(
        row.n_chars == len(row.text) for row in redacted
    )
    assert get_ids(mixed).count(400) > 1 and 0 < [row.source for row in mixed].count(
        "web"
    ) < len(web_rows)
    assert set(mixed) <= set(redacted)
    tokenizer = load_default_vocabulary().tokenizer()
    actual = (
        (row.doc_id, np.frombuffer(row.packed_ids, "<u4").tolist()) for row in encoded
    )
    assert collect_sorted(actual) == collect_sorted(
        (r.doc_id, tokenizer.encode(r.text).ids) for r in mixed
    )


def test_redaction_stage_preserves_edge_case_rows_and_schema(spark, odd_docs):
    redacted = corpus_pipeline.redact_secrets(spark, odd_docs, "unused")
    assert redacted.dtypes == odd_docs.dtypes
    replacements = {"a" * 20_000: "[HEX]"}
    expected = (
        (doc_id, replacements.get(text, text), *rest)
        for doc_id, text, *rest in make_edge_case_rows()
    )
    assert collect_sorted(row[:4] for row in redacted.collect()) == collect_sorted(
        expected
    )


@pytest.mark.parametrize(
    "stage, kept", [("language_id", 0), ("simhash_near_dedup", 1), ("source_mixing", 0)]
)
def test_filter_stage_handles_all_null_rows(spark, stage, kept):
    docs = with_clashing_columns(make_documents(spark, [(None,), (None,), (1, "")]))
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, "unused")
    assert result.dtypes == docs.dtypes
    assert [row.doc_id for row in result.collect()] == [1] * kept


def test_tokenize_stage_encodes_every_edge_case_row(spark, odd_docs):
    tokenizer = load_default_vocabulary().tokenizer()
    rows = corpus_pipeline.tokenize(spark, odd_docs, "unused").collect()
    actual = (
        (row.doc_id, np.frombuffer(row.packed_ids, "<u4").tolist()) for row in rows
    )
    expected = (
        (doc_id, tokenizer.encode(text or "").ids)
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert collect_sorted(actual) == collect_sorted(expected)


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
