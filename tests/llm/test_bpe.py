from __future__ import annotations

import os
import struct
from hashlib import sha256
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest

from basketlens.llm import bpe, queries, sequences
from basketlens.llm.vocabulary import Vocabulary
from tests.llm.corpora import make_documents, collect_sorted, make_edge_case_rows


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


def test_digests_match_reference_tokenizer_on_full_text(spark, odd_corpus, vocabulary):
    tokenizer = vocabulary.tokenizer()

    def build_expected_row(doc_id, text, *_):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return doc_id, len(ids), sha256(packed).hexdigest(), sha256(decoded).hexdigest()

    actual = queries.token_digests(spark, odd_corpus).collect()
    assert collect_sorted(actual) == collect_sorted(
        build_expected_row(*row) for row in make_edge_case_rows()
    )


@pytest.mark.parametrize("common_words", [0, 40])
def test_encode_preserves_rare_word_positions(
    odd_docs, vocabulary, settings, common_words
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tokenizer = vocabulary.tokenizer()
    actual = (
        bpe.encode(odd_docs, vocabulary, common_words).select("doc_id", "ids").collect()
    )
    assert collect_sorted(actual) == collect_sorted(
        (doc_id, tokenizer.encode(text or "").ids)
        for doc_id, text, *_ in make_edge_case_rows()
    )


def test_byte_level_vocabulary_round_trips_text(odd_docs, settings, monkeypatch):
    # Force the long text to span many Arrow batches and several reassembly chunks.
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    monkeypatch.setattr(sequences, "RUNS_AT_ONCE", 50)
    vocabulary = Vocabulary.load(
        Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    )
    tokenizer = vocabulary.tokenizer()
    encoded_df = bpe.encode(odd_docs, vocabulary, 40).selectExpr(
        "doc_id", "ids AS kept", "ids"
    )
    assert collect_sorted(
        bpe.decode(encoded_df, vocabulary).collect()
    ) == collect_sorted(
        (doc_id, tokenizer.encode(text or "").ids, text or "")
        for doc_id, text, *_ in make_edge_case_rows()
    )


def test_each_distinct_word_is_encoded_once(spark, vocabulary):
    words_df = bpe.build_word_table(
        make_documents(spark, [(1, "b a b"), (2, "a\nb")]), vocabulary
    )
    assert collect_sorted(words_df.select("word", "uses").collect()) == [
        ("a", 2),
        ("b", 3),
    ]


def test_long_words_are_encoded_unsplit_in_bounded_batches(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_WORD_BYTES_AT_ONCE", 500)
    words = ["", *("中文没有空格" * n for n in range(1, 40)), "", "end"]
    tokenizer = Mock(wraps=vocabulary.tokenizer())
    packed = bpe.packed_ids(pa.array(words), tokenizer).to_pylist()
    expected = (tokenizer.encode(word, add_special_tokens=False).ids for word in words)
    assert packed == [struct.pack(f"<{len(ids)}I", *ids) for ids in expected]
    batches = [call.args[0] for call in tokenizer.encode_batch_fast.call_args_list]
    assert all(len("".join(batch[:-1]).encode()) < 500 for batch in batches)


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    encoded_df = spark.sql(
        "VALUES (1, array(320, NULL, 999999, 49407)), (2, NULL) AS t(doc_id, ids)"
    )
    decoded = bpe.decode(encoded_df, vocabulary).collect()
    assert collect_sorted(decoded) == [(1, "a</w> <|endoftext|>"), (2, "")]


def test_empty_input_returns_no_rows(no_docs, vocabulary):
    assert bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary).collect() == []


def test_rejects_vocabulary_with_cross_word_tokens(tmp_path):
    (tmp_path / "other.json").write_text(
        '{"pre_tokenizer": null, "decoder": null, "model": {}}'
    )
    with pytest.raises(ValueError, match="neither"):
        Vocabulary.load(tmp_path / "other.json")


def test_pieces_cover_all_token_ids(vocabulary):
    assert vocabulary.pieces()["id"].sort() == pa.chunked_array(
        [range(49_408)], pa.int32()
    )
