"""Convenience queries that run a corpus operator on a whole table with default settings."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import (
    bpe,
    chat,
    language,
    mixing,
    quality,
    sharding,
    simhash,
    spans,
)
from basketlens.llm.corpus import read_table, text_or_empty
from basketlens.llm.secret_scan import BASE_RULES, ScanLedger
from basketlens.llm.vocabulary import Vocabulary
from basketlens.sources.scratch import create_scratch_folder

VOCABULARY_FILE = "word_bpe_49k.json"
SHARDS = 40


def load_default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the word-level vocabulary from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        Path(folder or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary()
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "ids",
    )
    decoded = bpe.decode(encoded, vocabulary)
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using ``source`` as the host.

    ``base_failed`` flags texts that are too short or repetitive.
    """
    assessed = quality.assess_quality(
        read_table(spark, data_dir, "documents"), F.col("source")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = F.arrays_overlap("failed_rules", F.lit(["short", "repetitive"]))
    reasons = F.array_join("failed_rules", ",").alias("failed_rules")
    result_cols = (base_failed.alias("base_failed"), "kept", reasons)
    return assessed.select(
        "doc_id", *count_cols, *result_cols, "host", "host_rate", "host_blocked"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles in each conversation and render it for training."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's checksum and its assignment among 40 shards balanced by byte size.

    Adding a shard moves every boundary, so ``grown_shard`` cannot be precomputed and is null.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(records, SHARDS, F.col("size"))
    shard_exprs = ("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard")
    return sharded.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_language(
        docs, language.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for secrets using a new ledger and report the findings."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = spans.filter_by_kind(F.col("spans"), *kinds)
    return build_span_report(
        ScanLedger(create_scratch_folder(spark)).scan(docs), base_spans, kinds
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to a more uniform source mix of the same size, with one row per draw."""
    sampled = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return sampled.select("doc_id", "source", "draw.*")


def build_span_report(
    findings: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Report each row's ``base_spans`` as counts by kind and a digest, and list all ``spans``."""
    return findings.select(
        "doc_id",
        *(
            F.size(spans.filter_by_kind(base_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.format_spans(base_spans), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )
