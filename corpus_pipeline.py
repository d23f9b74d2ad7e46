"""Corpus pipeline: language filtering, deduplication, secret redaction, mixing and tokenization.

Each stage takes ``(spark, docs_df, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve their input columns, whatever their names. Stages accept nulls in any
column and duplicate rows, never truncate text, and return an empty result for empty input.

Stages that use Python workers lower the session's Arrow batch size. They do not restore it, because
their results are evaluated lazily. The setting affects memory usage only, never results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import bpe, language, mixing, simhash
from basketlens.llm.corpus import read_table
from basketlens.llm.queries import load_default_vocabulary
from basketlens.llm.secret_scan import ScanLedger
from basketlens.llm.workers import limit_batch_size
from basketlens.sources.scratch import materialize, create_scratch_folder


def filter_known_languages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the labelled languages and drop documents that clearly match none.

    Null texts and texts without letters are dropped. A null ``lang`` only excludes the row from
    training.
    """
    limit_batch_size(spark)
    return language.filter_by_language_score(docs_df, language.train(docs_df))


def drop_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each group.

    Identical rows count as duplicates, null IDs sort last, and texts without words form one group.
    """
    limit_batch_size(spark)
    return simhash.drop_near_duplicates(docs_df)


def redact_secrets(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` if the column exists.

    All rows are preserved, including duplicates. A null text stays null and has a null ``n_chars``.
    """
    redacted_df = ScanLedger(create_scratch_folder(spark)).redact(docs_df)
    if "n_chars" not in docs_df.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs_df.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, dropping texts without words.

    Rows with a null source are treated as one source, and duplicate rows are sampled together.
    """
    return mixing.resample(docs_df)


def tokenize(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token IDs, token count, and SHA-256 of the IDs and decoded text.

    A null text is encoded as an empty string. ``doc_id`` is the only input column returned.
    """
    limit_batch_size(spark)
    vocabulary = load_default_vocabulary()
    # Materialize between encoding and decoding so each task needs one Python worker, not two.
    materialized_df = materialize(bpe.encode(docs_df, vocabulary))
    encoded_df = materialized_df.withColumn("n_tokens", F.size("ids").cast("long"))
    digest_exprs = (
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )
    return bpe.decode(encoded_df, vocabulary).selectExpr(
        "doc_id", "n_tokens", *digest_exprs, "packed_ids"
    )


STAGES = [
    ("language_id", filter_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each stage's output."""
    docs_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, sf_dir))
    return docs_df
