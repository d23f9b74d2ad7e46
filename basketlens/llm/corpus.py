"""Shared helpers for corpus operators: table reads, text handling, word splitting and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def row_key() -> Column:
    """Build a non-null join key, using a text hash to distinguish null or duplicate IDs."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns not in ``excluded``, quoting names to handle special characters."""
    remaining = (name for name in df.columns if name.lower() not in excluded)
    return [F.col("`" + name.replace("`", "``") + "`") for name in remaining]
