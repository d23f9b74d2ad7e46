"""Read and write baskets as a text corpus, with one chunk of space-separated words per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.files import Location
from basketlens.sources.versions import get_next_version_path, get_latest_version_path

# Percent-encode characters that would otherwise be read as word or line delimiters.
_ESCAPES = {"%": "%25", " ": "%20", "\t": "%09", "\n": "%0A", "\r": "%0D"}


def write_corpus(baskets_df: DataFrame, folder: str) -> None:
    """Write a new corpus version under ``folder``, with each row's ``words`` on one line."""

    def escape(word: Column) -> Column:
        for character, escaped in _ESCAPES.items():
            word = F.replace(word, F.lit(character), F.lit(escaped))
        return word

    lines_df = baskets_df.select(
        F.array_join(F.transform("words", escape), " ").alias("line")
    )
    lines_df.write.text(
        get_next_version_path(Location(baskets_df.sparkSession, folder)).uri
    )


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest corpus version, parsing each line into a ``words`` array."""

    def unescape(word: Column) -> Column:
        for character, escaped in reversed(_ESCAPES.items()):
            word = F.replace(word, F.lit(escaped), F.lit(character))
        return word

    words = F.transform(F.split("value", " "), unescape)
    return spark.read.text(get_latest_version_path(Location(spark, folder)).uri).select(
        words.alias("words")
    )
