"""BPE encoding via a lookup table of distinct words, and decoding via a table of token pieces."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField
from tokenizers import Tokenizer

from basketlens.llm.corpus import columns_except, row_key, text_or_empty
from basketlens.llm.sequences import lookup_array_items
from basketlens.llm.vocabulary import Vocabulary
from basketlens.llm.workers import slice_by_size, release_memory
from basketlens.sources.scratch import materialize, create_scratch_folder
from basketlens.sources.tables import Table

# Limits on row count and bytes per word for the broadcast part of the word table.
MAX_COMMON_WORDS = 400_000
MAX_COMMON_WORD_BYTES = 32

# No token ID has a high byte of 255, so this sentinel cannot collide with packed IDs.
_PLACEHOLDER = b"\xff" * 4
_TEXT_BATCH_SIZE = 256
# In scripts without spaces a word is a whole line; tokenizing it takes many times its size in memory.
_WORD_BYTES_AT_ONCE = 2**18
# Compress intermediate tables and clean up their shuffle files as soon as each write finishes.
_LOW_DISK_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each distinct ``word`` once, returning its frequency (``uses``) and ``packed_ids``."""

    def encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because each task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = vocabulary.tokenizer()
        for batch in batches:
            yield batch.append_column(
                "packed_ids", packed_ids(batch["word"], tokenizer)
            )
        del tokenizer
        release_memory()

    words = docs.select(F.explode(_words(vocabulary)).alias("word"))
    word_counts = words.groupBy("word").agg(F.count("*").alias("uses"))
    return word_counts.mapInArrow(
        encode_words, "word string, uses long, packed_ids binary"
    )


def packed_ids(words: pa.StringArray, tokenizer: Tokenizer) -> pa.BinaryArray:
    """Tokenize each word and pack its token IDs as little-endian bytes. Runs inside a task."""
    packed = []
    for chunk in slice_by_size(pc.binary_length(words), _WORD_BYTES_AT_ONCE):
        encodings = tokenizer.encode_batch_fast(
            words[chunk].to_pylist(), add_special_tokens=False
        )
        packed.append(
            _pack_ids(pa.array([enc.ids for enc in encodings], pa.list_(pa.int32())))
        )
    return pa.concat_arrays(packed)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Tokenize each row into ``doc_id``, token ``ids`` and little-endian 32-bit ``packed_ids``.

    The IDs match the tokenizer's output for the full text without added special tokens. The most
    frequent words use a broadcast join because they would be hot keys in a shuffle. Only the
    remaining occurrences are shuffled to join the word table and then regrouped by document, so
    ``max_common_words`` affects performance but not the result.

    Null or empty text yields no IDs, and text length is unlimited. Each input row yields one
    output row, including duplicates and null IDs. Empty input gives no rows; other columns are ignored.
    """
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    common_words, rare_ids = _encode_words(texts, vocabulary, max_common_words)
    # A draft is a partial encoding: IDs for common words and a placeholder for each rare word.
    # Drafts are compressed because their single shuffle dominates the job's disk usage.
    draft_field = StructField("draft", BinaryType())
    partially_encoded = lookup_array_items(
        texts,
        _words(vocabulary),
        common_words,
        [F.col("key")],
        zstandard.compress,
        draft_field,
        _PLACEHOLDER,
    )
    joined = partially_encoded.join(rare_ids, "key", "left").select(
        "key.doc_id", "draft", "rare"
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(
        _fill_placeholders, f"doc_id {id_type}, ids array<int>, packed_ids binary"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``. The input must have at least one other column.

    Special tokens are kept. Null and unknown IDs are skipped, a null or empty array decodes to an
    empty string, and invalid UTF-8 becomes U+FFFD. All rows and other columns are preserved, but
    an existing ``text`` column is overwritten. The entire vocabulary is broadcast.
    """
    separator = vocabulary.separator

    def decode_bytes(data: bytes) -> str:
        return data.removeprefix(separator).decode(errors="replace")

    raw_pieces = encoded.sparkSession.createDataFrame(vocabulary.pieces())
    pieces = materialize(
        raw_pieces.withColumn("piece", F.concat(F.lit(separator), "piece"))
    )
    passthrough_cols = columns_except(encoded, "ids", "text")
    text_field = StructField("text", StringType())
    return lookup_array_items(
        encoded, F.col("ids"), pieces, passthrough_cols, decode_bytes, text_field
    )


def _words(vocabulary: Vocabulary) -> Column:
    """Pre-tokenize the text, splitting only at boundaries the tokenizer also uses."""
    if vocabulary.byte_level:
        # Whitespace is encoded too, as part of the following word.
        return F.regexp_extract_all(text_or_empty(), F.lit(r"(?U)\s*+\S+|\s+"), 0)
    # Splitting on a single literal character bypasses the regex engine and is several times faster.
    return F.split(F.replace(text_or_empty(), F.lit("\n"), F.lit(" ")), " ")


def _encode_words(
    texts: DataFrame, vocabulary: Vocabulary, max_common_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the common-word lookup table and the ordered ``rare`` word IDs for each ``key``."""
    scratch_dir = create_scratch_folder(texts.sparkSession)
    with _low_disk_usage(texts.sparkSession):
        table = Table(scratch_dir / "words").write(build_word_table(texts, vocabulary))
        is_common = _common_word_filter(table, max_common_words)
        common_words = materialize(table.filter(is_common).select("word", "packed_ids"))
        words = texts.select(
            "key", F.posexplode(_words(vocabulary)).alias("position", "word")
        )
        rare_words = words.join(F.broadcast(common_words), "word", "left_anti")
        joined = rare_words.join(table.filter(~is_common), "word").drop("word", "uses")
        # Materialize the join so its shuffle files are removed before the shuffle by document.
        by_doc = (
            Table(scratch_dir / "uses").write(joined).repartition("key").groupBy("key")
        )
        ordered_ids = F.sort_array(F.collect_set(F.struct("position", "packed_ids")))
        rare_ids = materialize(by_doc.agg(ordered_ids["packed_ids"].alias("rare")))
    scratch_dir.remove()
    return common_words, rare_ids


@contextmanager
def _low_disk_usage(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _LOW_DISK_SETTINGS}
    try:
        for key, value in _LOW_DISK_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _common_word_filter(table: DataFrame, max_words: int) -> Column:
    """Build a predicate that selects at most ``max_words`` of the most frequent short words."""
    is_short = F.octet_length("word") <= MAX_COMMON_WORD_BYTES
    histogram = table.filter(is_short).groupBy("uses").count().orderBy(F.desc("uses"))
    cumulative_words = 0
    for frequency, num_words in histogram.take(max_words + 1):
        cumulative_words += num_words
        if cumulative_words > max_words:
            return is_short & (F.col("uses") > frequency)
    return is_short


def _fill_placeholders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each document's placeholders with its rare-word IDs, already sorted by position."""

    def insert_rare_ids(draft: bytes, rare_ids: list[bytes] | None) -> bytes:
        segments = zstandard.decompress(draft).split(_PLACEHOLDER)
        return b"".join(
            chain.from_iterable(zip(segments, [*(rare_ids or ()), b""], strict=True))
        )

    for batch in batches:
        for start in range(0, batch.num_rows, _TEXT_BATCH_SIZE):
            doc_ids, drafts, rare_ids = batch.slice(start, _TEXT_BATCH_SIZE).columns
            packed = list(
                map(insert_rare_ids, drafts.to_pylist(), rare_ids.to_pylist())
            )
            ids = pa.array(
                [np.frombuffer(data, "<i4") for data in packed], pa.list_(pa.int32())
            )
            yield pa.record_batch({"doc_id": doc_ids, "ids": ids, "packed_ids": packed})
    release_memory()


def _pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of token IDs as little-endian bytes."""
    buffers = (ids.offsets.to_numpy() * 4, ids.values.to_numpy().astype("<u4"))
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )
