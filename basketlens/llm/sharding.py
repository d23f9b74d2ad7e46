"""Split a corpus into contiguous shards of near-equal byte size using global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.corpus import columns_except, text_or_empty
from basketlens.llm.offsets import with_offsets

# Per-record overhead in bytes: an id and a length.
RECORD_OVERHEAD = 16
# Target bytes of records per output file, exceeded by at most one record.
FILE_BYTES = 512 * 2**20


def record_size() -> Column:
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def assign_shards(
    docs: DataFrame, n_shards: int, size: Column | None = None
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot`` (its consecutive 0-based index in the shard).

    Rows are ordered by ``doc_id`` and assigned to equal byte ranges by their midpoint. A shard's
    size therefore differs from the mean by at most the largest row size, and a shard can be empty
    only if a row is larger than that mean. All columns are shuffled with their rows: to plan
    shards without shuffling the text, drop it and pass a positive ``size``.

    Null text counts as zero bytes and null ids sort first. Every row gets its own slot, including
    duplicates; ties on the id are broken by a hash of the row. Empty input returns no rows, and
    existing ``size``, ``shard`` and ``slot`` columns are overwritten.
    """
    placements = _compute_placements(
        docs, n_shards, record_size() if size is None else size
    )
    return placements.select("row.*", "size", "shard", "slot")


def write_shards(
    docs: DataFrame, n_shards: int, folder: str, file_bytes: int = FILE_BYTES
) -> None:
    """Write :func:`assign_shards` output to ``folder/shard=N/segment=K``, one file per partition.

    Shards grow with the corpus, so each is split into segments of ``file_bytes`` that are written
    in parallel. Reading the segments in ascending order yields the shard in slot order; a record
    larger than a segment leaves gaps in the numbering. An existing ``segment`` column is
    overwritten, and ``folder`` must not already exist.
    """
    if file_bytes < 1:
        raise ValueError("files cannot be empty")
    segment = f"(offset - first_offset) div {file_bytes:d} AS segment"
    placements = _compute_placements(docs.drop("segment"), n_shards, record_size())
    df = placements.selectExpr("row.*", "size", "shard", "slot", segment)
    partition_cols = ["shard", "segment"]
    ordered = df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    )
    ordered.write.parquet(folder, partitionBy=partition_cols)


def _compute_placements(docs: DataFrame, n_shards: int, size: Column) -> DataFrame:
    """Return each ``row`` with its shard, slot, byte ``offset`` and shard's ``first_offset``."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    row = F.struct(*columns_except(docs, "size", "shard", "slot"))
    records = docs.select(
        row.alias("row"),
        "doc_id",
        F.xxhash64(row.cast("string")).alias("content"),
        size.cast("long").alias("size"),
    )
    # Use decimals because the byte offset times the shard count can overflow 64 bits.
    shard = F.expr(
        f"int(cast(2 * offset + size AS decimal(20)) * {n_shards:d} div (2 * total))"
    )
    sharded = with_offsets(records, "size", ["doc_id", "content", "size"]).withColumn(
        "shard", shard
    )
    shard_starts = sharded.groupBy("shard").agg(
        F.min("rank").alias("first_rank"), F.min("offset").alias("first_offset")
    )
    return sharded.join(shard_starts, "shard").withColumn(
        "slot", F.col("rank") - F.col("first_rank")
    )
