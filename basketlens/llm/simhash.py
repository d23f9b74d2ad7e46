"""Near-duplicate detection using SimHash (Charikar, 2002) and sharded BK-trees.

Fingerprints are deduplicated first, so any number of exact duplicates counts as one value. The
distinct values are assigned to shards so that any two within the distance threshold share a shard.
Each shard is indexed by trees of bounded size, which are sent to the tasks that probe them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketlens.llm import bk_tree
from basketlens.llm.components import find_connected_components, build_spanning_forest
from basketlens.llm.corpus import (
    columns_except,
    row_key,
    unique_column_name,
    text_or_empty,
)
from basketlens.operators.skew import lookup_join
from basketlens.sources.scratch import materialize

HASH_SEED = 42
# Each node stores a fingerprint, a parent index and an edge distance.
_NODE_BYTES = 13
_VOTE_BATCH_SIZE = 2**16 - 1
_TREE_SCHEMA = (
    "tree struct<shard: long, part: long>, values binary, parents binary, edges binary"
)


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection.

    Texts match if their fingerprints, built from shingles of ``shingle_words`` words, are within
    Hamming distance ``max_distance``. The other settings affect only performance. Each tree has
    at most about ``tree_size`` nodes. The trees are broadcast if their total size is at most
    ``broadcast_bytes``; otherwise they are joined to their probes with a shuffle.
    """

    shingle_words: int = 3
    max_distance: int = 2
    tree_size: int = 2048
    broadcast_bytes: int = 10 * 2**20

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tree_size) < 1
            or not 0 <= self.max_distance <= 16
        ):
            raise ValueError("sizes must be positive, and the distance from 0 to 16")


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the component).

    Fingerprints cover the full text, with A-Z lowercased. A text shorter than a shingle counts as
    one shingle; a null text, or one without words, has fingerprint 0 and is matched like any other.
    Each input row produces one row, including duplicates. Rows with a null id are matched too, but
    never supply the component id. Empty input returns no rows, and other columns are ignored.
    """
    clustered = _assign_components(docs, settings)
    min_ids = clustered.groupBy("root").agg(F.min("key.doc_id").alias("component_id"))
    return lookup_join(clustered, min_ids, ["root"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per component, with all its columns unchanged, whatever their names.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row hashes.
    """
    sort_key = F.struct(F.col("key.doc_id").isNull(), "key")
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    keep_keys = (
        _assign_components(docs, settings)
        .groupBy("root")
        .agg(F.min_by("key", sort_key).alias(key_col))
    )
    metadata_hash = F.xxhash64(F.struct(*columns_except(docs, "text")).cast("string"))
    # Cast to the exact type of the materialized keys so the window and the join share one shuffle.
    ranked = docs.withColumn(
        key_col, row_key().cast(keep_keys.schema[key_col].dataType)
    ).withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(metadata_hash)),
    )
    # Spark also applies this one-row-per-key limit before the shuffle.
    deduped = ranked.filter(F.col(rank_col) == 1).join(
        keep_keys.select(key_col), key_col, "left_semi"
    )
    return deduped.drop(key_col, rank_col)


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of a non-null text as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_links(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all near-duplicate ``fingerprint`` values.

    An oversized shard has several trees, and each tree's values probe that tree and the earlier
    ones. Each search returns a spanning forest of its matches instead of all pairs.
    """
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    masks = _shard_masks(settings.max_distance)
    n_nodes = distinct.count() * len(masks)
    forest = materialize(_build_forest(distinct, masks, n_nodes, settings.tree_size))

    def probe_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtypes = {
            "values": np.uint64,
            "parents": np.int32,
            "edges": np.int8,
            "probes": np.uint64,
        }
        for batch in batches:
            for row in range(batch.num_rows):
                arrays = (
                    np.frombuffer(batch[c][row].as_py(), dtype)
                    for c, dtype in dtypes.items()
                )
                a, b = build_spanning_forest(
                    *bk_tree.search(*arrays, settings.max_distance)
                )
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    probes = forest.selectExpr(
        "*", "explode(sequence(0, tree.part)) AS part"
    ).selectExpr("struct(tree.shard, part) AS tree", "values AS probes")
    can_broadcast = n_nodes * _NODE_BYTES <= settings.broadcast_bytes
    searches = probes.repartition("tree").join(
        F.broadcast(forest) if can_broadcast else forest, "tree"
    )
    return searches.mapInArrow(probe_trees, "a long, b long")


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and the ``root`` fingerprint of its component."""
    text_hash = fingerprint(text_or_empty(), settings.shingle_words)
    fingerprints = materialize(
        docs.select(row_key().alias("key"), text_hash.alias("fingerprint"))
    )
    roots = find_connected_components(
        find_near_duplicate_links(fingerprints, settings)
    ).withColumnRenamed("node", "fingerprint")
    joined = lookup_join(fingerprints, roots, ["fingerprint"], "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def _shard_masks(max_distance: int) -> list[int]:
    """Return bit masks such that any two near-duplicate fingerprints are equal under at least one.

    With the bits split into ``max_distance + 2`` blocks, at least two blocks must be identical.
    """
    n_blocks = max_distance + 2
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    masks = np.array([a | b for a, b in combinations(blocks, 2)], np.uint64)
    return masks.view(np.int64).tolist()


def _build_forest(
    distinct: DataFrame, masks: list[int], n_nodes: int, tree_size: int
) -> DataFrame:
    """Build one BK-tree per row. A typical shard fills half a tree; oversized shards are split."""
    value = F.col("fingerprint")
    n_shards = max(1, math.ceil(2 * n_nodes / tree_size))
    shard_ids = (
        F.pmod(F.xxhash64(F.lit(mask), value.bitwiseAND(mask)), n_shards)
        for mask in masks
    )
    sharded = distinct.select(
        value, F.explode(F.array_distinct(F.array(*shard_ids))).alias("shard")
    )
    part_counts = sharded.groupBy("shard").agg(
        F.ceil(F.count("*") / tree_size).alias("parts")
    )
    joined = lookup_join(
        sharded, materialize(part_counts.filter("parts > 1")), ["shard"], "left"
    )
    part = F.pmod(F.xxhash64(value), F.coalesce("parts", F.lit(1)))
    by_tree = joined.groupBy(F.struct("shard", part.alias("part")).alias("tree"))
    members = by_tree.agg(F.sort_array(F.collect_list(value)).alias("members"))
    return members.mapInArrow(_build_trees, _TREE_SCHEMA)


def _build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = (row.values.to_numpy().view(np.uint64) for row in batch["members"])
        trees = [(values, *bk_tree.build_tree(values)) for values in members]
        packed = (
            pa.array([tree[i].tobytes() for tree in trees], pa.binary())
            for i in range(3)
        )
        yield pa.record_batch(
            [batch["tree"], *packed], ["tree", "values", "parents", "edges"]
        )
