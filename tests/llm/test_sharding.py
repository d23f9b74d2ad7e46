from __future__ import annotations

from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from basketlens.llm import queries, sharding
from basketlens.llm.offsets import with_offsets
from tests.llm.corpora import make_documents, collect_sorted, make_edge_case_rows


def assert_sharded_by_bytes(rows, num_shards):
    """Check shard and slot assignments against a sequential reference implementation."""
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sort_keys = [(row.doc_id is not None, row.doc_id) for row in rows]
    assert sort_keys == sorted(sort_keys)
    total_bytes = sum(row.size for row in rows)
    offset = 0
    rows_per_shard = Counter()
    for row in rows:
        shard = (2 * offset + row.size) * num_shards // (2 * total_bytes)
        assert (row.shard, row.slot) == (shard, rows_per_shard[shard])
        offset += row.size
        rows_per_shard[shard] += 1


def test_assigns_unique_slot_to_every_edge_case_row(spark, odd_corpus):
    rows = queries.shard_manifest(spark, odd_corpus).collect()
    encoded = (
        (doc_id, (text or "").encode()) for doc_id, text, *_ in make_edge_case_rows()
    )
    expected = (
        (doc_id, len(text) + 16, crc32(text), "bytes") for doc_id, text in encoded
    )
    assert collect_sorted(row[:4] for row in rows) == collect_sorted(expected)
    assert_sharded_by_bytes(rows, queries.SHARDS)


def test_shards_are_balanced_when_a_third_of_rows_are_duplicates(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = make_documents(
        spark, [(n, "é" * (n % 50)) if n % 3 else (7, "same") for n in range(3000)]
    )
    rows = sharding.assign_shards(docs, 40).collect()
    assert_sharded_by_bytes(rows, 40)
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(40)]
    assert (
        len(rows) == 3000 and max(abs(size - sum(sizes) / 40) for size in sizes) <= 114
    )


def test_computes_offsets_for_groups_spanning_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).withColumn("group", F.when(F.col("id") % 5 == 0, "few"))
    for row in with_offsets(df, "id", ["id"], by=["group"]).collect():
        ids_in_group = [n for n in range(500) if (n % 5 == 0) == (row.group == "few")]
        rank = ids_in_group.index(row.id)
        assert (row.offset, row.rank, row.total) == (
            sum(ids_in_group[:rank]),
            rank,
            sum(ids_in_group),
        )


def test_written_shards_contain_all_rows_in_slot_order(odd_docs, tmp_path):
    sharding.write_shards(odd_docs, 3, str(tmp_path / "shards"))
    files = [
        pq.read_table(path).to_pydict()
        for path in tmp_path.glob("shards/*/*/*.parquet")
    ]
    assert all(file["slot"] == list(range(len(file["slot"]))) for file in files)
    assert {value for file in files for value in file["offset"]} == {"my offset"}
    written_rows = [row for file in files for row in zip(file["doc_id"], file["text"])]
    assert collect_sorted(written_rows) == collect_sorted(
        row[:2] for row in make_edge_case_rows()
    )


def test_splits_large_shard_into_ordered_size_bounded_files(spark, tmp_path):
    docs = make_documents(
        spark, [(n, "x" * (5000 if n == 90 else n % 50)) for n in range(400)]
    )
    sharding.write_shards(
        docs.withColumn("segment", F.lit("mine")), 2, str(tmp_path / "out"), 2000
    )
    ids = []
    for shard in range(2):
        paths = tmp_path.glob(f"out/shard={shard}/segment=*/*.parquet")
        sorted_paths = sorted(
            paths, key=lambda path: int(path.parent.name.partition("=")[2])
        )
        files = [pq.read_table(path).to_pydict() for path in sorted_paths]
        slots = [slot for file in files for slot in file["slot"]]
        assert len(files) > 2 and slots == list(range(len(slots)))
        assert all(sum(file["size"][:-1]) < 2000 for file in files)
        ids += [doc_id for file in files for doc_id in file["doc_id"]]
    assert ids == list(range(400))


def test_empty_input_returns_no_rows(no_docs):
    assert sharding.assign_shards(no_docs, 4).collect() == []
