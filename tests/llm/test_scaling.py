"""Tests for the query plan properties that the corpus operators need to scale on a cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from basketlens.llm import fingerprints, mixing, pii, quality, simhash
from basketlens.llm.secret_scan import ScanLedger
from basketlens.sources.scratch import create_scratch_folder

NUM_ROWS = 3000
# Simulate cluster scale: disable automatic broadcast joins and let AQE split skewed partitions.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.files.minPartitionNum": "8",
}
JVM_ONLY_OPERATORS = {
    "quality": lambda docs: quality.assess_quality(docs, F.col("source")),
    "secret_scan": lambda docs: ScanLedger(
        create_scratch_folder(docs.sparkSession)
    ).scan(docs),
    "mixing": mixing.mix_sources,
    "fingerprints": lambda docs: fingerprints.compare_versions(docs, "text", "source"),
    "pii": lambda docs: pii.detect_pii(docs, pii.Detector()),
}
OPERATORS = JVM_ONLY_OPERATORS | {"simhash": simhash.find_near_duplicates}


@pytest.fixture
def hot_docs(spark, settings):
    """Return skewed synthetic documents: a third share one text and a third share one source."""
    settings(CLUSTER_LIKE_SETTINGS)
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id AS doc_id",
        "concat('some words about ', md5(string(IF(id % 3 = 0, 0, id)))) AS text",
        "string(IF(id % 3 = 1, -1, id % 100)) AS source",
    )


@pytest.fixture
def explained_writes(monkeypatch):
    """Print the query plan of every intermediate table as it is written."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain()
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)


@pytest.mark.usefixtures("explained_writes")
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_avoids_partition_skew_and_cross_joins(hot_docs, capsys, name):
    result = OPERATORS[name](hot_docs)
    result.explain()
    plans = capsys.readouterr().out
    assert not re.search("CartesianProduct|NestedLoopJoin|ExistingRDD", plans)
    assert bool(re.search("Python|Arrow|Pandas", plans)) == (
        name not in JVM_ONLY_OPERATORS
    )
    partition_ids = result.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < NUM_ROWS / 3
