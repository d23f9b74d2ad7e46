"""Tests for Python worker memory usage. Workers are reused across tasks, so leaks accumulate."""

from __future__ import annotations

import re
from concurrent.futures import ProcessPoolExecutor
from hashlib import sha256
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from basketlens.llm import bpe
from basketlens.llm.queries import load_default_vocabulary

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_retained_mb(pickled_task: bytes, num_tasks: int) -> float:
    def read_anon_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1024
        )

    task = cloudpickle.loads(pickled_task)
    # The words are synthetic test data.
    words = pa.record_batch(
        {"word": [sha256(b"%d" % n).hexdigest()[:16] for n in range(10_000)]}
    )
    baseline_mb = read_anon_rss_mb()
    for _ in range(num_tasks):
        assert sum(batch.num_rows for batch in task([words])) == words.num_rows
    return read_anon_rss_mb() - baseline_mb


def test_encoding_tasks_do_not_leak_tokenizer_memory(spark):
    docs = Mock()
    bpe.build_word_table(docs, load_default_vocabulary())
    pickled_task = cloudpickle.dumps(
        docs.select().groupBy().agg().mapInArrow.call_args.args[0]
    )
    with ProcessPoolExecutor(1, get_context("spawn")) as worker:
        assert worker.submit(measure_retained_mb, pickled_task, 10).result() < 25


@pytest.mark.parametrize(("given", "most"), [("64m", 9 * 2**20), ("1m", 2 * 2**20)])
def test_pipeline_limits_arrow_batch_size_for_long_texts(
    spark, no_docs, settings, given, most
):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    settings({BATCH_SETTING: given})
    corpus_pipeline.filter_known_languages(spark, no_docs, "unused")
    texts = spark.range(300, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    assert texts.select(F.max(batch_bytes("text"))).first()[0] < most
