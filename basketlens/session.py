"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid a sort when no build-side partition exceeds this size.
    HASH_JOIN_THRESHOLD_KEY: "64m",
    # A run generates several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Training runs many short Python tasks, and each would otherwise wait on a TCP delayed ACK.
    "spark.python.unix.domain.socket.enabled": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Jobs may run concurrently, so a session has one entry per active ``prefer_hash_joins`` context.
_hash_join_sessions: list[SparkSession] = []
_hash_join_lock = Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("basketlens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def prefer_hash_joins(spark: SparkSession) -> Iterator[None]:
    """Prefer shuffled hash joins over sort-merge joins for queries executed in this context.

    Spark still broadcasts small tables, and falls back to sort-merge when a build-side partition
    exceeds the advisory partition size. A threshold already set on the session is preserved.
    """
    with _hash_join_lock:
        if (
            manages_threshold := spark in _hash_join_sessions
            or spark.conf.get(HASH_JOIN_THRESHOLD_KEY, None) is None
        ):
            threshold = spark.conf.get(
                "spark.sql.adaptive.advisoryPartitionSizeInBytes"
            )
            spark.conf.set(HASH_JOIN_THRESHOLD_KEY, threshold)
            _hash_join_sessions.append(spark)
    try:
        yield
    finally:
        if manages_threshold:
            with _hash_join_lock:
                _hash_join_sessions.remove(spark)
                if spark not in _hash_join_sessions:
                    spark.conf.unset(HASH_JOIN_THRESHOLD_KEY)
