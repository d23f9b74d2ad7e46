"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from basketlens.session import is_local
from basketlens.sources.files import Location, TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = TemporaryFolder(Location(spark, tempfile.gettempdir())).uri
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder that is deleted when the current scratch scope or the application exits."""
    folder = TemporaryFolder(Location(spark, get_shared_folder(spark)))
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch folder as Parquet and reading it back.

    Unlike a cache, the copy survives executor loss. Unlike a checkpoint, it is columnar and has
    accurate size statistics, so Spark broadcasts it in a join exactly when it is small enough.
    It is read back with ``spark`` if given, otherwise with the DataFrame's own session.
    """
    path = (create_scratch_folder(df.sparkSession) / "rows").uri
    df.write.parquet(path)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all scratch folders created within this context."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
