"""Base classes for streaming jobs: checkpointing, triggers and upserts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from threading import Lock
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketlens.plans.jobs import read_shopper_labels
from basketlens.plans.run import Run
from basketlens.session import is_local
from basketlens.sources.scratch import materialize, scratch_scope
from basketlens.sources.tables import KeyedTable, Table

# Defaults, applied only to keys that are not already set on the session.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = Lock()


class StreamingTable(ABC):
    """Base class for a table maintained by a streaming query.

    ``source_options`` are passed to the file source, e.g. ``maxBytesPerTrigger``.
    """

    name: ClassVar[str]
    source: ClassVar[str] = "till_lines"

    def __init__(self, run: Run, **source_options: str):
        self.run = run
        self.folder = run.output / "live" / self.name
        self._source_options = source_options

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    def start(self, **trigger_options: Any) -> StreamingQuery:
        """Start or resume the query, passing any options to ``DataStreamWriter.trigger``."""
        writer = self._writer(
            self.run.inputs.stream(self.source, **self._source_options)
        )
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        with _use_state_store_settings(self.run.spark):
            return writer.start(checkpointLocation=(self.folder / "checkpoint").uri)

    def catch_up(self) -> DataFrame:
        """Process all files added since the last checkpoint, then stop and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    @abstractmethod
    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that transforms source rows and writes them to the table."""


class StreamingUpsertTable(StreamingTable):
    """Base class for a streaming table maintained through upserts.

    Writes are idempotent: a micro-batch replayed after a restart sees the previous table state
    and rewrites the upsert with the same batch ID, so input is neither lost nor duplicated.
    """

    keys: ClassVar[tuple[str, ...]]
    compact_every: ClassVar[int] = 32

    @abstractmethod
    def changes(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def changed_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to insert or update for one micro-batch."""

    @cached_property
    def table(self) -> KeyedTable:
        return self.keyed_table("table", self.keys)

    def keyed_table(
        self, name: str, keys: Sequence[str], **layout_options: str
    ) -> KeyedTable:
        """Return a keyed table stored in this query's output folder."""
        return KeyedTable(
            self.folder / name, keys, self.compact_every, **layout_options
        )

    def settled(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch and read it back in the run's Spark session.

        A stateful query's session has adaptive query execution disabled, so it never splits
        skewed partitions.
        """
        return materialize(batch_df, self.run.spark)

    def shoppers(self) -> DataFrame:
        """Return the stored labels with one row per shopper, cached per labels version."""
        cache_table = Table(self.folder / "shoppers")
        metadata = {"labels_version": self.run.table("customer_labels").version()}
        if cache_table.exists() and cache_table.notes() == metadata:
            return cache_table.read()
        return cache_table.write(read_shopper_labels(self.run), notes=metadata)

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the changes from one micro-batch into the table."""
        with scratch_scope():
            self.table.upsert(self.changed_rows(batch_df, batch_id), batch_id)

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        return (
            self.changes(source_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults to the session.

    A query copies the session config when it starts, so the defaults can be unset afterwards.
    """
    settings = dict(STATE_STORE_SETTINGS)
    if is_local(spark):
        # Each partition opens and commits its own state store, and partitions are never coalesced.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
