"""Versioned Parquet tables with atomic, non-destructive writes."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlens.sources.catalog import publish, publish_partitions
from basketlens.sources.files import Location
from basketlens.sources.scratch import materialize
from basketlens.sources.small_tables import collect_small_table
from basketlens.sources.versions import (
    get_next_version_path,
    get_latest_version_number,
    parse_path_number,
)

# Commit marker, written after a version's data. It stores the schema so empty tables are readable.
_MARKER = "_table.json"


class TableNotFoundError(LookupError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class _VersionManifest:
    """Commit metadata. ``folders`` maps partition values ("" if none) to table-relative paths."""

    schema: dict
    notes: dict
    partition_by: str | None
    folders: dict[str, str]


class Table:
    """A versioned Parquet table, published to the catalog if ``catalog_name`` is set.

    Each write goes to a new ``version=N`` folder, is committed with a marker file, and is then
    published. Readers use the latest committed version, so a failed write leaves the table
    unchanged and readers of older versions are unaffected.
    """

    def __init__(self, folder: Location, catalog_name: str | None = None):
        self.folder = folder
        self._catalog_name = catalog_name

    def version(self) -> int:
        """Return the current version number, or 0 if none is committed."""
        return get_latest_version_number(self.folder, _MARKER)

    def exists(self) -> bool:
        return self.version() > 0

    def schema(self) -> StructType:
        return StructType.fromJson(self._current().schema)

    def notes(self) -> dict:
        """Return the writer-supplied metadata for the current version."""
        return self._current().notes

    def folders(self) -> list[Location]:
        """Return the current version's data folders. All others may be expired."""
        return [self.folder / folder for folder in self._current().folders.values()]

    def read(self) -> DataFrame:
        return self._scan(self._current())

    def write(
        self, df: DataFrame, partition_by: str | None = None, notes: dict | None = None
    ) -> DataFrame:
        """Overwrite the entire table and return the stored result."""
        return self._add_version(df, partition_by, notes, kept={})

    def write_partitions(
        self,
        df: DataFrame,
        partition_column: str,
        partition_values: Collection,
        notes: dict | None = None,
    ) -> DataFrame:
        """Overwrite the given partitions and return the entire table.

        Listed partitions with no rows in ``df`` are emptied. Other partitions are kept in place.
        """
        kept = {}
        if self.exists():
            if (manifest := self._current()).partition_by != partition_column:
                raise ValueError(
                    f"{self.folder.uri} is not partitioned by {partition_column}"
                )
            replaced_values = set(map(str, partition_values))
            kept = {
                value: f
                for value, f in manifest.folders.items()
                if value not in replaced_values
            }
        return self._add_version(df, partition_column, notes, kept)

    def publish(self) -> None:
        """Publish the current version to the catalog if the table has a catalog name."""
        if self._catalog_name is None:
            return
        manifest = self._current()
        schema = StructType.fromJson(manifest.schema)
        folders = {
            value: self.folder / folder for value, folder in manifest.folders.items()
        }
        if (partition_column := manifest.partition_by) is None:
            publish(self._catalog_name, schema, folders[""])
        else:
            publish_partitions(
                self._catalog_name, schema, self.folder, partition_column, folders
            )

    def _add_version(
        self,
        df: DataFrame,
        partition_by: str | None,
        notes: dict | None,
        kept: dict[str, str],
    ) -> DataFrame:
        version_path = get_next_version_path(self.folder)
        df.write.parquet(version_path.uri, partitionBy=partition_by)
        version_name = version_path.uri.rpartition("/")[2]
        new_folders = {"": version_name}
        if partition_by is not None:
            partitions = self.folder.glob(f"{version_name}/{partition_by}=*")
            new_folders = {
                unquote(folder.rpartition("=")[2]): folder for folder in partitions
            }
        manifest = _VersionManifest(
            df.schema.jsonValue(), notes or {}, partition_by, kept | new_folders
        )
        (version_path / _MARKER).create(json.dumps(asdict(manifest)))
        self.publish()
        return self._scan(manifest)

    def _current(self) -> _VersionManifest:
        if not (version := self.version()):
            raise TableNotFoundError(f"no finished table at {self.folder.uri}")
        return _VersionManifest(
            **json.loads((self.folder / f"version={version}" / _MARKER).read_text())
        )

    def _scan(self, manifest: _VersionManifest) -> DataFrame:
        folders = (self.folder / folder for folder in manifest.folders.values())
        return _scan(self.folder, folders, StructType.fromJson(manifest.schema))


class BatchLog:
    """A log of numbered batches, each stored as a :class:`Table` in a ``batch_id=N`` folder.

    Rewriting the latest batch replaces it, so retries and restarts are idempotent.
    Earlier batches are immutable.
    """

    def __init__(self, folder: Location, partition_by: str | None = None):
        self.folder = folder
        self._partition_by = partition_by

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            set(
                map(
                    parse_path_number,
                    self.folder.glob(f"batch_id=*/version=*/{_MARKER}"),
                )
            )
        )

    def batch(self, batch_id: int) -> Table:
        return Table(self.folder / f"batch_id={batch_id}")

    def write(
        self, batch_id: int, df: DataFrame, notes: dict | None = None
    ) -> DataFrame:
        """Write one batch and return the stored result."""
        if any(committed_id > batch_id for committed_id in self.batch_ids()):
            raise ValueError(
                f"{self.folder.uri} already holds batches after {batch_id}"
            )
        return self.batch(batch_id).write(df, self._partition_by, notes)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all committed batches by default) with a ``batch_id`` column."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not batch_ids:
            raise TableNotFoundError(f"no finished batch at {self.folder.uri}")
        schema = self.batch(batch_ids[-1]).schema().add("batch_id", "long")
        return _scan(
            self.folder, (f for n in batch_ids for f in self.batch(n).folders()), schema
        )


class KeyedTable:
    """A merge-on-read table with one current row per key. Upserts write only changed rows.

    Each upsert is a :class:`BatchLog` batch, and reads return the latest row for each key.
    The first batch in every ``full_copy_every`` compacts the table into a full snapshot, so
    readers can skip earlier batches. Filtering on the ``partition_by`` key prunes partitions,
    and filtering on the ``sort_by`` key skips files within a snapshot.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        full_copy_every: int = 32,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ):
        self._log = BatchLog(folder, partition_by)
        self._keys = keys
        self._full_copy_every = full_copy_every
        self._partition_by = partition_by
        self._sort_by = sort_by

    def read(self) -> DataFrame:
        return self._state_after(self._log.batch_ids())

    def read_before(self, batch_id: int) -> DataFrame | None:
        """Return the table state before ``batch_id``, or None if there are no earlier batches."""
        previous_ids = self._batches_before(batch_id)
        return self._state_after(previous_ids) if previous_ids else None

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows. ``updates_df`` must have at most one row per key."""
        previous_ids = self._batches_before(batch_id)
        if previous_ids and self._generation(previous_ids[-1]) != self._generation(
            batch_id
        ):
            existing_df = self._log.read(self._since_full_copy(previous_ids))
            updates_df = updates_df.withColumn("batch_id", F.lit(batch_id))
            updates_df = self._newest(updates_df.unionByName(existing_df))
            if self._sort_by is not None:
                updates_df = updates_df.sort(self._sort_by, *self._keys)
        if self._partition_by is not None:
            updates_df = updates_df.hint("rebalance", self._partition_by)
        self._log.write(batch_id, updates_df)

    def merged(
        self,
        partials_df: DataFrame,
        batch_id: int,
        agg_exprs: Sequence[Column],
        join_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Merge a batch's partial aggregates with the previously stored rows for the same keys.

        Set ``join_keys`` to a subset of the keys to include all stored rows matching on those.
        """
        updates_df = partials_df.groupBy(*self._keys).agg(*agg_exprs)
        if (existing_df := self.read_before(batch_id)) is None:
            return updates_df
        updates_df = materialize(updates_df)
        existing_df = self.near(existing_df, updates_df)
        join_conditions = [
            existing_df[key].eqNullSafe(updates_df[key])
            for key in join_keys or self._keys
        ]
        matched_df = existing_df.join(updates_df, join_conditions, "left_semi").select(
            *updates_df.columns
        )
        return updates_df.unionByName(matched_df).groupBy(*self._keys).agg(*agg_exprs)

    def near(self, existing_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Prune ``existing_df`` so that only the partitions present in ``lookup_df`` are scanned."""
        if self._partition_by is None:
            return existing_df
        partition_rows = collect_small_table(
            lookup_df.select(self._partition_by).distinct(), "partitions"
        )
        return existing_df.filter(
            F.col(self._partition_by).isin([value for (value,) in partition_rows])
        )

    def _batches_before(self, batch_id: int) -> list[int]:
        return [
            committed_id
            for committed_id in self._log.batch_ids()
            if committed_id < batch_id
        ]

    def _generation(self, batch_id: int) -> int:
        return batch_id // self._full_copy_every

    def _since_full_copy(self, batch_ids: list[int]) -> list[int]:
        return [
            n
            for n in batch_ids
            if self._generation(n) == self._generation(batch_ids[-1])
        ]

    def _state_after(self, batch_ids: list[int]) -> DataFrame:
        required_ids = self._since_full_copy(batch_ids)
        versions_df = self._log.read(required_ids)
        return (
            self._newest(versions_df)
            if len(required_ids) > 1
            else versions_df.drop("batch_id")
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("batch_id"))
        )
        return (
            versions_df.withColumn("age", row_number)
            .filter("age = 1")
            .drop("age", "batch_id")
        )


def _scan(root: Location, folders: Iterable[Location], schema: StructType) -> DataFrame:
    reader = root.spark.read.schema(schema).option("basePath", root.uri)
    return reader.parquet(*(folder.uri for folder in folders)).selectExpr(*schema.names)
