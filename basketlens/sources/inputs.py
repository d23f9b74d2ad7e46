"""Batch and streaming reads of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.config import Config, Source
from basketlens.sources import schemas
from basketlens.sources.csv_files import csv_read_options
from basketlens.sources.files import Location

# These formats have no embedded schema, so they are parsed with the declared one.
_TEXT_FORMATS = ("csv", "json")


class InputReader:
    """Reads each input by name, using its configured source and declared schema."""

    def __init__(self, spark: SparkSession, config: Config):
        self._spark = spark
        self._config = config
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return the input table, memoized on first access so all jobs see the same files."""
        if name not in self._opened:
            self._opened[name] = schemas.enforce_schema(
                self._open(name), schemas.INPUTS[name], name
            )
        return self._opened[name]

    def stream(self, name: str, **options: str) -> DataFrame:
        """Stream the input's existing and new files, validating the schema of the existing ones."""
        source = self._source(name)
        reader = self._spark.readStream.options(
            **{**_get_read_options(source), **options}
        )
        if source.format == "table":
            return schemas.enforce_schema(
                reader.table(source.location), schemas.INPUTS[name], name
            )
        location = Location(self._spark, source.location)
        if location.any_file() is not None:
            schemas.enforce_schema(self._open(name), schemas.INPUTS[name], name)
        path = location.uri
        if location.is_file():
            # File streams require a directory or glob, so use a glob matching only this file.
            folder, separator, file_name = path.rpartition("/")
            path = f"{folder}{separator}{{{file_name}}}"
        return reader.format(source.format).schema(schemas.INPUTS[name]).load(path)

    def register_views(self, *names: str) -> None:
        """Register the named inputs as temporary views for ``spark.sql``."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def _source(self, name: str) -> Source:
        if name in self._config.sources:
            return self._config.sources[name]
        if self._config.input_root is None:
            raise ValueError(
                f"neither input_root nor a source for {name} is configured"
            )
        return Source(f"{self._config.input_root}/{name}.parquet")

    def _open(self, name: str) -> DataFrame:
        source = self._source(name)
        reader = self._spark.read.options(**_get_read_options(source))
        if source.format == "table":
            return reader.table(source.location)
        if source.format in _TEXT_FORMATS:
            reader = reader.schema(schemas.INPUTS[name])
        return reader.format(source.format).load(source.location)


def _get_read_options(source: Source) -> dict[str, str]:
    defaults = {"csv": csv_read_options(), "json": {"mode": "FAILFAST"}}
    return {**defaults.get(source.format, {}), **source.options}
