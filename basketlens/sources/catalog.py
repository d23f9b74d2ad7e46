"""Publish stored tables to the Spark catalog for SQL users and BI tools."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketlens.sources.files import Location

HIVE_CATALOG = {"spark.sql.catalogImplementation": "hive"}


def is_persistent(spark: SparkSession) -> bool:
    """Return whether the session uses a persistent catalog (Hive metastore or a catalog plugin)."""
    has_catalog_plugin = spark.conf.get(
        "spark.sql.catalog.spark_catalog", None
    ) not in (None, "builtin")
    return (
        has_catalog_plugin
        or spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
    )


def publish(table_name: str, schema: StructType, folder: Location) -> None:
    """Point an external table at a Parquet folder, atomically if its schema is unchanged."""
    _create_external_table(table_name, schema, folder, partition_by=None)
    _run(folder, "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", name=table_name)
    folder.spark.catalog.refreshTable(table_name)


def publish_partitions(
    table_name: str,
    schema: StructType,
    root: Location,
    partition_column: str,
    folders: Mapping[str, Location],
) -> None:
    """Sync an external table's partitions with ``folders``, which is keyed by partition value."""
    _create_external_table(table_name, schema, root, partition_by=partition_column)
    partition_rows = _run(
        root, "SHOW PARTITIONS IDENTIFIER(:name)", name=table_name
    ).collect()
    existing_values = {
        unquote(row.partition.partition("=")[2]) for row in partition_rows
    }
    alter_table = "ALTER TABLE IDENTIFIER(:name)"
    partition_spec = f"PARTITION ({partition_column} = :value)"
    for value, folder in folders.items():
        clause = (
            f"{partition_spec} SET"
            if value in existing_values
            else f"ADD {partition_spec}"
        )
        _run(
            folder,
            f"{alter_table} {clause} LOCATION :folder",
            name=table_name,
            value=value,
        )
    for value in existing_values - folders.keys():
        _run(root, f"{alter_table} DROP {partition_spec}", name=table_name, value=value)
    root.spark.catalog.refreshTable(table_name)


def _create_external_table(
    table_name: str, schema: StructType, folder: Location, partition_by: str | None
) -> None:
    """Create the external table, or recreate it if its schema or partitioning has changed.

    Only external tables are replaced, because dropping them does not delete data files.
    """
    catalog = folder.spark.catalog
    if catalog.tableExists(table_name):
        if catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(f"{table_name} exists and is not an external table")
        existing_columns = {
            (c.name, c.dataType, c.isPartition) for c in catalog.listColumns(table_name)
        }
        if existing_columns == {
            (c.name, c.dataType.simpleString(), c.name == partition_by) for c in schema
        }:
            return
        _run(folder, "DROP TABLE IDENTIFIER(:name)", name=table_name)
    partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    definition = f"({schema.toNullable().toDDL()}) USING parquet {partition_clause} LOCATION :folder"
    _run(folder, f"CREATE TABLE IDENTIFIER(:name) {definition}", name=table_name)


def _run(folder: Location, statement: str, **params: str) -> DataFrame:
    return folder.spark.sql(statement, {"folder": folder.absolute_uri(), **params})
