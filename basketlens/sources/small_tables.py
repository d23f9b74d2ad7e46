"""Convert small tables, such as periods and anchor pairs, between Python lists and DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MAX_COLLECT_ROWS = 10_000


def collect_small_table(df: DataFrame, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it exceeds ``MAX_COLLECT_ROWS``."""
    rows = df.take(MAX_COLLECT_ROWS + 1)
    if len(rows) > MAX_COLLECT_ROWS:
        raise ValueError(f"more than {MAX_COLLECT_ROWS} {description}")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literals and a DDL schema without starting Python workers."""
    records = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(records.cast(f"array<struct<{schema_ddl}>>"))
    )
