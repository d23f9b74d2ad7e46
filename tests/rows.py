"""Helpers for building small test tables. All card numbers, names and amounts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from basketlens.config import SalesRules
from basketlens.operators.sales import clean_member_sales
from basketlens.sources.schemas import INPUTS

VALID_LINE = {
    "ticket_id": 1,
    "store_code": "101",
    "territory_code": "T1",
    "city_code": "C1",
    "trxn_time": datetime(2018, 3, 5, 10),
    "trxn_date": date(2018, 3, 5),
    "year_key": "2018",
    "item_id": 1,
    "dept_code": "10",
    "family_code": "1001",
    "member_card": "01",
    "member_account": 1,
    "pos_group": 1,
    "sales_qty": 1,
    "sales_amt": 10,
    "load_time": datetime(2018, 3, 5, 12),
}


def line(**overrides) -> dict:
    """Return a valid till line with the given field overrides applied."""
    return VALID_LINE | overrides


def table(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_input_df(
    spark: SparkSession, name: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return table(spark, INPUTS[name].toDDL(), rows)


def sales(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    return clean_member_sales(make_input_df(spark, "till_lines", lines), SalesRules())


def write_inputs(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(_to_arrow_table(INPUTS[name], rows), folder / f"{name}.parquet")
    return str(folder)


def append_input_file(folder: Path, name: str, rows: pa.Table | Iterable[dict]) -> None:
    """Atomically add a file to an input directory so that streams never read a partial file."""
    input_dir = folder / f"{name}.parquet"
    input_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else _to_arrow_table(INPUTS[name], rows)
    )
    temp_path = input_dir / ".draft"
    pq.write_table(arrow_table, temp_path)
    temp_path.rename(input_dir / f"part-{len(list(input_dir.iterdir()))}.parquet")


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only `columns`."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    return dict(df.select(key_column, value_column).collect())


def get_data_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under `folder`, to detect rewrites."""
    return {file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}


def _to_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    records = [
        dict(row if isinstance(row, dict) else zip(schema.names, row)) for row in rows
    ]
    for field in schema:
        if isinstance(field.dataType, DecimalType):
            for record in records:
                if record.get(field.name) is not None:
                    record[field.name] = Decimal(str(record[field.name]))
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
