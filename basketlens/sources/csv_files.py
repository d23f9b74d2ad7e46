"""CSV import and export that round-trips free text losslessly.

Files are UTF-8 with a header and doubled quotes. Null is an empty field; an empty string is ``""``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketlens.sources.files import Location
from basketlens.sources.versions import get_next_version_path, get_latest_version_path

# Multiline CSV files are not splittable across tasks, so cap the size of each file.
ROWS_PER_FILE = 1_000_000

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str) -> str:
    """Write CSV files with headers as a new version under ``folder`` and return its path."""
    path = get_next_version_path(Location(df.sparkSession, folder)).uri
    df.write.options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return path


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the latest version under ``folder``, or the folder itself if it is unversioned.

    Reading fails on a malformed record or a header that does not match the schema.
    """
    path = get_latest_version_path(Location(spark, folder)).uri
    return spark.read.options(**csv_read_options()).schema(schema).csv(path)


def csv_read_options() -> dict[str, str]:
    """Return reader options for the CSV dialect used by :func:`write_csv`."""
    return {
        **_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "unescapedQuoteHandling": "RAISE_ERROR",
        # Empty fields are always read as null. The default would also convert quoted empty
        # strings to null, so use a random sentinel that will not appear in the data.
        "nullValue": uuid4().hex,
    }
