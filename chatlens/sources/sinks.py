"""Table sinks: CSV hand-off files and Parquet snapshots.

Writers always target a new folder; the library never overwrites the table a
job is reading from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}
# Nulls are written as nothing and empty strings as "".  On reading, the
# parser turns an unquoted empty field into NULL_MARK (then null) and a
# quoted one into "", so both survive the round trip.  A text that is
# exactly one NUL character would read back as null.
WRITE_OPTIONS = {"nullValue": "", "emptyValue": '""'}
READ_OPTIONS = {"nullValue": "\u0000", "emptyValue": ""}


def write_csv(df: DataFrame, path: str) -> bool:
    """Write ``df`` as CSV with a header line; skip an empty result.

    Empty strings are written quoted and nulls as nothing, so both read back
    as they were.  Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    writer = df.write.mode("errorifexists")
    for key, value in {**CSV_OPTIONS, **WRITE_OPTIONS}.items():
        writer = writer.option(key, value)
    writer.csv(path)
    return True


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with a declared schema."""
    reader = spark.read.schema(schema)
    for key, value in {**CSV_OPTIONS, **READ_OPTIONS}.items():
        reader = reader.option(key, value)
    return reader.option("mode", "FAILFAST").csv(path)


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new Parquet snapshot at ``path`` and return the path."""
    df.write.mode("errorifexists").parquet(path)
    return path
