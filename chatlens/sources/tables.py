"""Read input tables with declared schemas.

Each reader names the columns it needs, so the Parquet scan reads only those
and a file that lacks one fails up front instead of deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chatlens.schema import TABLES


class MissingColumnError(ValueError):
    """Raised when a stored table lacks a column the library needs."""


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    The stored schema is checked first (a footer read only), and a missing
    column raises :class:`MissingColumnError` naming it.
    """
    schema = schema or TABLES[name]
    path = table_path(folder, name)
    stored = spark.read.parquet(path).schema
    present = {f.name for f in stored.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{path} lacks column(s): {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)
