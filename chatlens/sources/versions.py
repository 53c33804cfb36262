"""Versioned table folders with an explicit commit record.

A job writes every table of version ``n`` under ``<root>/v<n>/`` and then
appends a one-row commit record under ``<root>/_commits/``.  Readers only
see committed versions, so a job stopped half-way leaves nothing visible
and a rerun simply writes the next attempt.  Nothing is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def committed(spark: SparkSession, root: str) -> DataFrame | None:
    """Commit records (version, attempt), or None when nothing is committed yet."""
    try:
        reader = spark.read.schema("version long, attempt string").option("recursiveFileLookup", "true")
        return reader.json(f"{root}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest(spark: SparkSession, root: str, below: int | None = None) -> tuple[int, str] | None:
    """The newest committed (version, folder), if any; with ``below``, the newest one before that version."""
    records = committed(spark, root)
    if records is None:
        return None
    if below is not None:
        records = records.where(F.col("version") < below)
    row = records.agg(F.max_by("attempt", "version").alias("a"), F.max("version").alias("v")).first()
    if row is None or row.v is None:
        return None
    return int(row.v), f"{root}/v{row.v}-{row.a}"


def begin(root: str, version: int) -> tuple[str, str]:
    """A fresh folder for an attempt at ``version`` and the attempt id."""
    attempt = uuid.uuid4().hex
    return f"{root}/v{version}-{attempt}", attempt


def commit(spark: SparkSession, root: str, version: int, attempt: str) -> None:
    """Record ``attempt`` as version ``version``; called after all its tables are written."""
    record = spark.createDataFrame([(version, attempt)], "version long, attempt string")
    record.coalesce(1).write.mode("errorifexists").json(f"{root}/_commits/{version}-{attempt}")
