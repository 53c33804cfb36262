"""Exactly-once micro-batch bookkeeping for feed streams.

Each micro-batch writes its rows as a new *attempt* (a unique id) tagged
with ``_batch`` and ``_attempt`` columns, and then one commit record.
Readers keep only rows of committed attempts.  A batch that Spark replays
after a restart finds its commit record and is skipped, so no row is lost
or counted twice, and no folder is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "_batch long, _attempt string"


class BatchLog:
    """Commit records and tagged tables under one state folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> DataFrame:
        """One committed attempt per batch (the smallest id if a batch was ever committed twice)."""
        try:
            records = (
                self.spark.read.schema(COMMIT_SCHEMA)
                .option("recursiveFileLookup", "true")
                .json(f"{self.root}/_commits")
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return records.groupBy("_batch").agg(F.min("_attempt").alias("_attempt"))

    def is_committed(self, batch_id: int) -> bool:
        return not self.commits().filter(F.col("_batch") == batch_id).isEmpty()

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def append(self, name: str, df: DataFrame, batch_id: int, attempt: str, partition_by: list[str] | None = None) -> None:
        """Write ``df`` tagged with the batch and attempt as a new folder of table ``name``.

        ``partition_by`` columns become folders, so readers that filter on
        them read only matching files.
        """
        tagged = df.withColumn("_batch", F.lit(batch_id).cast("long")).withColumn("_attempt", F.lit(attempt))
        writer = tagged.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}/_run={batch_id}-{attempt}")

    def commit(self, batch_id: int, attempt: str) -> None:
        record = self.spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{batch_id}-{attempt}")

    def read(self, name: str, schema, where=None) -> DataFrame:
        """Committed rows of table ``name`` (empty when none), optionally filtered by ``where``.

        ``schema`` lists the data columns and any partition columns; a filter
        on partition columns prunes whole folders before reading.
        """
        try:
            rows = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema).drop("_run")
        if where is not None:
            rows = rows.filter(where)
        return rows.join(self.commits(), ["_batch", "_attempt"], "left_semi").drop("_run")

    def latest(self, name: str, schema) -> DataFrame:
        """Rows of table ``name`` from the newest committed batch; only that batch's folder is read.

        Every batch of a job rewrites such a table whole, so the newest commit holds all of it.
        """
        newest = self.commits().orderBy(F.desc("_batch")).first()
        if newest is None:
            return self.spark.createDataFrame([], schema).drop("_run")
        run = f"{newest['_batch']}-{newest['_attempt']}"
        return self.read(name, schema, F.col("_run") == run)
