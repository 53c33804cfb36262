"""Hand-off exports that must read back exactly as written."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatlens.schema import STAGES
from chatlens.session import scratch_path
from chatlens.sources.sinks import read_csv, write_csv


def export_stages_csv(stages: DataFrame, path: str | None = None) -> DataFrame:
    """Write stages as CSV (key columns first, header line) and return them read back.

    An empty input writes nothing and returns an empty table.
    """
    spark = stages.sparkSession
    path = path or scratch_path(spark, "stages-csv")
    ordered = stages.select(*[f.name for f in STAGES.fields])
    if not write_csv(ordered, path):
        return spark.createDataFrame([], STAGES)
    return read_csv(spark, path, STAGES)
