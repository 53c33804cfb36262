"""The flagship batch job: message log to the session feature table on disk.

It reads the log with its declared schema (a missing column fails before
any work), records how many rows each cleaning rule removed, and writes the
feature table as CSV with a header, skipping an empty result.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from chatlens.operators.clean import cleaning_counts
from chatlens.operators.features import conversation_features
from chatlens.sources.sinks import write_csv
from chatlens.sources.tables import read_table


def run(spark: SparkSession, folder: str, out: str) -> dict:
    """Write ``<out>/cleaning_counts`` (Parquet) and ``<out>/conversation_features`` (CSV).

    Returns the cleaning counts and whether features were written.
    """
    log = read_table(spark, folder, "chat_log")
    counts = cleaning_counts(log)
    counts.coalesce(1).write.mode("errorifexists").parquet(f"{out}/cleaning_counts")
    written = write_csv(conversation_features(log), f"{out}/conversation_features")
    summary = {r.rule: r.rows for r in spark.read.parquet(f"{out}/cleaning_counts").collect()}
    return {"cleaning_counts": summary, "features_written": written}
