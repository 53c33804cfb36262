"""Feed jobs that write their results: ingest with quarantine, and the history upsert.

``ingest`` reads deliveries with the declared schema, writes the usable
messages and the quarantined deliveries (with the reason) to new folders,
and returns how many deliveries each reason removed.  ``merge_history``
writes the upserted history as a new committed version; applying the same
feed again yields the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators.clean import CHAT_LOG_COLUMNS
from chatlens.operators.feed import chat_feed_ingest, chat_log_merge, quarantined_deliveries
from chatlens.schema import CHAT_LOG
from chatlens.sources import versions
from chatlens.sources.tables import read_table


def ingest(spark: SparkSession, folder: str, out: str) -> dict:
    """Write ``<out>/messages`` and ``<out>/quarantine``; return quarantined counts by reason."""
    feed = read_table(spark, folder, "chat_feed")
    chat_feed_ingest(feed).write.mode("errorifexists").parquet(f"{out}/messages")
    quarantined_deliveries(feed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    counts = spark.read.parquet(f"{out}/quarantine").groupBy("reason").count().collect()
    return {r.reason: r["count"] for r in counts}


def merge_history(spark: SparkSession, root: str, updates: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Upsert ``updates`` into the latest committed history under ``root`` (or ``base`` when there is none).

    The result is written as the next version and committed; the committed
    table is returned.
    """
    current = versions.latest(spark, root)
    if current is None:
        if base is None:
            raise ValueError(f"no committed history under {root}; pass base")
        history, version = base.select(*CHAT_LOG_COLUMNS), -1
    else:
        version, folder = current
        history = spark.read.schema(CHAT_LOG).parquet(f"{folder}/history")
    new_folder, attempt = versions.begin(root, version + 1)
    chat_log_merge(history, updates).write.parquet(f"{new_folder}/history")
    versions.commit(spark, root, version + 1, attempt)
    return spark.read.schema(CHAT_LOG).parquet(f"{new_folder}/history")
