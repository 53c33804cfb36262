"""Incremental session features: merge a feed into the history and reprocess only touched pairs.

State is a versioned folder holding the message history and the per-session
aggregates (keyed by pair and session number, without the table-wide
numbering and recency).  Each run:

1. reads the latest committed version,
2. upserts the ingested feed into the history by ``seq``,
3. finds pairs whose rows were added, changed or moved,
4. re-sessionizes only those pairs and keeps every other pair's sessions,
5. numbers all sessions and measures recency on the whole session table
   (cheap: one row per session), since both depend on the whole table,
6. writes the history and the sessions, then commits them together.

A stop before the commit leaves the previous version current; rerunning the
same feed is a no-op on the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators.clean import CHAT_LOG_COLUMNS, PAIR, latest_clean_time
from chatlens.operators.features import FEATURE_COLUMNS, add_derived_features, number_sessions, session_table
from chatlens.operators.feed import changed_pairs, chat_log_merge
from chatlens.schema import CHAT_LOG
from chatlens.sources import versions


def _write_history(history: DataFrame, folder: str) -> None:
    history.write.parquet(f"{folder}/history")


def _read_history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(CHAT_LOG).parquet(f"{folder}/history")


def initialize(spark: SparkSession, root: str, log: DataFrame) -> None:
    """Create version 0 from a full history."""
    folder, attempt = versions.begin(root, 0)
    _write_history(log.select(*CHAT_LOG_COLUMNS).dropDuplicates(["seq"]), folder)
    session_table(_read_history(spark, folder)).write.parquet(f"{folder}/sessions")
    versions.commit(spark, root, 0, attempt)


def refresh(spark: SparkSession, root: str, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` (rows typed like the log) and return the current feature table."""
    current = versions.latest(spark, root)
    if current is None:
        raise ValueError(f"no committed state under {root}; call initialize first")
    version, folder = current
    new_folder, attempt = versions.begin(root, version + 1)

    updates.select(*CHAT_LOG_COLUMNS).write.parquet(f"{new_folder}/updates")
    updates = spark.read.schema(CHAT_LOG).parquet(f"{new_folder}/updates")
    history = _read_history(spark, folder)
    changed_pairs(history, updates).write.parquet(f"{new_folder}/touched")
    touched = spark.read.parquet(f"{new_folder}/touched")

    _write_history(chat_log_merge(history, updates), new_folder)
    redone = session_table(_read_history(spark, new_folder).join(touched, PAIR, "left_semi"))
    kept = spark.read.parquet(f"{folder}/sessions").join(touched, PAIR, "left_anti")
    kept.unionByName(redone).write.parquet(f"{new_folder}/sessions")
    versions.commit(spark, root, version + 1, attempt)
    return features_at(spark, root)


def features_at(spark: SparkSession, root: str) -> DataFrame:
    """The 15-column feature table of the latest committed version."""
    _, folder = versions.latest(spark, root)
    sessions = spark.read.parquet(f"{folder}/sessions")
    return add_derived_features(number_sessions(sessions), latest_clean_time(_read_history(spark, folder))).select(
        *FEATURE_COLUMNS
    )


def touched_pair_count(history: DataFrame, updates: DataFrame) -> int:
    """How many pairs a refresh would reprocess (for run reports)."""
    return changed_pairs(history, updates).count()


__all__ = ["initialize", "refresh", "features_at", "touched_pair_count"]
