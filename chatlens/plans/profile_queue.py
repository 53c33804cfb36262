"""The refresh queue of fan profiles, and the fingerprints stored with saved profiles.

Profiles saved before fingerprints were kept get the fingerprint of the transcripts as they
stood at that time.  From then on each saved profile brings its own, and a run without new
messages lists nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import freshness
from chatlens.sources import versions

FINGERPRINTS = "fan_model_id string, fingerprint decimal(38,0)"


def _stored(spark: SparkSession, root: str) -> DataFrame | None:
    current = versions.latest(spark, root)
    return spark.read.schema(FINGERPRINTS).parquet(f"{current[1]}/fingerprints") if current else None


def _store(spark: SparkSession, root: str, fingerprints: DataFrame) -> None:
    current = versions.latest(spark, root)
    version = current[0] + 1 if current else 0
    folder, attempt = versions.begin(root, version)
    fingerprints.select("fan_model_id", "fingerprint").write.parquet(f"{folder}/fingerprints")
    versions.commit(spark, root, version, attempt)


def profile_refresh_queue(spark: SparkSession, log: DataFrame, deliveries: DataFrame, cache: DataFrame, state: str) -> DataFrame:
    """Profiles to extract again or for the first time; ``state`` keeps the fingerprints of saved ones."""
    current = freshness.transcript_fingerprints(freshness.merged_history(log, deliveries))
    if _stored(spark, state) is None:
        _store(spark, state, freshness.fingerprints_when_saved(current, log, deliveries, cache))
    return freshness.refresh_queue(current, _stored(spark, state))


def profiles_saved(spark: SparkSession, log: DataFrame, deliveries: DataFrame, keys: DataFrame, state: str) -> None:
    """Store the fingerprints of the transcripts from which the profiles of ``keys`` were just made."""
    current = freshness.transcript_fingerprints(freshness.merged_history(log, deliveries))
    fresh = current.join(keys.select("fan_model_id").distinct(), "fan_model_id", "left_semi")
    stored = _stored(spark, state)
    if stored is not None:
        fresh = stored.join(fresh, "fan_model_id", "left_anti").unionByName(fresh.drop("turns"))
    _store(spark, state, fresh)
