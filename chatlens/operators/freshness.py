"""Which saved profiles no longer match their transcripts.

A transcript's fingerprint is the sum of hashes of its turns, each with its place.  Sums can
be taken in any order and changed by what a delivery adds or replaces, so neither a long
transcript nor an old state of the history has to be built to compare them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.text import pair_key, transcript_turn
from chatlens.operators.clean import PAIR
from chatlens.operators.feed import chat_feed_ingest, chat_log_merge, typed_feed_rows
from chatlens.operators.profiles import cache_validation


def turn_hash() -> Column:
    """Hash of a message's pair, place and text; amounts and times do not matter."""
    return F.xxhash64(*PAIR, "seq", transcript_turn()).cast("decimal(38,0)")


def transcript_fingerprints(log: DataFrame) -> DataFrame:
    """``fan_model_id, turns, fingerprint`` of the transcripts behind every pair-key string.

    ``log`` has one row per ``seq``.  Pairs that share a string are taken together.
    """
    rows = log.where("fan_id is not null and model_name is not null")
    return rows.groupBy(pair_key().alias("fan_model_id")).agg(
        F.count(F.lit(1)).alias("turns"), F.sum(turn_hash()).alias("fingerprint")
    )


def message_versions(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Versions of all messages that were delivered, with the time from which and until which each was current.

    A version of the log has no ``since``, the newest one no ``until``.  Of deliveries at the same
    time, the one with the greatest id is current.
    """
    columns = ["seq", *PAIR, "fan_message", "chatter_message"]
    order = Window.partitionBy("seq").orderBy("received_at", "delivery_id")
    delivered = typed_feed_rows(deliveries).select(*columns, "received_at", F.lead("received_at").over(order).alias("until"))
    first = delivered.groupBy("seq").agg(F.min("received_at").alias("until"))
    logged = log.select(*columns).dropDuplicates(["seq"]).join(first, "seq")
    return delivered.withColumnRenamed("received_at", "since").unionByName(
        logged.withColumn("since", F.lit(None).cast("timestamp_ntz"))
    )


def fingerprints_when_saved(current: DataFrame, log: DataFrame, deliveries: DataFrame, cache: DataFrame) -> DataFrame:
    """``fan_model_id, fingerprint`` of the transcripts from which each valid saved profile was made.

    That is the current fingerprint without what has changed since the profile was saved.
    """
    saved = cache_validation(cache).where("is_latest and valid").select("fan_model_id", "cached_at")
    versions = message_versions(log, deliveries).where("fan_id is not null and model_name is not null")
    versions = versions.withColumn("fan_model_id", pair_key()).join(saved, "fan_model_id")
    then = F.coalesce(F.col("since") <= F.col("cached_at"), F.lit(True)) & F.coalesce(F.col("until") > F.col("cached_at"), F.lit(True))
    change = F.col("until").isNull().cast("int") - then.cast("int")
    changed = versions.groupBy("fan_model_id").agg(F.sum(change * turn_hash()).alias("_change"))
    before = F.coalesce("fingerprint", F.lit(0)) - F.coalesce("_change", F.lit(0))
    joined = saved.join(current, "fan_model_id", "left").join(changed, "fan_model_id", "left")
    return joined.select("fan_model_id", before.cast("decimal(38,0)").alias("fingerprint"))


def refresh_queue(current: DataFrame, saved: DataFrame) -> DataFrame:
    """Keys to extract again: ``changed`` since their profile was saved, or ``missing`` one.

    ``saved`` has the fingerprint that was stored with each valid profile.
    """
    known = saved.select("fan_model_id", F.col("fingerprint").alias("_saved"))
    joined = current.join(known, "fan_model_id", "left").where("_saved is null or _saved != fingerprint")
    return joined.select("fan_model_id", F.when(F.col("_saved").isNull(), "missing").otherwise("changed").alias("reason"), "turns")


def merged_history(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The message history with the newest usable delivery of each message."""
    return chat_log_merge(log, chat_feed_ingest(deliveries))
