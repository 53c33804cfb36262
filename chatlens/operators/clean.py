"""Cleaning of the raw message log.

Rows sharing a ``seq`` are identical copies, so they also share pair and
time.  Copies are therefore removed inside the same (pair, time bucket)
partitioning that sessionization uses, which saves a shuffle by ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.text import pair_key, unicode_trim
from chatlens.functions.timecols import US_PER_HOUR, time_bucket

PAIR = ["fan_id", "model_name"]
BUCKET = "_bucket"
DEFAULT_BUCKET_US = US_PER_HOUR
SYSTEM_MARKER = "System:"
JUNK_FAN_ID = "!"

CHAT_LOG_COLUMNS = [
    "seq",
    "fan_id",
    "model_name",
    "datetime",
    "fan_message",
    "chatter_message",
    "price",
    "purchased",
    "revenue",
]

# Cleaning rules in the order they are applied and counted.
CLEANING_RULES = [
    "repeated_seq",
    "null_fan_id",
    "junk_fan_id",
    "null_model_name",
    "null_datetime",
    "system_message",
    "empty_texts",
    "kept",
]


def is_junk_id(fan_id: str | Column = "fan_id") -> Column:
    c = F.col(fan_id) if isinstance(fan_id, str) else fan_id
    return unicode_trim(c) == F.lit(JUNK_FAN_ID)


def is_system_message(fan_message: str = "fan_message") -> Column:
    """Fan text contains the platform-notice marker (case-sensitive)."""
    return F.coalesce(F.col(fan_message).contains(SYSTEM_MARKER), F.lit(False))


def keep_clean_row() -> Column:
    """Row-level cleaning predicate (everything except copy removal)."""
    return (
        F.col("fan_id").isNotNull()
        & F.col("model_name").isNotNull()
        & F.col("datetime").isNotNull()
        & ~is_junk_id("fan_id")
        & ~is_system_message()
        & (F.col("fan_message").isNotNull() | F.col("chatter_message").isNotNull())
    )


def pair_bucket_window(bucket: str = BUCKET) -> Window:
    """Rows of one pair and time bucket, in message order."""
    return Window.partitionBy("fan_id", "model_name", bucket).orderBy("datetime", "seq")


BUCKET_SETTING = "chatlens.bucket.minutes"


def resolve_bucket_us(spark, bucket_us: int | None = None) -> int:
    """Bucket width in microseconds: the argument, else the session's ``chatlens.bucket.minutes``, else one hour.

    Narrower buckets spread a very hot pair over more tasks at the cost of a
    larger per-bucket summary table; results never depend on the width.
    """
    if bucket_us:
        return int(bucket_us)
    minutes = spark.conf.get(BUCKET_SETTING, None)
    return int(float(minutes) * 60_000_000) if minutes else DEFAULT_BUCKET_US


def with_bucket(df: DataFrame, bucket_us: int | None = None) -> DataFrame:
    return df.withColumn(BUCKET, time_bucket("datetime", resolve_bucket_us(df.sparkSession, bucket_us)))


def drop_repeated_seq(df: DataFrame, window: Window | None = None) -> DataFrame:
    """Keep one row per ``seq`` among identical copies.

    ``window`` must order by ``seq`` last and partition so that copies meet;
    copies are then adjacent and all but the first are dropped.
    """
    w = window or pair_bucket_window()
    prev = F.lag("seq").over(w)
    return df.withColumn("_prev_seq", prev).filter(~F.col("_prev_seq").eqNullSafe(F.col("seq"))).drop("_prev_seq")


def clean_rows(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Cleaned, copy-free log with the internal ``_bucket`` column.

    The result is hash-partitioned on (fan_id, model_name, _bucket) and sorted
    by (datetime, seq) inside each partition, so window operators over the
    same spec reuse it without another shuffle.
    """
    filtered = log.select(*CHAT_LOG_COLUMNS).filter(keep_clean_row())
    return drop_repeated_seq(with_bucket(filtered, bucket_us))


def chat_log_clean(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """The cleaned message log, one row per message, with its pair key."""
    return clean_rows(log, bucket_us).select(*CHAT_LOG_COLUMNS, pair_key().alias("fan_model_id"))


def latest_clean_time(log: DataFrame) -> DataFrame:
    """One row, ``as_of``: the latest datetime among cleaned rows.

    Copies do not change a maximum, so this is a pruned scan with a partial
    aggregate and no shuffle of message rows.
    """
    return log.filter(keep_clean_row()).agg(F.max("datetime").alias("as_of"))


def cleaning_counts(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Rows removed by each cleaning rule, counted under the first rule met.

    Rows without a time are spread by message id, which their copies share.
    """
    w = pair_bucket_window()
    bucketed = with_bucket(log.select(*CHAT_LOG_COLUMNS), bucket_us)
    tagged = bucketed.withColumn(BUCKET, F.coalesce(BUCKET, F.xxhash64("seq"))).withColumn(
        "_repeat", F.lag("seq").over(w).eqNullSafe(F.col("seq"))
    )
    rule = (
        F.when(F.col("_repeat"), "repeated_seq")
        .when(F.col("fan_id").isNull(), "null_fan_id")
        .when(is_junk_id("fan_id"), "junk_fan_id")
        .when(F.col("model_name").isNull(), "null_model_name")
        .when(F.col("datetime").isNull(), "null_datetime")
        .when(is_system_message(), "system_message")
        .when(F.col("fan_message").isNull() & F.col("chatter_message").isNull(), "empty_texts")
        .otherwise("kept")
    )
    counts = tagged.groupBy(rule.alias("rule")).agg(F.count(F.lit(1)).alias("rows"))
    spark = log.sparkSession
    rules = spark.createDataFrame([(r, i) for i, r in enumerate(CLEANING_RULES)], "rule string, _order int")
    return (
        counts.join(F.broadcast(rules), "rule", "right")
        .select("rule", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "_order")
        .orderBy("_order")
        .drop("_order")
    )
