"""Per-session features: revenue, engagement, timing and recency.

Rows are cut into slices, one per (pair, time bucket, session begun in the
bucket), inside the (pair, bucket) partitioning, so a hot pair or a long
session is spread over its buckets and needs no shuffle.  Slices are then
stitched into sessions per pair: their count is bounded by the pair's time
span and session count, not by its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.text import pair_key
from chatlens.functions.timecols import US_PER_DAY, hours_between, micros_between, whole_days_between
from chatlens.operators.clean import BUCKET, PAIR, clean_rows, keep_clean_row, pair_bucket_window
from chatlens.operators.sessions import SESSION_GAP_US, exclusive_prefix_sum
from chatlens.session import checkpoint_dir

ACTIVE_DAYS = 2

FEATURE_COLUMNS = [
    "conversation_id",
    "fan_id",
    "model_name",
    "total_revenue",
    "num_purchases",
    "message_count",
    "conversation_start",
    "conversation_end",
    "duration_hours",
    "purchase_rate",
    "days_since_last_message",
    "is_active",
    "first_purchase_time",
    "time_to_first_purchase_hours",
    "messages_before_first_purchase",
]


def slice_rows(rows: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Add ``_local_seq``: sessions begun inside the row's (pair, bucket) up to the row.

    Rows before the bucket's first inner gap get 0: they continue whatever
    session was open when the bucket began, which the slice stitching decides.
    """
    wb = pair_bucket_window()
    gap = micros_between(F.lag("datetime").over(wb), F.col("datetime"))
    starts = F.coalesce(gap > F.lit(gap_us), F.lit(False)).cast("int")
    return rows.withColumn("_local_seq", F.sum(starts).over(wb.rowsBetween(Window.unboundedPreceding, 0)))


def session_slices(rows: DataFrame, key: str = "_local_seq") -> DataFrame:
    """Per (pair, bucket, ``key``) partial aggregates of a session's rows in one bucket.

    Grouping keys include (pair, bucket), so this runs inside the rows'
    partitioning with no shuffle.
    """
    slice_w = Window.partitionBy(*PAIR, BUCKET, key)
    with_fp = rows.withColumn("_slice_fp", F.min(F.when(F.col("purchased") > 0, F.col("datetime"))).over(slice_w))
    return with_fp.groupBy(*PAIR, BUCKET, key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("fan_message").alias("_fan_msgs"),
        F.sum(F.coalesce(F.col("revenue"), F.lit(0))).alias("_revenue"),
        F.sum(F.coalesce("purchased", F.lit(0))).alias("_purchases"),
        F.min("datetime").alias("_start"),
        F.max("datetime").alias("_end"),
        F.min("_slice_fp").alias("_fp"),
        F.max(F.when(F.col("purchased") > 0, F.col("datetime"))).alias("_lp"),
        F.count_if(F.col("purchased") > 0).alias("_purchase_rows"),
        F.count_if(F.col("datetime") < F.col("_slice_fp")).alias("_before_fp"),
    )


def stitch_slices(slices: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Number sessions over a pair's slices, in time order.

    A slice starts a session when it begins after an inner gap, or when its
    first message is more than ``gap_us`` after the previous slice's last.
    A pair has at most (buckets + sessions) slices, so the per-pair window
    stays small however many messages the pair has.
    """
    sw = Window.partitionBy(*PAIR).orderBy(BUCKET, "_local_seq")
    prev_end = F.lag("_end").over(sw)
    new = (F.col("_local_seq") > 0) | prev_end.isNull() | (micros_between(prev_end, F.col("_start")) > F.lit(gap_us))
    return slices.withColumn(
        "session_seq", F.sum(new.cast("int")).over(sw.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )


def sessions_from_slices(stitched: DataFrame) -> DataFrame:
    """One row per (pair, session_seq) from its slices, including rows before the first purchase."""
    ordered = Window.partitionBy(*PAIR, "session_seq").orderBy(BUCKET, "_local_seq")
    rows_before_slice = F.coalesce(
        F.sum("_rows").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    session_fp = F.min("_fp").over(Window.partitionBy(*PAIR, "session_seq"))
    with_before = stitched.withColumn(
        "_before_total", F.when(F.col("_fp") == session_fp, rows_before_slice + F.col("_before_fp"))
    )
    return with_before.groupBy(*PAIR, "session_seq").agg(
        F.sum("_revenue").alias("total_revenue"),
        F.sum("_purchases").cast("bigint").alias("num_purchases"),
        F.sum("_fan_msgs").cast("bigint").alias("message_count"),
        F.min("_start").alias("conversation_start"),
        F.max("_end").alias("conversation_end"),
        F.min("_fp").alias("first_purchase_time"),
        F.max("_lp").alias("last_purchase_time"),
        F.sum("_purchase_rows").cast("bigint").alias("purchase_rows"),
        F.sum("_rows").cast("bigint").alias("row_count"),
        F.max("_before_total").cast("bigint").alias("_before"),
    )


def number_sessions(sessions: DataFrame) -> DataFrame:
    """Add ``conversation_id`` = ``<fan>_<model>_conv_<n>``.

    ``n`` numbers all sessions from 1 in code-point order of fan_id,
    model_name and then time, through a distributed prefix sum of per-pair
    session counts.
    """
    per_pair = sessions.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_n"))
    offsets = exclusive_prefix_sum(per_pair, PAIR, "_n", "_offset").drop("_n")
    return sessions.join(offsets, PAIR).withColumn(
        "conversation_id",
        F.concat(pair_key(), F.lit("_conv_"), (F.col("_offset") + F.col("session_seq")).cast("string")),
    )


def add_derived_features(sessions: DataFrame, as_of: DataFrame) -> DataFrame:
    """Duration, rate, recency and purchase-timing columns."""
    msgs, purchases = F.col("message_count"), F.col("num_purchases")
    rate = (
        F.when(msgs > 0, purchases.cast("double") / msgs.cast("double"))
        .when(purchases == 0, F.lit(0.0))
        .otherwise(F.lit(None).cast("double"))
    )
    has_fp = F.col("first_purchase_time").isNotNull()
    return (
        sessions.crossJoin(F.broadcast(as_of))
        .withColumn("total_revenue", F.col("total_revenue").cast("decimal(28,2)"))
        .withColumn("duration_hours", hours_between("conversation_start", "conversation_end"))
        .withColumn("purchase_rate", rate)
        .withColumn("days_since_last_message", whole_days_between("conversation_end", "as_of"))
        .withColumn(
            "is_active",
            micros_between("conversation_end", "as_of") <= F.lit(ACTIVE_DAYS * US_PER_DAY),
        )
        .withColumn("time_to_first_purchase_hours", hours_between("conversation_start", "first_purchase_time"))
        .withColumn(
            "messages_before_first_purchase",
            F.when(has_fp, F.col("_before")).otherwise(F.lit(None).cast("bigint")),
        )
    )


def session_table(
    log: DataFrame, bucket_us: int | None = None, gap_us: int = SESSION_GAP_US
) -> DataFrame:
    """Per-session aggregates keyed by (fan_id, model_name, session_seq), unnumbered.

    One scan and one wide shuffle of message rows (by pair and bucket);
    everything after works on the much smaller slice table.
    """
    # Sessions count fan messages, so their texts need not be shuffled.
    written = F.when(F.col("fan_message").isNotNull(), F.lit(""))
    rows = clean_rows(log.where(keep_clean_row()).withColumn("fan_message", written), bucket_us)
    return sessions_from_slices(stitch_slices(session_slices(slice_rows(rows, gap_us)), gap_us))


def conversation_features(
    log: DataFrame, bucket_us: int | None = None, gap_us: int = SESSION_GAP_US
) -> DataFrame:
    """The 15-column session feature table, one row per session.

    Recency is measured against the latest cleaned message time, which ends a session.  The log
    is read and cut into sessions once; the much smaller session table is written before it is
    numbered.  The single-row ``as_of`` table is broadcast (its size is fixed at one row).
    """
    checkpoint_dir(log.sparkSession)
    sessions = session_table(log, bucket_us, gap_us).checkpoint()
    as_of = sessions.agg(F.max("conversation_end").alias("as_of"))
    return add_derived_features(number_sessions(sessions), as_of).select(*FEATURE_COLUMNS)
