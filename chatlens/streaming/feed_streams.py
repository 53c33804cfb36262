"""Structured Streaming jobs over the live message feed.

All four jobs read deliveries with ``readStream`` and process each
micro-batch in ``foreachBatch`` with exactly-once bookkeeping
(:class:`BatchLog`).  Progress lives in the stream checkpoint; deliveries
of committed batches form an append-only log.  Results are recomputed only
for the keys a batch touches:

* sessions: pairs that the batch's messages join or leave are re-sessionized,
  since a late message can join or split earlier sessions;
* daily active pairs: (account, day) groups are recounted in the same way;
* hourly revenue: processed in arrival order with a 48-hour lateness rule
  over the running maximum send time, each message counted once;
* big-purchase alerts: each message's first usable delivery is judged once.

The batch-level operators are plain DataFrame functions, so the final
state equals the batch query over the same deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.operators.clean import keep_clean_row
from chatlens.operators.feed import chat_feed_ingest, parse_sent_at, quarantined_deliveries
from chatlens.operators.features import session_table
from chatlens.operators.sessions import exclusive_prefix
from chatlens.schema import CHAT_FEED
from chatlens.streaming.batches import BatchLog

LATE_AFTER_US = 48 * 3_600_000_000
BIG_PURCHASE = 100.0

TAGS = [T.StructField("_batch", T.LongType()), T.StructField("_attempt", T.StringType())]
RUN = [T.StructField("_run", T.StringType())]
PAIR_TYPE = T.StructType([T.StructField("fan_id", T.StringType()), T.StructField("model_name", T.StringType())])
DAY_TYPE = T.StructType([T.StructField("model_name", T.StringType()), T.StructField("day", T.DateType())])

BUCKETS = 64


def seq_bucket(buckets: int = BUCKETS) -> F.Column:
    """Bucket of a message id, the partition key of the logs of already-seen messages."""
    return F.coalesce(F.pmod(F.col("seq"), F.lit(buckets)), F.lit(0)).cast("int")


def file_deliveries(
    log: BatchLog, batch: DataFrame, batch_id: int, attempt: str, group: F.Column, group_type: T.StructType
) -> tuple[DataFrame, DataFrame]:
    """File a batch's deliveries and return the messages and keys of all groups that it changes.

    A later delivery can move its message to another group, or out of all of them.  Every
    delivery is therefore filed under each group that any delivery of its message names, and
    a group's own rows tell the current version of all messages that were ever in it.

    ``group`` is the struct of a delivery's group keys.  Returns the current version of every
    message filed under a changed group (some now belong elsewhere), and the changed groups.
    """
    usable = batch.filter(parse_sent_at("sent_at").isNotNull()).withColumn("_sb", seq_bucket()).persist()
    seq_buckets = [r._sb for r in usable.select("_sb").distinct().collect()]  # at most BUCKETS values
    by_seq = T.StructType(CHAT_FEED.fields + TAGS + RUN + [T.StructField("_sb", T.IntegerType())])
    again = usable.select(F.col("seq").alias("_seq")).distinct()
    earlier = log.read("by_message", by_seq, F.col("_sb").isin(seq_buckets)).drop("_batch", "_attempt")
    earlier = earlier.join(again, F.col("seq").eqNullSafe(F.col("_seq")), "left_semi")
    versions = usable.withColumn("_new", F.lit(True)).unionByName(earlier.withColumn("_new", F.lit(False))).drop("_sb")
    named = versions.select(F.col("seq").alias("_seq"), group.alias("_group"), "_new")
    for field in group_type.fieldNames():
        named = named.filter(F.col(f"_group.{field}").isNotNull())
    groups = named.groupBy("_seq", "_group").agg(F.min("_new").alias("_new_group"))
    filed = (
        versions.join(groups, F.col("seq").eqNullSafe(F.col("_seq")))
        .withColumn("_fresh", F.col("_new") | F.col("_new_group"))
        .withColumn("_gb", F.pmod(F.xxhash64("_group"), F.lit(BUCKETS)).cast("int"))
        .drop("_seq", "_new", "_new_group")
        .persist()
    )
    group_buckets = [r._gb for r in filed.select("_gb").distinct().collect()]  # at most BUCKETS values
    by_group = T.StructType(
        CHAT_FEED.fields + [T.StructField("_group", group_type)] + TAGS + RUN + [T.StructField("_gb", T.IntegerType())]
    )
    changed = filed.select("_group").distinct()
    before = log.read("by_group", by_group, F.col("_gb").isin(group_buckets)).drop("_batch", "_attempt")
    fresh = filed.filter("_fresh").drop("_fresh")
    held = before.join(changed, "_group", "left_semi").unionByName(fresh)
    # One file per touched bucket: the micro-batch is small, so these shuffles are cheap.
    log.append("by_message", usable.repartition("_sb"), batch_id, attempt, partition_by=["_sb"])
    log.append("by_group", fresh.repartition("_gb"), batch_id, attempt, partition_by=["_gb"])
    return chat_feed_ingest(held), changed.select("_group.*")


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries as a stream from a folder (or glob) of Parquet files with the declared schema."""
    reader = spark.readStream.schema(CHAT_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_stream(stream: DataFrame, state: str, handler) -> None:
    """Process everything available now, then stop; restartable from ``<state>/_checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{state}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- sessions

SESSION_COLUMNS = "fan_id string, model_name string, session_start timestamp_ntz, session_end timestamp_ntz, " \
    "messages bigint, fan_messages bigint, revenue decimal(38,2), purchases bigint"
SESSION_SCHEMA = SESSION_COLUMNS + ", _batch long, _attempt string"


def sessions_of(messages: DataFrame) -> DataFrame:
    """Per-session totals of ingested feed messages."""
    return session_table(messages).select(
        "fan_id",
        "model_name",
        F.col("conversation_start").alias("session_start"),
        F.col("conversation_end").alias("session_end"),
        F.col("row_count").alias("messages"),
        F.col("message_count").alias("fan_messages"),
        F.coalesce("total_revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.col("purchase_rows").alias("purchases"),
    )


class FeedSessionsJob:
    """Keeps per-session totals current as deliveries arrive."""

    def __init__(self, spark: SparkSession, state: str):
        self.log = BatchLog(spark, state)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        attempt = self.log.new_attempt()
        self.log.append("quarantine", quarantined_deliveries(batch), batch_id, attempt)
        pair = F.struct("fan_id", "model_name")
        messages, touched = file_deliveries(self.log, batch, batch_id, attempt, pair, PAIR_TYPE)
        redone = sessions_of(messages.join(touched, ["fan_id", "model_name"], "left_semi"))
        kept = self.sessions().join(touched, ["fan_id", "model_name"], "left_anti")
        self.log.append("sessions", kept.unionByName(redone), batch_id, attempt)
        self.log.commit(batch_id, attempt)

    def sessions(self) -> DataFrame:
        return self.log.latest("sessions", SESSION_SCHEMA + ", _run string").drop("_batch", "_attempt")

    def quarantined(self) -> DataFrame:
        schema = T.StructType(CHAT_FEED.fields + [T.StructField("reason", T.StringType())] + TAGS + RUN)
        return self.log.read("quarantine", schema).drop("_batch", "_attempt").dropDuplicates(["delivery_id"])


# ------------------------------------------------------- daily active pairs

DAILY_COLUMNS = "model_name string, day date, active_pairs bigint, messages bigint, fan_messages bigint"


def daily_active_pairs(messages: DataFrame) -> DataFrame:
    """Per account and day: distinct fans, messages and fan messages of cleaned rows."""
    clean = messages.filter(keep_clean_row())
    per_fan = clean.groupBy("model_name", F.to_date("datetime").alias("day"), "fan_id").agg(
        F.count(F.lit(1)).alias("_m"), F.count("fan_message").alias("_f")
    )
    return per_fan.groupBy("model_name", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_pairs"),
        F.sum("_m").cast("bigint").alias("messages"),
        F.sum("_f").cast("bigint").alias("fan_messages"),
    )


class DailyActivePairsJob:
    """Recounts only the (account, day) groups that a batch's messages join or leave."""

    def __init__(self, spark: SparkSession, state: str):
        self.log = BatchLog(spark, state)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        attempt = self.log.new_attempt()
        group = F.struct("model_name", F.to_date(parse_sent_at("sent_at")).alias("day"))
        messages, touched = file_deliveries(self.log, batch, batch_id, attempt, group, DAY_TYPE)
        redone = daily_active_pairs(messages).join(touched, ["model_name", "day"], "left_semi")
        kept = self.result().join(touched, ["model_name", "day"], "left_anti")
        self.log.append("daily", kept.unionByName(redone), batch_id, attempt)
        self.log.commit(batch_id, attempt)

    def result(self) -> DataFrame:
        return self.log.latest("daily", DAILY_COLUMNS + ", _batch long, _attempt string, _run string").drop(
            "_batch", "_attempt"
        )


# ------------------------------------------------------------ hourly revenue

HOURLY_COLUMNS = "model_name string, hour timestamp_ntz, messages bigint, revenue double, purchases bigint"


def arrival_order_acceptance(deliveries: DataFrame, prior_max=None, late_us: int = LATE_AFTER_US) -> DataFrame:
    """Usable deliveries in (received_at, delivery_id) order with ``_late`` and ``_sent``.

    A delivery is late when its send time is more than ``late_us`` before the
    greatest send time of usable deliveries before it (and ``prior_max``, the
    greatest of earlier batches).  The running maximum is a distributed
    prefix maximum, so a large micro-batch is not ordered on one task.
    """
    usable = deliveries.withColumn("_sent", parse_sent_at("sent_at")).filter(
        F.col("model_name").isNotNull() & F.col("_sent").isNotNull()
    )
    ordered = exclusive_prefix(usable, ["received_at", "delivery_id"], "_sent", "_before", how="max")
    before = F.col("_before")
    if prior_max is not None:
        before = F.greatest(before, F.lit(prior_max))
    gap = F.timestamp_diff("MICROSECOND", F.col("_sent"), before)
    return ordered.withColumn("_late", F.coalesce(gap > F.lit(late_us), F.lit(False))).drop("_before")


def hourly_totals(accepted: DataFrame) -> DataFrame:
    revenue = F.when(F.isnan("revenue") | F.col("revenue").isNull(), F.lit(0.0)).otherwise(F.col("revenue"))
    # date_trunc() would pass through the session's zone and move hours that its clock changes skip.
    into_hour = F.make_dt_interval(F.lit(0), F.lit(0), F.minute("_sent"), F.expr("extract(SECOND FROM _sent)"))
    return accepted.groupBy("model_name", (F.col("_sent") - into_hour).alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.sum(revenue).alias("revenue"),
        F.count_if(F.coalesce(F.col("purchased"), F.lit(False))).cast("bigint").alias("purchases"),
    )


class HourlyRevenueJob:
    """Hourly revenue per account, dropping deliveries over 48 hours behind the stream."""

    def __init__(self, spark: SparkSession, state: str):
        self.spark = spark
        self.log = BatchLog(spark, state)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        attempt = self.log.new_attempt()
        state = self.log.latest("state", "max_sent timestamp_ntz, _batch long, _attempt string, _run string").first()
        prior = state.max_sent if state is not None else None
        judged = arrival_order_acceptance(batch, prior).withColumn("_sb", seq_bucket()).persist()
        buckets = [r._sb for r in judged.select("_sb").distinct().collect()]  # at most BUCKETS values
        accepted_before = self.log.read(
            "accepted", "seq long, _batch long, _attempt string, _run string, _sb int", F.col("_sb").isin(buckets)
        )
        late = judged.filter("_late")
        first = (
            judged.filter(~F.col("_late"))
            .withColumn("_rn", F.row_number().over(Window.partitionBy("seq").orderBy("received_at", "delivery_id")))
            .filter(F.col("_rn") == 1)
            .join(accepted_before.select("seq"), "seq", "left_anti")
        )
        newest = judged.agg(F.max("_sent").alias("max_sent")).first().max_sent
        running = max(x for x in (prior, newest) if x is not None) if (prior or newest) else None
        self.log.append("late", late.select("delivery_id", "_sent"), batch_id, attempt)
        self.log.append("accepted", first.select("seq", "_sb").repartition("_sb"), batch_id, attempt, partition_by=["_sb"])
        self.log.append(
            "state", self.spark.createDataFrame([(running,)], "max_sent timestamp_ntz"), batch_id, attempt
        )
        delta = hourly_totals(first)
        merged = (
            self.result()
            .unionByName(delta)
            .groupBy("model_name", "hour")
            .agg(F.sum("messages").alias("messages"), F.sum("revenue").alias("revenue"), F.sum("purchases").alias("purchases"))
        )
        self.log.append("hourly", merged, batch_id, attempt)
        self.log.commit(batch_id, attempt)
        judged.unpersist()

    def result(self) -> DataFrame:
        return self.log.latest("hourly", HOURLY_COLUMNS + ", _batch long, _attempt string, _run string").drop(
            "_batch", "_attempt"
        )

    def late_count(self) -> int:
        return self.log.read("late", "delivery_id long, _sent timestamp_ntz, _batch long, _attempt string, _run string").count()


# ------------------------------------------------------------------ alerts

ALERT_COLUMNS = "seq long, delivery_id long, fan_id string, model_name string, sent_time timestamp_ntz, " \
    "received_at timestamp_ntz, revenue double"


class BigPurchaseAlertsJob:
    """One alert per message whose first usable delivery is a purchase of at least ``threshold``."""

    def __init__(self, spark: SparkSession, state: str, threshold: float = BIG_PURCHASE):
        self.log = BatchLog(spark, state)
        self.threshold = threshold

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        attempt = self.log.new_attempt()
        usable = (
            batch.withColumn("sent_time", parse_sent_at("sent_at"))
            .filter(F.col("sent_time").isNotNull())
            .withColumn("_sb", seq_bucket())
            .persist()
        )
        buckets = [r._sb for r in usable.select("_sb").distinct().collect()]  # at most BUCKETS values
        seen = self.log.read(
            "judged", "seq long, _batch long, _attempt string, _run string, _sb int", F.col("_sb").isin(buckets)
        ).select("seq")
        first = (
            usable.withColumn("_rn", F.row_number().over(Window.partitionBy("seq").orderBy("received_at", "delivery_id")))
            .filter(F.col("_rn") == 1)
            .join(seen, "seq", "left_anti")
        )
        big = F.coalesce(F.col("purchased"), F.lit(False)) & ~F.isnan("revenue") & (F.col("revenue") >= self.threshold)
        alerts = first.filter(big).select("seq", "delivery_id", "fan_id", "model_name", "sent_time", "received_at", "revenue")
        self.log.append("judged", first.select("seq", "_sb").repartition("_sb"), batch_id, attempt, partition_by=["_sb"])
        self.log.append("alerts", alerts, batch_id, attempt)
        self.log.commit(batch_id, attempt)
        usable.unpersist()

    def alerts(self) -> DataFrame:
        return self.log.read("alerts", ALERT_COLUMNS + ", _batch long, _attempt string, _run string").drop(
            "_batch", "_attempt"
        )
