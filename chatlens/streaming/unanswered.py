"""Alerts for fan messages that have waited too long for a reply.

Deliveries arrive in the order of their receipt, and the latest one is the clock.  Between
micro-batches only the messages that may still be answered in time are kept, so the state
covers half an hour of the feed however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.functions.timecols import add_micros
from chatlens.operators.clean import PAIR, keep_clean_row
from chatlens.streaming.batches import BatchLog
from chatlens.streaming.feed_streams import seq_bucket

PATIENCE_US = 30 * 60_000_000
ALERT_COLUMNS = ["seq", "delivery_id", *PAIR, "fan_message", "received_at", "due_at"]

_TAGS = ", _batch long, _attempt string, _run string"
_MESSAGES = "seq long, delivery_id long, fan_id string, model_name string, fan_message string, received_at timestamp_ntz, due_at timestamp_ntz"


class UnansweredAlertsJob:
    """One alert per fan message without a reply to its pair within half an hour.

    Only the first delivery of a message counts.  Messages whose ``seq`` is in ``known`` are left
    out, as are rows that cleaning would drop for their ids or texts.
    """

    def __init__(self, spark: SparkSession, state: str, known: DataFrame):
        self.spark = spark
        self.log = BatchLog(spark, state)
        self.known = known.select("seq").distinct()

    def _first_deliveries(self, batch: DataFrame) -> DataFrame:
        """Deliveries of messages that no earlier batch had."""
        place = Window.partitionBy("seq").orderBy("received_at", "delivery_id")
        first = batch.withColumn("_place", F.row_number().over(place)).where("_place = 1").withColumn("_sb", seq_bucket())
        buckets = [r._sb for r in first.select("_sb").distinct().collect()]  # a fixed number of values
        judged = self.log.read("judged", "seq long" + _TAGS + ", _sb int", F.col("_sb").isin(buckets))
        return first.drop("_place").join(judged.select("seq"), "seq", "left_anti")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        attempt = self.log.new_attempt()
        clock = self.log.latest("clock", "time timestamp_ntz" + _TAGS).select("time")
        clock = clock.union(batch.agg(F.max("received_at"))).agg(F.max("time")).first()[0]
        first = self._first_deliveries(batch).persist()
        due = add_micros("received_at", PATIENCE_US)
        rows = first.withColumn("datetime", F.col("received_at")).where(keep_clean_row()).join(self.known, "seq", "left_anti")
        rows = rows.select(*ALERT_COLUMNS[:-1], due.alias("due_at"), "chatter_message")
        rows = rows.unionByName(self.waiting(), allowMissingColumns=True)
        later = Window.partitionBy(*PAIR).orderBy("received_at", "delivery_id").rowsBetween(1, Window.unboundedFollowing)
        reply = F.min(F.when(F.col("chatter_message").isNotNull(), F.col("received_at"))).over(later)
        asked = rows.withColumn("_reply", reply).where("fan_message is not null and chatter_message is null")
        unanswered = asked.where("_reply is null or _reply > due_at").select(*ALERT_COLUMNS)
        over = F.col("due_at") < F.lit(clock).cast("timestamp_ntz")
        self.log.append("alerts", unanswered.where(over), batch_id, attempt)
        self.log.append("waiting", unanswered.where(~over), batch_id, attempt)
        self.log.append("judged", first.select("seq", "_sb").repartition("_sb"), batch_id, attempt, partition_by=["_sb"])
        self.log.append("clock", self.spark.createDataFrame([(clock,)], "time timestamp_ntz"), batch_id, attempt)
        self.log.commit(batch_id, attempt)
        first.unpersist()

    def waiting(self) -> DataFrame:
        """Messages that may still be answered in time."""
        return self.log.latest("waiting", _MESSAGES + _TAGS).select(*ALERT_COLUMNS)

    def alerts(self) -> DataFrame:
        return self.log.read("alerts", _MESSAGES + _TAGS).select(*ALERT_COLUMNS)

UNANSWERED_MESSAGE_ALERTS_SQL = r"""
WITH firsts AS (
  SELECT * FROM chat_feed QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at, delivery_id) = 1
), messages AS (
  SELECT * FROM firsts
  WHERE seq NOT IN (SELECT seq FROM chat_log) AND model_name IS NOT NULL
    AND regexp_replace(fan_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '!'
    AND NOT coalesce(contains(fan_message, 'System:'), false)
    AND (fan_message IS NOT NULL OR chatter_message IS NOT NULL)
), clock AS (SELECT max(received_at) AS time FROM chat_feed)
SELECT seq, delivery_id, fan_id, model_name, fan_message, received_at, received_at + INTERVAL 30 MINUTE AS due_at
FROM messages AS m, clock
WHERE fan_message IS NOT NULL AND chatter_message IS NULL AND received_at + INTERVAL 30 MINUTE < time
  AND NOT EXISTS (
    SELECT 1 FROM messages AS r
    WHERE r.fan_id = m.fan_id AND r.model_name = m.model_name AND r.chatter_message IS NOT NULL
      AND (r.received_at, r.delivery_id) > (m.received_at, m.delivery_id)
      AND r.received_at <= m.received_at + INTERVAL 30 MINUTE)
"""
