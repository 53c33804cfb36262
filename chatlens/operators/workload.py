"""How many sessions run at the same time, per account and clock hour.

Sessions are cut at full hours, and each piece is a start and an end event.  Running sums over
an hour's events tell how many sessions run at any instant, so an account with a large share
of all sessions is spread over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.timecols import US_PER_HOUR, add_micros, hours_between
from chatlens.operators.features import session_table


def chatter_workload(log: DataFrame) -> DataFrame:
    """Per account and hour: sessions that run in it, the most at one instant, and the time that they run.

    A session runs from its first to its last message, both instants included.
    """
    sessions = session_table(log).select("model_name", F.col("conversation_start").alias("start"), F.col("conversation_end").alias("end"))
    hour_of = lambda c: F.date_trunc("hour", c).cast("timestamp_ntz")
    hours = F.sequence(hour_of("start"), hour_of("end"), F.expr("INTERVAL 1 HOUR"))
    parts = sessions.select("*", F.explode(hours).alias("hour"))
    next_hour = add_micros("hour", US_PER_HOUR)
    inside = hours_between(F.greatest("start", "hour"), F.least("end", next_hour))
    totals = parts.groupBy("model_name", "hour").agg(F.count(F.lit(1)).alias("sessions"), F.sum(inside).alias("session_hours"))

    # Within an hour, the sessions that run at its beginning count from there on.
    begun = F.greatest("start", "hour").alias("time")
    ended = F.when(F.col("end") < next_hour, F.col("end")).alias("time")
    events = parts.select("model_name", "hour", begun, F.lit(1).alias("change")).unionByName(
        parts.select("model_name", "hour", ended, F.lit(-1).alias("change")).where("time is not null")
    )
    # Equal events are one; of those at one instant, starts come first, because ends are included.
    events = events.groupBy("model_name", "hour", "time", "change").agg(F.sum("change").alias("by"))
    running = F.sum("by").over(Window.partitionBy("model_name", "hour").orderBy("time", F.desc("change")))
    peaks = events.withColumn("running", running).groupBy("model_name", "hour").agg(F.max("running").alias("peak_sessions"))
    return totals.join(peaks, ["model_name", "hour"]).select("model_name", "hour", "sessions", "peak_sessions", "session_hours")
