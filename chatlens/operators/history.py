"""Reports on how pairs develop: past daily status, fading interest, and sessions that mix pairs."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.text import char_length, pair_key
from chatlens.functions.timecols import whole_days_between
from chatlens.operators.clean import BUCKET, PAIR, clean_rows, keep_clean_row, latest_clean_time, pair_bucket_window
from chatlens.operators.sessions import label_sessions

US_PER_MINUTE = 60_000_000


def account_activity_history(log: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Per account and day: pairs known, new, active (a message in the last two days) and lapsed by that day's end.

    Covers every date on which any account has a message, from the account's first.
    ``as_of``, the midnight that ends a day, returns that day alone, from the messages before it.

    Messages are reduced to one row per pair and day.  Each such row changes the
    account's counts on at most three dates, and running sums give the rest, so a
    quiet pair costs nothing on the days in between.
    """
    rows = log.filter(keep_clean_row())
    if as_of is not None:
        if as_of.time() != time():
            raise ValueError("as_of must be the midnight that ends a day")
        rows = rows.filter(F.col("datetime") < F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
    days = rows.groupBy(*PAIR, F.to_date("datetime").alias("date")).agg(F.max("datetime").alias("last"))
    order = Window.orderBy("date")  # one row per calendar day
    calendar = days.select("date").distinct().select(
        "date", F.lead("date").over(order).alias("_next"), F.lead("date", 2).over(order).alias("_after")
    )
    tomorrow = F.date_add("date", 1)
    # Idle days on a later date are that date less ``_since``; a message at midnight is a whole day old by the day's end.
    at_midnight = F.col("last") == F.col("date").cast("timestamp_ntz")
    of_pair = Window.partitionBy(*PAIR).orderBy("date")
    days = (
        days.withColumn("_since", F.unix_date("date") - at_midnight.cast("int"))
        .withColumn("_before", F.lag("_since").over(of_pair))
        .withColumn("_again", F.lead("date").over(of_pair))
        .join(calendar, "date")
        .withColumn("_lapse", F.when(F.col("_next") > tomorrow, F.col("_next")).otherwise(F.col("_after")))
    )

    def change(date: Column, known: Column, since: Column, active: int, lapsed: int) -> Column:
        return F.struct(
            date.alias("date"), known.cast("bigint").alias("new"), since.cast("bigint").alias("since"),
            F.lit(active).cast("bigint").alias("active"), F.lit(lapsed).cast("bigint").alias("lapsed"),
        )

    zero, again = F.lit(0), F.col("_again")
    still = (F.col("_next") == tomorrow) & (again.isNull() | (again != F.col("_next")))
    gone = F.col("_lapse").isNotNull() & (again.isNull() | (again > F.col("_lapse")))
    changes = F.array(
        change(F.col("date"), F.col("_before").isNull(), F.col("_since") - F.coalesce("_before", zero), 1, 0),
        F.when(still, change(F.col("_next"), zero, zero, 1, 0)),
        F.when(gone, change(F.col("_lapse"), zero, zero, 0, 1)),
    )
    changed = days.select("model_name", F.explode(changes).alias("c")).where("c is not null").select("model_name", "c.*")
    changed = changed.groupBy("model_name", "date").agg(*(F.sum(c).alias(c) for c in ("new", "since", "active", "lapsed")))
    span = days.groupBy("model_name").agg(F.min("date").alias("_first")).crossJoin(calendar.agg(F.max("date").alias("_last")))
    grid = span.select("model_name", F.explode(F.sequence("_first", "_last")).alias("date")).join(calendar.select("date"), "date")
    so_far = Window.partitionBy("model_name").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    counted = grid.join(changed, ["model_name", "date"], "left").fillna(0, ["new", "since", "active", "lapsed"])
    counted = counted.withColumn("known", F.sum("new").over(so_far)).withColumn("since", F.sum("since").over(so_far))
    if as_of is not None:
        counted = counted.where(F.date_add("date", 1) == F.lit(as_of.date()))
    return counted.select(
        "date",
        "model_name",
        F.col("known").alias("known_pairs"),
        F.col("new").alias("new_pairs"),
        F.col("active").alias("active_pairs"),
        F.col("lapsed").alias("lapsed_pairs"),
        ((F.col("known") * F.unix_date("date") - F.col("since")) / F.col("known")).alias("avg_idle_days"),
    )


def churn_warning_signs(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Per pair with two or more sessions: is the fan shorter or slower in the last one than before?

    An answer is a fan message right after a row with a reply text, in the same
    session.  Rows are summed per (pair, time bucket, session) in place; the answer
    across a bucket's edge is added from those sums.
    """
    replied = F.col("chatter_message").isNotNull()
    rows = clean_rows(log, bucket_us).withColumn("_after_reply", F.lag(replied).over(pair_bucket_window()))
    answers = F.col("fan_message").isNotNull() & ~F.col("new_session")
    slices = label_sessions(rows).groupBy(*PAIR, BUCKET, "session_seq").agg(
        F.sum(char_length("fan_message")).alias("chars"),
        F.count("fan_message").alias("texts"),
        F.sum(F.when(answers & F.col("_after_reply"), F.col("gap_us"))).alias("delay"),
        F.count(F.when(answers & F.col("_after_reply"), 1)).alias("answers"),
        F.max(F.when(answers & F.col("_after_reply").isNull(), F.col("gap_us"))).alias("edge"),
        F.max_by(replied, F.struct("datetime", "seq")).alias("ends_replied"),
        F.max("datetime").alias("latest"),
    )
    of_pair = Window.partitionBy(*PAIR)
    edge = F.when(F.lag("ends_replied").over(of_pair.orderBy(BUCKET, "session_seq")), F.col("edge"))
    slices = slices.withColumn("edge", edge).withColumn("_last", F.max("session_seq").over(of_pair))
    slices = slices.where("_last > 1")
    last = F.col("session_seq") == F.col("_last")

    def mean(total: Column, count: Column, part: Column) -> Column:
        return F.try_divide(F.sum(F.when(part, total)).cast("double"), F.sum(F.when(part, count)))

    delay = (F.coalesce("delay", F.lit(0)) + F.coalesce("edge", F.lit(0))) / F.lit(float(US_PER_MINUTE))
    answered = F.col("answers") + F.col("edge").isNotNull().cast("int")
    chars = F.coalesce("chars", F.lit(0))
    pairs = slices.groupBy(*PAIR).agg(
        mean(chars, F.col("texts"), last).alias("chars_last"),
        mean(chars, F.col("texts"), ~last).alias("chars_before"),
        mean(delay, answered, last).alias("delay_last"),
        mean(delay, answered, ~last).alias("delay_before"),
        F.max("latest").alias("latest"),
    )
    return pairs.crossJoin(F.broadcast(latest_clean_time(log))).select(
        *PAIR,
        "chars_last",
        "chars_before",
        "delay_last",
        "delay_before",
        F.coalesce(F.col("chars_last") < F.col("chars_before"), F.lit(False)).alias("shorter"),
        F.coalesce(F.col("delay_last") > F.col("delay_before"), F.lit(False)).alias("slower"),
        whole_days_between("latest", "as_of").alias("idle_days"),
    )


def session_contamination_check(logs: list[DataFrame], bucket_us: int | None = None) -> DataFrame:
    """Sessions that would hold messages of several pairs if rows were grouped by the joined key string.

    Each log is cleaned by itself, so a message id in two logs means two messages.
    Only keys that stand for several pairs are sessionized.
    """
    rows = None
    for log in logs:
        cleaned = clean_rows(log, bucket_us).select(
            "seq", "datetime", "revenue", BUCKET, F.struct(*PAIR).alias("pair"), pair_key().alias("fan_id"), F.lit("").alias("model_name")
        )
        rows = cleaned if rows is None else rows.unionByName(cleaned)
    shared = None
    for log in logs:
        pairs = log.filter(keep_clean_row()).select(*PAIR).distinct()
        shared = pairs if shared is None else shared.union(pairs)
    shared = shared.distinct().groupBy(pair_key().alias("fan_id")).count().where("count > 1").select("fan_id")
    sessions = label_sessions(rows.join(shared, "fan_id", "left_semi")).groupBy("fan_id", "session_seq").agg(
        F.min("datetime").alias("session_start"),
        F.max("datetime").alias("session_end"),
        F.count_distinct("pair").alias("pairs"),
        F.count("*").alias("messages"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
    return sessions.where("pairs > 1").withColumnRenamed("fan_id", "fan_model_id").drop("session_seq")
