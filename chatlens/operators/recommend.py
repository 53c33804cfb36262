"""Outreach timing and cross-sell recommendations learned from the cleaned log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.timecols import micros_between
from chatlens.operators.clean import BUCKET, PAIR, clean_rows

REPLY_WINDOW_US = 3_600_000_000
PRIOR_WEIGHT = 5.0


def with_next_fan_time(rows: DataFrame) -> DataFrame:
    """Add ``_next_fan``: time of the pair's next later row that holds fan text.

    Looked up inside each (pair, bucket) first; rows near a bucket's end take
    the earliest fan message of later buckets from a small per-bucket table.
    """
    # Newest first, so that the frame only grows and Spark keeps a running minimum.
    wb = Window.partitionBy(*PAIR, BUCKET).orderBy(F.desc("datetime"), F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    fan_time = F.when(F.col("fan_message").isNotNull(), F.col("datetime"))
    local = rows.withColumn("_next_local", F.min(fan_time).over(wb))
    firsts = local.groupBy(*PAIR, BUCKET).agg(F.min(fan_time).alias("_first_fan"))
    later = Window.partitionBy(*PAIR).orderBy(F.desc(BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    following = firsts.select(*PAIR, BUCKET, F.min("_first_fan").over(later).alias("_next_bucket_fan"))
    return (
        local.join(following, [*PAIR, BUCKET])
        .withColumn("_next_fan", F.coalesce("_next_local", "_next_bucket_fan"))
        .drop("_next_local", "_next_bucket_fan")
    )


def message_timing_model(
    log: DataFrame, reply_window_us: int = REPLY_WINDOW_US, prior_weight: float = PRIOR_WEIGHT,
    bucket_us: int | None = None,
) -> DataFrame:
    """Per fan and hour of day: chatter messages sent, fan replies within the window, and the reply rate.

    ``smoothed_rate`` shrinks each hour's rate toward the fan's overall rate
    with ``prior_weight`` pseudo-messages, so sparse hours do not win by luck;
    ``best_hour`` marks the fan's hour with the highest smoothed rate
    (ties: earliest hour).  A reply is the pair's next fan text, in a later
    row, within ``reply_window_us``.
    """
    rows = with_next_fan_time(clean_rows(log, bucket_us)).filter(F.col("chatter_message").isNotNull())
    replied = F.coalesce(micros_between("datetime", "_next_fan") <= F.lit(reply_window_us), F.lit(False))
    hourly = rows.groupBy("fan_id", F.hour("datetime").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sends"), F.count_if(replied).cast("bigint").alias("replies")
    )
    fan_w = Window.partitionBy("fan_id")
    prior = F.sum("replies").over(fan_w) / F.sum("sends").over(fan_w)
    scored = hourly.withColumn("reply_rate", F.col("replies") / F.col("sends")).withColumn(
        "smoothed_rate", (F.col("replies") + F.lit(prior_weight) * prior) / (F.col("sends") + F.lit(prior_weight))
    )
    best = F.row_number().over(fan_w.orderBy(F.desc("smoothed_rate"), "hour")) == 1
    return scored.withColumn("best_hour", best)


def cross_sell_recommendation(log: DataFrame, top: int = 3, bucket_us: int | None = None) -> DataFrame:
    """For each fan, the ``top`` accounts they do not talk to, ranked by expected extra revenue.

    Confidence(a -> b) is the share of account a's fans who also talk to b;
    a fan's score for b is the best confidence over the fan's accounts times
    b's mean revenue per fan.  Rows are reduced to one per (fan, account)
    first; the account-to-account table has at most accounts squared rows.
    """
    per_pair = clean_rows(log, bucket_us).groupBy(*PAIR).agg(F.sum(F.coalesce("revenue", F.lit(0))).alias("_rev"))
    fans_per_account = per_pair.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("_fans"), (F.sum("_rev") / F.count(F.lit(1))).alias("_rev_per_fan")
    )
    a = per_pair.select("fan_id", F.col("model_name").alias("_a"))
    b = per_pair.select("fan_id", F.col("model_name").alias("_b"))
    shared = a.join(b, "fan_id").filter(F.col("_a") != F.col("_b")).groupBy("_a", "_b").agg(
        F.count(F.lit(1)).alias("_shared")
    )
    value = F.col("_rev_per_fan").cast("double")
    conf = (
        shared.join(fans_per_account.select(F.col("model_name").alias("_a"), "_fans"), "_a")
        .join(fans_per_account.select(F.col("model_name").alias("_b"), value.alias("_value")), "_b")
        .select("_a", "_b", (F.col("_shared") / F.col("_fans")).alias("_conf"), "_value")
    )
    # A fan's best targets are among the first of one of their accounts: at most ``top``, and
    # the accounts that they already talk to, come before.  This does not hold for targets
    # that lose money, so these are always looked at.
    best_first = Window.partitionBy("_a").orderBy(F.desc(F.col("_conf") * F.col("_value")), "_b")
    targets = conf.withColumn("_place", F.row_number().over(best_first))
    own = per_pair.groupBy("fan_id").agg(F.count(F.lit(1)).alias("_own"))
    most = F.broadcast(own.agg(F.max("_own").alias("_most")))
    targets = targets.join(most, (F.col("_place") <= F.col("_most") + top) | (F.col("_value") < 0)).drop("_most")
    candidates = (
        a.join(own, "fan_id")
        .join(targets, "_a")
        .filter((F.col("_place") <= F.col("_own") + top) | (F.col("_value") < 0))
        .groupBy("fan_id", F.col("_b").alias("model_name"), "_value")
        .agg(F.max("_conf").alias("_conf"))
        .join(per_pair.select(*PAIR), PAIR, "left_anti")
    )
    rank = F.row_number().over(
        Window.partitionBy("fan_id").orderBy(F.desc(F.col("_conf") * F.col("_value")), "model_name")
    )
    chosen = candidates.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top).drop("_conf")
    # Another account of the fan may have the target further down its list with a higher confidence.
    return (
        chosen.join(a, "fan_id")
        .join(conf.select("_a", F.col("_b").alias("model_name"), "_conf"), ["_a", "model_name"])
        .groupBy("fan_id", F.col("model_name").alias("recommended_account"), "rank", "_value")
        .agg(F.max("_conf").alias("confidence"))
        .select("fan_id", "recommended_account", "rank", "confidence", (F.col("confidence") * F.col("_value")).alias("expected_revenue"))
    )


def reply_latency(log: DataFrame, accuracy: int = 10_000, bucket_us: int | None = None) -> DataFrame:
    """Per account and hour of a chatter message: messages, fan replies, and approximate reply minutes.

    A reply is the pair's next fan text in a later row (any delay); the
    median and 90th percentile of minutes to it are approximate
    (``percentile_approx``, rank error about 1 / ``accuracy``).
    """
    rows = with_next_fan_time(clean_rows(log, bucket_us)).filter(F.col("chatter_message").isNotNull())
    minutes = micros_between("datetime", "_next_fan") / F.lit(60_000_000.0)
    return rows.groupBy("model_name", F.hour("datetime").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("chatter_messages"),
        F.count("_next_fan").cast("bigint").alias("replied"),
        F.percentile_approx(minutes, 0.5, accuracy).alias("median_reply_minutes"),
        F.percentile_approx(minutes, 0.9, accuracy).alias("p90_reply_minutes"),
    )
