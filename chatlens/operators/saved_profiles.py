"""The saved profile in force at each purchase.

Saves and purchases of a key are put in one time order, and the last save is carried forward.
Keys are cut into days for that, with the last save of earlier days taken from a small table,
so that a key with very many purchases is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.profile_json import compute_once, json_object, profile_valid
from chatlens.functions.text import pair_key
from chatlens.operators.clean import PAIR, keep_clean_row

KEY = ["fan_model_id", "_day"]


def last_before(events: DataFrame, saves: DataFrame, time: str, saved: str, value: str) -> DataFrame:
    """Add to ``events`` the ``value`` of the latest save of its ``fan_model_id`` at or before ``time``.

    ``saves`` has at most one row per key and ``saved`` time; its value is never null.  Events
    before the first save get null.
    """
    own = events.select(F.struct("*").alias("_event"), "fan_model_id", F.to_date(time).alias("_day"), F.col(time).alias("_time"))
    kept = saves.select("fan_model_id", F.to_date(saved).alias("_day"), F.col(saved).alias("_time"), F.col(value).alias("_value"))
    # The days of a key on which something happened, with the last value of all earlier ones.
    days = kept.groupBy(*KEY).agg(F.max_by("_value", "_time").alias("_last"))
    days = days.join(own.select(*KEY).distinct(), KEY, "full")
    earlier = Window.partitionBy("fan_model_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*KEY, F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    # A save at the very time of an event counts, so it comes first.
    order = Window.partitionBy(*KEY).orderBy("_time", F.col("_event").isNotNull())
    both = own.unionByName(kept, allowMissingColumns=True)
    inside = both.withColumn("_inside", F.last("_value", ignorenulls=True).over(order)).where("_event is not null")
    return inside.join(carried, KEY, "left").select("_event.*", F.coalesce("_inside", "_carried").alias(value))


def profile_at_purchase(history: DataFrame, cache: DataFrame) -> DataFrame:
    """Every cleaned purchase of ``history`` (one row per ``seq``) with the profile that was saved by then.

    An invalid save replaces the older one, and then there is no profile.  Of saves at the same
    time, the greatest text counts.
    """
    bought = history.where(keep_clean_row() & (F.col("purchased") > 0)).select(
        pair_key().alias("fan_model_id"), "seq", *PAIR, F.col("datetime").alias("purchase_time"), "revenue"
    )
    saves = cache.groupBy("fan_model_id", "cached_at").agg(F.max("profile").alias("profile"))
    saves = compute_once(saves, _obj=json_object("profile"))
    saves = saves.withColumn("_valid", F.coalesce(profile_valid("_obj"), F.lit(False)))
    valid = F.col("_valid")
    saves = saves.withColumn("save", F.struct(F.when(valid, F.col("cached_at")).alias("cached_at"), F.when(valid, F.col("profile")).alias("profile")))
    found = last_before(bought, saves, "purchase_time", "cached_at", "save")
    return found.select("seq", *PAIR, "purchase_time", "revenue", "save.cached_at", "save.profile")
