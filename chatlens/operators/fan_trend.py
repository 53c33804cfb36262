"""Active fans of any date range, from one stored sketch per account and date.

A sketch stands for the set of fans who wrote on a date and takes a few kilobytes however many
they are.  Sketches of several dates merge into that of the whole range, so a fan who writes on
several dates counts once, and messages are read only once, when their date is added.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.clean import keep_clean_row

#: Binary logarithm of a sketch's size; the standard error is about 1 % at 13.
SKETCH_BITS = 13
RANGES = {"fans_1d": 1, "fans_7d": 7, "fans_30d": 30}


def daily_fans(log: DataFrame, since: dt.date | None = None) -> DataFrame:
    """One sketch ``fans`` per account and date; with ``since``, only of that date and later ones."""
    rows = log.where(keep_clean_row()).select("model_name", "fan_id", F.to_date("datetime").alias("date"))
    rows = rows if since is None else rows.where(F.col("date") >= F.lit(since))
    return rows.groupBy("model_name", "date").agg(F.hll_sketch_agg("fan_id", F.lit(SKETCH_BITS)).alias("fans"))


def fans_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct fans per account from ``first`` to ``last``, both included, without reading messages."""
    chosen = sketches.where(F.col("date").between(F.lit(first), F.lit(last)))
    return chosen.groupBy("model_name").agg(F.hll_sketch_estimate(F.hll_union_agg("fans")).alias("fans"))


def active_fans_trend(sketches: DataFrame) -> DataFrame:
    """Daily, weekly and monthly active fans per account, for every date from its first to the latest of all.

    Each stored sketch is handed to the dates whose range it belongs to.
    """
    latest = sketches.agg(F.max("date").alias("latest"))
    accounts = sketches.groupBy("model_name").agg(F.min("date").alias("first")).crossJoin(F.broadcast(latest))
    dates = accounts.select("model_name", F.explode(F.sequence("first", "latest")).alias("date"))
    days = F.sequence(F.lit(0), F.lit(max(RANGES.values()) - 1))
    handed = sketches.select("model_name", "fans", F.col("date").alias("_of"), F.explode(days).alias("_age"))
    handed = handed.select("model_name", F.date_add("_of", F.col("_age")).alias("date"), "_age", "fans")
    merged = handed.groupBy("model_name", "date").agg(
        *[F.hll_union_agg(F.when(F.col("_age") < n, F.col("fans"))).alias(name) for name, n in RANGES.items()]
    )
    counted = [F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).cast("bigint").alias(name) for name in RANGES]
    return dates.join(merged, ["model_name", "date"], "left").select("model_name", "date", *counted)
