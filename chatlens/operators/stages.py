"""Lifecycle stages: each pair's history cut at its first and last sale.

Stage 1 (acquisition) holds rows up to and including the first sale (all
rows when there is none), stage 2 (monetization) rows after the first and up
to the last sale, stage 3 (nurture) rows after the last sale.

Pair bounds are min/max aggregates, so they are computed from a pruned scan
with partial aggregation and attached to rows through a small table keyed by
(pair, time bucket).  Message rows stay in their (pair, bucket) partitions,
and stage text is built per bucket first, then joined across buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.text import ordered_join, pair_key, stage_message
from chatlens.functions.timecols import add_micros
from chatlens.operators.clean import (
    BUCKET,
    CHAT_LOG_COLUMNS,
    PAIR,
    drop_repeated_seq,
    keep_clean_row,
    with_bucket,
)

STAGE_COLUMNS = ["fan_model_id", "fan_id", "model_name", "stage", "start_time", "end_time", "text"]


def is_sale(price: str = "price") -> Column:
    """A priced offer: ``price > 0`` (null price is no sale)."""
    return F.coalesce(F.col(price) > 0, F.lit(False))


def stage_rows(log: DataFrame) -> DataFrame:
    """Raw rows that stages use: pair and time present (notices and empty rows stay)."""
    return log.select(*CHAT_LOG_COLUMNS).filter(
        F.col("fan_id").isNotNull() & F.col("model_name").isNotNull() & F.col("datetime").isNotNull()
    )


def pair_bucket_bounds(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """(pair, bucket) keys of stage rows with their pair's A, Z, F and L times.

    A and Z are the first and last message, F and L the first and last sale.
    Only pairs with a cleaned row appear.  One pruned scan with partial
    aggregation computes the bounds and whether the pair has a cleaned row.
    """
    per_bucket = (
        with_bucket(stage_rows(log), bucket_us)
        .groupBy(*PAIR, BUCKET)
        .agg(
            F.min("datetime").alias("_a"),
            F.max("datetime").alias("_z"),
            F.min(F.when(is_sale(), F.col("datetime"))).alias("_f"),
            F.max(F.when(is_sale(), F.col("datetime"))).alias("_l"),
            F.max(keep_clean_row()).alias("_clean"),
        )
    )
    per_pair = (
        per_bucket.groupBy(*PAIR)
        .agg(
            F.min("_a").alias("first_message"),
            F.max("_z").alias("last_message"),
            F.min("_f").alias("first_sale"),
            F.max("_l").alias("last_sale"),
            F.max("_clean").alias("_clean"),
        )
        .filter("_clean")
        .drop("_clean")
    )
    return per_bucket.select(*PAIR, BUCKET).join(per_pair, PAIR)


def stage_of(ts: str = "datetime") -> Column:
    """Stage number of a row given its pair's first and last sale."""
    t = F.col(ts)
    return (
        F.when(F.col("first_sale").isNull() | (t <= F.col("first_sale")), F.lit(1))
        .when(t <= F.col("last_sale"), F.lit(2))
        .otherwise(F.lit(3))
    )


def staged_rows(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Copy-free stage rows of cleaned pairs, with pair bounds and stage number."""
    rows = drop_repeated_seq(with_bucket(stage_rows(log), bucket_us))
    bounds = pair_bucket_bounds(log, bucket_us)
    return rows.join(bounds, [*PAIR, BUCKET]).withColumn("stage", stage_of())


def stage_bounds() -> tuple[Column, Column]:
    """Start and end time of the current row's stage."""
    stage = F.col("stage")
    start = (
        F.when(stage == 1, F.col("first_message"))
        .when(stage == 2, add_micros("first_sale", 1))
        .otherwise(add_micros("last_sale", 1))
    )
    end = (
        F.when(stage == 1, F.coalesce(F.col("first_sale"), F.col("last_message")))
        .when(stage == 2, F.col("last_sale"))
        .otherwise(F.col("last_message"))
    )
    return start, end


def stage_texts(staged: DataFrame) -> DataFrame:
    """Stage rows (bounds and text) from staged message rows.

    Text joins each row's message (fan text, space, reply, trimmed) with
    single spaces in (datetime, seq) order; empty messages still add a
    separator.  Texts are joined per bucket first, then across buckets.
    """
    start, end = stage_bounds()
    rows = staged.withColumn("_msg", stage_message())
    per_bucket = rows.groupBy(*PAIR, "stage", BUCKET).agg(
        F.first(start).alias("start_time"),
        F.first(end).alias("end_time"),
        ordered_join("_msg", " ", ["datetime", "seq"]).alias("_text"),
    )
    return per_bucket.groupBy(*PAIR, "stage").agg(
        F.first("start_time").alias("start_time"),
        F.first("end_time").alias("end_time"),
        ordered_join("_text", " ", [BUCKET]).alias("text"),
    ).select(pair_key().alias("fan_model_id"), *PAIR, F.col("stage").cast("int"), "start_time", "end_time", "text")


def stage_conversations(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """One row per non-empty stage of every cleaned pair, with its text."""
    return stage_texts(staged_rows(log, bucket_us))


def pair_sale_bounds(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Per cleaned pair: first/last message, first/last priced offer, offer and paid row counts."""
    rows = drop_repeated_seq(with_bucket(stage_rows(log), bucket_us))
    per_pair = rows.groupBy(*PAIR).agg(
        F.min("datetime").alias("first_message"),
        F.max("datetime").alias("last_message"),
        F.min(F.when(is_sale(), F.col("datetime"))).alias("first_sale"),
        F.max(F.when(is_sale(), F.col("datetime"))).alias("last_sale"),
        F.count_if(is_sale()).alias("sale_rows"),
        F.count_if(F.col("purchased") > 0).alias("paid_rows"),
        F.max(keep_clean_row()).alias("_clean"),
    )
    return per_pair.filter("_clean").drop("_clean")


def stage_summaries(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """One row per non-empty stage: bounds and text length, without building the text.

    A stage text joins its messages with single spaces, so its length is the
    sum of the message lengths plus one per gap between messages.
    """
    start, end = stage_bounds()
    rows = staged_rows(log, bucket_us).withColumn("_len", F.char_length(stage_message()))
    return rows.groupBy(*PAIR, "stage").agg(
        F.first(start).alias("start_time"),
        F.first(end).alias("end_time"),
        (F.sum("_len") + F.count(F.lit(1)) - 1).cast("bigint").alias("chars"),
    ).select(pair_key().alias("fan_model_id"), *PAIR, F.col("stage").cast("int"), "start_time", "end_time", "chars")


def stage_metrics(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Per stage number: stage rows, pairs, mean text length, revenue, paid rows and offers.

    One pass over the staged rows: text lengths come from message lengths, so
    no stage text is built.
    """
    rows = staged_rows(log, bucket_us).withColumn("_len", F.char_length(stage_message()))
    per_stage = rows.groupBy(*PAIR, "stage").agg(
        (F.sum("_len") + F.count(F.lit(1)) - 1).alias("_chars"),
        F.sum(F.coalesce(F.col("revenue"), F.lit(0))).alias("_rev"),
        F.count_if(F.col("purchased") > 0).alias("_paid"),
        F.count_if(is_sale()).alias("_offers"),
    )
    return per_stage.groupBy("stage").agg(
        F.count(F.lit(1)).cast("bigint").alias("stages"),
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.avg("_chars").alias("avg_chars"),
        F.sum("_rev").cast("decimal(38,2)").alias("revenue"),
        F.sum("_paid").cast("bigint").alias("paid_rows"),
        F.sum("_offers").cast("bigint").alias("offers"),
    ).select(F.col("stage").cast("int"), "stages", "pairs", "avg_chars", "revenue", "paid_rows", "offers")
