"""Sessionization: split each pair's messages into sessions by inactivity.

A pair's rows are spread over (pair, time bucket) partitions so that one hot
pair does not land on one task.  Gaps and session starts are computed inside
each bucket in parallel; a small per-bucket summary (first and last time,
starts inside) is then ordered per pair to stitch buckets together: the gap
across a bucket boundary and the number of sessions begun in earlier buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.timecols import micros_between
from chatlens.operators.clean import BUCKET, PAIR, clean_rows, pair_bucket_window
from chatlens.session import checkpoint_dir

SESSION_GAP_US = 4 * 3_600_000_000


def label_sessions(rows: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Add ``gap_us``, ``new_session`` and ``session_seq`` to cleaned rows.

    ``rows`` carries ``_bucket`` (see :func:`clean_rows`).  A session starts
    at a pair's first row and after a gap strictly greater than ``gap_us``;
    rows order by (datetime, seq), so tied times give a gap of 0.
    """
    wb = pair_bucket_window()
    inner = (
        rows.withColumn("_inner_gap", micros_between(F.lag("datetime").over(wb), F.col("datetime")))
        .withColumn("_inner_new", F.coalesce(F.col("_inner_gap") > F.lit(gap_us), F.lit(False)))
        .withColumn(
            "_inner_cum",
            F.sum(F.col("_inner_new").cast("int")).over(wb.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    summary = inner.groupBy(*PAIR, BUCKET).agg(
        F.min("datetime").alias("_b_first"),
        F.max("datetime").alias("_b_last"),
        F.sum(F.col("_inner_new").cast("int")).alias("_b_inner"),
    )
    wp = Window.partitionBy(*PAIR).orderBy(BUCKET)
    stitched = (
        summary.withColumn("_b_gap", micros_between(F.lag("_b_last").over(wp), F.col("_b_first")))
        .withColumn("_b_new", F.coalesce(F.col("_b_gap") > F.lit(gap_us), F.lit(True)))
        .withColumn("_b_sessions", F.col("_b_new").cast("int") + F.col("_b_inner"))
        .withColumn(
            "_b_offset",
            F.coalesce(F.sum("_b_sessions").over(wp.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .select(*PAIR, BUCKET, "_b_gap", "_b_new", "_b_offset")
    )
    first_in_bucket = F.col("_inner_gap").isNull()
    return (
        inner.join(stitched, [*PAIR, BUCKET])
        .withColumn("gap_us", F.when(first_in_bucket, F.col("_b_gap")).otherwise(F.col("_inner_gap")))
        .withColumn("new_session", F.when(first_in_bucket, F.col("_b_new")).otherwise(F.col("_inner_new")))
        .withColumn(
            "session_seq",
            (F.col("_b_offset") + F.col("_b_new").cast("int") + F.col("_inner_cum")).cast("int"),
        )
        .drop("_inner_gap", "_inner_new", "_inner_cum", "_b_gap", "_b_new", "_b_offset")
    )


def message_sessions(log: DataFrame, bucket_us: int | None = None, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Every cleaned message with its gap to the pair's previous message and session number."""
    labelled = label_sessions(clean_rows(log, bucket_us), gap_us)
    return labelled.select(
        "seq", "fan_id", "model_name", "datetime", "gap_us", "new_session", "session_seq"
    )


def exclusive_prefix(df: DataFrame, order_cols: list[str], value_col: str, out_col: str, how: str = "sum") -> DataFrame:
    """Add ``out_col``: the sum (or max) of ``value_col`` over all rows before this one in ``order_cols`` order.

    Distributed: rows are range-partitioned on the order and checkpointed (so
    partition contents stay fixed), each partition's total is combined into a
    start value on a table with one row per partition (broadcast, bounded by
    the partition count), and a running aggregate inside each partition adds
    the rest.  With ``how="max"`` the result is null when no earlier row has
    a value; with ``"sum"`` it is 0.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_part").agg(agg(value_col).alias("_part_total"))
    starts = totals.select(
        "_part",
        agg("_part_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_part_start"),
    )
    local = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.withColumn("_local", agg(value_col).over(local)).join(F.broadcast(starts), "_part")
    if how == "sum":
        value = (F.coalesce("_part_start", F.lit(0)) + F.coalesce("_local", F.lit(0))).cast("bigint")
    else:
        value = F.greatest("_part_start", "_local")
    return out.withColumn(out_col, value).drop("_part", "_local", "_part_start")


def exclusive_prefix_sum(df: DataFrame, order_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows before this one (see :func:`exclusive_prefix`)."""
    return exclusive_prefix(df, order_cols, value_col, out_col, "sum")
